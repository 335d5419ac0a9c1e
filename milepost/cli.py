"""Run the road-accident warehouse's jobs."""

from __future__ import annotations

import argparse
import importlib
import logging
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from milepost.cleaning.date_formats import DateParsingOptions, describe_dates
from milepost.cleaning.rules import CURRENT_FEED_ALIASES
from milepost.domains import ACCIDENTS
from milepost.plans import export, flow, gold, merges, profile, quarantine
from milepost.plans.ingest import Ingestion
from milepost.plans.releases import compare_releases
from milepost.plans.resumable import load_by_delivery
from milepost.quality import reconciliation
from milepost.quality.keys import audit_keys
from milepost.reports import star as star_reports
from milepost.runtime.session import build_session
from milepost.sinks.catalog import CatalogSchema
from milepost.sinks.database import Database
from milepost.sinks.files import write_dataset
from milepost.sinks.store import TableStore
from milepost.sources.csv_files import CsvFormat
from milepost.sources.deliveries import delivered
from milepost.sources.landing import LandingFolder
from milepost.sources.silver import read_silver_sources
from milepost.star.cube import GoldCube
from milepost.star.model import FACTS, TABLES
from milepost.streaming.ingest import start_ingest_stream

logger = logging.getLogger("milepost")

Options = argparse.Namespace

STAR_REPORTS = {
    "month-region": star_reports.by_month_and_region,
    "road-lethality": star_reports.lethality_by_road,
    "victim-outcomes": star_reports.victim_outcomes,
    "vehicle-mix": star_reports.vehicle_mix,
    "weekday-phase": star_reports.weekday_by_phase,
    "drill-across": star_reports.drill_across,
}


def profile_landing(spark: SparkSession, options: Options) -> None:
    """Profile one or all domains in a landing folder."""
    landing = LandingFolder(spark, options.raw, _build_csv_format(options))
    result = profile.profile_landing(
        landing, options.dataset, options.output, options.guess_dates
    )
    _show(result.overview())


def distributions(spark: SparkSession, options: Options) -> None:
    """Show the most frequent values and histograms for raw columns."""
    landing = LandingFolder(spark, options.raw, _build_csv_format(options))
    distribution_args = (options.dataset, options.column, options.top, options.bins)
    result_df = profile.compute_column_distributions(landing, *distribution_args)
    _show(
        result_df.orderBy("dataset_name", "column_name", "kind", "item_no"),
        options.output,
    )


def profile_files(spark: SparkSession, options: Options) -> None:
    """Profile CSV files, folders or globs as named datasets."""
    paths = dict(options.datasets)
    csv_format = _build_csv_format(options)
    result = profile.profile_files(
        spark, paths, options.output, csv_format, options.max_rows, options.guess_dates
    )
    _show(result.overview())


def ingest(spark: SparkSession, options: Options) -> None:
    """Ingest raw CSV files into silver, optionally limited to one domain or specific files."""
    ingestion = _build_ingestion(spark, options)
    if options.domain:
        ingestion.reload_domain(options.domain, options.load_no)
    elif options.files:
        ingestion.reload_files(options.files, options.load_no)
    elif options.describe_only:
        ingestion.describe().log()
    else:
        ingestion.run(options.load_no)


def watch(spark: SparkSession, options: Options) -> None:
    """Incrementally ingest files added since the last run, either once or on an interval."""
    ingestion = _build_ingestion(spark, options)
    start_ingest_stream(
        ingestion, options.checkpoint, options.interval
    ).awaitTermination()


def load_gold(spark: SparkSession, options: Options) -> None:
    """Build and publish the gold layer from existing silver data."""
    store = TableStore(spark, options.gold)
    all_sources = _build_date_options(options).standardize(
        read_silver_sources(spark, options.silver)
    )
    if options.guess_dates:
        _show(describe_dates(all_sources))
    date_range = (options.since, options.before)
    sources = delivered(all_sources, *date_range)
    if options.extend_dimensions:
        merges.extend_dimensions(store, sources)
    match options.mode:
        case "full":
            gold.refresh_all(store, sources).require_published()
        case "facts":
            gold.refresh_facts(store, sources).require_published()
        case "append":
            gold.append_deliveries(store, all_sources, *date_range).require_published()
        case "quarterly":
            quarantine.append_with_new_members(
                store, delivered(all_sources, before=options.before)
            )
        case "by-delivery":
            gold.create_tables(store)
            gold.seed_dimensions(store, sources)
            for fact in FACTS:
                load_by_delivery(
                    store, fact, {**all_sources, fact.domain: sources[fact.domain]}
                )
        case "quarantine":
            quarantine.refresh_with_quarantine(store, sources)
            _show(quarantine.account_for_rows(store.snapshot(), sources))
    _show_gold(store)


def run(spark: SparkSession, options: Options) -> None:
    """Ingest the landing folder and rebuild gold from it."""
    store = TableStore(spark, options.gold)
    flow.raw_to_gold(
        _build_ingestion(spark, options), store, _build_date_options(options)
    ).require_published()
    _show_gold(store)


def merge(spark: SparkSession, options: Options) -> None:
    """Upsert deliveries into the deduplicated accident and victim tables."""
    sources = delivered(read_silver_sources(spark, options.silver), options.since)
    merges.merge_current(TableStore(spark, options.store), sources)


def withdraw(spark: SparkSession, options: Options) -> None:
    """Roll back a delivery from the merged accidents, restoring the versions it replaced."""
    accidents_df = read_silver_sources(spark, options.silver)[ACCIDENTS.name]
    with TableStore(spark, options.store).transaction() as transaction:
        merges.withdraw_delivery(transaction, accidents_df, options.delivery)
        transaction.commit()


def reconcile(spark: SparkSession, options: Options) -> None:
    """Reconcile each raw file's row count with silver and gold, listing mismatches first."""
    landing = LandingFolder(spark, options.raw, _build_csv_format(options))
    files_df = reconciliation.reconcile(landing, options.silver)
    _show(
        files_df.orderBy(
            ~reconciliation.has_row_count_mismatch(), "source_relative_path"
        ),
        options.output,
    )


def compare(spark: SparkSession, options: Options) -> None:
    """Compare two gold stores and save the rows and keys that differ."""
    snapshots = (
        TableStore(spark, root).snapshot() for root in (options.old, options.new)
    )
    totals_df = compare_releases(
        *map(gold.read_tables, snapshots), TableStore(spark, options.findings)
    )
    _show(totals_df.orderBy("table_name", "mes_ano"))


def admit(spark: SparkSession, options: Options) -> None:
    """Load accidents with a known locality and quarantine the rest until their locality arrives."""
    store = TableStore(spark, options.store)
    quarantine.load_when_place_is_known(
        store, read_silver_sources(spark, options.silver)
    )
    _show(quarantine.admission_status(store.snapshot()).groupBy("status").count())


def audit(spark: SparkSession, options: Options) -> None:
    """Audit the keys of the published gold tables and list superseded folders."""
    store = TableStore(spark, options.gold)
    _show(audit_keys(gold.read_tables(store.snapshot()), TABLES))
    for folder in store.superseded_folders():
        print(f"superseded: {folder}")


def compact(spark: SparkSession, options: Options) -> None:
    """Compact tables fragmented across many folders by repeated appends."""
    TableStore(spark, options.gold).compact()


def export_gold(spark: SparkSession, options: Options) -> None:
    """Export the published gold tables to the catalog, or to a database if a JDBC URL is given."""
    tables = gold.read_tables(TableStore(spark, options.gold).snapshot())
    if options.append:
        for name, count in export.append_star(
            _build_warehouse(spark, options), tables
        ).items():
            print(f"{name}: {count} rows sent")
    else:
        export.export_star(_build_warehouse(spark, options), tables, options.facts_only)


def import_dimensions(spark: SparkSession, options: Options) -> None:
    """Initialize a gold store with dimensions from an existing catalog schema or database."""
    export.import_dimensions(
        _build_warehouse(spark, options), TableStore(spark, options.gold)
    )


def report(spark: SparkSession, options: Options) -> None:
    """Run a report on the published gold tables."""
    cube = GoldCube(gold.read_tables(TableStore(spark, options.gold).snapshot()))
    _show(STAR_REPORTS[options.name](cube), options.output)


def stack(spark: SparkSession, options: Options) -> None:
    """Write each silver domain's unioned deliveries to Parquet as input for queries."""
    for name, df in read_silver_sources(spark, options.silver).items():
        write_dataset(df, f"{options.tables}/{name}.parquet")


def query(spark: SparkSession, options: Options) -> None:
    """Run a query, such as quality.orphan_rows, on a folder of stacked deliveries."""
    _show(options.name(spark, options.tables), options.output)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="milepost", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    parser.add_argument(
        "--conf",
        type=_parse_key_value,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting; unlike those given to spark-submit, it overrides the jobs' defaults",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, job: Callable, *folders: str) -> argparse.ArgumentParser:
        sub = subparsers.add_parser(name, help=job.__doc__, description=job.__doc__)
        sub.set_defaults(job=job)
        for folder in folders:
            sub.add_argument(folder, help=f"the {folder} folder")
        if "raw" in folders or job is profile_files:
            sub.add_argument("--separator", default=";")
            sub.add_argument("--encoding", default="utf-8")
            sub.add_argument(
                "--lower-headers",
                action="store_true",
                help="merge names that differ only in case",
            )
        if "metadata" in folders:
            sub.add_argument(
                "--clean-all", action="store_true", help="clean the current feeds too"
            )
        if {"silver", "gold"} <= set(folders):
            sub.add_argument(
                "--date-format", action="append", default=[], help="e.g. dd/MM/yyyy"
            )
            sub.add_argument(
                "--day-first", action="store_true", help="where guessing can't tell"
            )
        if {"silver", "gold"} <= set(folders) or job in (
            profile_landing,
            profile_files,
        ):
            sub.add_argument(
                "--guess-dates", action="store_true", help="accept any date format"
            )
        return sub

    sub = add_command("profile", profile_landing, "raw")
    sub.add_argument("--dataset", help="only this domain")
    sub.add_argument("--output", help="folder for the CSV reports")

    sub = add_command("profile-files", profile_files)
    sub.add_argument("datasets", type=_parse_key_value, nargs="+", metavar="NAME=PATH")
    sub.add_argument("--max-rows", type=int, help="only each dataset's first records")
    sub.add_argument("--output", help="folder for the CSV reports")

    sub = add_command("distributions", distributions, "raw")
    sub.add_argument("--dataset", help="only this domain")
    sub.add_argument("--column", help="only this column")
    sub.add_argument("--top", type=int, default=10, help="how many frequent values")
    sub.add_argument("--bins", type=int, default=30)
    sub.add_argument("--output", help="new Parquet folder for the whole result")

    sub = add_command("ingest", ingest, "raw", "silver", "metadata")
    sub.add_argument("--load-no", type=int, default=1, help="stored with the rows")
    group = sub.add_mutually_exclusive_group()
    group.add_argument("--domain", help="replace only this domain")
    group.add_argument(
        "--files", nargs="+", help="replace only these files, by relative path"
    )
    group.add_argument(
        "--describe-only", action="store_true", help="write metadata and no rows"
    )

    sub = add_command("watch", watch, "raw", "silver", "metadata", "checkpoint")
    sub.add_argument(
        "--interval", help="keep running and look this often, e.g. '5 minutes'"
    )

    sub = add_command("gold", load_gold, "silver", "gold")
    modes = ["full", "facts", "append", "quarterly", "by-delivery", "quarantine"]
    sub.add_argument("--mode", choices=modes, default="full")
    sub.add_argument(
        "--extend-dimensions", action="store_true", help="first add unseen members"
    )
    sub.add_argument("--since", help="first delivery date to load")
    sub.add_argument("--before", help="first delivery date not to load")

    add_command("run", run, "raw", "silver", "metadata", "gold")
    sub = add_command("merge", merge, "silver", "store")
    sub.add_argument("--since", help="first delivery date to merge")
    sub = add_command("withdraw", withdraw, "silver", "store")
    sub.add_argument("delivery", help="the delivery date to take out")
    sub = add_command("reconcile", reconcile, "raw", "silver")
    sub.add_argument("--output", help="new Parquet folder for the whole result")
    add_command("compare", compare, "old", "new", "findings")
    add_command("admit", admit, "silver", "store")
    add_command("audit", audit, "gold")
    add_command("compact", compact, "gold")

    export_parser = add_command("export", export_gold, "gold")
    group = export_parser.add_mutually_exclusive_group()
    group.add_argument(
        "--facts-only", action="store_true", help="replace only the facts"
    )
    group.add_argument(
        "--append", action="store_true", help="send only the rows that are missing"
    )
    export_parser.add_argument(
        "--bounded-text", action="store_true", help="create VARCHAR columns"
    )
    parser.set_defaults(bounded_text=False)
    for sub in (
        export_parser,
        add_command("import-dimensions", import_dimensions, "gold"),
    ):
        sub.add_argument("namespace", help="catalog database or database schema")
        sub.add_argument("--jdbc-url")
        sub.add_argument(
            "--jdbc-properties", help="file of key=value lines: user, password, ..."
        )

    sub = add_command("report", report, "gold")
    sub.add_argument("name", choices=STAR_REPORTS)
    sub.add_argument("--output", help="new Parquet folder for the whole result")

    add_command("stack", stack, "silver", "tables")

    sub = add_command("query", query, "tables")
    sub.add_argument("name", type=_find_query, metavar="PACKAGE.QUERY")
    sub.add_argument("--output", help="new Parquet folder for the whole result")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run the CLI, returning 1 if a load fails validation or its input is missing."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logger.setLevel(logging.INFO)
    try:
        options.job(
            build_session(master=options.master, settings=dict(options.conf)), options
        )
    except (gold.LoadValidationError, FileNotFoundError) as exc:
        logger.error("%s", exc)
        return 1
    return 0


def _parse_key_value(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _find_query(text: str) -> Callable[[SparkSession, str], DataFrame]:
    package, _, name = text.partition(".")
    try:
        return getattr(importlib.import_module(f"milepost.{package}.queries"), name)
    except (ModuleNotFoundError, AttributeError):
        raise argparse.ArgumentTypeError(f"no query named {text}") from None


def _build_csv_format(options: Options) -> CsvFormat:
    return CsvFormat(
        options.separator, options.encoding, lower_headers=options.lower_headers
    )


def _build_date_options(options: Options) -> DateParsingOptions:
    return DateParsingOptions(
        options.date_format, options.guess_dates, not options.day_first
    )


def _build_ingestion(spark: SparkSession, options: Options) -> Ingestion:
    folders = (options.raw, options.silver, options.metadata)
    aliases = CURRENT_FEED_ALIASES if options.clean_all else {}
    return Ingestion(spark, *folders, _build_csv_format(options), aliases)


def _build_warehouse(spark: SparkSession, options: Options) -> Database | CatalogSchema:
    """Return a JDBC database if a URL is given, otherwise a catalog schema.

    Credentials are read from a file to keep them out of process lists and shell history.
    """
    if not options.jdbc_url:
        return CatalogSchema(spark, options.namespace)
    text = (
        Path(options.jdbc_properties).read_text("utf-8")
        if options.jdbc_properties
        else ""
    )
    lines = (
        line for line in text.splitlines() if "=" in line and not line.startswith("#")
    )
    connection_args = (
        options.jdbc_url,
        options.namespace,
        dict(map(_parse_key_value, lines)),
    )
    return Database(spark, *connection_args, bounded_text=options.bounded_text)


def _show(rows: DataFrame, output: str | None = None) -> None:
    (write_dataset(rows, output) if output else rows).show(50, truncate=60)


def _show_gold(store: TableStore) -> None:
    for name, (row_count, preview_df) in gold.preview_tables(store.snapshot()).items():
        print(f"{name}: {row_count} rows")
        _show(preview_df)
