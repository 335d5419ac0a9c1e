"""Accident inserts and corrections in each delivery, relative to earlier deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from milepost.domains import ACCIDENTS, cast_columns, cast_column
from milepost.functions.dates import parse_date, year_month
from milepost.operators.dedup import last_per_key, with_previous_value
from milepost.plans import ledger
from milepost.profiling.sketches import distinct_sketch_sql
from milepost.sinks.store import TableStore

SUMMARY_TABLE = "delivery_summaries"
SUMMARIZED_FILES = "summarized_files"


def classify_changes(accidents: DataFrame) -> DataFrame:
    """Count unnumbered, new, repeated and corrected rows per delivery.

    The result also includes the median and maximum reporting delay of the new rows.

    Rows are compared by SHA-256 digest to avoid shuffling long address strings. Delays are
    pre-aggregated into counts per day, so the median only processes one row per distinct delay.
    """
    row_hash = F.unhex(F.sha2(F.to_json(F.array(*ACCIDENTS.columns)), 256))
    delay = F.datediff(
        parse_date("reference_date", "yyyyMMdd"), cast_column("data_acidente")
    )
    hashed = accidents.select(
        "num_acidente",
        "row_id",
        "reference_date",
        row_hash.alias("content"),
        delay.alias("delay"),
    )
    change_type = (
        F.when(F.col("num_acidente").isNull(), "unnumbered")
        .when(F.col("previous").isNull(), "new")
        .when(F.col("previous") == F.col("content"), "repeated")
        .otherwise("corrected")
    )
    has_key = F.col("num_acidente").isNotNull()
    change_counts = (
        with_previous_value(
            hashed.filter(has_key), "num_acidente", "row_id", "content", "previous"
        )
        .unionByName(hashed.filter(~has_key).drop("content"), allowMissingColumns=True)
        .withColumn("kind", change_type)
        .groupBy(
            "reference_date", "kind", F.expr("if(kind = 'new', delay, NULL) AS delay")
        )
        .count()
    )
    return change_counts.groupBy("reference_date").agg(
        *(
            F.expr(f"sum(if(kind = '{name}', count, 0)) AS {name}_rows")
            for name in ("unnumbered", "new", "repeated", "corrected")
        ),
        F.percentile("delay", 0.5, F.col("count")).alias("median_delay"),
        F.max("delay").alias("max_delay"),
    )


def restate_monthly_totals(accidents: DataFrame) -> DataFrame:
    """Return each month's totals as of every delivery that changed them.

    Each accident version adds its own values and retracts those of the previous version, so
    running sums of the deltas give the totals without recomputing a snapshot per delivery.
    """
    reported = (
        accidents.filter(F.col("num_acidente").isNotNull())
        .select(
            "num_acidente",
            "reference_date",
            "row_id",
            *cast_columns("data_acidente", "qtde_obitos"),
        )
        .fillna(0, ["qtde_obitos"])
    )
    versions = last_per_key(reported, ["num_acidente", "reference_date"], "row_id")
    replaced_in = F.lead("reference_date").over(
        Window.partitionBy("num_acidente").orderBy("reference_date")
    )
    deltas = versions.withColumn("replaced_in", replaced_in).select(
        F.expr(
            "stack(2, reference_date, 1L, replaced_in, -1L) AS (reference_date, sign)"
        ),
        year_month("data_acidente").alias("mes_ano"),
        "qtde_obitos",
    )
    net_changes = (
        deltas.filter(F.col("reference_date").isNotNull())
        .groupBy("reference_date", "mes_ano")
        .agg(
            F.expr("sum(sign) AS accidents_change"),
            F.expr("sum(sign * qtde_obitos) AS deaths_change"),
        )
        .filter("accidents_change != 0 OR deaths_change != 0")
    )
    running_window = Window.partitionBy("mes_ano").orderBy("reference_date")
    return net_changes.select(
        "reference_date",
        "mes_ano",
        F.sum("accidents_change").over(running_window).alias("accidents"),
        F.sum("deaths_change").over(running_window).alias("deaths"),
        "accidents_change",
        "deaths_change",
    )


def summarize_deliveries(store: TableStore, accidents: DataFrame) -> None:
    """For new files, store a row count and an accident number sketch per delivery and year."""
    with store.transaction() as txn:
        sources = {ACCIDENTS.name: accidents}
        new_files = ledger.find_new_files(txn, SUMMARIZED_FILES, sources)
        summaries = (
            ledger.filter_by_files(sources, new_files)[ACCIDENTS.name]
            .filter(F.col("num_acidente").isNotNull())
            .groupBy(
                "reference_date", F.year(cast_column("data_acidente")).alias("ano")
            )
            .agg(
                F.count("*").alias("row_count"),
                F.expr(distinct_sketch_sql("num_acidente")).alias("numbers"),
            )
        )
        txn.append(SUMMARY_TABLE, summaries)
        txn.append(SUMMARIZED_FILES, new_files)
        txn.commit()


def estimate_distinct_accidents(summaries: DataFrame) -> DataFrame:
    """Estimate the cumulative distinct accident count per year as of each delivery."""
    window = Window.partitionBy("ano").orderBy("reference_date")
    return summaries.select(
        "reference_date",
        "ano",
        F.sum("row_count").over(window).alias("rows_so_far"),
        F.hll_sketch_estimate(F.hll_union_agg("numbers").over(window)).alias(
            "accidents_estimate"
        ),
    ).distinct()
