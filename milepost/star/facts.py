"""Build fact tables: cast source columns, look up dimension keys and assign primary keys."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame

from milepost.domains import Sources
from milepost.operators.dedup import first_per_key
from milepost.operators.joins import is_broadcastable, skew_safe_join
from milepost.operators.ordering import number_by_position
from milepost.runtime.scratch import stage
from milepost.runtime.threads import map_concurrently
from milepost.star.dimensions import build_dimensions
from milepost.star.schema import Dimension, Fact

# Gold tables by name.
Tables = Mapping[str, DataFrame]

# Columns that trace a fact row back to its source row.
LINEAGE_COLUMNS = ("row_id", "reference_date")


def _natural_keys(dimensions: Iterable[Dimension]) -> list[Column]:
    return [
        field.value()
        for dimension in dimensions
        for field in dimension.attributes
        if field.name in dimension.natural_key
    ]


def build_parent_lookup(
    parent_df: DataFrame, join_key: str, columns: Sequence[Column | str]
) -> DataFrame:
    """Return ``columns`` from the first row, in source order, for each raw ``join_key`` value."""
    return first_per_key(
        parent_df.select(join_key, "row_id", *columns), [join_key], "row_id"
    ).drop("row_id")


def prepare_fact_inputs(
    fact: Fact,
    sources: Sources,
    parents: Sources | None = None,
    origin: Sequence[str] = LINEAGE_COLUMNS,
    read_once: bool = False,
) -> DataFrame:
    """Select each source row's ``origin`` columns and typed business key, natural keys and measures.

    Parent rows are looked up in ``parents`` if given, which may cover more history than
    ``sources``. If the parent lookup is too large to broadcast, the join result is staged unless
    ``read_once`` is set.
    """
    parent = fact.parent
    inherited_dimensions = parent.dimensions if parent else ()
    direct_dimensions = [
        dimension
        for dimension in fact.dimensions
        if dimension not in inherited_dimensions
    ]
    raw_key_columns = dict.fromkeys(
        [fact.business_key.source, *([parent.on] if parent else [])]
    )
    df = sources[fact.domain].select(
        *origin,
        *raw_key_columns,
        *_natural_keys(direct_dimensions),
        *(measure.value() for measure in fact.measures),
    )
    if parent:
        parent_df = (parents or sources)[parent.domain]
        lookup_df = build_parent_lookup(
            parent_df, parent.on, _natural_keys(inherited_dimensions)
        )
        df = skew_safe_join(df, lookup_df, [parent.on])
        # Later lookups sample their input for hot keys; staging avoids recomputing a shuffle join.
        df = df if read_once or is_broadcastable(lookup_df) else stage(df)
    return df.withColumn(fact.business_key.name, fact.business_key.value())


def join_surrogate_key(
    df: DataFrame,
    dimension: Dimension,
    dimension_df: DataFrame,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Look up the surrogate key by natural key: one row per match, or a null key if unmatched."""
    return skew_safe_join(
        df,
        _select_key_columns(dimension, dimension_df),
        dimension.natural_key,
        keys_from=keys_from,
    )


def _select_key_columns(dimension: Dimension, dimension_df: DataFrame) -> DataFrame:
    return dimension_df.select(dimension.key, *dimension.natural_key)


def resolve_keys(
    fact: Fact,
    sources: Sources,
    dimensions: Tables,
    parents: Sources | None = None,
    origin: Sequence[str] = LINEAGE_COLUMNS,
) -> DataFrame:
    """Return fact rows with their foreign keys and ``origin`` columns, but no primary key.

    Versioned dimensions are joined last because they are large and cause fan-out. By then, the
    wide string attributes have been replaced with integer keys.
    """
    all_broadcastable = all(
        is_broadcastable(_select_key_columns(dim, dimensions[dim.name]))
        for dim in fact.dimensions
    )
    df = input_df = prepare_fact_inputs(
        fact, sources, parents, origin, read_once=all_broadcastable
    )
    for dimension in sorted(
        fact.dimensions, key=lambda dimension: dimension.is_versioned
    ):
        df = join_surrogate_key(
            df, dimension, dimensions[dimension.name], keys_from=input_df
        )
        df = df.drop(*dimension.natural_key)
    return df.select(*origin, *fact.columns[1:])


def version_keys(fact: Fact) -> list[str]:
    """Return the versioned dimension keys, which break ties among fact rows from one source row."""
    return [dimension.key for dimension in fact.dimensions if dimension.is_versioned]


def assign_fact_keys(
    fact: Fact,
    resolved_df: DataFrame,
    start: int = 1,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Assign consecutive primary keys, in source order, to the staged ``resolve_keys`` output.
    Return the fact's columns followed by ``extra_columns``.
    """
    numbered_df = number_by_position(
        resolved_df, "row_id", version_keys(fact), fact.key, start
    )
    return numbered_df.select(*fact.columns, *extra_columns)


def build_fact(fact: Fact, sources: Sources, dimensions: Tables) -> DataFrame:
    """Build a fact table against ``dimensions``. Unresolved keys stay null for checks to detect."""
    resolved_df = resolve_keys(fact, sources, dimensions, origin=["row_id"])
    return assign_fact_keys(fact, stage(resolved_df, compact=True))


def build_star(facts: Sequence[Fact], sources: Sources) -> dict[str, DataFrame]:
    """Build the facts and their dimensions without validation, and return them by table name."""
    spark = sources[facts[0].domain].sparkSession
    required_dimensions = dict.fromkeys(
        dimension for fact in facts for dimension in fact.dimensions
    )
    dimensions = build_dimensions(required_dimensions, sources)
    fact_dfs = map_concurrently(
        spark, lambda fact: build_fact(fact, sources, dimensions), facts
    )
    return dimensions | {
        fact.name: df for fact, df in zip(facts, fact_dfs, strict=True)
    }
