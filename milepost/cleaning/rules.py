"""Silver-layer cleaning rules, selected by the domain in the source file name.

Rules are keyed by the exact legacy domain names. Unless aliased to those names, the current feeds
pass through unchanged, so gold contains the raw ``SIM`` and ``NAO`` values.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.domains import (
    ACCIDENTS,
    DOMAINS,
    LOCALITIES,
    PEOPLE_COUNTS,
    VEHICLES,
    VICTIMS,
)
from milepost.functions.numbers import as_number
from milepost.functions.text import holds, normalize_flag


@dataclass(frozen=True)
class CleaningRules:
    """Flags to normalize, counts to cast to numbers, and indicators to add for positive counts."""

    flags: tuple[str, ...] = ()
    numbers: tuple[str, ...] = ()
    indicators: Mapping[str, str] = field(default_factory=dict)


RULES = {
    ACCIDENTS.legacy_feed: CleaningRules(ACCIDENTS.flags),
    VICTIMS.legacy_feed: CleaningRules(
        VICTIMS.flags,
        numbers=PEOPLE_COUNTS,
        indicators={"flag_ferido": "qtde_feridosilesos", "flag_obito": "qtde_obitos"},
    ),
    VEHICLES.legacy_feed: CleaningRules(VEHICLES.flags),
    LOCALITIES.legacy_feed: CleaningRules(LOCALITIES.flags),
}

# Aliases that also enable cleaning for the current feeds.
CURRENT_FEED_ALIASES = {domain.feed: domain.legacy_feed for domain in DOMAINS}


def get_cleaning_rules(
    domain_name: str, aliases: Mapping[str, str] | None = None
) -> CleaningRules:
    return RULES.get((aliases or {}).get(domain_name, domain_name), CleaningRules())


def clean(
    df: DataFrame, domain_name: str, aliases: Mapping[str, str] | None = None
) -> DataFrame:
    """Apply the domain's rules to existing columns; missing counts yield false indicators."""
    rules = get_cleaning_rules(domain_name, aliases)
    input_columns = set(df.columns)
    exprs = {
        name: normalize_flag(name) for name in rules.flags if name in input_columns
    }
    exprs |= {name: as_number(name) for name in rules.numbers if name in input_columns}
    for name, count in rules.indicators.items():
        exprs[name] = (
            holds(as_number(count) > 0) if count in input_columns else F.lit(False)
        )
    return df.withColumns(exprs) if exprs else df
