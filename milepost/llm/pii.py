"""PII detection using rules and context patterns bootstrapped from the rule matches.

Validated email addresses, IP addresses, card numbers and phone numbers are the seeds. The words
around them yield lexical patterns such as ``call _``. Confidence is then propagated iteratively
over the graph of patterns and instances, as in Snowball (Agichtein and Gravano, 2000), and trusted
patterns detect identifiers that no rule covers. No Python runs on the executors.
"""

from __future__ import annotations

import itertools
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.llm.documents import columns_except, evaluate_once
from milepost.llm.pii_rules import (
    CANDIDATE,
    KINDS,
    find_pii_mentions,
    is_failed_base_match,
    text_key,
)
from milepost.operators.joins import skew_safe_join
from milepost.runtime.scratch import stage, stage_with_metrics

_DIGEST_CHARS = 64


@dataclass(frozen=True)
class BootstrapConfig:
    """Scoring and convergence settings for pattern bootstrapping.

    A pattern's confidence is ``sum(belief) / (count + doubt)`` over its distinct instances, where
    ``doubt`` is a smoothing term. Seeds have belief 1. Any other instance has ``decay`` times the
    confidence of its best trusted pattern, so belief decreases with distance from the seeds. A
    pattern is trusted once it reaches ``min_confidence``. Iteration stops on convergence, or after
    ``rounds`` iterations if set.
    """

    min_confidence: float = 0.7
    doubt: float = 2.0
    decay: float = 0.9
    rounds: int | None = None

    def __post_init__(self) -> None:
        if not 0 <= self.decay <= 1 or self.doubt < 0:
            raise ValueError(
                "Confidences settle only with a decay of 0 to 1 and no negative doubt"
            )


def find_personal_data(
    docs: DataFrame,
    settings: BootstrapConfig = BootstrapConfig(),
    seeds: DataFrame | None = None,
) -> DataFrame:
    """Add ``pii``, an array of ``kind``, ``start``, ``end`` and ``confidence`` structs.

    Offsets are in code points and ends are exclusive. Spans are ordered by start and then by kind:
    ``email``, ``ip``, ``card``, ``phone``, which have confidence 1 and may overlap one another, and
    ``identifier`` for matches of learned patterns. Null and empty texts have no spans. ``seeds``
    can supply extra identifiers in a ``value`` column. Duplicate texts add no weight to a pattern.

    A supplied or learned identifier may have any length. It must be a run of grouped digits or a
    token containing a digit or an ``@`` (see ``find_pii_mentions``); plain words never match.
    """
    mentions = stage(find_pii_mentions(docs))
    trusted_patterns = learn_patterns(mentions, settings, seeds)
    span_columns = ["text_key", "kind", "start", "end"]
    candidates = mentions.filter(F.col("kind") == CANDIDATE).filter(
        ~is_failed_base_match()
    )
    pattern_matches = skew_safe_join(
        _with_patterns(candidates), trusted_patterns, ["pattern"], "inner"
    )
    seed_matches = (
        _mark_seeds(mentions, seeds)
        .filter("is_seed")
        .withColumn("confidence", F.lit(1.0))
    )
    spans = (
        pattern_matches.select(*span_columns, "confidence")
        .unionByName(seed_matches.select(*span_columns, "confidence"))
        .repartition("text_key")
        .groupBy(span_columns)
        .agg(F.max("confidence").alias("confidence"))
    )
    kind_rank = F.array_position(F.lit(list(KINDS)), F.col("kind"))
    span_struct = F.struct("kind", "start", "end", "confidence").alias("span")
    sorted_spans = F.sort_array(
        F.collect_list(F.struct("start", kind_rank, span_struct))
    )["span"]
    spans_by_text = stage(spans.groupBy("text_key").agg(sorted_spans.alias("pii")))

    keyed_docs = docs.select(
        text_key().alias("text_key"), F.struct(*columns_except(docs, ["pii"]))
    )
    joined = skew_safe_join(
        keyed_docs.toDF("text_key", "row"), spans_by_text, ["text_key"]
    )
    return joined.select("row.*", F.coalesce("pii", F.array()).alias("pii"))


def learn_patterns(
    mentions: DataFrame,
    settings: BootstrapConfig = BootstrapConfig(),
    seeds: DataFrame | None = None,
) -> DataFrame:
    """Learn trusted context patterns from the output of ``find_pii_mentions``.

    Returns ``pattern``, ``confidence`` and ``instances``.
    """
    marked = _mark_seeds(mentions, seeds).withColumn("failed", is_failed_base_match())
    edges = stage(
        _with_patterns(marked.withColumn("value", _short_key(F.col("value"))))
        .groupBy("pattern", "value")
        .agg(F.max("is_seed").alias("is_seed"), F.max("failed").alias("failed"))
    )
    counts = stage(
        edges.groupBy("pattern").agg(
            F.count_if("is_seed").cast("double").alias("belief"),
            F.count("*").alias("instances"),
        )
    )
    candidate_edges = edges.filter(~F.col("is_seed") & ~F.col("failed"))
    trusted_patterns, confidence_sum = _select_trusted_patterns(counts, settings)
    for _ in (
        itertools.count() if settings.rounds is None else range(1, settings.rounds)
    ):
        beliefs = (
            skew_safe_join(candidate_edges, trusted_patterns, ["pattern"], "inner")
            .groupBy("value")
            .agg((settings.decay * F.max("confidence")).alias("belief"))
        )
        support = skew_safe_join(candidate_edges, beliefs, ["value"], "inner").select(
            "pattern", "belief"
        )
        by_pattern = counts.unionByName(support, allowMissingColumns=True).groupBy(
            "pattern"
        )
        totals = by_pattern.agg(
            F.sum("belief").alias("belief"), F.sum("instances").alias("instances")
        )
        (trusted_patterns, confidence_sum), previous_sum = (
            _select_trusted_patterns(totals, settings),
            confidence_sum,
        )
        if confidence_sum == previous_sum:
            break
    return trusted_patterns


def redact(docs: DataFrame) -> DataFrame:
    """Replace the ``pii`` spans in each ``text`` with ``[kind]``. Overlapping spans are merged and
    take the first span's kind. A null text stays null.
    """
    kinds = F.col("pii.kind")
    starts = F.col("pii.start").cast("array<int>")
    # With the ends also sorted, a span overlaps no earlier span if its start >= the previous end.
    previous_ends = F.array_prepend(
        F.sort_array(F.col("pii.end").cast("array<int>")), 0
    )
    spans = F.arrays_zip(
        kinds.alias("kind"), starts.alias("start"), previous_ends.alias("after")
    )

    def build_redacted_text(characters: Column) -> Column:
        def build_segment(span: Column) -> Column:
            gap_length = F.coalesce(span.start, F.size(characters)) - span.after
            gap = F.array_join(F.slice(characters, span.after + 1, gap_length), "")
            placeholder = F.concat(F.lit("["), span.kind, F.lit("]"))
            return F.when(gap_length >= 0, F.concat_ws("", gap, placeholder))

        return F.array_join(F.transform(spans, build_segment), "")

    redacted = F.when(
        F.size("pii") > 0, evaluate_once(F.split("text", ""), build_redacted_text)
    )
    return docs.withColumn("text", F.coalesce(redacted, "text"))


def _short_key(value: Column) -> Column:
    """Replace a long value with its digest, prefixed with ``#`` since no value starts with it."""
    digest = F.concat(F.lit("#"), F.sha2(value, 256))
    return F.when(F.length(value) > _DIGEST_CHARS, digest).otherwise(value)


def _select_trusted_patterns(
    patterns: DataFrame, settings: BootstrapConfig
) -> tuple[DataFrame, Decimal | None]:
    """Return the trusted patterns and the exact sum of their confidences. Confidences never
    decrease between iterations, so an unchanged sum indicates convergence.

    Rounding prevents floating-point summation order from deciding ties at the threshold.
    """
    confidence = F.round(F.col("belief") / (F.col("instances") + settings.doubt), 9)
    scored = patterns.select("pattern", confidence.alias("confidence"), "instances")
    trusted_patterns = scored.filter(F.col("confidence") >= settings.min_confidence)
    confidence_sum = F.sum(F.col("confidence").cast("decimal(20, 9)"))
    staged, metrics = stage_with_metrics(trusted_patterns, total=confidence_sum)
    return staged, metrics["total"]


def _mark_seeds(mentions: DataFrame, seeds: DataFrame | None) -> DataFrame:
    is_seed = F.col("kind") != CANDIDATE
    if seeds is None:
        return mentions.withColumn("is_seed", is_seed)
    seed_values = seeds.select("value", F.lit(True).alias("is_seed")).distinct()
    return skew_safe_join(mentions, seed_values, ["value"]).withColumn(
        "is_seed", F.coalesce("is_seed", is_seed)
    )


def _with_patterns(mentions: DataFrame) -> DataFrame:
    """Explode mentions into context patterns: one word before, two before, and one on each side."""
    words_before, words_after = (
        F.regexp_extract_all(F.lower(side), F.lit(r"\p{L}+"), 0)
        for side in ("before", "after")
    )
    last, second_last = (
        F.try_element_at(words_before, F.lit(index)) for index in (-1, -2)
    )
    patterns = F.array(
        F.concat(last, F.lit(" _")),
        F.concat(second_last, F.lit(" "), last, F.lit(" _")),
        F.concat(last, F.lit(" _ "), F.get(words_after, 0)),
    )
    return mentions.withColumn("pattern", F.explode(F.array_compact(patterns)))
