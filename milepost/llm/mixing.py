"""Block-level mixing of sources to target weights. No Python runs on the executors.

Each source's documents are concatenated in a seeded order and split into fixed-length blocks of
words. Every output shard samples how many blocks to take from each source. A source's draws are
numbered across shards, and a pseudorandom permutation, reseeded for each pass over the source,
maps each draw number to a block index. That index is then used as the join key for the blocks.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from milepost.llm.documents import (
    WORD_PATTERN,
    evaluate_once,
    replicate_rows,
    row_key,
    get_shuffle_partitions,
    text_or_empty,
)
from milepost.operators.joins import skew_safe_join
from milepost.operators.ordering import number_rows
from milepost.runtime.scratch import stage, stage_with_metrics

_ORDER_BITS = 62
_TICKETS_PER_CELL = 1024
_SHUFFLE_ROUNDS = 48
_ORIGIN_COLUMNS = ("doc_id", "row_key", "offset")


@dataclass(frozen=True)
class MixConfig:
    """Settings for mixing sources.

    ``weights`` is either a mapping from source name to weight (unlisted sources get zero) or a
    sequence cycled over the sources in code-point order, nulls last. The word budget, ``volume``
    times the total word count, is allocated by weight. Each source is capped at ``max_passes``
    times its own word count, and the excess is redistributed to the others. The output is split
    into shards of about ``shard_blocks`` blocks.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    volume: float = 1.0
    max_passes: int = 2
    block_words: int = 1024
    shard_blocks: int = 1024
    seed: int = 0

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if min(weights, default=-1) < 0 or self.volume < 0:
            raise ValueError(
                "A mix needs weights, and neither they nor the volume may be negative"
            )
        if min(self.max_passes, self.block_words, self.shard_blocks) < 1:
            raise ValueError("Passes, block length and shard length must be at least 1")


@dataclass(frozen=True)
class Mix:
    """A sampled mix. Words are delimited by ASCII whitespace, and null counts as its own source.

    - ``sources``: ``source``, ``source_no``, and the ``source_size`` and ``target`` word counts.
    - ``layout``: each row's ``size`` and its word ``offset`` within its source.
    - ``slots``: the ``source_no``, ``pass_no``, ``block`` and ``n_words`` for each ``shard`` and
      ``slot``. Only the last block of a pass or of a source's quota can be partial, so each source
      contributes exactly its target, rounded to a whole word.
    """

    docs: DataFrame
    recipe: MixConfig
    sources: DataFrame
    layout: DataFrame
    slots: DataFrame

    def usage(self, blocks: DataFrame | None = None) -> DataFrame:
        """Return ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` (words sampled,
        including repeats) and ``source`` per input row. Duplicate rows count as separate documents.

        Word counts come from ``blocks`` if given, and from the sampling plan otherwise.
        """
        counts = self._taken() if blocks is None else self._found_in(blocks)
        joined = skew_safe_join(
            counts, self.sources, ["source_no"], keys_from=self.layout
        )
        return joined.select(
            "doc_id", "size", "source_size", "target", "taken", "source"
        )

    def blocks(self) -> DataFrame:
        """Return the mix as blocks, with ``shard``, ``slot``, ``source``, ``words`` and ``parts``.
        Each part records the origin (``doc_id``, ``row_key``, ``offset``) of the next ``n_words``.
        """
        sorted_chunks = F.sort_array(F.collect_list("piece")).alias("pieces")
        packed = self._cut_texts().groupBy("source_no", "block").agg(sorted_chunks)
        sampled = self.slots.join(packed, ["source_no", "block"])
        with_source = skew_safe_join(
            sampled, self.sources, ["source_no"], keys_from=self.slots
        )

        def unpack_chunk(chunk: Column) -> Column:
            max_words = (F.col("n_words") - chunk.at).cast("int")
            return chunk.withField(
                "words", F.slice(F.split(chunk.words, " "), 1, max_words)
            )

        def build_part(chunk: Column) -> Column:
            origin_cols = (chunk[name].alias(name) for name in _ORIGIN_COLUMNS)
            return F.struct(*origin_cols, F.size(chunk.words).alias("n_words"))

        def build_block(chunks: Column) -> Column:
            parts = F.transform(chunks, build_part)
            return F.struct(
                F.flatten(chunks.words).alias("words"), parts.alias("parts")
            )

        used_chunks = F.filter("pieces", lambda chunk: chunk.at < F.col("n_words"))
        content = evaluate_once(F.transform(used_chunks, unpack_chunk), build_block)
        return with_source.select("shard", "slot", "source", F.inline(F.array(content)))

    def documents(self) -> DataFrame:
        """Return the mix as whole rows of ``docs``, with one copy per pass that fully samples them.

        Partially sampled documents are added in descending order of sampled fraction until they
        fill the remaining word budget, so each source is within half a document of its target.
        Documents with no words are excluded.
        """
        usage = stage(self._taken())
        partial = usage.withColumn("rest", F.try_mod("taken", "size")).filter(
            "rest > 0"
        )
        unsampled_share = F.floor(1024 * (1 - F.col("rest") / F.col("size")))
        tiebreaker = F.shiftrightunsigned(F.xxhash64("offset"), 74 - _ORDER_BITS)
        sort_key = F.shiftleft(unsampled_share, _ORDER_BITS - 10) + tiebreaker
        ranked = _running_total(
            partial, ["source_no"], sort_key, "offset", "size", "ahead"
        )
        shortfall = partial.groupBy("source_no").agg(F.sum("rest").alias("owed"))
        candidates = skew_safe_join(
            ranked, stage(shortfall), ["source_no"], keys_from=partial
        )
        copies = usage.selectExpr(
            "row_key", "1 AS holds", "taken DIV greatest(size, 1) AS copies"
        )
        extras = candidates.filter("2 * ahead + size <= 2 * owed").selectExpr(
            "row_key", "0", "1"
        )
        counts = (
            copies.union(extras)
            .groupBy("row_key")
            .sum()
            .toDF("row_key", "holds", "copies")
        )
        return replicate_rows(self.docs, row_key("source"), counts)

    def _cut_texts(self) -> DataFrame:
        """Split each document into one chunk (``piece``) per ``block`` it spans, tokenizing it only
        once. A chunk's words are shuffled as a single string, which is far smaller than an array.
        """
        block_size = self.recipe.block_words
        offset = F.col("offset")
        texts = self.docs.select(row_key("source").alias("row_key"), "text")
        with_text = self.layout.filter("size > 0").join(
            texts.dropDuplicates(["row_key"]), "row_key"
        )

        def build_chunk(words: Column, block: Column) -> Column:
            start = F.greatest(offset, block * block_size)
            first = start - offset + 1
            count = (block + 1) * block_size - start
            text = F.array_join(
                F.slice(words, first.cast("int"), count.cast("int")), " "
            )
            chunk = F.struct(
                (start % block_size).alias("at"), *_ORIGIN_COLUMNS, text.alias("words")
            )
            return F.struct(block.alias("block"), chunk.alias("piece"))

        chunks = evaluate_once(
            F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0),
            lambda words: F.transform(
                self._blocks_reached(), lambda block: build_chunk(words, block)
            ),
        )
        return with_text.select("source_no", F.inline(chunks))

    def _found_in(self, blocks: DataFrame) -> DataFrame:
        keys = ["row_key", "offset"]
        totals = (
            blocks.select(F.inline("parts"))
            .groupBy(keys)
            .agg(F.sum("n_words").alias("taken"))
        )
        return self.layout.join(totals, keys, "left").fillna(0, ["taken"])

    def _blocks_reached(self) -> Column:
        block_size = self.recipe.block_words
        return F.expr(
            f"sequence(offset DIV {block_size}, (offset + size - 1) DIV {block_size})"
        )

    def _pieces(self, layout: DataFrame) -> DataFrame:
        """Explode each document into one row per ``block`` it spans, with ``start`` and ``end``."""
        block_size = self.recipe.block_words
        chunks = layout.filter("size > 0").withColumn(
            "block", F.explode(self._blocks_reached())
        )
        return chunks.selectExpr(
            "*",
            f"greatest(offset, block * {block_size}) AS start",
            f"least(offset + size, (block + 1) * {block_size}) AS end",
        )

    def _taken(self) -> DataFrame:
        sampled = self._pieces(self.layout).join(self.slots, ["source_no", "block"])
        overlap = f"greatest(0, least(end, block * {self.recipe.block_words} + n_words) - start)"
        group_cols = self.layout.columns
        totals = sampled.groupBy(group_cols).agg(F.sum(F.expr(overlap)).alias("taken"))
        keys = ["source_no", "offset", "size"]
        return self.layout.join(totals.select(*keys, "taken"), keys, "left").fillna(
            0, ["taken"]
        )


def mix_sources(docs: DataFrame, config: MixConfig) -> Mix:
    """Sample a mix of ``docs`` by ``source``. The result depends only on the rows and ``config``.

    Only sizes are shuffled, and large sources are distributed across all tasks. Only scalar
    aggregates are collected to the driver, so there is no limit on the number of sources.
    """
    size = F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("bigint")
    doc_sizes = stage(
        docs.select(
            "doc_id", "source", row_key("source").alias("row_key"), size.alias("size")
        )
    )
    sources = _compute_source_targets(
        doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size")), config
    )
    numbered = skew_safe_join(
        doc_sizes, sources.select("source", "source_no"), ["source"]
    ).drop("source")
    sort_key = _seeded_order(config, "row_key")
    layout = stage(
        _running_total(numbered, ["source_no"], sort_key, "row_key", "size", "offset")
    )
    return Mix(docs, config, sources, layout, stage(_draw_slots(sources, config)))


def permute_index(index: Column, size: Column, key: Column) -> Column:
    """Apply a keyed permutation of ``0 .. size - 1`` using the swap-or-not shuffle (Hoang, Morris
    and Rogaway, 2012), which supports any domain size without retries.
    """

    def swap_or_not(value: Column, round_no: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(key, round_no), size) - value, size)
        should_swap = F.xxhash64(key, round_no, F.greatest(value, partner)) < 0
        return F.when(should_swap, partner).otherwise(value)

    rounds = F.sequence(F.lit(1), F.lit(_SHUFFLE_ROUNDS))
    return F.aggregate(rounds, index.cast("bigint"), swap_or_not)


def _compute_source_targets(source_sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Compute targets by raising the words per unit weight until no more sources hit their cap."""
    numbered = number_rows(
        source_sizes, [F.asc_nulls_last("source")], "source_no", start=0
    )
    sources = numbered.withColumn("weight", _weight(config.weights).cast("double"))
    weight = F.col("weight")
    cap = config.max_passes * F.col("source_size")
    budget = config.volume * F.col("source_size")
    scale, n_capped = 0.0, -1
    while True:
        is_capped = scale * weight >= cap
        stats = sources.agg(
            F.count_if(is_capped).alias("n_full"),
            F.sum(budget - is_capped.cast("int") * cap).alias("rest"),
            F.sum(F.when(~is_capped, weight)).alias("open_weight"),
        ).first()
        if stats.n_full <= n_capped or not stats.open_weight:
            return sources.withColumn("target", F.least(scale * weight, cap)).drop(
                "weight"
            )
        scale = stats.rest / stats.open_weight
        n_capped = stats.n_full


def _weight(weights: Mapping[str | None, float] | Sequence[float]) -> Column:
    if isinstance(weights, Mapping):
        cases = (
            F.when(F.col("source").eqNullSafe(name), weights[name]) for name in weights
        )
        return F.coalesce(*cases, F.lit(0))
    return F.get(
        F.lit(list(map(float, weights))),
        (F.col("source_no") % len(weights)).cast("int"),
    )


def _seeded_order(config: MixConfig, *cols: str) -> Column:
    return F.shiftrightunsigned(F.xxhash64(F.lit(config.seed), *cols), 64 - _ORDER_BITS)


def _running_total(
    df: DataFrame,
    group_cols: list[str],
    sort_key: Column,
    tiebreaker: str,
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add the exclusive running total of ``value_col`` within each group.

    The leading bits of ``sort_key`` split each group into a few ranges per shuffle partition, so
    only the per-range subtotals need to be processed by a single task.
    """
    range_bits = (8 * get_shuffle_partitions(df)).bit_length()
    leading_bits = F.shiftright(sort_key, _ORDER_BITS - range_bits)
    with_range = df.withColumns({"order": sort_key, "range": leading_bits})
    preceding = Window.rowsBetween(Window.unboundedPreceding, -1)
    across_ranges = preceding.partitionBy(*group_cols, F.col("range") < 0).orderBy(
        "range"
    )
    within_range = preceding.partitionBy(*group_cols, "range").orderBy(
        "order", tiebreaker
    )
    subtotals = with_range.groupBy(*group_cols, "range").agg(
        F.sum(value_col).alias("sum")
    )
    offsets = subtotals.select(
        *group_cols,
        "range",
        F.zeroifnull(F.sum("sum").over(across_ranges)).alias("base"),
    )
    total = F.col("base") + F.zeroifnull(F.sum(value_col).over(within_range))
    return with_range.join(offsets, [*group_cols, "range"]).select(
        *df.columns, total.alias(output_col)
    )


def _draw_slots(sources: DataFrame, config: MixConfig) -> DataFrame:
    block_size = config.block_words
    quotas, metrics = stage_with_metrics(
        sources.filter("round(target) > 0").selectExpr(
            "source_no",
            "source_size",
            "bigint(round(target)) AS words",
            f"(source_size + {block_size - 1}) DIV {block_size} AS pass_blocks",
            "words DIV source_size * pass_blocks"
            f" + (words % source_size + {block_size - 1}) DIV {block_size} AS quota",
        ),
        blocks=F.sum("quota"),
    )
    draws = _draw_blocks(quotas, metrics["blocks"] or 0, config).selectExpr(
        "*",
        "draw DIV pass_blocks AS pass_no",
        "draw % pass_blocks AS turn",
        f"source_size DIV {block_size} AS full_blocks",
        f"least({block_size}, least(source_size, words - pass_no * source_size) - turn * {block_size})"
        " AS n_words",
    )
    # Permute only full blocks, so a source's trailing partial block stays last in each pass.
    position = F.col("turn")
    full_blocks = F.col("full_blocks")
    permuted = permute_index(
        position, full_blocks, _seeded_order(config, "source_no", "pass_no")
    )
    shard_window = Window.partitionBy("shard").orderBy(
        _seeded_order(config, "source_no", "draw")
    )
    return draws.select(
        "shard",
        (F.row_number().over(shard_window) - 1).alias("slot"),
        "source_no",
        "pass_no",
        F.when(position < full_blocks, permuted).otherwise(position).alias("block"),
        "n_words",
    )


def _draw_blocks(quotas: DataFrame, n_blocks: int, config: MixConfig) -> DataFrame:
    """Expand ``quotas`` to one row per ``draw`` from a source, with its assigned ``shard``.

    Random sampling alone would miss the targets and could exceed a cap. Draws beyond a source's
    quota are therefore dropped, and extra trailing shards cover the other sources' shortfall.
    """
    counts = stage(_multinomial_counts(quotas, n_blocks, config))
    n_shards = math.ceil(n_blocks / config.shard_blocks)
    sort_key = F.shiftleft("shard", _ORDER_BITS - n_shards.bit_length())
    numbered = _running_total(
        counts, ["source_no"], sort_key, "shard", "count", "first"
    )
    draws = numbered.selectExpr(
        "source_no", "shard", "explode(sequence(first, first + count - 1)) AS draw"
    )
    totals = counts.groupBy("source_no").agg(F.sum("count").alias("drawn"))
    under_quota, metrics = stage_with_metrics(
        quotas.join(totals, "source_no", "left")
        .fillna(0, ["drawn"])
        .filter("drawn < quota"),
        blocks=F.expr("sum(quota - drawn)"),
    )
    n_extra_shards = math.ceil((metrics["blocks"] or 1) / config.shard_blocks)
    extras = under_quota.selectExpr(
        "source_no", "explode(sequence(drawn, quota - 1)) AS draw"
    )
    extras = extras.withColumn(
        "shard", F.expr(f"{n_shards} + (source_no + draw) % {n_extra_shards}")
    )
    all_draws = skew_safe_join(
        draws.unionByName(extras), quotas, ["source_no"], keys_from=counts
    )
    return all_draws.filter("draw < quota")


def _multinomial_counts(
    quotas: DataFrame, n_blocks: int, config: MixConfig
) -> DataFrame:
    """Count draws per source and shard, sampling with replacement in proportion to quota."""
    sort_key = _seeded_order(config, "source_no")
    bin_size = _TICKETS_PER_CELL
    intervals = _running_total(
        quotas, [], sort_key, "source_no", "quota", "first"
    ).selectExpr(
        "source_no",
        "first",
        "quota",
        f"explode(sequence(first DIV {bin_size}, (first + quota - 1) DIV {bin_size})) AS cell",
    )
    samples = quotas.sparkSession.range(n_blocks).selectExpr(
        f"id DIV {config.shard_blocks} AS shard",
        f"pmod(xxhash64({config.seed}, id), {max(n_blocks, 1)}) AS ticket",
        f"ticket DIV {bin_size} AS cell",
    )
    matched = samples.join(stage(intervals), "cell").filter(
        "ticket >= first AND ticket < first + quota"
    )
    return matched.groupBy("source_no", "shard").count()
