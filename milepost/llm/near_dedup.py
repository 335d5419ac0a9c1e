"""Near-duplicate detection using LSH on min-max signatures, verified against full shingle sets.

Documents with identical sets are collapsed into one *node*. Nodes that share a band key form a
*bucket*. Candidate pairs are never materialized. Instead, sets are grouped into *tiles* of bounded
size, and each tile compares its sets and emits spanning edges. Two passes cover all candidates:

1. Buckets with the same *pivot* (their most central member) are merged into one tile. An oversized
   tile is split into blocks, with the pivot replicated to each. This resolves small buckets and
   connects a large cluster of near duplicates in linear time.
2. Large buckets that still span several components are merged if they share their largest
   component, to avoid comparing a pair once per band. Members that provably have no further edges
   are pruned. The remaining blocks are compared pairwise, unless both are in the largest component.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from milepost.llm import minmax
from milepost.llm.documents import (
    MAX_BROADCAST_KEYS,
    broadcast_if_small,
    keep_one_per_group,
    row_key,
)
from milepost.llm.minmax import SimilarityConfig
from milepost.llm.workers import add_text_metrics, make_arrow_udf
from milepost.operators.components import connected_components
from milepost.operators.joins import skew_safe_join
from milepost.runtime.scratch import stage, stage_with_metrics

# A block's weight is its shingle count plus a per-set overhead that bounds the pairwise matrix.
BLOCK_WEIGHT = 1 << 17
_SET_WEIGHT = 256

_LARGE_BUCKET_SAMPLE_FRACTION = 0.02
_MEMBER_COLUMNS = ("node", "weight", "label")

# Above this many blocks per bucket, shuffling its shingles once is cheaper than pairing blocks.
_PRUNING_BLOCK_THRESHOLD = 16


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_weight: int = BLOCK_WEIGHT,
) -> DataFrame:
    """Cluster similar documents into connected components. See ``minmax.compute_shingle_sets``.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the cluster) and
    ``kept`` (whether the two ids are equal). Null texts and texts without words match nothing, not
    even each other. Rows that tie for the smallest id are all ``kept``. ``block_weight`` limits how
    much data a task compares at a time and does not affect recall.
    """
    marked = _mark_duplicates(docs, similarity, block_weight)
    return marked.select("doc_id", "n_shingles", "component_id", "kept")


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate ``docs`` to exactly one ``kept`` row per ``find_near_duplicates`` cluster."""
    return keep_one_per_group(
        docs, stage(_mark_duplicates(docs, similarity, BLOCK_WEIGHT))
    )


def _mark_duplicates(
    docs: DataFrame, similarity: SimilarityConfig, block_weight: int
) -> DataFrame:
    texts = docs.select("doc_id", row_key().alias("row_key"), "text")
    signatures = stage(
        _with_signatures(texts, similarity).withColumn(
            "node", F.monotonically_increasing_id()
        )
    )
    by_set_key = signatures.groupBy("set_key")
    nodes = stage(
        by_set_key.agg(F.min("node").alias("node"), F.min("doc_id").alias("first_id"))
    )
    members = stage(_find_candidate_buckets(signatures.filter("n_shingles > 0"), nodes))
    shingle_sets = stage(
        _build_shingle_sets(
            texts, signatures.join(members, "node", "left_semi"), similarity
        )
    )
    components = CandidateVerifier(shingle_sets, similarity, block_weight).components(
        members
    )

    clusters = nodes.join(components, "node", "left").select(
        "set_key", "first_id", F.coalesce("component", "node").alias("group")
    )
    component_ids = clusters.groupBy("group").agg(
        F.min("first_id").alias("component_id")
    )
    labelled = skew_safe_join(
        clusters, component_ids, ["group"], keys_from=components.toDF("node", "group")
    )
    labelled_docs = skew_safe_join(
        signatures.drop("node", "buckets"), labelled, ["set_key"]
    )
    return labelled_docs.withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id"))
    )


def _with_signatures(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def compute_signatures(batch: pa.Array) -> dict[str, pa.Array]:
        shingle_sets = minmax.compute_shingle_sets(batch, similarity.shingle_words)
        digests = [
            hashlib.sha256(shingles.values.to_numpy()).digest()[:16]
            for shingles in shingle_sets
        ]
        return {
            "n_shingles": pc.list_value_length(shingle_sets),
            "set_key": pa.array(digests, pa.binary()),
            "buckets": minmax.compute_band_keys(shingle_sets, similarity),
        }

    signatures = add_text_metrics(
        texts,
        compute_signatures,
        "n_shingles bigint, set_key binary, buckets array<bigint>",
    )
    dedup_key = F.when(F.col("n_shingles") > 0, F.col("set_key")).otherwise(
        F.col("row_key")
    )
    return signatures.withColumn("set_key", dedup_key).drop("text")


def _find_candidate_buckets(signatures: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return ``bucket``, ``pivot``, ``node`` and ``weight`` for members of non-singleton buckets.

    Nearly all buckets are singletons, which are filtered out in one shuffle. Skewed buckets are
    detected by sampling and salted across all tasks. The sample affects only partitioning.
    """
    bucket = F.explode("buckets").alias("bucket")
    sample_counts = (
        signatures.sample(_LARGE_BUCKET_SAMPLE_FRACTION, seed=0)
        .select(bucket)
        .groupBy("bucket")
        .count()
    )
    skewed_buckets = stage(
        sample_counts.filter("count > 1")
        .orderBy(F.desc("count"))
        .limit(MAX_BROADCAST_KEYS)
    )
    is_skewed = F.col("count").isNotNull()
    salted_window = Window.partitionBy("bucket", F.when(is_skewed, F.col("node")))
    members = stage(
        signatures.join(nodes, "node", "left_semi")
        .select(bucket, "node", (F.col("n_shingles") + _SET_WEIGHT).alias("weight"))
        .join(F.broadcast(skewed_buckets), "bucket", "left")
        .withColumn("has_company", is_skewed | (F.count("*").over(salted_window) > 1))
        .filter("has_company")
        .select("bucket", "node", "weight")
    )
    return _with_pivots(members)


def _with_pivots(members: DataFrame) -> DataFrame:
    """Add each bucket's ``pivot``, using the total size of a node's buckets as its centrality."""
    bucket_sizes = stage(members.groupBy("bucket").count().filter("count > 1"))
    with_sizes = stage(skew_safe_join(members, bucket_sizes, ["bucket"], "inner"))
    with_centrality = with_sizes.withColumn(
        "company", F.sum("count").over(Window.partitionBy("node"))
    )
    pivots = with_centrality.groupBy("bucket").agg(
        F.max(F.struct("company", "node"))["node"].alias("pivot")
    )
    return skew_safe_join(with_sizes.drop("count"), pivots, ["bucket"])


def _build_shingle_sets(
    texts: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compute ``shingles`` for candidate nodes. Other documents' sets are never materialized."""
    keys, metrics = stage_with_metrics(
        candidates.select("row_key", "node"), keys=F.count("*")
    )
    candidate_texts = texts.join(
        broadcast_if_small(keys, metrics["keys"]), "row_key"
    ).select("node", "text")
    return add_text_metrics(
        candidate_texts.distinct(),
        lambda batch: {
            "shingles": minmax.compute_shingle_sets(batch, similarity.shingle_words)
        },
        "shingles array<bigint>",
    ).drop("text")


class CandidateVerifier:
    """Verifies LSH candidates by comparing their full shingle sets."""

    def __init__(
        self, shingle_sets: DataFrame, similarity: SimilarityConfig, block_weight: int
    ) -> None:
        self._sets = shingle_sets
        self._similarity = similarity
        self._block_weight = block_weight

    def components(self, members: DataFrame) -> DataFrame:
        """Return the ``component`` of each ``node`` that matches another member of a bucket."""
        neighbors = stage(
            members.filter("node != pivot").select("pivot", "node", "weight").distinct()
        )
        block_counts, metrics = stage_with_metrics(
            neighbors.groupBy("pivot").agg(self._blocks(self._load()).alias("blocks")),
            most=F.max("blocks"),
        )
        assignments = skew_safe_join(neighbors, block_counts, ["pivot"]).selectExpr(
            "pivot", "pmod(xxhash64(pivot, node), blocks) AS block", "node"
        )
        pivot_replicas = block_counts.selectExpr(
            "pivot", "explode(sequence(0, blocks - 1))", "pivot AS node"
        )
        tiles = assignments.union(pivot_replicas).selectExpr(
            "(pivot, block) AS tile", "node", "node AS label"
        )
        components = connected_components(self._confirm(tiles))
        if (metrics["most"] or 0) <= 1:
            return components

        split_members = skew_safe_join(
            members,
            block_counts.filter("blocks > 1").select("pivot"),
            ["pivot"],
            "inner",
        )
        labelled = split_members.join(components, "node", "left").select(
            "bucket", "node", "weight", F.coalesce("component", "node").alias("label")
        )
        edges, metrics = stage_with_metrics(
            self._link_components(stage(labelled)), links=F.count("*")
        )
        return (
            connected_components(components.union(edges))
            if metrics["links"]
            else components
        )

    def _link_components(self, members: DataFrame) -> DataFrame:
        """Find edges between components that share a bucket.

        Blocks numbered ``outer`` and up hold the largest component; lower blocks hold the others.
        """
        plans, _ = self._plan_blocks(members)
        unresolved = skew_safe_join(members, plans, ["bucket"], "inner")
        members = stage(
            unresolved.selectExpr("largest AS bucket", *_MEMBER_COLUMNS).distinct()
        )
        plans, max_outer_blocks = self._plan_blocks(members)
        if max_outer_blocks > _PRUNING_BLOCK_THRESHOLD:
            members = stage(self._without_hopeless(members))
            plans, _ = self._plan_blocks(members)
        member_hash = F.shiftrightunsigned(F.xxhash64("bucket", "node"), 1)
        outer = F.col("outer")
        inner = F.col("inner")
        block = F.col("block")
        is_inner = F.col("label") == F.col("largest")
        assignments = skew_safe_join(members, plans, ["bucket"], "inner").withColumn(
            "block",
            F.when(is_inner, outer + member_hash % inner).otherwise(
                member_hash % outer
            ),
        )
        partner_blocks = F.sequence(
            F.lit(0), F.when(is_inner, outer).otherwise(outer + inner) - 1
        )
        block_pairs = assignments.withColumn(
            "partner", F.explode(F.array_remove(partner_blocks, block))
        )
        tile = F.struct(
            "bucket", F.least("block", "partner"), F.greatest("block", "partner")
        )
        return self._confirm(block_pairs.select(tile.alias("tile"), "node", "label"))

    def _plan_blocks(self, members: DataFrame) -> tuple[DataFrame, int]:
        weights = members.groupBy("bucket", "label").agg(self._load().alias("weight"))
        plans = weights.groupBy("bucket").agg(
            F.max(F.struct("weight", "label"))["label"].alias("largest"),
            self._blocks(F.max("weight")).alias("inner"),
            self._blocks(F.sum("weight") - F.max("weight")).alias("outer"),
        )
        staged, metrics = stage_with_metrics(
            plans.filter(F.col("outer") > 0), most=F.max("outer")
        )
        return staged, metrics["most"] or 0

    def _without_hopeless(self, members: DataFrame) -> DataFrame:
        """Prune members that provably cannot match another component in their bucket.

        A member's intersection with a candidate is limited to the shingles that also occur in
        another component. The candidate adds to the union at least its own component's private
        shingles, and at least its size minus that intersection bound. This removes texts that only
        share a passage, as well as heavily edited copies.
        """
        labels = members.select("node", "label").distinct()
        node_shingles = labels.join(self._sets, "node").withColumn(
            "shingle", F.explode("shingles")
        )
        node_shingles = node_shingles.drop("shingles")
        shingle_flags = node_shingles.groupBy("shingle").agg(
            (F.min("label") == F.max("label")).alias("is_private")
        )
        shared_shingles = stage(
            shingle_flags.filter(~F.col("is_private")).select("shingle")
        )
        shared_counts = (
            skew_safe_join(node_shingles, shared_shingles, ["shingle"], "inner")
            .groupBy("node")
            .count()
        )
        set_size = F.col("weight") - _SET_WEIGHT
        with_counts = stage(
            members.join(shared_counts, "node", "left").fillna(0, ["count"])
        )
        bucket_minimums = with_counts.groupBy("bucket").agg(
            F.min(set_size - F.col("count")).alias("fewest_private"),
            F.min(set_size).alias("smallest"),
        )
        min_extra_shingles = F.greatest(
            "fewest_private", F.col("smallest") - F.col("count")
        )
        can_match = self._similarity.holds(
            F.col("count"), set_size + min_extra_shingles
        )
        return (
            skew_safe_join(with_counts, bucket_minimums, ["bucket"])
            .filter(can_match)
            .select(members.columns)
        )

    def _confirm(self, tiles: DataFrame) -> DataFrame:
        """Return verified edges between labels, given rows of ``tile``, ``node`` and ``label``."""
        similarity = self._similarity

        def find_edges(batch: pa.ListArray) -> pa.Array:
            columns = (tile.values.flatten() for tile in batch)
            edges = [
                minmax.find_spanning_edges(labels.to_numpy(), shingle_sets, similarity)
                for labels, shingle_sets in columns
            ]
            return pa.array(
                edges, pa.list_(pa.struct({"a": pa.int64(), "b": pa.int64()}))
            )

        find_edges_udf = make_arrow_udf(
            tiles.sparkSession, find_edges, "array<struct<a: bigint, b: bigint>>"
        )
        staged_tiles, metrics = stage_with_metrics(tiles, count=F.count("*"))
        with_shingles = self._sets.join(
            broadcast_if_small(staged_tiles, metrics["count"]), "node"
        )
        by_tile = with_shingles.repartition("tile").groupBy("tile")
        tile_sets = by_tile.agg(F.expr("collect_list((label, shingles)) AS sets"))
        return tile_sets.select(F.inline(find_edges_udf("sets")))

    def _load(self) -> Column:
        """Sum the set weights, capping each at one block because a set is never split."""
        return F.sum(F.least("weight", F.lit(self._block_weight)))

    def _blocks(self, weight: Column) -> Column:
        return F.ceil(weight / self._block_weight)
