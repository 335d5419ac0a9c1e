from __future__ import annotations

import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from milepost.llm import queries
from milepost.llm.mixing import Mix, MixConfig, mix_sources, permute_index
from tests.builders import collect_sorted_tuples
from tests.llm.corpus import documents, edge_case_documents, edge_case_rows, split_words

RECIPE = MixConfig((3, 1, 2), volume=1.5, block_words=16, shard_blocks=40)


def expected_targets(sizes, weights=(3, 1, 2), volume=1.5):
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weight_by_source = {
        source: weights[i % len(weights)] for i, source in enumerate(sources)
    }
    capped_targets = {}
    while uncapped_sources := [
        source for source in sources if source not in capped_targets
    ]:
        remaining_words = volume * sum(sizes.values()) - sum(capped_targets.values())
        words_per_weight = remaining_words / sum(
            map(weight_by_source.get, uncapped_sources)
        )
        targets = {
            source: words_per_weight * weight_by_source[source]
            for source in uncapped_sources
        }
        if not (
            over_cap := [
                source for source in targets if targets[source] > 2 * sizes[source]
            ]
        ):
            return capped_targets | targets
        capped_targets |= {source: 2 * sizes[source] for source in over_cap}
    return capped_targets


def assert_meets_targets(usage):
    sizes, sampled_words = Counter(), Counter()
    for row in usage:
        sizes[row.source] += row.size
        sampled_words[row.source] += row.taken
        assert 0 <= row.taken <= 2 * row.size
    expected = expected_targets(sizes)
    for row in usage:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(expected[row.source])
        assert abs(sampled_words[row.source] - row.target) <= 0.5


@pytest.fixture(scope="module")
def rows():
    """Return document rows in which each word encodes its document ID and position."""
    rng = random.Random(1)
    return [
        (
            doc_id,
            " ".join(f"{doc_id}:{position}" for position in range(rng.randrange(80))),
            source,
        )
        for doc_id, source in enumerate(
            rng.choices(["a", "b", "c", None], [1, 12, 5, 7], k=600)
        )
    ]


@pytest.fixture(scope="module")
def mix(spark, rows):
    return mix_sources(documents(spark, rows), RECIPE)


def test_query_meets_source_targets(spark, medium_tables, without_python):
    assert_meets_targets(queries.source_mix(spark, medium_tables).collect())


def test_block_contents_match_reported_usage(mix, rows):
    usage = mix.usage().collect()
    blocks = mix.blocks().collect()
    assert_meets_targets(usage)
    word_counts = Counter(word for block in blocks for word in block.words)
    words_per_doc = Counter(int(word.split(":")[0]) for word in word_counts.elements())
    assert words_per_doc == {row.doc_id: row.taken for row in usage if row.taken}
    assert max(word_counts.values()) == 2
    assert sum(len(block.words) != RECIPE.block_words for block in blocks) <= 2 * 4
    assert all(
        rows[int(block.words[0].split(":")[0])][2] == block.source for block in blocks
    )
    shard_sizes = Counter(block.shard for block in blocks)
    assert sorted(block[:2] for block in blocks) == [
        (shard, slot)
        for shard in sorted(shard_sizes)
        for slot in range(shard_sizes[shard])
    ]


def test_block_parts_map_each_word_to_its_document(mix):
    for block in mix.blocks().collect():
        doc_ids = [part.doc_id for part in block.parts for _ in range(part.n_words)]
        assert doc_ids == [int(word.split(":")[0]) for word in block.words]


def test_query_counts_words_from_packed_blocks(spark, medium_tables, mix, monkeypatch):
    first_shard_df = mix.blocks().filter("shard = 0")
    monkeypatch.setattr(queries, "mix_sources", lambda *_: mix)
    monkeypatch.setattr(Mix, "blocks", lambda _: first_shard_df)
    expected = Counter(
        int(word.split(":")[0])
        for row in first_shard_df.collect()
        for word in row.words
    )
    usage = queries.source_mix(spark, medium_tables).collect()
    assert {row.doc_id: row.taken for row in usage if row.taken} == expected


def test_source_counts_per_shard_match_multinomial_mean_and_variance(mix):
    slots = collect_sorted_tuples(mix.slots, "shard", "source_no")
    share = np.mean([source == 1 for _, source in slots])
    counts = [slots.count((shard, 1)) for shard in range(45)]
    assert np.mean(counts) == pytest.approx(40 * share, rel=0.15)
    assert np.var(counts) == pytest.approx(40 * share * (1 - share), rel=0.5)


def test_document_sampling_meets_targets_within_half_a_document(mix, rows):
    actual = collect_sorted_tuples(mix.documents())
    assert set(actual) <= set(rows) and max(Counter(actual).values()) == 2
    for source, target in collect_sorted_tuples(mix.sources, "source", "target"):
        assert (
            abs(
                sum(len(split_words(row[1])) for row in actual if row[2] == source)
                - target
            )
            <= 40
        )


def test_mix_is_independent_of_partitioning(spark, mix, rows, configure, as_if_large):
    configure("spark.sql.shuffle.partitions", "3")
    rerun_mix = mix_sources(documents(spark, reversed(rows)), RECIPE)
    assert collect_sorted_tuples(rerun_mix.usage()) == collect_sorted_tuples(
        mix.usage()
    )
    assert collect_sorted_tuples(rerun_mix.slots) == collect_sorted_tuples(mix.slots)


def test_accepts_weights_by_source_name(spark, rows):
    config = replace(RECIPE, weights={None: 1, "a": 0}, volume=9)
    weighted_mix = mix_sources(documents(spark, rows), config)
    assert [
        row[0]
        for row in collect_sorted_tuples(
            weighted_mix.sources.filter("target > 0"), "source"
        )
    ] == [None]
    assert (
        weighted_mix.usage()
        .filter("taken != if(source IS NULL, 2 * size, 0)")
        .isEmpty()
    )
    with pytest.raises(ValueError):
        MixConfig([1, -1])


def test_permute_index_is_bijective_for_any_size(spark):
    indices_df = spark.range(1, 40).selectExpr(
        "id AS size", "explode(sequence(0, id - 1)) AS index"
    )
    permuted_df = indices_df.withColumn(
        "to", permute_index(F.col("index"), F.col("size"), F.lit(7))
    )
    assert collect_sorted_tuples(permuted_df, "size", "to") == collect_sorted_tuples(
        indices_df
    )
    assert permuted_df.filter("to = index").count() < 80


def test_handles_edge_case_rows(spark):
    docs = edge_case_documents(spark)
    edge_case_mix = mix_sources(docs, replace(RECIPE, block_words=1000))
    usage = edge_case_mix.usage().collect()
    assert sorted(row.size for row in usage) == sorted(
        len(split_words(row[1])) for row in edge_case_rows()
    )
    assert_meets_targets(usage)
    assert Counter(edge_case_mix.usage(edge_case_mix.blocks()).collect()) == Counter(
        usage
    )
    sampled_df = edge_case_mix.documents()
    assert (
        sampled_df.dtypes == docs.dtypes
        and sampled_df.filter("doc_id = 5").count() == 4
    )


def test_handles_empty_input(spark):
    assert mix_sources(documents(spark, []), RECIPE).usage().isEmpty()
