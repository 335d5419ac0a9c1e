from __future__ import annotations

import itertools
import random
import string

import numpy as np
import pyarrow as pa
import pytest

from milepost.llm import duckdb_sql, minmax, near_dedup, queries
from milepost.llm.minmax import SimilarityConfig
from milepost.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from milepost.operators.frames import create_local_dataframe
from tests.builders import collect_sorted_tuples
from tests.comparison import assert_matches_sql
from tests.llm.corpus import (
    documents,
    edge_case_documents,
    edge_case_rows,
    random_prose,
    split_words,
)

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
SHINGLE_SETS_SCHEMA = "node bigint, shingles array<bigint>"
BUCKET_MEMBERS_SCHEMA = "bucket bigint, pivot bigint, node bigint, weight bigint"


def shingles(text, width):
    words = split_words((text or "").translate(LOWER))
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width, 0) + 1)
        if words
    }


def brute_force_components(sets, threshold_percent):
    labels = {node: node for node in sets}
    for a, b in itertools.combinations(sets, 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= threshold_percent * len(
            sets[a] | sets[b]
        ):
            low, high = sorted((labels[a], labels[b]))
            labels = {
                node: low if label == high else label for node, label in labels.items()
            }
    return labels


def apply_random_edits(rng, text, n_edits):
    words = text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"x{rng.random()}"
    return " ".join(words)


def test_query_matches_reference_sql(spark, medium_tables):
    result_df = queries.near_duplicates(spark, medium_tables)
    assert_matches_sql(result_df, duckdb_sql.NEAR_DUPLICATE_GROUPS, medium_tables)


def test_variants_edit_chains_and_shared_passages_match_brute_force(spark):
    rng = random.Random(2)
    base = random_prose(rng, 100)
    passage = random_prose(rng, 80)
    chain = [random_prose(rng, 100)]
    for _ in range(30):
        chain.append(apply_random_edits(rng, chain[-1], 2))
    texts = [
        apply_random_edits(rng, base, rng.randint(0, 5)) for _ in range(150)
    ] + chain
    texts += [f"{passage} {random_prose(rng, rng.randint(1, 30))}" for _ in range(100)]
    texts += [base.upper(), "Short", "short", "short text"]
    rng.shuffle(texts)
    sets = {doc_id: shingles(text, 3) for doc_id, text in enumerate(texts)}

    result_df = find_near_duplicates(
        documents(spark, enumerate(texts)), SimilarityConfig(3, 0.85), 5_000
    )

    assert collect_sorted_tuples(result_df) == [
        (doc_id, len(sets[doc_id]), component_id, doc_id == component_id)
        for doc_id, component_id in brute_force_components(sets, 85).items()
    ]


@pytest.mark.parametrize("block_weight", [3_000, 400], ids=["paired", "pruned"])
def test_large_bucket_preserves_edges_between_non_pivot_nodes(spark, block_weight):
    passage = set(range(60))
    sets = {0: set(range(10))}
    sets |= {
        node: passage | set(range(100 * node, 100 * node + 20)) for node in range(1, 31)
    }
    sets |= {30 + node: sets[node] | set(range(-node, 0)) for node in range(1, 31)}
    shingles_df = create_local_dataframe(
        spark,
        ((node, sorted(hashes)) for node, hashes in sets.items()),
        SHINGLE_SETS_SCHEMA,
    )
    bucket_df = create_local_dataframe(
        spark,
        ((7, 0, node, len(hashes) + 256) for node, hashes in sets.items()),
        BUCKET_MEMBERS_SCHEMA,
    )

    actual = dict(
        near_dedup.CandidateVerifier(shingles_df, SimilarityConfig(), block_weight)
        .components(bucket_df)
        .collect()
    )

    expected = brute_force_components(sets, 80)
    assert sum(node != component_id for node, component_id in expected.items()) == 20
    for a, b in itertools.combinations(sets, 2):
        assert (actual.get(a, a) == actual.get(b, b)) == (expected[a] == expected[b])


def test_min_and_max_hashes_are_unbiased_jaccard_estimators():
    values = np.random.default_rng(0).integers(1 << 62, size=400)
    first, second = minmax.compute_signatures(
        pa.array([values[:300], values[100:]]), 4_000, seed=1
    )
    assert (first == second).mean(axis=0) == pytest.approx([0.5, 0.5], abs=0.03)


@pytest.mark.parametrize("size", [20, 400])
def test_pairs_at_threshold_have_expected_band_collision_rate(size):
    config = SimilarityConfig(3, 0.85)
    rng = np.random.default_rng(size)
    full_sets = rng.integers(1 << 62, size=(2_000, size))
    band_keys = [
        np.array(minmax.compute_band_keys(pa.array(list(sets)), config).to_pylist())
        for sets in (full_sets, full_sets[:, : size * 85 // 100])
    ]
    collisions = band_keys[0] == band_keys[1]
    assert collisions.any(axis=1).all()
    assert collisions.mean() == pytest.approx(0.85 ** (2 * config.banding[1]), rel=0.06)


def test_compares_long_texts_without_truncation(spark):
    rng = random.Random(3)
    long_text = random_prose(rng, 150_000)
    texts = [
        long_text,
        apply_random_edits(rng, long_text, 1_000),
        f"{long_text} {random_prose(rng, 50_000)}",
    ]
    result_df = find_near_duplicates(documents(spark, enumerate(texts)))
    assert collect_sorted_tuples(result_df, "doc_id", "component_id") == [
        (0, 0),
        (1, 0),
        (2, 2),
    ]


def test_handles_edge_case_rows(spark):
    shingle_counts = [len(shingles(text, 5)) for _, text, _ in edge_case_rows()]
    actual = collect_sorted_tuples(find_near_duplicates(edge_case_documents(spark)))
    assert sorted(row[1] for row in actual) == sorted(shingle_counts)
    assert [row for row in actual if not row[3]] == [(None, 26, 5, False)]


def test_drop_near_duplicates_keeps_one_full_row_per_group(spark):
    deduplicated_df = drop_near_duplicates(edge_case_documents(spark))
    assert deduplicated_df.dtypes == edge_case_documents(spark).dtypes
    assert [row[0] for row in collect_sorted_tuples(deduplicated_df, "doc_id")] == [
        -(2**63),
        1,
        2,
        3,
        4,
        5,
        6,
        6,
        None,
    ]


def test_handles_empty_input(spark):
    assert find_near_duplicates(documents(spark, [])).isEmpty()
