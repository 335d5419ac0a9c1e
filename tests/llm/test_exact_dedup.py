from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest

from milepost.llm import duckdb_sql, exact_dedup, queries
from milepost.llm.exact_dedup import (
    BucketDirectory,
    HashIndex,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from milepost.operators.frames import create_local_dataframe
from tests.builders import collect_sorted_tuples
from tests.comparison import assert_matches_sql
from tests.llm.corpus import (
    documents,
    sorted_tuples,
    edge_case_documents,
    edge_case_rows,
)


def brute_force_dedup(rows):
    ids_by_text = defaultdict(list)
    for doc_id, text, *_ in rows:
        ids_by_text[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    results = []
    for text, ids in ids_by_text.items():
        keep_id = min(
            (member_id for member_id in ids if member_id is not None), default=None
        )
        digest = hashlib.sha256(text.encode()).hexdigest()
        results += [
            (member_id, keep_id, len(ids), member_id == keep_id, digest)
            for member_id in ids
        ]
    return sorted_tuples(results)


def test_query_matches_reference_sql(spark, medium_tables, without_python):
    result_df = queries.exact_duplicates(spark, medium_tables)
    assert_matches_sql(result_df, duckdb_sql.EXACT_DUPLICATE_GROUPS, medium_tables)


def test_chains_hash_collisions_and_handles_skewed_text(spark, tmp_path, as_if_large):
    rng = random.Random(1)
    separators = [" ", "  ", "\n", "\t \r", "\x0b\x0c", " ", ""]
    rows = [
        (doc_id, f"a{rng.choice(separators)}{rng.randrange(60)}")
        for doc_id in range(400)
    ]
    rows += [(doc_id, f"hot{rng.choice(separators[:5])}") for doc_id in range(400, 900)]

    result_df = find_exact_duplicates(
        documents(spark, rows), str(tmp_path), bucket_bytes=4000, key_bits=5
    )

    assert collect_sorted_tuples(result_df) == brute_force_dedup(rows)
    index = HashIndex.open(spark, str(tmp_path))
    assert len(index.directory.buckets) > 4
    assert index.entries().filter("chain_no > 1").count() > 0
    probed_df = index.probe(documents(spark, [(1000, "hot\n\n"), (1001, "new")]))
    assert collect_sorted_tuples(probed_df, "keep_id", "group_size") == [
        (400, 500),
        (None, None),
    ]


@pytest.mark.parametrize("doc_id", ["NULL", "7"])
def test_distributes_duplicates_with_same_id_across_overflow_pages(spark, doc_id):
    docs = spark.range(320, numPartitions=16).selectExpr(
        f"bigint({doc_id}) doc_id", "'hot' text"
    )
    pages = exact_dedup._merge_equal_texts(
        docs, BucketDirectory(key_bits=1), {0: 8, 1: 8}
    )
    sizes = [size for (size,) in collect_sorted_tuples(pages, "group_size")]
    assert sum(sizes) == 320 and max(sizes) <= 160


def test_splits_only_buckets_over_capacity(spark):
    key_sizes = create_local_dataframe(
        spark, [(0b0000, 6), (0b0010, 6), (0b1100, 9)], "key bigint, bytes bigint"
    )
    directory = BucketDirectory(key_bits=4).grown(key_sizes, capacity=10, total=21)
    assert directory.buckets == ((3, 0b000), (3, 0b001), (2, 0b01), (1, 0b1))
    assert collect_sorted_tuples(directory.route(key_sizes), "bucket") == [
        (0,),
        (1,),
        (3,),
    ]


def test_edge_case_rows_match_brute_force(spark):
    assert collect_sorted_tuples(
        find_exact_duplicates(edge_case_documents(spark))
    ) == brute_force_dedup(edge_case_rows())


def test_drop_exact_duplicates_keeps_one_full_row_per_group(spark):
    tied_doc = (
        edge_case_documents(spark).filter("doc_id = 3").replace(" \t\r\n", "\n", "text")
    )
    docs = edge_case_documents(spark).union(tied_doc)
    deduplicated_df = drop_exact_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert [row[0] for row in collect_sorted_tuples(deduplicated_df, "doc_id")] == [
        -(2**63),
        1,
        3,
        4,
        5,
        6,
        6,
        None,
    ]
    assert set(collect_sorted_tuples(deduplicated_df, "Kept", "row_key")) == {
        ("Kept", "row_key")
    }


def test_handles_empty_input_and_rejects_zero_key_bits(spark):
    assert drop_exact_duplicates(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError):
        find_exact_duplicates(documents(spark, []), key_bits=0)
