from __future__ import annotations

import random
import time
import zlib
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrameWriter, SparkSession

from milepost.llm import queries
from milepost.llm.sharding import ShardLayout, assign_shards, write_shards
from milepost.runtime.scratch import get_shared_folder
from tests.builders import collect_sorted_tuples
from tests.llm.corpus import (
    documents,
    sorted_tuples,
    edge_case_documents,
    edge_case_rows,
    random_prose,
)

SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def staged_files(spark: SparkSession) -> set[Path]:
    return set(Path(urlparse(get_shared_folder(spark)).path).rglob("*.parquet"))


def shuffle_files(spark: SparkSession) -> set[Path]:
    local_dirs = (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    return {
        file for local_dir in local_dirs for file in Path(local_dir).glob("*/shuffle_*")
    }


def leftover_shuffle_files(spark: SparkSession, baseline: set[Path]) -> set[Path]:
    """Return shuffle files not in ``baseline`` after waiting for Spark's asynchronous cleanup."""
    deadline = time.monotonic() + 10
    while (
        new_files := shuffle_files(spark) - baseline
    ) and time.monotonic() < deadline:
        time.sleep(0.1)
    return new_files


@pytest.mark.parametrize("n_rows", [0, 1, 2, 3, 16, 17, 1000, 4097])
def test_layout_is_bijective_and_round_trips(n_rows):
    layout = ShardLayout(n_rows, 7, seed=3)
    rows = np.arange(n_rows)
    shards, slots = layout.locate(rows)
    assert sorted(slots * 7 + shards) == list(rows)
    assert list(layout.rows_at(shards, slots)) == list(rows)
    with pytest.raises(ValueError):
        layout.locate([n_rows])


def test_slots_are_uncorrelated_across_rows_and_seeds():
    rows = np.arange(20_000)
    first, second = (ShardLayout(10**12, 1, seed).locate(rows)[1] for seed in (0, 1))
    for a, b in [(rows, first), (first[1:], first[:-1]), (first, second)]:
        assert abs(np.corrcoef(a, b)[0, 1]) < 0.03


def test_query_produces_balanced_shards_with_contiguous_slots(spark, medium_tables):
    docs = pq.read_table(f"{medium_tables}/documents.parquet").to_pylist()
    result_df = queries.shuffled_shards(spark, medium_tables)
    assert collect_sorted_tuples(result_df, "slot", "shard") == [
        divmod(i, 24) for i in range(len(docs))
    ]
    assert collect_sorted_tuples(result_df, "doc_id", "size", "text_crc32") == sorted(
        (
            doc["doc_id"],
            len(text_bytes := doc["text"].encode()) + 8,
            zlib.crc32(text_bytes),
        )
        for doc in docs
    )


@pytest.mark.parametrize("rows", [edge_case_rows(), []], ids=["odd", "empty"])
def test_query_reads_complete_documents_from_written_shards(
    spark, tmp_path, monkeypatch, rows
):
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    monkeypatch.setattr(queries, "scratch_path", lambda _, label: str(tmp_path / label))
    result_df = queries.shuffled_shards(spark, str(tmp_path))
    written_docs = pq.read_table(tmp_path / "shards").to_pylist()
    assert sorted_tuples(
        (doc["doc_id"], doc["text"], doc["source"]) for doc in written_docs
    ) == sorted_tuples(rows)
    assert all("/shards/shard=" in file for file in result_df.inputFiles())
    assert collect_sorted_tuples(result_df, "shard", "slot", "text_crc32") == sorted(
        (doc["shard"], doc["slot"], zlib.crc32((doc["text"] or "").encode()))
        for doc in written_docs
    )


def test_edge_case_shard_assignment_is_independent_of_partitioning(spark, as_if_large):
    docs = edge_case_documents(spark)
    first, second = (
        collect_sorted_tuples(
            assign_shards(docs.repartition(n), 3), "slot", "shard", "text", "row"
        )
        for n in (1, 5)
    )
    assert first == second
    assert [row[:2] for row in first] == [
        divmod(i, 3) for i in range(len(edge_case_rows()))
    ]


def test_written_shards_are_in_slot_order_and_match_layout(
    spark, tmp_path, as_if_large
):
    write_shards(
        documents(spark, ((doc_id, "x") for doc_id in range(200))),
        str(tmp_path / "s"),
        2,
        seed=5,
    )
    files = sorted((tmp_path / "s" / "shard=1").glob("*.parquet"))
    written_ids = [
        doc_id
        for file in files
        for doc_id in pq.ParquetFile(file).read()["doc_id"].to_pylist()
    ]
    assert len(files) > 1
    assert written_ids == list(ShardLayout(200, 2, seed=5).rows_at(1, np.arange(100)))


def test_write_amplification_from_staging_and_sharding_is_bounded(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(1)
    source_path = tmp_path / "documents.parquet"
    texts = [random_prose(rng, 300) for _ in range(2_000)]
    pq.write_table(pa.table({"doc_id": range(2_000), "text": texts}), source_path)
    file_sizes = []
    original_write = DataFrameWriter.parquet

    def spy_write(writer, path, **options):
        original_write(writer, path, **options)
        file_sizes.extend(
            file.stat().st_size for file in Path(urlparse(path).path).rglob("*.parquet")
        )

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    written_df = write_shards(
        spark.read.parquet(str(source_path)), str(tmp_path / "s"), 4
    )
    assert collect_sorted_tuples(written_df, "doc_id", "text") == list(enumerate(texts))
    assert 0 < sum(file_sizes) < 1.5 * source_path.stat().st_size


def test_cleans_up_shuffle_and_staged_files_after_use(spark, tmp_path, monkeypatch):
    staged_baseline = staged_files(spark)
    shuffle_baseline = shuffle_files(spark)
    leftovers_per_write = []
    original_write = DataFrameWriter.parquet

    def spy_write(writer, path, **options):
        leftovers_per_write.append(leftover_shuffle_files(spark, shuffle_baseline))
        original_write(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    written_df = write_shards(
        documents(spark, edge_case_rows()), str(tmp_path / "s"), 3
    )
    assert leftovers_per_write and not any(leftovers_per_write)
    assert staged_files(spark) <= staged_baseline and not leftover_shuffle_files(
        spark, shuffle_baseline
    )
    assert spark.conf.get(SHUFFLE_CLEANUP_KEY, None) is None
    assert sorted_tuples(
        written_df.select("doc_id", "text", "source").collect()
    ) == sorted_tuples(edge_case_rows())


def test_write_to_existing_path_fails_without_side_effects(spark, tmp_path, request):
    (tmp_path / "other").write_text("kept")
    staged_baseline = staged_files(spark)
    spark.conf.set(SHUFFLE_CLEANUP_KEY, "false")
    request.addfinalizer(lambda: spark.conf.unset(SHUFFLE_CLEANUP_KEY))
    with pytest.raises(AnalysisException, match="already exists"):
        write_shards(documents(spark, [(1, "x")]), str(tmp_path), 2)
    assert [file.name for file in tmp_path.iterdir()] == ["other"]
    assert staged_files(spark) <= staged_baseline
    assert spark.conf.get(SHUFFLE_CLEANUP_KEY) == "false"


def test_handles_empty_input(spark):
    assert assign_shards(documents(spark, []), 3).isEmpty()
