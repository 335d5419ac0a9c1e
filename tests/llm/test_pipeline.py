from __future__ import annotations

import random
from collections import Counter

import corpus_pipeline
from milepost.operators.frames import create_local_dataframe
from milepost.runtime.scratch import stage
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    random_prose,
    with_conflicting_columns,
)

# Placeholder words that represent toxic language in these tests.
INSULTS = "blockhead dunderpate fopdoodle"


def write_tables(spark, data_dir, rows, labels):
    with_conflicting_columns(documents(spark, rows)).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    create_local_dataframe(spark, labels, "doc_id bigint, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


def test_each_stage_removes_only_expected_rows(spark, tmp_path):
    rng = random.Random(1)
    clean_rows = [
        (doc_id, random_prose(rng, 120), "ab"[doc_id % 2]) for doc_id in range(100, 250)
    ]
    toxic_rows = [
        (doc_id, f"{random_prose(rng, 120)} {INSULTS}", "a")
        for doc_id in range(300, 340)
    ]
    duplicate = (400, clean_rows[0][1].replace(" ", "\n"), "a")
    near_duplicate = (401, f"{clean_rows[1][1]} more", "b")
    labels = [
        (row[0], int(row in toxic_rows)) for row in clean_rows[::2] + toxic_rows[::2]
    ]
    data_dir = write_tables(
        spark,
        tmp_path,
        [*clean_rows, *toxic_rows, duplicate, near_duplicate, *edge_case_rows()],
        labels,
    )

    docs, ids_by_stage = spark.read.parquet(f"{data_dir}/documents.parquet"), {}
    input_dtypes = docs.dtypes
    input_ids = Counter(row.doc_id for row in docs.collect())
    for name, transform in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = stage(transform(spark, docs, data_dir))
        ids_by_stage[name] = Counter(
            row.doc_id for row in docs.select("doc_id").collect()
        )

    assert input_ids - ids_by_stage["toxicity"] == Counter(row[0] for row in toxic_rows)
    assert ids_by_stage["toxicity"] - ids_by_stage["exact_dedup"] == Counter(
        [400, 2, 5, None]
    )
    assert ids_by_stage["exact_dedup"] - ids_by_stage["near_dedup"] == Counter([401])
    assert (
        set(ids_by_stage["mixing"]) <= set(ids_by_stage["near_dedup"])
        and ids_by_stage["mixing"][100] == 2
    )
    assert ids_by_stage["bpe"] == ids_by_stage["mixing"]
    assert docs.filter("n_tokens = 0 OR n_tokens != size(token_ids)").isEmpty()


def test_handles_empty_input(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], [])).isEmpty()
