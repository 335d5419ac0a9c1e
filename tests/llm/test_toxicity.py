from __future__ import annotations

import random

import pytest

from milepost.llm import queries, toxicity
from milepost.llm.compression_model import CompressionModel
from milepost.operators.frames import create_local_dataframe
from tests.builders import collect_sorted_tuples
from tests.llm.corpus import (
    documents,
    edge_case_documents,
    edge_case_rows,
    random_prose,
)

# Placeholder words that represent toxic language in these tests.
INSULTS = ("blockhead", "dunderpate", "fopdoodle", "gobermouch")
LABELS_SCHEMA = "doc_id bigint, toxic int"


def random_toxic_text(rng, n_words, insults):
    words = random_prose(rng, n_words).split() + list(insults)
    rng.shuffle(words)
    return " ".join(words)


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(1)
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(400)]
    rows = [
        (doc_id, random_toxic_text(rng, 60, rng.sample(INSULTS, 3 * is_toxic)))
        for doc_id, is_toxic in labels
    ]
    edge_case_labels = [(None, 1), (1, None), (0, 0), (999, 1)]
    return documents(spark, rows), create_local_dataframe(
        spark, labels + edge_case_labels, LABELS_SCHEMA
    )


@pytest.fixture(scope="module")
def model(labelled):
    return toxicity.train_toxicity(*labelled)


def test_query_is_accurate_on_held_out_labels(spark, medium_tables):
    labels_df = queries.read_table(spark, medium_tables, "labels")
    held_out_df = queries.toxicity_scores(spark, medium_tables).filter("held_out")
    outcomes = collect_sorted_tuples(
        held_out_df.join(labels_df, "doc_id"), "toxic", "predicted"
    )
    assert outcomes.count((1, 1)) > outcomes.count((1, 0))
    assert outcomes.count((0, 0)) > 20 * outcomes.count((0, 1))


def test_detects_sparse_toxic_words_in_long_text_and_unseen_variants(spark, model):
    rng = random.Random(2)
    texts = [
        f"{random_prose(rng, 20_000)} BLOCKHEAD, “fopdoodle”!",
        random_toxic_text(rng, 60, ["blockheads", "dunderpated", "gobermouches"]),
        random_prose(rng, 20_000),
    ]
    scored_df = toxicity.score_toxicity(documents(spark, enumerate(texts)), model)
    predictions = collect_sorted_tuples(
        scored_df, "doc_id", "predicted", "n_toxic_windows"
    )
    assert predictions == [(0, 1, 2), (1, 1, 3), (2, 0, 0)]


def test_model_is_independent_of_partitioning_and_round_trips(
    spark, labelled, model, tmp_path
):
    assert toxicity.train_toxicity(*(df.repartition(5) for df in labelled)) == model
    toxicity.save_model(spark, model, str(tmp_path / "model.json"))
    assert toxicity.load_model(spark, str(tmp_path / "model.json")) == model


@pytest.mark.parametrize("bound", [{"sample_rows": 10}, {"sample_bytes": 4_500}])
def test_training_sample_respects_size_limits(labelled, monkeypatch, bound):
    monkeypatch.setattr(
        CompressionModel, "fit", lambda texts, toxic, class_sizes: toxic
    )
    is_toxic = toxicity.train_toxicity(*labelled, **bound)
    assert 9 <= is_toxic.sum() <= 12 and 9 <= (~is_toxic).sum() <= 12


def test_downsampling_majority_class_does_not_shift_decision_threshold(spark):
    # The word appears in all 100 toxic texts, but also in 200 of the 4,000 non-toxic texts.
    labels = [(doc_id, int(doc_id < 100)) for doc_id in range(4_100)]
    rows = [
        (doc_id, f"{doc_id} kalo {INSULTS[0] if doc_id < 300 else 'mira'}")
        for doc_id, _ in labels
    ]
    tables = documents(spark, rows), create_local_dataframe(
        spark, labels, LABELS_SCHEMA
    )
    downsampled_model = toxicity.train_toxicity(*tables, sample_rows=400)
    (row,) = toxicity.score_toxicity(
        documents(spark, rows[200:201]), downsampled_model
    ).collect()
    assert row.n_toxic_windows == 1
    assert row.score == pytest.approx(1 / 3, abs=0.12)


def test_edge_case_rows_are_scored_and_pass_filter_unchanged(spark, model):
    docs = edge_case_documents(spark)
    assert all(
        0 <= row.score < 0.5 for row in toxicity.score_toxicity(docs, model).collect()
    )
    filtered_df = toxicity.drop_toxic(docs, model)
    assert filtered_df.dtypes == docs.dtypes
    assert collect_sorted_tuples(filtered_df, "score") == [("score",)] * len(
        edge_case_rows()
    )


@pytest.mark.parametrize("labels", [[], [(5, 0)], [(1, 1), (2, 1)]])
def test_keeps_all_rows_when_training_data_has_no_toxic_words(spark, labels):
    docs = edge_case_documents(spark).filter("doc_id != 4")
    degenerate_model = toxicity.train_toxicity(
        docs, create_local_dataframe(spark, labels, LABELS_SCHEMA)
    )
    assert toxicity.drop_toxic(docs, degenerate_model).count() == docs.count()


def test_handles_empty_input(spark, model):
    assert toxicity.score_toxicity(documents(spark, []), model).isEmpty()
