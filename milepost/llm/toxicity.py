"""Compression-based toxicity classifier: train on a bounded sample, then score each full text."""

from __future__ import annotations

import base64
import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.llm.compression_model import CompressionModel, Dictionaries
from milepost.llm.documents import text_or_empty
from milepost.llm.workers import add_text_metrics
from milepost.operators.frames import create_local_dataframe, stack
from milepost.runtime.filesystem import FileSystemPath
from milepost.runtime.scratch import stage

SAMPLE_ROWS = 5_000
SAMPLE_BYTES = 12 << 20


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = SAMPLE_ROWS,
    sample_bytes: int = SAMPLE_BYTES,
) -> CompressionModel:
    """Train a model on ``labels``, which has the columns ``doc_id`` and ``toxic`` (0 or 1).

    Training runs on the driver, on a hash-based sample of at most ``sample_rows`` ids and
    ``sample_bytes`` of distinct, untruncated texts per class. Classes are weighted by their total
    number of labelled ids, so the sample limits don't bias the scores. Null ids and labels are
    ignored, and an id or text with both labels counts as toxic. Without toxic examples the model
    flags nothing.
    """
    doc_labels = stage(
        labels.dropna(subset=["doc_id", "toxic"])
        .groupBy("doc_id")
        .agg(F.max(F.col("toxic").cast("boolean")).alias("toxic"))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    sampled_labels = stack(
        doc_labels.filter(F.col("toxic") == label)
        .orderBy(F.xxhash64("doc_id"))
        .limit(sample_rows)
        for label in (True, False)
    )
    labelled_docs = docs.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    texts = stage(labelled_docs.select("toxic", _normalize_text().alias("text")))
    sample = _limit_to_byte_budget(
        texts.withColumn("draw", F.xxhash64("text")), sample_bytes
    )
    table = sample.toArrow().sort_by([("toxic", "ascending"), ("draw", "ascending")])
    class_counts = dict(doc_labels.groupBy("toxic").count().collect())
    return CompressionModel.fit(
        table["text"].combine_chunks(),
        table["toxic"].to_numpy().astype(bool),
        class_sizes=(class_counts.get(False, 0), class_counts.get(True, 0)),
    )


def score_toxicity(docs: DataFrame, model: CompressionModel) -> DataFrame:
    """Add ``score`` (0 to 1), ``predicted`` (1 if the score is at least 0.5), ``n_windows`` and
    ``n_toxic_windows`` to ``docs``. Only the text is used. Null and empty texts score below 0.5.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    schema_ddl = "score double, n_windows bigint, n_toxic_windows bigint"
    scored = add_text_metrics(
        docs,
        lambda texts: broadcast_model.value.score(texts),
        schema_ddl,
        _normalize_text(),
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def drop_toxic(docs: DataFrame, model: CompressionModel) -> DataFrame:
    """Return the rows of ``docs`` that the model classifies as non-toxic, unchanged."""
    scored = score_toxicity(docs.select("text", F.struct("*").alias("row")), model)
    return scored.filter("predicted = 0").select("row.*")


def save_model(spark: SparkSession, model: CompressionModel, path: str) -> None:
    """Write the model to a new JSON file."""
    model_data = {
        "toxic": base64.b64encode(model.dictionaries.toxic).decode(),
        "ordinary": base64.b64encode(model.dictionaries.ordinary).decode(),
        "thresholds": model.thresholds,
        "weights": model.weights,
    }
    FileSystemPath(spark, path).create_text(json.dumps(model_data))


def load_model(spark: SparkSession, path: str) -> CompressionModel:
    model_data = json.loads(FileSystemPath(spark, path).read_text())
    dictionaries = Dictionaries(
        *(base64.b64decode(model_data[name]) for name in ("toxic", "ordinary"))
    )
    return CompressionModel(
        dictionaries, tuple(model_data["thresholds"]), tuple(model_data["weights"])
    )


def _normalize_text() -> Column:
    lowercased = F.lower(F.make_valid_utf8(text_or_empty()))
    return F.regexp_replace(lowercased, r"[^\p{L}\p{M}\p{N} ]+", " ")


def _limit_to_byte_budget(texts: DataFrame, max_bytes: int) -> DataFrame:
    """Select distinct texts in ``draw`` (hash) order, up to ``max_bytes`` per class."""
    text_sizes = texts.groupBy("draw").agg(
        F.max("toxic").alias("toxic"), F.max(F.octet_length("text")).alias("bytes")
    )
    selected = []
    remaining_bytes = {True: max_bytes, False: max_bytes}
    for text_hash, is_toxic, size in sorted(text_sizes.collect()):
        if size <= remaining_bytes[is_toxic]:
            selected.append((text_hash, is_toxic))
            remaining_bytes[is_toxic] -= size
    selected_df = create_local_dataframe(
        texts.sparkSession, selected, "draw bigint, toxic boolean"
    )
    return texts.join(F.broadcast(selected_df), ["draw", "toxic"]).distinct()
