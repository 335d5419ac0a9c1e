"""Queries that run each operator on a directory of ``documents``, ``labels`` and ``pages`` tables.

Large outputs (payloads, spans, token ids) are summarized by their sizes and digests.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.llm import bpe, exact_dedup, near_dedup, pii, toxicity, warc
from milepost.llm.compression_model import CompressionModel
from milepost.llm.documents import text_or_empty
from milepost.llm.licenses import scan_licenses
from milepost.llm.minmax import SimilarityConfig
from milepost.llm.mixing import MixConfig, mix_sources
from milepost.llm.pii_rules import BASE_PATTERNS, CANDIDATE
from milepost.llm.repetition import COUNT_COLUMNS, MAX_SHARES, apply_repetition_rules
from milepost.llm.sharding import write_shards
from milepost.llm.workers import make_arrow_udf
from milepost.runtime.scratch import scratch_path

N_SHARDS = 24
ROW_OVERHEAD_BYTES = 8
TRAINING_MIX = MixConfig(weights=(3, 1, 2), volume=1.5, max_passes=2)
NEAR_DUPLICATE_SIMILARITY = SimilarityConfig(shingle_words=3, threshold=0.85)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Flag the 20% of ids held out from training for evaluation. Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5).eqNullSafe(0)


def train_toxicity_model(docs: DataFrame, data_dir: str) -> CompressionModel:
    """Train a toxicity model on ``docs`` and the labels in ``data_dir``, excluding the holdout."""
    labels = read_table(docs.sparkSession, data_dir, "labels")
    return toxicity.train_toxicity(docs, labels.filter(~is_held_out()))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose texts differ only in whitespace, and identify the one to keep."""
    return exact_dedup.find_exact_duplicates(read_table(spark, data_dir, "documents"))


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to WARC with revisit records for duplicates, then read back and summarize each."""
    path = scratch_path(spark, "archives")
    warc.write_archives(read_table(spark, data_dir, "pages"), path)
    records = warc.read_archives(spark, path)
    with_sizes = records.withColumn("payload_bytes", F.length("payload").cast("bigint"))
    payload_columns = ["payload_bytes", "payload_digest"]
    resolved = warc.resolve_revisits(with_sizes.drop("payload", "url"), payload_columns)
    return resolved.select(
        "page_id", *payload_columns, "record_type", "refers_to", "n_segments", "problem"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and whether its label was held out from training."""
    docs = read_table(spark, data_dir, "documents")
    scored = toxicity.score_toxicity(docs, train_toxicity_model(docs, data_dir))
    return scored.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        "predicted",
        "n_toxic_windows",
    )


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle documents into shards balanced to within one row, then read back and summarize each."""
    docs = read_table(spark, data_dir, "documents")
    path = scratch_path(spark, "shards")
    payload = text_or_empty().cast("binary")
    return write_shards(docs, path, N_SHARDS).select(
        "doc_id",
        (F.length(payload).cast("bigint") + ROW_OVERHEAD_BYTES).alias("size"),
        F.crc32(payload).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII rule match counts and digest, and all spans, including learned."""
    with_pii = pii.find_personal_data(read_table(spark, data_dir, "documents"))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(formatted, ",")

    def count_spans(kind: str) -> Column:
        matching_spans = F.filter("pii", lambda span: span.kind == kind)
        return F.size(matching_spans).cast("bigint").alias(f"n_{kind}")

    base_spans = F.filter("pii", lambda span: span.kind != CANDIDATE)
    return with_pii.select(
        "doc_id",
        *map(count_spans, BASE_PATTERNS),
        F.sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(F.col("pii")).alias("spans"),
        count_spans(CANDIDATE),
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    tokenizer = bpe.Tokenizer.load()
    encoded = bpe.encode_texts(read_table(spark, data_dir, "documents"), tokenizer)
    return bpe.decode_tokens(encoded, tokenizer).select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        make_arrow_udf(spark, _digest_ids, "string")("token_ids").alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licenses, their strictest terms, and the matching sentences."""
    scanned = scan_licenses(read_table(spark, data_dir, "documents"))
    evidence = F.transform(
        "license_sentences", lambda s: F.concat_ws("@", s.id, s.sentence_no)
    )
    return scanned.select(
        "doc_id",
        F.array_join("licenses", ",").alias("licenses"),
        "terms",
        F.array_join(evidence, ",").alias("sentences"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word count in the mix's packed blocks, and its source's target."""
    mix = mix_sources(read_table(spark, data_dir, "documents"), TRAINING_MIX)
    return mix.usage(mix.blocks())


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether the document is kept."""
    return near_dedup.find_near_duplicates(
        read_table(spark, data_dir, "documents"), NEAR_DUPLICATE_SIMILARITY
    )


def repetition_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the quality rules."""
    evaluated = apply_repetition_rules(read_table(spark, data_dir, "documents"))
    failed_rules = F.array_join("failed_rules", ",").alias("failed_rules")
    return evaluated.select(
        "doc_id", *COUNT_COLUMNS, "base_failed", "kept", failed_rules, *MAX_SHARES
    )


def _digest_ids(ids: pa.ListArray) -> pa.Array:
    digests = [
        hashlib.sha256(token_ids.values.to_numpy().astype("<u4")).hexdigest()
        for token_ids in ids
    ]
    return pa.array(digests, pa.string())
