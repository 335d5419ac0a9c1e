from __future__ import annotations

import random
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from milepost.llm import queries
from milepost.llm.repetition import MAX_SHARES, apply_repetition_rules
from tests.builders import collect_sorted_tuples
from tests.llm.corpus import (
    documents,
    edge_case_documents,
    edge_case_rows,
    random_prose,
    split_words,
)


def brute_force_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    duplicate_lines = [line for i, line in enumerate(lines) if line in lines[:i]]
    word_chars = sum(map(len, words))
    metrics = {
        "n_words": len(words),
        "word_chars": word_chars,
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(duplicate_lines),
        "dup_line_share": len(duplicate_lines) / max(len(lines), 1),
        "dup_line_char_share": sum(map(len, duplicate_lines))
        / max(sum(map(len, lines)), 1),
    }
    for n in range(2, 11):
        starts_by_ngram = defaultdict(list)
        for i in range(len(words) - n + 1):
            starts_by_ngram[tuple(words[i : i + n])].append(i)
        repeated = {
            ngram: starts
            for ngram, starts in starts_by_ngram.items()
            if len(starts) > 1
        }
        top_ngram = max(
            repeated,
            key=lambda ngram: (len(repeated[ngram]), len("".join(ngram))),
            default=None,
        )
        duplicate_starts = [i for starts in repeated.values() for i in starts[1:]]
        covered_positions = {
            i + k
            for i in (repeated.get(top_ngram, []) if n <= 4 else duplicate_starts)
            for k in range(n)
        }
        name = f"{'top' if n <= 4 else 'dup'}_{n}gram_char_share"
        metrics[name] = sum(len(words[i]) for i in covered_positions) / max(
            word_chars, 1
        )
        if n == 8:
            repeated_positions = {
                i + k for starts in repeated.values() for i in starts for k in range(n)
            }
            metrics["n_repeat_words"] = len(repeated_positions)
    base_failed = len(words) < 20 or 100 * metrics["n_repeat_words"] > 30 * len(words)
    within_thresholds = all(
        metrics[name] <= threshold for name, threshold in MAX_SHARES.items()
    )
    return metrics | {
        "base_failed": base_failed,
        "kept": within_thresholds and not base_failed,
    }


def assert_matches_brute_force(row, text):
    expected = brute_force_metrics(text)
    assert {name: row[name] for name in expected} == pytest.approx(expected)


def test_query_matches_brute_force(spark, small_tables):
    docs = pq.read_table(f"{small_tables}/documents.parquet").to_pylist()
    rows_by_id = {
        row.doc_id: row
        for row in queries.repetition_quality(spark, small_tables).collect()
    }
    for doc in docs:
        assert_matches_brute_force(rows_by_id[doc["doc_id"]], doc["text"])


def test_small_vocabulary_texts_match_brute_force(spark):
    rng = random.Random(1)
    fragments = ["a ", "a ", "a ", "bb ", "🚗#\t", "\n", "\r\n", "x y\x0b", "\x1c"]
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=rng.randrange(150))))
        for doc_id in range(400)
    ]
    for row in apply_repetition_rules(documents(spark, rows)).collect():
        assert_matches_brute_force(row, row.text)


def test_reports_failed_rules_and_accepts_custom_thresholds(spark):
    rng = random.Random(2)
    spam_text = " ".join(f"buy cheap {random_prose(rng, 3)}" for _ in range(20))
    docs = documents(spark, [(1, spam_text), (2, random_prose(rng, 100))])
    actual = collect_sorted_tuples(
        apply_repetition_rules(docs), "doc_id", "base_failed", "failed_rules", "kept"
    )
    assert actual == [(1, False, ["top_2gram_char_share"], False), (2, False, [], True)]
    assert apply_repetition_rules(docs, max_shares={}).filter("kept").count() == 2


def test_handles_edge_case_rows_and_empty_input(spark):
    actual = apply_repetition_rules(edge_case_documents(spark)).collect()
    assert [row.kind for row in actual] == ["kind"] * len(edge_case_rows())
    for row in actual:
        assert_matches_brute_force(row, row.text)
    assert apply_repetition_rules(documents(spark, [])).isEmpty()
