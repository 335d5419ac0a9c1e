"""Tests for PII detection and redaction. All addresses, numbers and identifiers are synthetic."""

from __future__ import annotations

import hashlib
import random
import re

import pyarrow.parquet as pq
import pytest

from milepost.llm import queries
from milepost.llm.pii import BootstrapConfig, find_personal_data, redact
from milepost.llm.pii_rules import find_pii_mentions
from tests.builders import make_string_df, collect_sorted_tuples
from tests.llm.corpus import (
    documents,
    sorted_tuples,
    edge_case_documents,
    edge_case_rows,
    with_conflicting_columns,
)


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value):
    luhn_terms = (
        sum(divmod(d * (1 + i % 2), 10))
        for i, d in enumerate(extract_digits(value)[::-1])
    )
    return 14 <= len(extract_digits(value)) <= 19 and sum(luhn_terms) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}


def expected_base_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_identifiers(pii_df):
    return {
        row.text[span.start : span.end]
        for row in pii_df.collect()
        for span in row.pii
        if span.kind == "identifier"
    }


def test_query_matches_reference_rules(spark, medium_tables, without_python):
    docs = pq.read_table(f"{medium_tables}/documents.parquet").to_pylist()
    rows_by_id = {
        row.doc_id: row for row in queries.personal_data(spark, medium_tables).collect()
    }
    assert len(rows_by_id) == len(docs)
    for doc in docs:
        spans, row = expected_base_spans(doc["text"]), rows_by_id[doc["doc_id"]]
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert list(row[1:5]) == [
            sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES
        ]
        assert set(serialized_spans) <= set(row.spans.split(","))


def test_spans_match_reference_rules_on_fuzzed_text(spark):
    rng = random.Random(1)
    fragments = [
        *(
            "a@b.c",
            "@",
            ".",
            "_",
            "-",
            " ",
            "+",
            "(",
            "x",
            "🚗",
            "é",
            "\n",
            "0",
            "00",
            "25",
            "256",
        ),
        *(
            "1.2.3.4",
            "10.0.099.",
            "4111 1111 1111 1111",
            "+1 (555) 010-0000",
            "+49301234567",
        ),
    ]
    fuzzed_texts = [
        "".join(rng.choices(fragments, k=rng.randint(1, 14))) for _ in range(3_000)
    ]
    actual = find_personal_data(
        documents(spark, enumerate(fuzzed_texts)), BootstrapConfig(rounds=1)
    ).collect()
    assert len(actual) == len(fuzzed_texts)
    for row in actual:
        base_spans = [tuple(span)[:3] for span in row.pii if span.kind != "identifier"]
        assert base_spans == expected_base_spans(row.text)
        for identifier in (span for span in row.pii if span.kind == "identifier"):
            assert all(
                end <= identifier.start or identifier.end <= start
                for _, start, end in base_spans
            )


def test_scans_long_runs_in_linear_time(spark):
    runs = [
        "1" * 300_000,
        "a" * 300_000,
        "1 " * 150_000,
        "a." * 150_000,
        "x@y.z " * 20_000,
    ]
    rows = [(doc_id, f"{run}; last@example.com") for doc_id, run in enumerate(runs)]
    pii_df = find_personal_data(documents(spark, rows), BootstrapConfig(rounds=1))
    summary_df = pii_df.selectExpr(
        "doc_id", "size(pii)", "element_at(pii, -1).end = length(text)"
    )
    assert collect_sorted_tuples(summary_df) == [
        (doc_id, 20_001 if doc_id == 4 else 1, True) for doc_id in range(5)
    ]
    assert (
        collect_sorted_tuples(redact(pii_df), "doc_id", "text")[4][1]
        == "[email] " * 20_000 + "; [email]"
    )


@pytest.mark.parametrize("rounds, reaches_badges", [(1, False), (3, True)])
def test_bootstrapping_learns_patterns_iteratively_from_seeds(
    spark, rounds, reaches_badges
):
    member_ids = [f"AB-{i:05}" for i in range(20)]
    lines = [
        *(f"please contact user{i}@example.com" for i in range(300)),
        *(
            f"{context} {member_id}"
            for member_id in member_ids
            for context in ("contact", "badge")
        ),
        "badge ZZ-99999",
        "contact 999.1.1.1 or contact 4111111111111112",
        *(f"version 1.0-rc{i}" for i in range(20)),
        *["version 10.0.0.1"] * 200,
    ]
    pii_df = find_personal_data(
        documents(spark, enumerate(lines)), BootstrapConfig(rounds=rounds)
    )
    assert collect_identifiers(pii_df) == {*member_ids, *["ZZ-99999"] * reaches_badges}


def test_confidence_propagates_until_convergence(spark):
    contexts = ["contact", "badge", "locker", "ticket"]
    lines = [f"contact user{i}@example.com" for i in range(20_000)]
    for step, size in enumerate([600, 60, 20]):
        lines += [
            f"{context} S{step}-{i:05}"
            for context in contexts[step : step + 2]
            for i in range(size)
        ]
    docs = documents(spark, enumerate([*lines, "ticket ZZ-99999"]))
    pii_df = find_personal_data(docs, BootstrapConfig(min_confidence=0.55))
    assert collect_identifiers(pii_df.filter("text = 'ticket ZZ-99999'")) == {
        "ZZ-99999"
    }


def test_detects_identifiers_of_any_length_without_truncation(spark):
    learned_ids = ["12345", "k7" * 200, "k" * 200 + "7", " ".join(["123"] * 50)]
    seed_ids = ["A12", "z9" * 200]
    lines = [
        *(f"contact user{i}@example.com" for i in range(300)),
        *(f"contact {identifier}" for identifier in learned_ids),
        *(f"order {identifier}" for identifier in [*seed_ids, "z9" * 201]),
    ]
    docs = documents(spark, enumerate(lines))
    seeds_df = make_string_df(spark, value=seed_ids)
    assert collect_identifiers(find_personal_data(docs, seeds=seeds_df)) == {
        *learned_ids,
        *seed_ids,
    }


def test_does_not_rescan_long_runs_after_trailing_mismatch(spark):
    runs = ["1 " * 150_000 + "1x", "𝐚" * 150_000, "²." * 150_000]
    mentions_df = find_pii_mentions(
        documents(spark, ((0, f"{run}; B2") for run in runs))
    )
    assert collect_sorted_tuples(mentions_df.selectExpr("length(value) AS size")) == [
        (2,)
    ] * 4 + [(299_999,)]


def test_accepts_additional_seeds(spark):
    ids = [f"P{i:07}" for i in range(12)]
    docs = documents(
        spark,
        enumerate([*(f"patient {patient_id}" for patient_id in ids), "order X1234567"]),
    )
    assert collect_identifiers(
        find_personal_data(docs, seeds=make_string_df(spark, value=ids[:10]))
    ) == set(ids)


def test_redacts_pii_and_preserves_edge_case_rows(spark):
    pii_rows = [(7, "🚗 a@b.co, +1 555 010 0000@c.de!")] * 2
    docs = edge_case_documents(spark).union(
        with_conflicting_columns(documents(spark, pii_rows))
    )
    actual = collect_sorted_tuples(
        redact(find_personal_data(docs)), "doc_id", "text", "kind"
    )
    expected = [(doc_id, text, "kind") for doc_id, text, _ in edge_case_rows()]
    assert actual == sorted_tuples(expected + [(7, "🚗 [email], [phone]!", "kind")] * 2)


def test_handles_empty_input(spark):
    assert find_personal_data(documents(spark, [])).isEmpty()
