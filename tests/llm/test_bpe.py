from __future__ import annotations

import copy
import hashlib
import itertools
import os
import random
import struct

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tokenizers

from milepost.llm import bpe, queries
from milepost.llm.bpe import Tokenizer, decode_tokens, encode_texts
from milepost.llm.bpe_automaton import TokenAutomaton
from milepost.llm.workers import Memo
from milepost.operators.frames import create_local_dataframe
from tests.builders import collect_sorted_tuples
from tests.llm.corpus import documents, edge_case_documents, edge_case_rows


@pytest.fixture(scope="module")
def library():
    return tokenizers.Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    )


def apply_merges_in_order(word, merges):
    parts = list(word)
    for pair in merges:
        i = 0
        while i < len(parts) - 1:
            if (parts[i], parts[i + 1]) == pair:
                parts[i : i + 2] = ["".join(pair)]
            i += 1
    return parts


@pytest.mark.parametrize("seed", range(20))
def test_automaton_matches_sequential_merges(seed):
    rng = random.Random(seed)
    tokens = ["a", "b"]
    merges = []
    while len(merges) < 10:
        pair = tuple(rng.choices(tokens, k=2))
        if "".join(pair) not in tokens and len("".join(pair)) < 7:
            tokens.append("".join(pair))
            merges.append(pair)
    automaton = TokenAutomaton.compile(
        {token: token_id for token_id, token in enumerate(tokens)}, "ab", merges
    )
    for token_ids in itertools.product(range(len(tokens)), repeat=3):
        word = "".join(tokens[token_id] for token_id in token_ids)
        expected = [tokens.index(part) for part in apply_merges_in_order(word, merges)]
        assert automaton.encode(word) == expected
        assert automaton.accepts(token_ids) == (list(token_ids) == expected)


def test_rejects_unsupported_merges_symbols_and_tokenizers():
    vocabulary = {"a": 0, "aa": 1, "aaa": 2}
    with pytest.raises(ValueError, match="out of order"):
        TokenAutomaton.compile(vocabulary, "a", [("aa", "a"), ("a", "a")])
    with pytest.raises(ValueError, match="lacks a symbol"):
        TokenAutomaton.compile(vocabulary, "a", [("a", "a")]).encode("aab")
    with pytest.raises(ValueError, match="word ends"):
        Tokenizer.load("byte_bpe_50k.json")


def test_edge_case_texts_match_reference_tokenizer(library):
    rng = random.Random(1)
    texts = [
        "a" * 5_001,
        "!" * 999,
        "<|endoftext|>Hi<|ENDOFTEXT|>",
        "ΟΔΟΣ İ é IT'S a</w>",
    ]
    texts += [f"a{chr(code_point)}b {chr(code_point)}!" for code_point in range(0x3100)]
    texts += [
        "".join(rng.choices("aehlo!.'s😂", k=rng.randint(1, 30))) for _ in range(5_000)
    ]
    expected = [
        encoding.ids
        for encoding in library.encode_batch(texts, add_special_tokens=False)
    ]
    assert Tokenizer.load().encode(pa.array(texts)).to_pylist() == expected


def test_cache_eviction_does_not_change_token_ids(library, monkeypatch):
    monkeypatch.setattr(bpe, "Memo", lambda compute, *_: Memo(compute, entries=3))
    words = [
        "road",
        "Road",
        "ROAD",
        "road,",
        "it's",
        "ação",
        "AÇÃO",
        "οδός",
        "b2b",
        "<|endoftext|>",
    ]
    text = " ".join(random.Random(1).choices(words, k=500))
    (ids,) = copy.copy(Tokenizer.load()).encode(pa.array([text])).to_pylist()
    assert ids == library.encode(text, add_special_tokens=False).ids


def test_round_trip_query_hashes_match_reference_tokenizer(
    spark, small_tables, library
):
    def build_expected_row(doc):
        ids = library.encode(doc["text"], add_special_tokens=False).ids
        payloads = (
            struct.pack(f"<{len(ids)}I", *ids),
            library.decode(ids, False).encode(),
        )
        return (
            doc["doc_id"],
            len(ids),
            *(hashlib.sha256(payload).hexdigest() for payload in payloads),
        )

    docs = pq.read_table(f"{small_tables}/documents.parquet").to_pylist()
    assert collect_sorted_tuples(
        queries.token_round_trip(spark, small_tables)
    ) == sorted(map(build_expected_row, docs))


def test_encodes_and_decodes_edge_case_rows(spark, library):
    tokenizer = Tokenizer.load()
    rows = decode_tokens(
        encode_texts(edge_case_documents(spark), tokenizer), tokenizer
    ).collect()
    assert len(rows) == len(edge_case_rows())
    for row in rows:
        assert (
            row.token_ids
            == library.encode(row.text or "", add_special_tokens=False).ids
        )
        assert row.decoded == library.decode(row.token_ids, False)


def test_readable_decoding_restores_text_and_skips_unknown_ids(spark):
    tokenizer = Tokenizer.load()
    text = "ação <|endoftext|> 🚗 unbelievablywordy"
    (ids,) = tokenizer.encode(pa.array([text])).to_pylist()
    df = create_local_dataframe(
        spark, [([-1, *ids, None, 10**6],), (None,)], "token_ids array<int>"
    )
    assert collect_sorted_tuples(
        decode_tokens(df, tokenizer, readable=True), "decoded"
    ) == [("",), (text,)]


def test_handles_empty_input(spark):
    assert encode_texts(documents(spark, []), Tokenizer.load()).isEmpty()
