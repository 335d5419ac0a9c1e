"""BPE encoding and decoding of full texts using a tokenization automaton.

Supports ``tokenizers`` JSON files that define byte-level BPE with an end-of-word suffix,
lowercasing and whitespace removal, and produces the same token ids as that library.
"""

from __future__ import annotations

import functools
import json
import os
import re
from array import array
from collections.abc import Mapping
from dataclasses import dataclass, fields
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.llm.bpe_automaton import TokenAutomaton
from milepost.llm.workers import Memo, add_text_metrics, make_arrow_udf

# The automaton reads a word's bytes as Latin-1, followed by this end-of-word symbol.
_WORD_END = chr(256)

# An evicted run only needs to be split into words again, which is far cheaper than encoding them.
_RUN_CACHE_SIZE = 170_000

# Byte-level BPE maps printable Latin-1 bytes to themselves and the rest to U+0100 and up.
_NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_TO_BYTES = {0x100 + i: byte for i, byte in enumerate(_NON_PRINTABLE_BYTES)}

# Normalization and pre-tokenization settings that a supported tokenizer file must use.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_PREPROCESSING_CONFIG = {
    "normalizer": {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    "pre_tokenizer": {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {"Regex": _WORD_PATTERN},
                "behavior": "Removed",
                "invert": True,
            },
            {
                "type": "ByteLevel",
                "add_prefix_space": False,
                "trim_offsets": True,
                "use_regex": False,
            },
        ],
    },
}


def _latin_1_pattern() -> re.Pattern:
    """Compile ``_WORD_PATTERN`` for the faster ``re``, expanding its classes for Latin-1."""
    alphabet = "".join(map(chr, range(256)))

    def expand_char_class(match: re.Match) -> str:
        return re.escape("".join(regex.findall(match[0], alphabet)))

    return re.compile(re.sub(r"\\p\{.\}|\\s", expand_char_class, _WORD_PATTERN))


_find_latin_1_words = _latin_1_pattern().findall


@dataclass(frozen=True)
class Tokenizer:
    """A compiled tokenizer. ``labels`` maps ids to tokens; ``special`` maps added tokens to ids."""

    automaton: TokenAutomaton
    labels: tuple[str | None, ...]
    special: Mapping[str, int]
    suffix: str

    @classmethod
    def load(
        cls, name: str = "word_bpe_49k.json", directory: str | None = None
    ) -> Tokenizer:
        """Load and compile a tokenizer file from ``directory`` (default: ``TOKENIZER_DIR``).
        Only the calling process reads the file.
        """
        return _compile_tokenizer(
            os.path.join(directory or os.environ["TOKENIZER_DIR"], name)
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as token ids.

        Words never span whitespace, so results are cached per whitespace-delimited run.
        """
        encode_run = self._packed_ids.__getitem__
        raw_texts = texts.cast(pa.binary()).to_pylist()
        packed = [b"".join(map(encode_run, text.split())) for text in raw_texts]
        offsets = np.cumsum([0, *map(len, packed)]) // 4
        return pa.ListArray.from_arrays(
            offsets, np.frombuffer(b"".join(packed), np.int32)
        )

    def decode(self, ids: pa.ListArray, readable: bool = False) -> pa.Array:
        """Decode each list of token ids to a string. See ``decode_tokens``."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        lookup = self._label_bytes if readable else self._label_texts
        tokens = lookup.take(
            pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(lookup)))
        )
        valid_counts = np.cumsum(
            np.append(0, tokens.is_valid().to_numpy(zero_copy_only=False))
        )
        offsets = np.cumsum(
            np.append(0, pc.list_value_length(ids).fill_null(0).to_numpy())
        )
        token_lists = pa.ListArray.from_arrays(
            valid_counts[offsets], tokens.drop_null()
        )
        if not readable:
            return pc.binary_join(token_lists, " ")
        raw_texts = pc.binary_join(token_lists, b"").to_pylist()
        texts = [text.decode(errors="replace").removesuffix(" ") for text in raw_texts]
        return pa.array(texts, pa.string())

    @cached_property
    def _packed_ids(self) -> Memo:
        """Cache mapping each whitespace-delimited run to its token ids, packed as int32 bytes."""
        # Avoid a reference cycle through self, so the caches are freed along with the tokenizer.
        automaton, special = self.automaton, self.special
        special_patterns = [
            re.escape(token) for token in sorted(special, key=len, reverse=True)
        ]
        split_on_special = re.compile(f"({'|'.join(special_patterns) or '(?!)'})").split
        needs_slow_path = re.compile(
            "|".join([r"[^\x00-\xff]", *special_patterns])
        ).search
        word_cache = Memo(
            lambda word: _pack_ids(automaton.encode(word.decode("latin-1") + _WORD_END))
        )

        def encode_segment(segment: str) -> bytes:
            if segment in special:
                return _pack_ids([special[segment]])
            return b"".join(map(word_cache.__getitem__, _find_unicode_words(segment)))

        def encode_run(run: bytes) -> bytes:
            if run.isalpha():
                return word_cache[run if run.islower() else run.lower()]
            text = run.decode()
            if needs_slow_path(text):
                return b"".join(map(encode_segment, split_on_special(text)))
            return b"".join(
                [
                    word_cache[word.encode()]
                    for word in _find_latin_1_words(text.lower())
                ]
            )

        return Memo(encode_run, _RUN_CACHE_SIZE)

    @cached_property
    def _label_texts(self) -> pa.Array:
        return pa.array(self.labels, pa.string())

    @cached_property
    def _label_bytes(self) -> pa.Array:
        def label_to_bytes(label: str) -> bytes:
            if label in self.special:
                return f"{label} ".encode()
            return _as_bytes(label.removesuffix(self.suffix)) + b" " * label.endswith(
                self.suffix
            )

        return pa.array(
            [label and label_to_bytes(label) for label in self.labels], pa.binary()
        )

    def __reduce__(self) -> tuple:
        return Tokenizer, tuple(getattr(self, field.name) for field in fields(self))


def encode_texts(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add a ``token_ids`` column to ``docs``. Null, empty and blank texts get an empty array.

    Special tokens found in the text are mapped to their ids, but none are inserted. No shuffle is
    needed. The automaton is broadcast, and its size depends only on the tokenizer file.
    """
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(tokenizer)
    return add_text_metrics(
        docs,
        lambda texts: {"token_ids": tokenizer_bc.value.encode(texts)},
        "token_ids array<int>",
    )


def decode_tokens(
    rows: DataFrame, tokenizer: Tokenizer, readable: bool = False
) -> DataFrame:
    """Decode the ``token_ids`` column of ``rows`` into a ``decoded`` string column.

    By default tokens are joined with spaces, matching the ``tokenizers`` library for these files.
    With ``readable``, tokens are merged back into words. Null and unknown ids are skipped, and a
    null array decodes to an empty string.
    """
    spark = rows.sparkSession
    tokenizer_bc = spark.sparkContext.broadcast(tokenizer)
    decode = make_arrow_udf(
        spark, lambda ids: tokenizer_bc.value.decode(ids, readable), "string"
    )
    return rows.withColumn("decoded", decode(F.col("token_ids")))


def round_trip(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Combine ``encode_texts`` and ``decode_tokens`` to use one Python worker per task, not two."""
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def encode_and_decode(texts: pa.Array) -> dict[str, pa.Array]:
        ids = tokenizer_bc.value.encode(texts)
        return {"token_ids": ids, "decoded": tokenizer_bc.value.decode(ids)}

    return add_text_metrics(
        docs, encode_and_decode, "token_ids array<int>, decoded string"
    )


@functools.cache
def _compile_tokenizer(path: str) -> Tokenizer:
    with open(path, encoding="utf-8") as file:
        config = json.load(file)
    _validate_tokenizer_config(config)
    model = config["model"]
    suffix = model["end_of_word_suffix"]
    token_symbols = {
        token: _token_to_symbols(token, suffix) for token in model["vocab"]
    }
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    automaton = TokenAutomaton.compile(
        {token_symbols[token]: token_id for token, token_id in model["vocab"].items()},
        [
            symbols
            for token, symbols in token_symbols.items()
            if len(token.removesuffix(suffix)) == 1
        ],
        [(token_symbols[left], token_symbols[right]) for left, right in pairs],
    )
    special = {token["content"]: token["id"] for token in config["added_tokens"]}
    by_id = {token_id: token for token, token_id in (model["vocab"] | special).items()}
    return Tokenizer(
        automaton, tuple(map(by_id.get, range(max(by_id) + 1))), special, suffix
    )


def _validate_tokenizer_config(config: dict) -> None:
    model = config["model"]
    unsupported_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
    unsupported_token_flags = ("single_word", "normalized")
    if (
        model["type"] != "BPE"
        or not model.get("end_of_word_suffix")
        or any(model.get(option) for option in unsupported_options)
        or any(
            config[step] != expected for step, expected in _PREPROCESSING_CONFIG.items()
        )
        or any(
            token[flag]
            for token in config["added_tokens"]
            for flag in unsupported_token_flags
        )
        or any(
            regex.search(r"\s", token["content"]) for token in config["added_tokens"]
        )
    ):
        raise ValueError("Only lower-case byte-level BPE with word ends is supported")


def _pack_ids(ids: list[int]) -> bytes:
    return array("i", ids).tobytes()


def _as_bytes(symbols: str) -> bytes:
    return symbols.translate(_TO_BYTES).encode("latin-1")


def _token_to_symbols(token: str, suffix: str) -> str:
    return token.removesuffix(suffix).translate(_TO_BYTES) + _WORD_END * token.endswith(
        suffix
    )


def _find_unicode_words(text: str) -> list[bytes]:
    """Normalize and pre-tokenize ``text`` with the ``tokenizers`` library.

    Character classes outside Latin-1 vary by Unicode version, so the library's own tables are used.
    """
    pipeline = _build_preprocessor()
    words = pipeline.pre_tokenizer.pre_tokenize_str(
        pipeline.normalizer.normalize_str(text)
    )
    return [_as_bytes(word) for word, _ in words]


@functools.cache
def _build_preprocessor() -> tokenizers.Tokenizer:
    empty_model = {"type": "BPE", "vocab": {}, "merges": []}
    return tokenizers.Tokenizer.from_str(
        json.dumps(_PREPROCESSING_CONFIG | {"model": empty_model})
    )
