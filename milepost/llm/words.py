"""Tokenize batches of texts into flat arrays for the NumPy-based operators."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash


@dataclass(frozen=True)
class TokenizedTexts:
    """The non-empty tokens (words, lines or windows) of a batch of texts, in their original order.

    Token ``i`` is ``vocabulary[codes[i]]`` and belongs to the text at index ``owners[i]``.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    owners: np.ndarray
    n_texts: int

    @classmethod
    def from_lists(cls, token_lists: pa.ListArray) -> TokenizedTexts:
        encoded = token_lists.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy()
        text_indices = np.repeat(
            np.arange(len(token_lists)), pc.list_value_length(token_lists).to_numpy()
        )
        is_non_empty = codes != encoded.dictionary.index("").as_py()
        return cls(
            encoded.dictionary,
            codes[is_non_empty],
            text_indices[is_non_empty],
            len(token_lists),
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each token, stable across batches."""
        unique_tokens = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        vocab_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, unique_tokens), np.uint64, len(unique_tokens)
        )
        return vocab_hashes[self.codes]

    def lengths(self) -> np.ndarray:
        """Return the length of each token in code points."""
        return pc.utf8_length(self.vocabulary).to_numpy()[self.codes]

    def per_text(self, values: np.ndarray | None = None) -> np.ndarray:
        """Sum the per-token integer ``values`` for each text, or count its tokens if omitted."""
        return np.bincount(self.owners, values, self.n_texts).astype(np.int64)


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts into words on ASCII whitespace (space, and tab through carriage return)."""
    return TokenizedTexts.from_lists(pc.ascii_split_whitespace(texts))


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on unsigned 64-bit integers that mixes all bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))
