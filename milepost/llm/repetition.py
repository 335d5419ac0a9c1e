"""Quality filters based on the share of a text in duplicate lines and repeated word n-grams.

The default thresholds come from Rae et al., "Scaling Language Models" (2021), table A1.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.llm.documents import WORD_PATTERN
from milepost.llm.words import TokenizedTexts, splitmix64_mix, split_words
from milepost.llm.workers import add_text_metrics

# Maximum value of each metric for a text to be kept.
MAX_SHARES = {
    "dup_line_share": 0.30,
    "dup_line_char_share": 0.20,
    "top_2gram_char_share": 0.20,
    "top_3gram_char_share": 0.18,
    "top_4gram_char_share": 0.16,
    "dup_5gram_char_share": 0.15,
    "dup_6gram_char_share": 0.14,
    "dup_7gram_char_share": 0.13,
    "dup_8gram_char_share": 0.12,
    "dup_9gram_char_share": 0.11,
    "dup_10gram_char_share": 0.10,
}
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_SYMBOLS = "[#*$%&|<>]"
_MAX_TOP_NGRAM_SIZE = 4
_MAX_NGRAM_SIZE = 10
_REPEAT_WINDOW = 8
_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)


def apply_repetition_rules(
    docs: DataFrame,
    max_shares: Mapping[str, float] = MAX_SHARES,
    min_words: int = 20,
    max_repeat_percent: int = 30,
) -> DataFrame:
    """Run ``measure_repetition`` and flag whether each text passes the quality rules.

    ``base_failed`` marks texts with fewer than ``min_words`` words (including null and empty texts)
    or more than ``max_repeat_percent`` of their words in repeated windows. ``failed_rules`` lists
    the metrics that exceed ``max_shares``; a value equal to its threshold passes. A text is
    ``kept`` if it passes both checks.
    """
    base_failed = (F.col("n_words") < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")
    )
    violations = [
        F.when(F.col(name) > threshold, name) for name, threshold in max_shares.items()
    ]
    failed_rules = F.array_compact(F.array(*violations).cast("array<string>"))
    return (
        measure_repetition(docs)
        .withColumns({"base_failed": base_failed, "failed_rules": failed_rules})
        .withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))
    )


def measure_repetition(docs: DataFrame) -> DataFrame:
    """Add repetition metrics for each text to ``docs``. Requires no shuffle.

    - ``n_words``, ``word_chars``, ``n_symbols``: counts of words, of the code points in them, and
      of ``#*$%&|<>`` characters.
    - ``n_dup_lines``: lines that contain a word and duplicate an earlier line. ``dup_line_share``
      and ``dup_line_char_share`` are their share of all lines that contain a word.
    - ``n_repeat_words``: words in any occurrence of an 8-word window that occurs more than once.
    - ``top_<n>gram_char_share``: share of ``word_chars`` in the most frequent repeated n-gram.
      Ties go to the longest n-gram.
    - ``dup_<n>gram_char_share``: share of ``word_chars`` in n-grams that occurred earlier.

    Characters in overlapping n-grams are counted once. All metrics are 0 for a text without words.
    """
    fields = [
        *(f"{name} bigint" for name in COUNT_COLUMNS),
        *(f"{name} double" for name in MAX_SHARES),
    ]
    return add_text_metrics(docs, _compute_repetition_metrics, ", ".join(fields))


class _RepeatedNgrams(NamedTuple):
    """All occurrences of the n-grams that occur more than once in their text."""

    starts: np.ndarray
    first_starts: np.ndarray
    counts: np.ndarray


def _compute_repetition_metrics(texts: pa.Array) -> dict[str, np.ndarray]:
    words = split_words(texts)
    lengths = words.lengths()
    word_chars = words.per_text(lengths)
    metrics = {
        "n_words": words.per_text(),
        "word_chars": word_chars,
        "n_symbols": pc.count_substring_regex(texts, _SYMBOLS),
        **_compute_line_metrics(texts),
    }

    def compute_char_share(starts: np.ndarray, n: int) -> np.ndarray:
        positions = _get_covered_positions(starts, n)
        return np.bincount(
            words.owners[positions], lengths[positions], len(texts)
        ) / word_chars.clip(1)

    for n, repeats in _find_repeated_ngrams(words):
        if n <= _MAX_TOP_NGRAM_SIZE:
            metrics[f"top_{n}gram_char_share"] = compute_char_share(
                _find_top_ngram_starts(repeats, n, words, lengths), n
            )
        else:
            duplicate_starts = repeats.starts[repeats.starts != repeats.first_starts]
            metrics[f"dup_{n}gram_char_share"] = compute_char_share(duplicate_starts, n)
        if n == _REPEAT_WINDOW:
            text_indices = words.owners[_get_covered_positions(repeats.starts, n)]
            metrics["n_repeat_words"] = np.bincount(text_indices, minlength=len(texts))
    return {name: metrics[name] for name in (*COUNT_COLUMNS, *MAX_SHARES)}


def _compute_line_metrics(texts: pa.Array) -> dict[str, np.ndarray]:
    lines = TokenizedTexts.from_lists(pc.split_pattern(texts, "\n"))
    vocab_has_word = pc.match_substring_regex(lines.vocabulary, WORD_PATTERN)
    line_has_word = vocab_has_word.to_numpy(zero_copy_only=False)[lines.codes]
    _, first_indices = np.unique(
        lines.owners * len(lines.vocabulary) + lines.codes, return_index=True
    )
    is_duplicate = line_has_word.copy()
    is_duplicate[first_indices] = False
    lengths = lines.lengths()
    return {
        "n_dup_lines": lines.per_text(is_duplicate),
        "dup_line_share": lines.per_text(is_duplicate)
        / lines.per_text(line_has_word).clip(1),
        "dup_line_char_share": lines.per_text(lengths * is_duplicate)
        / lines.per_text(lengths * line_has_word).clip(1),
    }


def _find_repeated_ngrams(
    words: TokenizedTexts,
) -> Iterator[tuple[int, _RepeatedNgrams]]:
    """Yield the repeated n-grams for each n, extending a rolling hash of the first n - 1 words.

    An n-gram can only repeat if that prefix does, so each iteration checks fewer positions. The
    hash is seeded with the text's index so that n-grams don't match across texts in a batch.
    """
    word_hashes = words.hashes()
    text_ends = np.cumsum(words.per_text())
    starts = np.arange(len(word_hashes))
    hashes = splitmix64_mix(words.owners.astype(np.uint64)) + word_hashes
    for n in range(2, _MAX_NGRAM_SIZE + 1):
        in_bounds = starts + n <= text_ends[words.owners[starts]]
        starts = starts[in_bounds]
        hashes = hashes[in_bounds] * _HASH_BASE + word_hashes[starts + n - 1]
        _, first_indices, ngram_ids, counts = np.unique(
            hashes, return_index=True, return_inverse=True, return_counts=True
        )
        is_repeated = counts[ngram_ids] > 1
        ngram_ids = ngram_ids[is_repeated]
        yield n, _RepeatedNgrams(
            starts[is_repeated], starts[first_indices[ngram_ids]], counts[ngram_ids]
        )
        starts = starts[is_repeated]
        hashes = hashes[is_repeated]


def _find_top_ngram_starts(
    repeats: _RepeatedNgrams, n: int, words: TokenizedTexts, lengths: np.ndarray
) -> np.ndarray:
    """Return the start positions of each text's most frequent n-gram.

    Ties go to the longest n-gram, then the earliest.
    """
    text_indices = words.owners[repeats.starts]
    ngram_chars = sum(lengths[repeats.starts + offset] for offset in range(n))
    order = np.lexsort((repeats.starts, -ngram_chars, -repeats.counts, text_indices))
    unique_text_indices, top_indices = np.unique(text_indices[order], return_index=True)
    top_first_starts = np.full(words.n_texts, -1)
    top_first_starts[unique_text_indices] = repeats.first_starts[order[top_indices]]
    return repeats.starts[repeats.first_starts == top_first_starts[text_indices]]


def _get_covered_positions(starts: np.ndarray, n: int) -> np.ndarray:
    """Return the distinct positions covered by n-grams at ``starts``, which must be ascending."""
    run_lengths = np.minimum(np.diff(starts, append=starts[-1:] + n), n)
    return np.repeat(
        starts - np.cumsum(run_lengths) + run_lengths, run_lengths
    ) + np.arange(run_lengths.sum())
