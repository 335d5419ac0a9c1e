"""A toxicity classifier that compares how well two Zstandard dictionaries compress each window.

A window is a single word with its surrounding spaces. Abusive content is often just two or three
words in thousands, and in wider windows the few bytes they save are masked by random matches.
Compression also rewards partial matches, so unseen inflections and compounds are detected too.

A window's *gain* is ``(ordinary - toxic) / max(ordinary, toxic)``, using its compressed lengths
under the non-toxic (``ordinary``) and toxic dictionaries. A window whose gain reaches a threshold
is a *hit*, and logistic regression maps a text's hit count to a probability. Hit counts at two
stricter thresholds are also features, so a few strong matches can outweigh many marginal ones.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import zstandard

from milepost.llm.words import TokenizedTexts, split_words
from milepost.llm.workers import Memo

DICTIONARY_BYTES = 64 << 10

_FOLDS = 4
_THRESHOLDS = np.linspace(0.1, 0.85, 16)
# For each threshold, its own index and the indices of its two stricter thresholds.
_GRADE_THRESHOLD_INDICES = np.add.outer(np.arange(len(_THRESHOLDS)), [0, 3, 6]).clip(
    0, len(_THRESHOLDS) - 1
)
_L2_PENALTY = 0.3

# A window indicates toxicity if it is this many times as frequent in toxic text and occurs in
# enough documents.
_MIN_CONTRAST = 8
_MIN_SUPPORT = 1.5
# Cap each document's total votes so near-duplicates can't get their rare words flagged as toxic.
_VOTES_PER_TEXT = 8
_MAX_NON_TOXIC_CANDIDATES = 50_000

# In UTF-16 a match needs three characters and each unmatched one costs two bytes, so the length
# difference isn't lost to rounding. Without padding, a window is too short to be compressed at all.
_PADDING = b"\xff" * 24
_SEPARATOR = b"\xfe\xfe"
_COMPRESSION = {
    "format": zstandard.FORMAT_ZSTD1_MAGICLESS,
    "strategy": zstandard.STRATEGY_LAZY,
    "min_match": 6,
    "search_log": 6,
    "hash_log": 17,
    "chain_log": 17,
    "window_log": 20,
    "write_content_size": 0,
}


def _encode(word: str) -> bytes:
    return f" {word} ".encode("utf-16-le")


class _Compressor:
    def __init__(self, content: bytes) -> None:
        params = zstandard.ZstdCompressionParameters(**_COMPRESSION)
        dictionary = zstandard.ZstdCompressionDict(
            content, zstandard.DICT_TYPE_RAWCONTENT
        )
        dictionary.precompute_compress(compression_params=params)
        self._zstd = zstandard.ZstdCompressor(
            dict_data=dictionary, compression_params=params
        )
        self._overhead = len(self._zstd.compress(_PADDING))

    def length(self, word: str) -> int:
        return len(self._zstd.compress(_encode(word) + _PADDING)) - self._overhead


@dataclass(frozen=True)
class Dictionaries:
    """Raw content of the toxic and non-toxic compression dictionaries."""

    toxic: bytes
    ordinary: bytes

    def gains(self, words: Sequence[str]) -> np.ndarray:
        return np.fromiter(map(self._gain_of.__getitem__, words), float, len(words))

    @cached_property
    def _gain_of(self) -> Memo:
        toxic = _Compressor(self.toxic)
        non_toxic = _Compressor(self.ordinary)

        def compute_gain(word: str) -> float:
            toxic_length = toxic.length(word)
            non_toxic_length = non_toxic.length(word)
            return (non_toxic_length - toxic_length) / max(
                toxic_length, non_toxic_length, 1
            )

        return Memo(compute_gain)

    def __reduce__(self) -> tuple:
        return Dictionaries, (self.toxic, self.ordinary)


@dataclass(frozen=True)
class CompressionModel:
    """A trained classifier: the dictionaries, three increasingly strict gain thresholds and the
    logistic regression weights.
    """

    dictionaries: Dictionaries
    thresholds: tuple[float, float, float]
    weights: tuple[float, ...]

    @classmethod
    def fit(
        cls,
        texts: pa.Array,
        toxic: np.ndarray,
        dictionary_bytes: int = DICTIONARY_BYTES,
        class_sizes: tuple[int, int] | None = None,
    ) -> CompressionModel:
        """Train on all texts. The thresholds and the regression are calibrated on out-of-fold
        hit counts.

        If the texts are a sample, ``class_sizes`` gives the non-toxic and toxic counts in the full
        population, so that the regression reflects the true class prior rather than the sample's.
        """
        windows = split_words(texts)
        pa.default_memory_pool().release_unused()
        sample = _TrainingSample(windows, toxic, dictionary_bytes)
        folds = np.arange(len(toxic)) % _FOLDS
        hits = sum(
            sample.hits(folds == k, sample.train(folds != k)) for k in range(_FOLDS)
        )
        n_windows = windows.per_text()
        sample_weights = _compute_sample_weights(toxic, class_sizes)
        fits = [
            _fit_logistic_regression(
                _build_features(hits[indices], n_windows), toxic, sample_weights
            )
            for indices in _GRADE_THRESHOLD_INDICES
        ]
        best = int(np.argmin([loss for loss, _ in fits]))
        thresholds = tuple(_THRESHOLDS[_GRADE_THRESHOLD_INDICES[best]].tolist())
        return cls(sample.train(folds >= 0), thresholds, fits[best][1])

    def score(self, texts: pa.Array) -> dict[str, np.ndarray]:
        """Return ``score``, ``n_windows`` and ``n_toxic_windows`` for each text. A text with no
        hits always scores below 0.5, regardless of the training labels.
        """
        windows = split_words(texts)
        gains = self.dictionaries.gains(
            windows.vocabulary.to_numpy(zero_copy_only=False)
        )
        hit_counts = [
            windows.per_text((gains >= threshold)[windows.codes])
            for threshold in self.thresholds
        ]
        hits = hit_counts[0]
        n_windows = windows.per_text()
        logits = _build_features(hit_counts, n_windows) @ self.weights
        scores = _sigmoid(np.where(hits > 0, logits, np.minimum(logits, -1)))
        return {"score": scores, "n_windows": n_windows, "n_toxic_windows": hits}


class _TrainingSample:
    """Windows from labelled texts. Methods take a boolean mask that selects a subset of texts."""

    def __init__(
        self, windows: TokenizedTexts, toxic: np.ndarray, dictionary_bytes: int
    ) -> None:
        self._windows = windows
        self._toxic = toxic
        self._size = dictionary_bytes
        self._words = windows.vocabulary.to_numpy(zero_copy_only=False)
        vocab_size = len(self._words) or 1
        text_word_pairs = np.unique_counts(
            windows.owners * vocab_size + windows.codes
        ).values
        self._uses = np.array(np.divmod(text_word_pairs, vocab_size), np.int32)

    def train(self, mask: np.ndarray) -> Dictionaries:
        """Build each dictionary from the most discriminative windows of its class.
        Zstandard's own trainer would fill both with the same common words.
        """
        support, non_toxic_freq = self._evidence(mask)
        toxic = _build_dictionary_content(
            self._words[_argsort_nonzero_desc(support)], self._size
        )

        # Prioritize frequent non-toxic windows that compress well with the toxic dictionary.
        candidates = _argsort_nonzero_desc(non_toxic_freq)[:_MAX_NON_TOXIC_CANDIDATES]
        compressor = _Compressor(toxic)
        words = self._words[candidates]
        savings = np.array(
            [1 - compressor.length(word) / len(_encode(word)) for word in words]
        )
        priority = non_toxic_freq[candidates] * savings.clip(0.05) ** 4
        return Dictionaries(
            toxic,
            _build_dictionary_content(
                words[_argsort_nonzero_desc(priority)], self._size
            ),
        )

    def hits(self, mask: np.ndarray, dictionaries: Dictionaries) -> np.ndarray:
        """Count the windows that reach each threshold, indexed by threshold and text."""
        window_mask = mask[self._windows.owners]
        text_ids = self._windows.owners[window_mask]
        codes = self._windows.codes[window_mask]
        used_codes = np.flatnonzero(np.bincount(codes))
        word_gains = np.zeros(len(self._words))
        word_gains[used_codes] = dictionaries.gains(self._words[used_codes])
        gains = word_gains[codes]
        return np.array(
            [
                np.bincount(text_ids[gains >= threshold], None, len(mask))
                for threshold in _THRESHOLDS
            ]
        )

    def _evidence(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each window's support as an indicator of toxic and of non-toxic text."""
        text_ids, codes = self._uses[:, mask[self._uses[0]]]
        in_toxic = self._toxic[text_ids]
        toxic_freq = np.bincount(codes[in_toxic], minlength=len(self._words))
        non_toxic_freq = np.bincount(codes[~in_toxic], minlength=len(self._words))
        prior_odds = (mask & self._toxic).sum() / max((mask & ~self._toxic).sum(), 1)
        min_support = np.maximum(
            _MIN_CONTRAST * prior_odds * (non_toxic_freq + 1), _MIN_SUPPORT
        )
        is_toxic_candidate = toxic_freq >= min_support
        votes = in_toxic & is_toxic_candidate[codes]
        weights = np.minimum(
            1, _VOTES_PER_TEXT / np.bincount(text_ids[votes])[text_ids[votes]]
        )
        support = np.bincount(codes[votes], weights, len(self._words))
        return support * (support >= min_support), non_toxic_freq * ~is_toxic_candidate


def _argsort_nonzero_desc(values: np.ndarray) -> np.ndarray:
    """Return the indices of the nonzero values, sorted by descending value."""
    indices = np.flatnonzero(values)
    return indices[np.argsort(-values[indices], kind="stable")]


def _build_dictionary_content(ranked_words: Iterable[str], size: int) -> bytes:
    """Concatenate windows with the top-ranked last, where back-references are cheapest."""
    windows = b"".join(
        _encode(word) + _SEPARATOR for word in reversed(list(ranked_words))
    )
    return bytes(8) + windows[-size:] + bytes(8)


def _build_features(
    hit_counts: Sequence[np.ndarray], n_windows: np.ndarray
) -> np.ndarray:
    """Build the feature matrix from each text's hits at the three thresholds and window count."""
    has_multiple_hits = hit_counts[1] > 1
    return np.column_stack(
        [
            np.ones(len(n_windows)),
            *np.log1p(hit_counts),
            has_multiple_hits,
            np.log1p(n_windows) / 10,
        ]
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _compute_sample_weights(
    toxic: np.ndarray, class_sizes: tuple[int, int] | None
) -> np.ndarray:
    """Weight each text by the inverse sampling rate of its class.

    Weights are normalized to a mean of 1 to preserve the regularization strength.
    """
    if class_sizes is None or not len(toxic):
        return np.ones(len(toxic))
    classes = toxic.astype(int)
    weights = np.array(class_sizes)[classes] / np.bincount(classes)[classes]
    return weights / weights.mean()


def _fit_logistic_regression(
    features: np.ndarray, toxic: np.ndarray, sample_weights: np.ndarray
) -> tuple[float, tuple[float, ...]]:
    """Fit a sample-weighted, L2-regularized logistic regression and return its loss and weights.
    Uses Newton's method with step halving.
    """

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        log_loss = np.logaddexp(0, logits) - toxic * logits
        return (sample_weights * log_loss).sum() + _L2_PENALTY * weights @ weights / 2

    weights = np.zeros(features.shape[1])
    while True:
        probs = _sigmoid(features @ weights)
        gradient = (
            features.T @ (sample_weights * (probs - toxic)) + _L2_PENALTY * weights
        )
        weighted_variance = sample_weights * probs * (1 - probs)
        hessian = (features.T * weighted_variance) @ features + _L2_PENALTY * np.eye(
            len(weights)
        )
        step = np.linalg.solve(hessian, gradient)
        while loss(weights - step) > loss(weights):
            step /= 2
        if loss(weights) - loss(weights - step) < 1e-9:
            return loss(weights), tuple(weights.tolist())
        weights -= step
