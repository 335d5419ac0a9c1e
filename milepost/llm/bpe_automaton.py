"""Compile BPE merge rules into a deterministic finite automaton (DFA) over tokens.

The DFA accepts exactly the token sequences that BPE can produce, one per word (Berglund, Martens
and van der Merwe, "Constructing a BPE Tokenization DFA", 2024). Initially it accepts all sequences
of single symbols. Each merge ``(u, v)`` then rewrites it: wherever transition ``u`` is followed by
``v``, a direct transition ``uv`` is added and ``v`` is removed from the intermediate state.

All transitions with the same label share a target state, so a state is identified by the last token
read. States allow most transitions, so each table row stores only the forbidden ones. Labels are
ordered so that a token is contiguous with all later tokens that start with it, which makes each
removal a single interval. Every worker holds a copy of all tables, so they are stored as flat
arrays: a few megabytes for 50,000 tokens.
"""

from __future__ import annotations

from array import array
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate, chain
from typing import NamedTuple

_NO_TOKEN = -1


class LabelTrie(NamedTuple):
    """A trie of transition labels, with nodes numbered breadth-first from the root, 0.

    For node ``n``, ``symbols[n]`` is the incoming symbol, the child nodes range from
    ``children[n]`` up to ``children[n + 1]``, and ``longest[n]`` is the longest token that is a
    prefix of its path. For token ``t``, ``shorter[t]`` is the longest token that is a proper prefix
    of it, and ``lengths[t]`` is the length of its label, or 0 if it has none.
    """

    symbols: str
    children: array
    longest: array
    shorter: array
    lengths: array
    depth: int

    @classmethod
    def of(cls, tokens: Mapping[str, int], n_tokens: int) -> LabelTrie:
        prefixes = sorted(
            {label[: end + 1] for label in tokens for end in range(len(label))}
        )
        prefixes.sort(key=len)
        longest = {"": _NO_TOKEN}
        for prefix in prefixes:
            longest[prefix] = tokens.get(prefix, longest[prefix[:-1]])
        shorter = array("i", [_NO_TOKEN]) * n_tokens
        lengths = array("i", [0]) * n_tokens
        for label, token in tokens.items():
            shorter[token], lengths[token] = longest[label[:-1]], len(label)
        child_counts = Counter(prefix[:-1] for prefix in prefixes)
        children = array(
            "i", accumulate((child_counts[prefix] for prefix in longest), initial=1)
        )
        symbols = "".join([" ", *(prefix[-1] for prefix in prefixes)])
        return cls(
            symbols,
            children,
            array("i", longest.values()),
            shorter,
            lengths,
            max(lengths),
        )


@dataclass(frozen=True)
class TokenAutomaton:
    """A BPE tokenization DFA that stores forbidden transitions as intervals.

    State ``s`` has a transition for token ``t`` unless ``columns[t]`` lies in one of the half-open
    intervals whose endpoints are ``gaps[rows[s]:rows[s + 1]]``. The last state is the start state
    and allows every transition.
    """

    labels: LabelTrie
    columns: array
    rows: array
    gaps: array

    @classmethod
    def compile(
        cls,
        vocabulary: Mapping[str, int],
        symbols: Sequence[str],
        merges: Sequence[Sequence[str]],
    ) -> TokenAutomaton:
        """Build the DFA by applying merges in order. Each must join known tokens into a new one."""
        labels = {vocabulary[symbol]: symbol for symbol in symbols}
        rules = _encode_merge_rules(merges, vocabulary, set(labels))
        n_tokens = max(vocabulary.values()) + 1

        # widths[t] counts t plus the tokens from the remaining merges that start with t.
        widths = [1] * n_tokens
        for left, _, merged in reversed(rules):
            widths[left] += widths[merged]
        columns, column = [0] * n_tokens, 0
        for symbol in labels:
            columns[symbol], column = column, column + widths[symbol]

        forbidden = [
            array("H" if n_tokens < 1 << 16 else "I") for _ in range(n_tokens + 1)
        ]
        for left, right, merged in rules:
            reachable = left in labels and right in labels
            if reachable and bisect_right(forbidden[left], columns[right]) % 2 == 0:
                labels[merged] = labels[left] + labels[right]
                forbidden[merged] = forbidden[right][:]
                _add_interval(
                    forbidden[left], columns[right], columns[right] + widths[right]
                )
            widths[left] -= widths[merged]
            columns[merged] = columns[left] + widths[left]
        return cls(
            LabelTrie.of({label: token for token, label in labels.items()}, n_tokens),
            array("i", columns),
            array("i", accumulate(map(len, forbidden), initial=0)),
            array(forbidden[0].typecode, chain.from_iterable(forbidden)),
        )

    def accepts(self, tokens: Sequence[int]) -> bool:
        """Return whether ``tokens`` is the BPE tokenization of the word they form."""
        return all(
            self.labels.lengths[token]
            and bisect_right(
                self.gaps, self.columns[token], *self.rows[state : state + 2]
            )
            % 2
            == 0
            for state, token in zip([len(self.columns), *tokens], tokens)
        )

    def encode(self, word: str) -> list[int]:
        """Return the token ids along the unique accepting path for ``word``.

        Tries the longest match first and backtracks on dead ends. Only one path leads to each
        position, so none is entered twice and the running time is linear in the word length.
        """
        symbols, children, longest, shorter, lengths, depth = self.labels
        columns = self.columns
        rows = self.rows
        gaps = self.gaps
        states = [len(columns)]
        pos = 0
        word_length = len(word)
        while pos < word_length:
            node = 0
            for symbol in word[pos : pos + depth]:
                if (
                    child := symbols.find(symbol, children[node], children[node + 1])
                ) < 0:
                    break
                node = child
            token = longest[node]
            low = rows[states[-1]]
            high = rows[states[-1] + 1]
            while (
                token == _NO_TOKEN or bisect_right(gaps, columns[token], low, high) % 2
            ):
                if token == _NO_TOKEN:
                    if not pos:
                        raise ValueError(
                            f"The vocabulary lacks a symbol of {word[:40]!r}"
                        )
                    token = states.pop()
                    pos = pos - lengths[token]
                    low = rows[states[-1]]
                    high = rows[states[-1] + 1]
                token = shorter[token]
            states.append(token)
            pos += lengths[token]
        return states[1:]


def _encode_merge_rules(
    merges: Sequence[Sequence[str]], vocabulary: Mapping[str, int], known_ids: set[int]
) -> list[tuple[int, int, int]]:
    rules = []
    for left, right in merges:
        rule = vocabulary[left], vocabulary[right], vocabulary[left + right]
        if rule[0] not in known_ids or rule[1] not in known_ids or rule[2] in known_ids:
            raise ValueError(
                f"The merge of {left!r} and {right!r} is out of order or repeated"
            )
        known_ids.add(rule[2])
        rules.append(rule)
    return rules


def _add_interval(endpoints: array, low: int, high: int) -> None:
    first = bisect_left(endpoints, low)
    last = bisect_right(endpoints, high)
    new_endpoints = [
        point for point, index in ((low, first), (high, last)) if index % 2 == 0
    ]
    endpoints[first:last] = array(endpoints.typecode, new_endpoints)
