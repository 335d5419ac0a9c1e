"""Rule-based license detection (German, Manabe and Inoue, "A sentence-matching method for
automatic license identification of source code files", 2010).

Each text is split into sentences. License-related sentences are normalized and mapped to known
sentence ids, and the id sequence is matched against ordered rules. All processing is per row and
runs in the JVM, so no shuffle is needed.
"""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.llm.documents import columns_except, evaluate_once, text_or_empty
from milepost.llm.license_rules import (
    ANY_GRANT,
    CLAUSES,
    CUE_WORDS,
    GRANTS,
    LEGAL_WORDS,
    RULES,
    TERMS,
    LicenseRule,
)

UNKNOWN = "unknown"

# License texts can wrap at any word, so without punctuation only a blank line ends a sentence.
_SENTENCE_END = r"[.!?](?<!\b[Vv]\.)\s|\n[ \t\r/*#]*+\n"
_SENTENCES = "array<struct<id: string, sentence_no: int>>"


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Detect the licenses in each document and add the following columns to ``docs``.

    - ``licenses``: the distinct licenses matched by a rule, in order of appearance.
    - ``terms``: the most restrictive of their ``license_rules.TERMS``. It is ``unknown`` if there
      are license sentences but no rule matches, and ``none`` if there are no license sentences,
      which includes null and empty texts.
    - ``license_sentences``: the detected sentences, as ``id`` and zero-based ``sentence_no``. The
      id is ``unknown`` for a sentence that has legal keywords but matches no pattern.

    Mere mentions of a license and negations such as "not licensed under" do not count as grants.
    """

    def build_result(sentences: Column) -> Column:
        detected = F.when(
            F.size(sentences) > 0, _apply_rules(sentences["id"])
        ).otherwise(F.array())
        return evaluate_once(
            detected,
            lambda licenses: F.struct(
                licenses.alias("licenses"),
                _strictest_terms(licenses, sentences).alias("terms"),
                sentences.alias("license_sentences"),
            ),
        )

    scan_result = evaluate_once(
        _identify_sentences(F.lower(text_or_empty())), build_result
    )
    passthrough_cols = columns_except(docs, ["licenses", "terms", "license_sentences"])
    return docs.select(*passthrough_cols, F.inline(F.array(scan_result)))


def normalize_sentence(sentence: Column) -> Column:
    """Normalize a lowercase sentence for rule matching and pad it with a space on each side."""
    separators = r"(?:[^\p{L}\p{N}.+]|(?<![0-9])\.|\.(?![0-9]))++"
    words = F.regexp_replace(
        F.concat(F.lit(" "), sentence, F.lit(" ")), separators, " "
    )
    return F.replace(words, F.lit("licenc"), F.lit("licens"))


def _has_any(text: Column, keywords: tuple[str, ...]) -> Column:
    return F.exists(F.lit(list(keywords)), lambda keyword: text.contains(keyword))


def _identify_sentences(text: Column) -> Column:
    def label_sentence(sentence: Column, sentence_no: Column) -> Column:
        ids = evaluate_once(normalize_sentence(sentence), _sentence_ids)
        numbered = F.transform(ids, lambda name: F.struct(name, sentence_no)).cast(
            _SENTENCES
        )
        return F.when(_has_any(sentence, CUE_WORDS), numbered).otherwise(F.array())

    labeled = F.flatten(F.transform(F.split(text, _SENTENCE_END), label_sentence))
    return F.when(_has_any(text, CUE_WORDS), labeled).otherwise(F.array())


def _sentence_ids(sentence: Column) -> Column:
    """Return the ids of all matching patterns, sorted by match end position. There may be several,
    because lists and headers can combine multiple known sentences into one.
    """

    def match_pattern(name: str, pattern: str) -> Column:
        end = F.length(F.regexp_extract(sentence, f"^.*? (?:{pattern}) ", 0))
        return F.struct(end.alias("end"), F.lit(name).alias("id"))

    def match_all(patterns: Mapping[str, str]) -> Column:
        return F.array(*(match_pattern(*item) for item in patterns.items()))

    grants = F.when(sentence.rlike(f" {ANY_GRANT}"), match_all(GRANTS)).otherwise(
        F.array()
    )
    matches = F.filter(
        F.concat(grants, match_all(CLAUSES)), lambda match: match["end"] > 0
    )
    return evaluate_once(
        F.sort_array(matches)["id"],
        lambda ids: F.when(
            (F.size(ids) == 0) & _has_any(sentence, LEGAL_WORDS), F.lit([UNKNOWN])
        ).otherwise(ids),
    )


def _format_step(step: str) -> str:
    return "".join(f"<{name}>" for name in step.removesuffix("?").split())


def _rule_pattern(rule: LicenseRule) -> str:
    return "".join(
        f"(?:{re.escape(_format_step(step))})" + "?" * step.endswith("?")
        for step in rule.sentences
    )


def _apply_rules(ids: Column) -> Column:
    """Detect licenses by replacing each rule's ``<id>`` sequence with ``[license]``, in order."""
    required_steps = [
        next(step for step in rule.sentences if not step.endswith("?"))
        for rule in RULES
    ]
    rules = F.arrays_zip(
        F.lit(list(map(_format_step, required_steps))).alias("needs"),
        F.lit([_rule_pattern(rule) for rule in RULES]).alias("pattern"),
        F.lit([f"[{rule.license}]" for rule in RULES]).alias("verdict"),
    )

    def apply_rule(sequence: Column, rule: Column) -> Column:
        rewritten = F.regexp_replace(sequence, rule["pattern"], rule["verdict"])
        return F.when(sequence.contains(rule["needs"]), rewritten).otherwise(sequence)

    id_sequence = F.concat(F.lit("<"), F.array_join(ids, "><"), F.lit(">"))
    resolved = F.aggregate(rules, id_sequence, apply_rule)
    return F.array_distinct(F.regexp_extract_all(resolved, F.lit(r"\[(.*?)\]")))


def _strictest_terms(licenses: Column, sentences: Column) -> Column:
    def has_terms(terms: str) -> Column:
        return F.arrays_overlap(
            licenses, F.lit([r.license for r in RULES if r.terms == terms])
        )

    strictest_first = (F.when(has_terms(terms), terms) for terms in reversed(TERMS))
    return F.coalesce(
        *strictest_first, F.when(F.size(sentences) > 0, UNKNOWN), F.lit("none")
    )
