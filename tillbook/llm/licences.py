"""Sentence-based licence detection using only native Spark SQL expressions."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.frames import sanitise_text, temp_column_name
from tillbook.llm.licence_rules import KEYWORDS, RULES, SENTENCES, TERMS, LicenceRule

# Fallback for a licence sentence that no rule matches.
UNKNOWN_LICENCE = "Unknown"

# Don't split on a single newline (notices are line-wrapped) or on the full stop in "v. 2.0".
_SENTENCE_END = r"[.!?](?<!\bv\.)\s|\n[ \t\r]*\n"


def scan_licences(
    docs: DataFrame, rules: Sequence[LicenceRule] = RULES, text_column: str = "text"
) -> DataFrame:
    """Add ``licence_sentences``, ``licences`` and ``licence_terms`` without a shuffle or UDF.

    Each sentence is normalised and mapped to the identifiers of the known licence sentences in it.
    The identifiers are matched from left to right and consumed by the first matching rule in
    `rules`. ``licences`` holds the sorted, deduplicated licence names, with ``Unknown`` for any
    licence sentence that no rule matches. ``licence_terms`` is the most restrictive of their terms.

    Text with no licence, including null or empty text, gets two empty arrays and null terms. Each
    row is scanned in full and independently. Existing columns with these names are overwritten.
    """
    sentences_column = temp_column_name()
    licences_column = temp_column_name()
    patterns = [(rule.licence, _sequence_pattern(rule)) for rule in rules]
    sequence = F.array_join(
        F.transform(sentences_column, lambda name: F.concat(name, F.lit(" "))), ""
    )
    matched_licences = _match_patterns(
        sequence, [*patterns, (UNKNOWN_LICENCE, r"\S+ ")]
    )

    terms_by_licence = {rule.licence: rule.terms for rule in rules} | {
        UNKNOWN_LICENCE: "unknown"
    }
    strictest_terms = F.lit(None).cast("string")
    for terms in TERMS:
        names = F.array(
            *(
                F.lit(name)
                for name in terms_by_licence
                if terms_by_licence[name] == terms
            )
        )
        has_terms = F.arrays_overlap(licences_column, names.cast("array<string>"))
        strictest_terms = F.when(has_terms, terms).otherwise(strictest_terms)

    return (
        docs.withColumn(
            sentences_column, _sentence_identifiers(sanitise_text(text_column))
        )
        .withColumn(licences_column, F.array_sort(F.array_distinct(matched_licences)))
        .withColumns(
            {
                "licence_sentences": F.col(sentences_column),
                "licences": F.col(licences_column),
            }
        )
        .withColumn("licence_terms", strictest_terms)
        .drop(sentences_column, licences_column)
    )


def _sentence_identifiers(text: Column) -> Column:
    whole_word_patterns = [
        (name, rf"(?<!\S)(?:{pattern})(?!\S)") for name, pattern in SENTENCES.items()
    ]

    def has_keyword(lower_text: Column) -> Column:
        return F.exists(F.lit(KEYWORDS), lambda keyword: lower_text.contains(keyword))

    def extract_identifiers(lower_text: Column) -> Column:
        candidates = F.filter(F.split(lower_text, _SENTENCE_END), has_keyword)
        return F.flatten(
            F.transform(
                candidates,
                lambda s: _match_patterns(_normalise(s), whole_word_patterns),
            )
        )

    return F.flatten(
        F.transform(F.filter(F.array(F.lower(text)), has_keyword), extract_identifiers)
    )


def _normalise(sentence: Column) -> Column:
    words = F.trim(F.regexp_replace(sentence, "[^a-z0-9+]+", " "))
    return F.replace(words, F.lit("licence"), F.lit("license"))


def _sequence_pattern(rule: LicenceRule) -> str:
    return "".join(
        f"(?:{re.escape(name.removesuffix('?'))} ){'?' * name.endswith('?')}"
        for name in rule.sentences.split()
    )


def _match_patterns(text: Column, patterns: Iterable[tuple[str, str]]) -> Column:
    """Return the pattern name for each non-overlapping match in `text`, from left to right."""
    names, regexes = zip(*patterns)
    matches = F.regexp_extract_all(text, F.lit("|".join(regexes)), 0)

    def get_pattern_name(match: Column) -> Column:
        full_matches = (match.rlike(rf"\A(?:{regex})\z") for regex in regexes)
        return F.coalesce(
            *(F.when(is_match, name) for name, is_match in zip(names, full_matches))
        )

    return F.transform(matches, get_pattern_name)
