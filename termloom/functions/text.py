"""Tokenization and term normalization."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    collate,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
)

# Only space, tab, LF, CR and form feed separate terms. Vertical tab and non-ASCII spaces do not.
TERM_PATTERN = r"[^ \t\n\r\f]+"

# Matches from the first to the last character that is not Unicode punctuation.
_TRIM_PUNCTUATION_PATTERN = r"(?s)\P{P}(?:.*\P{P})?"


def terms_of(text: Column | str) -> Column:
    """Tokenize ``text``, preserving order, case and punctuation. Null yields an empty array."""
    return regexp_extract_all(coalesce(text, lit("")), lit(TERM_PATTERN), 0)


def tokenize_distinct(text: Column | str) -> Column:
    return array_distinct(terms_of(text))


def has_terms(text: Column | str) -> Column:
    return coalesce(text, lit("")).rlike(TERM_PATTERN)


def normalize_word(word: Column | str) -> Column:
    """Strip surrounding punctuation from ``word`` and lowercase it. The result may be empty."""
    stripped = regexp_extract(word, _TRIM_PUNCTUATION_PATTERN, 0)
    # The UNICODE collation lowercases with the root locale, regardless of the JVM's locale.
    return lower(collate(stripped, "UNICODE")).cast("string")
