"""Parse and format text records: tab-separated fields, numbers and ``doc:n;`` postings."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    concat,
    contains,
    left,
    length,
    lit,
    raise_error,
    rtrim,
    split,
    substring_index,
    when,
)

# The text formats have no quoting or escaping, so values must not contain these characters.
LINE_BREAKS = "\r\n"
FIELD_SEPARATORS = "\t\r\n"
ENTRY_SEPARATORS = ";\t\r\n"

NUMBER_PATTERN = r"[+-]?[0-9]+([.][0-9]+)?([eE][+-]?[0-9]+)?"


def contains_any(text: Column | str, characters: str) -> Column:
    return reduce(or_, (contains(text, lit(character)) for character in characters))


def assert_no_separators(text: Column, separators: str) -> Column:
    """Return ``text`` unchanged, or fail the job if it contains any of ``separators``."""
    message = concat(lit("cannot store a value that holds a separator: "), text)
    return when(contains_any(text, separators), raise_error(message)).otherwise(text)


def split_fields(line: Column | str) -> Column:
    """Split ``line`` on tabs, dropping trailing empty fields."""
    return split(rtrim(coalesce(line, lit("")), lit("\t")), "\t")


def is_number(text: Column) -> Column:
    return text.rlike(rf"\A{NUMBER_PATTERN}\z")


def is_int32(text: Column) -> Column:
    return text.rlike(r"\A[+-]?[0-9]+\z") & text.try_cast("int").isNotNull()


def format_two_decimals(value: Column) -> Column:
    """Format ``value`` with a decimal point and exactly two decimals, regardless of locale."""
    return value.cast("decimal(38,2)").cast("string")


def format_posting(doc: Column, n: Column) -> Column:
    return concat(assert_no_separators(doc, ";"), lit(":"), n.cast("string"), lit(";"))


def split_postings(postings_text: Column | str) -> Column:
    """Split a serialized posting list into its non-empty entries."""
    return array_remove(split(postings_text, ";"), "")


def parse_posting_doc(posting: Column) -> Column:
    """Extract the document name before the last colon; the name itself may contain colons."""
    return left(
        posting, length(posting) - length(substring_index(posting, ":", -1)) - 1
    )


def parse_posting_count(posting: Column) -> Column:
    """Parse the positive 32-bit count after the last colon; return null if missing or invalid."""
    digits = substring_index(posting, ":", -1)
    count = digits.try_cast("int")
    is_valid = posting.contains(":") & digits.rlike(r"\A[0-9]+\z") & (count > 0)
    return when(is_valid, count.cast("long"))
