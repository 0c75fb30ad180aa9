"""Detect and redact personal data (PII).

Each recognizer matches candidate spans with a regex, validates them, and adjusts their scores based
on nearby context words. Email addresses, IP addresses, card numbers and international phone numbers
are the *base* kinds, which are always reported if valid. Other kinds must also meet a minimum score.

All patterns run in time linear in the text length. Those that could start anywhere in a long run of
letters or digits are only tried at positions where a leftmost match can begin.
"""

from __future__ import annotations

import ipaddress
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, struct

from termloom.llm.texts import text_or_empty, with_computed_columns

CONTEXT_CHARACTERS = 40
CONTEXT_WEIGHT = 0.35

# Words suggesting that a nearby number or code is a non-personal identifier.
NEGATIVE_CONTEXT_WORDS = frozenset(
    "build invoice isbn order part release serial sku version".split()
)


def _extract_digits(span: str) -> list[int]:
    return [int(char) for char in span if "0" <= char <= "9"]


def is_card_number(span: str) -> bool:
    """Return whether ``span`` has 12 to 19 digits that pass the Luhn check."""
    digits = _extract_digits(span)[::-1]
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    return 12 <= len(digits) <= 19 and (sum(digits[::2]) + sum(doubled)) % 10 == 0


def is_iban(span: str) -> bool:
    """Return whether ``span`` has a valid IBAN length and passes the mod-97 check."""
    code = span.replace(" ", "")
    digits = "".join(str(int(char, 36)) for char in code[4:] + code[:4])
    return 15 <= len(code) <= 34 and int(digits) % 97 == 1


def _is_long_card_number(span: str) -> bool:
    return len(_extract_digits(span)) >= 15 and is_card_number(span)


def _is_ipv4(span: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in span.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_ipv6(span: str) -> bool:
    try:
        ipaddress.IPv6Address(span)
    except ValueError:
        return False
    return sum(map(bool, span.split(":"))) >= 3 and bool(_extract_digits(span))


def _is_phone_number(span: str) -> bool:
    return 9 <= len(_extract_digits(span)) <= 15


def _is_social_security_number(span: str) -> bool:
    area, group, serial = map(int, span.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def _has_enough_distinct_chars(span: str) -> bool:
    return len(set(span)) >= 10


def _looks_random(span: str) -> bool:
    return _has_enough_distinct_chars(span) and 2 <= len(_extract_digits(span)) < len(
        span
    )


class Recognizer(NamedTuple):
    kind: str
    pattern: regex.Pattern
    confirm: Callable[[str], bool]
    score: float
    context: frozenset[str]
    #: Whether the pattern can overmatch into adjacent words. If so, match length must be bounded.
    overreaches: bool


def _build_recognizer(
    kind: str,
    pattern: str,
    validator,
    score: float,
    context: str,
    overreaches: bool = False,
) -> Recognizer:
    context_words = frozenset(context.split())
    return Recognizer(
        kind, regex.compile(pattern), validator, score, context_words, overreaches
    )


_CARD_CONTEXT_WORDS = (
    "amex card carte credit debit karte mastercard payment tarjeta visa"
)
_HOST_CONTEXT_WORDS = "address client host ip ipv login server"
_PHONE_CONTEXT_WORDS = (
    "call cell fax mobile phone tel telefon telephone teléfono téléphone"
)
# Matches the name of a setting that holds a secret, through the assignment operator.
_SECRET_NAME_PATTERN = (
    r"""(?i:credential|key|passwd|password|secret|token)s?["']? {0,3}[:=]"""
)

BASE_KINDS = ("email", "ip", "card", "phone")
RECOGNIZERS = (
    _build_recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        bool,
        0.85,
        "contact correo courriel email mail mailto",
    ),
    _build_recognizer(
        "ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _is_ipv4, 0.6, _HOST_CONTEXT_WORDS
    ),
    _build_recognizer(
        "card", r"[0-9](?:[ -]?[0-9]++)++", is_card_number, 0.7, _CARD_CONTEXT_WORDS
    ),
    _build_recognizer(
        "phone", r"\+[0-9][ ().0-9-]+[0-9]", _is_phone_number, 0.7, _PHONE_CONTEXT_WORDS
    ),
    # A card number adjacent to other digits, such as its expiry date.
    _build_recognizer(
        "embedded_card",
        r"\b[0-9]{4}(?:[0-9]{11,12}|(?:[ -][0-9]{4}){3}|[ -][0-9]{6}[ -][0-9]{5})\b",
        _is_long_card_number,
        0.55,
        _CARD_CONTEXT_WORDS,
        overreaches=True,
    ),
    _build_recognizer(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)\b",
        is_iban,
        0.85,
        "account bank compte cuenta iban konto transfer",
        overreaches=True,
    ),
    _build_recognizer(
        "ipv6",
        r"(?<![\w:])[0-9A-Fa-f]{1,4}+(?::[0-9A-Fa-f]{0,4}+){2,7}+(?![\w:])",
        _is_ipv6,
        0.6,
        _HOST_CONTEXT_WORDS,
    ),
    _build_recognizer(
        "local_phone",
        r"(?<![\w-])(?:\([0-9]{3,5}\) ?|[0-9]{3,5}[ .-])[0-9]{3,4}[ .-]?[0-9]{4}(?![\w-])",
        _is_phone_number,
        0.3,
        _PHONE_CONTEXT_WORDS,
    ),
    _build_recognizer(
        "ssn",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        _is_social_security_number,
        0.4,
        "security social ssn taxpayer",
    ),
    # A value assigned to a secret-like name needs no digits and may contain Base64 symbols.
    _build_recognizer(
        "secret",
        rf"""[:=](?<={_SECRET_NAME_PATTERN}) {{0,3}}["']?\K[A-Za-z0-9/+=_-]{{20,}}+""",
        _has_enough_distinct_chars,
        0.65,
        "",
    ),
    _build_recognizer(
        "secret",
        r"(?<![A-Za-z0-9_-])[A-Za-z0-9_-]{24,}+",
        _looks_random,
        0.3,
        "apikey auth bearer credential key password secret token",
    ),
)

# Any text with a detectable span matches this pattern, so most texts can skip the full scan.
_PREFILTER_PATTERN = f"[0-9@]|{_SECRET_NAME_PATTERN}"
_WORD_PATTERN = regex.compile(r"\p{L}+")
_SPANS_SCHEMA = "array<struct<kind: string, start: long, end: long, score: double>>"


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    score: float


def _iter_valid_matches(recognizer: Recognizer, text: str) -> Iterator[tuple[int, int]]:
    """Yield valid match offsets. If the pattern can overmatch, trim trailing words until valid."""
    position = 0
    while match := recognizer.pattern.search(text, position):
        (start, position), span = match.span(), match[0]
        while span and not recognizer.confirm(span):
            span = span.rpartition(" ")[0] if recognizer.overreaches else ""
        if recognizer.overreaches:
            position = start + max(len(span), 1)
        if span:
            yield start, start + len(span)


def _iter_scored_spans(recognizer: Recognizer, text: str) -> Iterator[Span]:
    for start, end in _iter_valid_matches(recognizer, text):
        left_context = text[max(0, start - CONTEXT_CHARACTERS) : start]
        nearby_words = set(
            _WORD_PATTERN.findall(
                f"{left_context} {text[end : end + CONTEXT_CHARACTERS]}".lower()
            )
        )
        context_sign = bool(nearby_words & recognizer.context) - bool(
            nearby_words & NEGATIVE_CONTEXT_WORDS
        )
        score = min(1.0, max(0.0, recognizer.score + CONTEXT_WEIGHT * context_sign))
        yield Span(recognizer.kind, start, end, round(score, 2))


def find_spans(text: str, min_score: float = 0.5) -> list[Span]:
    """Return spans sorted by start, then recognizer order.

    Only base kinds may be nested inside an earlier span.
    """
    candidates = [
        span
        for recognizer in RECOGNIZERS
        for span in _iter_scored_spans(recognizer, text)
    ]
    spans, max_end = [], 0
    for span in sorted(candidates, key=lambda span: span.start):
        if span.kind in BASE_KINDS or (span.score >= min_score and span.end > max_end):
            spans.append(span)
            max_end = max(max_end, span.end)
    return spans


def _redact_text(text: str, min_score: float) -> str:
    parts, max_end = [], 0
    for span in find_spans(text, min_score):
        if span.start >= max_end:
            parts += [text[max_end : span.start], f"[{span.kind.upper()}]"]
        max_end = max(max_end, span.end)
    return "".join([*parts, text[max_end:]])


def _apply_with_prefilter(
    texts: pa.Array, func: Callable[[str], object], default: object
) -> list:
    results = [default] * len(texts)
    for row in np.flatnonzero(pc.match_substring_regex(texts, _PREFILTER_PATTERN)):
        results[row] = func(texts[row].as_py())
    return results


def find_personal_data(docs: DataFrame, min_score: float = 0.5) -> DataFrame:
    """Add a ``spans`` column with the ``kind, start, end, score`` of each PII match in ``text``.

    Offsets are zero-based code point positions, end exclusive. Null and empty texts have no spans.
    Long texts are scanned in full, in linear time and with memory a few times their size. Rows are
    processed independently, regardless of their other columns. An existing ``spans`` column is
    replaced. An empty input returns an empty DataFrame.
    """

    def detect_batches(batches):
        for texts in batches:
            yield {
                "spans": _apply_with_prefilter(
                    texts, lambda text: find_spans(text, min_score), []
                )
            }

    return with_computed_columns(
        docs, text_or_empty("text"), f"spans {_SPANS_SCHEMA}", detect_batches
    )


def redact_personal_data(docs: DataFrame, min_score: float = 0.5) -> DataFrame:
    """Replace each ``find_personal_data`` span in ``text`` with a placeholder such as ``[EMAIL]``.

    Overlapping spans share one placeholder. Texts without spans (including nulls), all other columns
    and the row count are unchanged, even for an empty input. Long texts are scanned in full.
    """

    def redact_batches(batches):
        for texts in batches:
            yield {
                "redacted": _apply_with_prefilter(
                    texts, lambda text: _redact_text(text, min_score), None
                )
            }

    nested_df = docs.select(struct("*").alias("row"))
    nested_df = with_computed_columns(
        nested_df, text_or_empty("row.text"), "redacted string", redact_batches
    )
    redacted_row = col("row").withField("text", coalesce("redacted", "row.text"))
    return nested_df.select(redacted_row.alias("row")).select("row.*")
