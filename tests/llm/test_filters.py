"""Tests for PII detection and quality filters. All addresses, numbers and secrets are synthetic."""

from __future__ import annotations

import base64
import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st

from termloom.llm import queries
from termloom.llm.bands import fit_bands, interpolate_limits
from termloom.llm.personal_data import (
    BASE_KINDS,
    find_personal_data,
    redact_personal_data,
    find_spans,
)
from tests.llm.corpora import make_edge_case_docs, generate_text, split_words
from tests.support import assert_same_rows, collect_rows


def passes_luhn(digits):
    doubled = "".join(str(int(d) * (1 + i % 2)) for i, d in enumerate(reversed(digits)))
    return sum(map(int, doubled)) % 10 == 0


REFERENCE_RULES = {
    "email": (
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        lambda span, digits: True,
    ),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda span, digits: max(map(int, span.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda span, digits: 12 <= len(digits) <= 19 and passes_luhn(digits),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda span, digits: 9 <= len(digits) <= 15,
    ),
}


def find_reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]
    return sorted(spans, key=lambda span: span[1])


TEXT_FRAGMENTS = [
    *"a@.+- (é0%",
    "b.c",
    "x@y.z",
    "1.2.3",
    "256",
    "4111 1111",
    "0" * 6,
    "+49 30",
    "🙂",
]


@settings(deadline=None, max_examples=1500)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join))
def test_base_spans_match_reference_patterns(text):
    assert [
        span[:3] for span in find_spans(text) if span.kind in BASE_KINDS
    ] == find_reference_spans(text)


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("pay DE89 3704 0044 0532 0130 00 now", [("iban", 0.85)]),
        ("IBAN GB82WEST12345698765432", [("iban", 1.0)]),
        ("IBAN GB82WEST12345698765433", []),
        ("4111 1111 1111 1111", [("card", 0.7)]),
        ("Visa 4111 1111 1111 1111", [("card", 1.0)]),
        ("Visa 4111 1111 1111 1112", []),
        ("4111111111111111 12 2031", [("embedded_card", 0.55)]),
        ("order 4111111111111111 12 2031", []),
        ("version 1.2.3.4", [("ip", 0.25)]),
        ("from 2001:db8::8a2e:370:7334 at 12:30:45", [("ipv6", 0.6)]),
        ("555-010-4477", []),
        ("call 555-010-4477", [("local_phone", 0.65)]),
        ("SSN: 123-45-6789, not 000-45-6789", [("ssn", 0.75)]),
        ('token = "0123456789abcdef0123456789abcdef"', [("secret", 0.65)]),
        ("commit 0123456789abcdef0123456789abcdef", []),
        ("the key is in /home/someone/projects/library/settings", []),
        ("password: xxxxxxxxxxxxxxxxxxxxxxxx", []),
    ],
)
def test_detection_and_scores_use_checksums_and_context(text, expected):
    assert [(span.kind, span.score) for span in find_spans(text)] == expected


@pytest.mark.parametrize(
    ("before", "number", "after"),
    [
        ("", "BE68 5390 0754 7034", " BANK 2031"),
        ("", "BE68 5390 0754 7034", " 26 EUR"),
        ("RM12 ", "DE89 3704 0044 0532 0130 00", ""),
        ("", "MU17 BOMM 0101 1010 3030 0200 000M UR", ""),
        ("2031 ", "4111 1111 1111 1111", " 0427"),
        ("", "3782 822463 10005", " 12 2031"),
    ],
)
def test_detects_checksummed_numbers_with_adjacent_tokens(before, number, after):
    text = before + number + after
    assert [text[span.start : span.end] for span in find_spans(text)] == [number]


SEEDED_SPAN_CASES = [
    (
        "store_secret_access_key = ",
        "secret",
        "madeUp/Qz7vKx+pLm2/RtY8wNcB4hJdFs6GeUa1o",
    ),
    ("secret key: ", "secret", "qHvTzKmWpXbRnLcYdJsFgAeU"),
    ('{"accessToken":"', "secret", "bWFkZSB1cCBmb3IgdGhlIHRlc3Q="),
    ("bearer ", "secret", "0123456789abcdef0123456789abcdef"),
    ("é🙂 ", "iban", "GB82WEST12345698765432"),
    ("from ", "ipv6", "2001:db8::8a2e:370:7334"),
    ("call ", "local_phone", "555-010-4477"),
    ("SSN ", "ssn", "123-45-6789"),
    ("to ", "email", "ann@example.org"),
]


def test_seeded_spans_have_correct_offsets(spark, tables_of):
    rng, rows, expected = random.Random(0), [], []
    for doc_id, cases in enumerate(
        [
            *zip(SEEDED_SPAN_CASES),
            *(rng.sample(SEEDED_SPAN_CASES, 5) for _ in range(20)),
        ]
    ):
        text, spans = generate_text(doc_id, 20), []
        for prefix, kind, value in cases:
            text += f" {prefix}"
            spans.append(f"{kind}:{len(text)}:{len(text) + len(value)}")
            text += f"{value}; {generate_text(rng.random(), 20)}"
        rows.append((doc_id, text))
        expected.append((doc_id, ",".join(spans)))
    spans_df = queries.personal_data_spans(spark, tables_of(rows))
    assert_same_rows(spans_df.select("doc_id", "spans"), expected)


@pytest.mark.parametrize(
    "unit", ["key=", "a", "7", "1.", "1 ", "a@", "a.", "+1", "f:", "1234 "]
)
def test_long_repetitive_text_is_fully_scanned(unit):
    assert find_spans(unit * 100_000 + "; ann@example.org")[-1].kind == "email"


def test_redaction_changes_only_detected_spans(docs_of):
    pii_row = (20, "🙂 ann@example.org, +1 (555) 010-4477 or 10.0.0.1@host.example.")
    docs_df = docs_of([*make_edge_case_docs(), pii_row, pii_row])
    redacted_df = redact_personal_data(docs_df)
    assert redacted_df.columns == docs_df.columns
    expected = [*make_edge_case_docs(), *[(20, "🙂 [EMAIL], [PHONE] or [EMAIL].")] * 2]
    assert_same_rows(
        redacted_df.select("doc_id", "text", "row"), [(*r, "extra") for r in expected]
    )
    spans_df = (
        find_personal_data(docs_df)
        .filter("size(spans) > 0")
        .select("doc_id", "spans.start")
    )
    assert collect_rows(spans_df) == [(20, (2, 19, 40, 40))] * 2


def test_personal_data_query(spark, tables_of, sample_texts):
    rows = [
        *sample_texts,
        (-1, None),
        (-2, "é 10.0.0.1@a.b call 555-010-4477 +000000000000"),
    ]
    expected = []
    for doc_id, text in rows:
        kind_counts = Counter(kind for kind, _, _ in find_reference_spans(text))
        base_spans, all_spans = (
            ",".join(f"{kind}:{start}:{end}" for kind, start, end, *_ in spans)
            for spans in (find_reference_spans(text), find_spans(text or ""))
        )
        digest = hashlib.sha256(base_spans.encode()).hexdigest()
        expected.append(
            (
                doc_id,
                *(kind_counts[kind] for kind in REFERENCE_RULES),
                digest,
                all_spans,
            )
        )
    assert_same_rows(queries.personal_data_spans(spark, tables_of(rows)), expected)


def compute_expected_text_stats(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + i
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for i in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 2 * len(repeated_positions) > len(words),
    )


def test_fitted_bands_match_quantiles_at_each_length():
    rng = np.random.default_rng(0)
    log2_lengths = rng.uniform(8, 14, 60_000).round(1)
    ratios = (
        1
        - log2_lengths / 25
        + rng.normal(size=len(log2_lengths)) * (16 - log2_lengths) / 400
    )
    bands = fit_bands(log2_lengths, ratios, np.ones(len(ratios)), (0.0228, 0.8413))
    log2_grid = np.arange(9, 14)
    for limits, z_score in zip(interpolate_limits(bands, 2**log2_grid), (-2, 1)):
        assert limits == pytest.approx(
            1 - log2_grid / 25 + z_score * (16 - log2_grid) / 400, abs=0.002
        )
    (lower_short, lower_longest, lower_extrapolated), upper_limits = interpolate_limits(
        bands, np.array([2**6, 2**14, 2**17])
    )
    assert (
        lower_extrapolated < lower_longest - 3 / 25 + 0.04
        and upper_limits[0] > 1 - 6 / 25 > lower_short
    )
