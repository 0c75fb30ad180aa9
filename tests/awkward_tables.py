"""Small test tables covering edge cases. All rows, including the corrupt ones, are synthetic."""

from __future__ import annotations

import gzip
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from termloom.sources.tables import SCHEMAS
from tests.support import create_arrow_table

BOM = "\N{BYTE ORDER MARK}"
EMOJI = "\N{GRINNING FACE}"
WIDE_TILDE = "\N{FULLWIDTH TILDE}"
LINE_SEPARATOR = "\N{LINE SEPARATOR}"


def _utc_datetime(month: int, day: int, hour: int = 0) -> datetime:
    return datetime(2024, month, day, hour, tzinfo=UTC)


_CORPUS_LINES = [
    ("a.txt", 1, "the cat sat"),
    ("a.txt", 7, " \t"),
    ("a.txt", 2**62, "the cat"),
    ("a.txt", -5, "a a a"),
    ("b.txt", 1, "the dog sat"),
    ("b.txt", 2, "the dog sat"),
    ("copy of b.txt", 1, "sat dog the"),
    ("c.txt", 1, "the cat  dog\tdog\fdog\r\nk:v semi;colon"),
    ("d.txt", 1, 'The the sat,  «Sat» "sat" ... ΟΔΟΣ İz'),
    ("1", 1, "x x the"),
    ("10", 1, "x the"),
    ("2", 1, "x the"),
    ("", 1, "nameless the"),
    (
        "h:1",
        1,
        f"{EMOJI}ab{EMOJI} {WIDE_TILDE} the {BOM}mark v\x0bt nb\xa0sp l{LINE_SEPARATOR}s",
    ),
    ("semi;colon", 1, "the cat only-here"),
    ("tab\tname", 1, "the dog"),
    ("line\nbreak", 1, "the cat"),
    ("null.txt", 1, None),
    ("blank.txt", 1, ""),
    ("unlisted.txt", 1, "the " + "w" * 5000),
    ("near.txt", 1, "cat " + "pad " * 18 + "dog"),
    ("far.txt", 1, "cat " + "pad " * 19 + "dog"),
    *[("huge.txt", 3 * i, f"the w{i % 7} w{i % 3} cat") for i in range(60)],
    *[(f"many-{i}", 1, f"the many u{i} v{i % 40} v{(i + 1) % 40}") for i in range(135)],
    *[(f"twin-{i}", 1, "same old words") for i in range(8)],
]

_UNLISTED_DOCS = {"unlisted.txt"}
_LOADED_DOCS = sorted({row[0] for row in _CORPUS_LINES} - _UNLISTED_DOCS)
_TIMESTAMPS = [
    _utc_datetime(1, 31, 23),
    _utc_datetime(2, 1),
    _utc_datetime(3, 15),
    _utc_datetime(6, 30, 23),
    None,
]

_LATE_TIMESTAMP = _utc_datetime(1, 2) + timedelta(microseconds=1)
_FILE_CHANGES = [
    (1, "a.txt", "put", "the new cat", _utc_datetime(1, 2), _utc_datetime(1, 2)),
    (1, "a.txt", "put", "the new cat", _utc_datetime(1, 2), _utc_datetime(1, 2)),
    (2, "a.txt", "put", "the old cat", _utc_datetime(1, 1), _utc_datetime(1, 9)),
    (3, "b.txt", "delete", "ignored text", _utc_datetime(1, 3), _utc_datetime(1, 3)),
    (4, "b.txt", "put", "revived", None, _utc_datetime(1, 4)),
    (5, "c.txt", "put", "first of a tie", _utc_datetime(1, 5), _utc_datetime(1, 5)),
    (
        6,
        "c.txt",
        "put",
        "second of a tie dog",
        _utc_datetime(1, 5),
        _utc_datetime(1, 5),
    ),
    (7, "d.txt", "put", None, _utc_datetime(1, 6), _utc_datetime(1, 6)),
    (8, "1", "chmod", "ignored", _utc_datetime(1, 7), _utc_datetime(1, 7)),
    (9, "10", None, "ignored", _utc_datetime(1, 7), _utc_datetime(1, 7)),
    (10, "2", "PUT", "ignored", _utc_datetime(1, 7), _utc_datetime(1, 7)),
    (11, "unknown.txt", "delete", None, _utc_datetime(1, 8), _utc_datetime(1, 8)),
    (12, "new.txt", "put", "undated cat dog", None, _utc_datetime(1, 8)),
    (13, "edge.txt", "put", "just in time", _utc_datetime(1, 1), _utc_datetime(1, 2)),
    (14, "edge.txt", "put", "just too late", _utc_datetime(1, 1), _LATE_TIMESTAMP),
    (15, "ahead.txt", "put", "the cat", _utc_datetime(1, 20, 23), _utc_datetime(1, 10)),
    *[
        (
            20 + i,
            "busy.txt",
            "delete" if i % 7 == 6 else "put",
            "the " + "cat " * (i // 3),
        )
        + (_utc_datetime(1, 11, i), _utc_datetime(1, 11, i))
        for i in range(20)
    ],
]

_RAW_FILES = [
    ("a.txt", f"{BOM}x y\r\nz\rx\n".encode()),
    ("b c+%20.txt", b"x\n\n\nx"),
    ("odd [1]{2}*?#=.txt", f"x {BOM}mid l{LINE_SEPARATOR}s\x0bv\x0cf".encode()),
    ("g.txt.gz", gzip.compress(f"{BOM}y\n".encode())),
    ("nothing.gz", gzip.compress(b"")),
    ("notes.bz2", f"{BOM}plain after\r\n\rall\n".encode()),
    ("NOTES.GZ", b"x \xff\n\n"),
    ("a.deflate", b"x"),
    ("void.zst", BOM.encode()),
    ("old;name.txt", b"x only-here"),
    ("tab\tname.txt", b"y"),
    ("invalid.txt", b"ca\xfft \xe2\x82 x"),
    ("empty.txt", b""),
    ("mark-only.txt", BOM.encode()),
    ("blank.txt", b" \t\n"),
    ("newline.txt", b"\n"),
    ("_SUCCESS", b""),
    ("_key=value", b"hidden"),
    (".hidden", b"x\n"),
]

_INDEX_LINES = [
    *[
        (1, line)
        for line in (
            "cat\t1.50\ta:2;b:1;",
            "cat\t1.50\ta:2;b:1;",
            "dog\t1.5\ta:2;h:1:1",
            "the\t9.00\ta:1;a:2;a:1;b:1;;\textra",
            f"{BOM}mark\t1e1\tl{LINE_SEPARATOR}s:007;:3;",
            "bad\t1.00\ta;a:0;a:-1;a:+1;a:1.5;a:x;a:;a: 1;a:2147483648;a:2147483647;a:1;",
            "\t-0.5\t\t",
            "short\t2.25",
            "comma\t1,50\tc:1;",
            "blank\t\tc:1;",
            "point\t1.\tc:1;",
            "trailing\t1.00\n",
            "broken\n\t1.00\tc:1;",
            "alone",
            "alone\t",
            "",
            None,
        )
    ],
    (2, "cat\t3.00\ta:3;"),
    (2, "new\t1.00\tb:0;z:1;"),
    *[
        (-3, f"t{i}\t1.00\tlong:1;" + "".join(f"d{j}:1;" for j in range(i)))
        for i in range(8)
    ],
]

_TERM_IDF_LINES = [
    *[
        (1, line)
        for line in (
            "a\tcat\t2\t0.12493873660829992",
            "a\tcat\t2\t0.12493873660829992",
            "c\tcat\t+1\t0.12493873660829992\t\t",
            "d\tThe\t1\t0.3010299956639812",
            "b\tstale\t1\t-7.2E-5",
            "zero\tup\t1\t0.5",
            "zero\tdown\t-1\t0.5",
            "big\tx\t2147483647\t1",
            "big\ty\t2147483647\t1",
            "\t\t1\t0.3010299956639812",
            "a\tcat\t2147483648\t0.5",
            "a\tcat\t2\t",
            "a\tcat\t2\t0.5\tx",
            "a\tcat\ttwo\t0.5",
            "a\tcat\t2\t0,5",
            "a\tcat\t2\tNaN",
            "a\rb\tcat\t2\t0.5",
            "",
            None,
        )
    ],
    (2**40, "a\tcat\t1\t-9"),
    (2**40, "a\tdog\t1\t1"),
    (3, "nothing sound"),
]

_SEARCH_TEXTS = [
    ("cat", None),
    ("dog cat cat", "sat"),
    ("the cat", ""),
    ("sat the", None),
    ("a a", None),
    ("the", "the"),
    ("the w1 w1 cat", "absent"),
    ("cta", None),
    (f"{EMOJI}ab q", None),
    (".* many", None),
    (None, "cat"),
    (" \t", None),
    ("cat", None),
    ("cat dog", None),
]

ROWS_BY_TABLE = {
    "corpus_lines": _CORPUS_LINES,
    "corpus_entries": [
        *[(doc, False, _TIMESTAMPS[i % 5]) for i, doc in enumerate(_LOADED_DOCS)],
        ("empty.txt", False, _utc_datetime(9, 1)),
        ("_hidden", False, None),
        ("subfolder", True, _utc_datetime(1, 1)),
    ],
    "file_changes": _FILE_CHANGES,
    "raw_files": _RAW_FILES,
    "index_lines": _INDEX_LINES,
    "term_idf_lines": _TERM_IDF_LINES,
    "partial_counts": [
        *[("a", "x", 1), ("a", "x", 1), ("a", "x", 2), ("b", "x", 1), ("a", "k:v", 1)],
        *[("a", "big", 2**31 - 1)] * 3,
        *[("", "", 1), ("a", " two words ", 1), ("a", "x", 0), ("b", "x", -1)],
        *[
            (None, "x", 1),
            ("a", None, 1),
            ("a", "x", None),
            ("a;b", "x", 1),
            ("a", "x\ty", 1),
        ],
    ],
    "search_requests": [
        (i, *texts, i % 3 == 0) for i, texts in enumerate(_SEARCH_TEXTS)
    ],
    "stop_terms": [("cat",), ("cat",), (None,), ("",), (" dog",), ("Sat",)],
    "doc_labels": [
        *[("a.txt", "pets", False), ("b.txt", "pets", False), ("c.txt", "pets", True)],
        *[("1", "", False), ("10", None, False), ("2", "only held out", True)],
        *[("gone.txt", "lost", False), ("null.txt", "wordless", False)],
        *[(f"many-{i}", "many", i % 4 == 0) for i in range(20)],
    ],
    "relevance_labels": [
        *[
            (0, "a.txt", 2),
            (0, "a.txt", 0),
            (0, "b.txt", -1),
            (0, "gone.txt", 1),
            (0, "1", None),
        ],
        *[
            (1, "c.txt", 2),
            (1, "b.txt", 0),
            (2, "b.txt", 0),
            (4, "a.txt", None),
            (99, "a.txt", 2),
        ],
        *[(10, "a.txt", 1), (9, "blank.txt", 0)],
        *[(5, f"many-{i}", i % 3) for i in range(15)],
    ],
    "search_moments": [
        *[
            (0, _utc_datetime(1, 2)),
            (0, _utc_datetime(1, 2)),
            (0, _utc_datetime(1, 2) - timedelta(microseconds=1)),
            (0, None),
        ],
        *[
            (1, _utc_datetime(2, 1)),
            (5, _utc_datetime(2, 1)),
            (10, _utc_datetime(2, 1)),
            (99, _utc_datetime(2, 1)),
        ],
        *[(2, _utc_datetime(1, 11, hour)) for hour in (0, 5, 6, 7, 23)],
        *[(2, _utc_datetime(2, 1)), (2, _utc_datetime(1, 1) - timedelta(days=1))],
    ],
    "gap_docs": [
        (1, 1, "a"),
        (1, 3, "c;"),
        (1, 203, "far"),
        (2, 1, "other"),
        (2, 2**63 - 1, "z"),
    ],
    "gap_index": [
        (
            run_id,
            term,
            doc_freq,
            None if encoded_hex is None else bytes.fromhex(encoded_hex),
        )
        for run_id, term, doc_freq, encoded_hex in [
            *[(1, "cat", 2, "0301C80102")] * 2,
            *[(2, "cat", 1, "0105"), (1, "padded", 1, "81008100"), (1, "none", 0, "")],
            *[
                (2, "greatest", 1, f"{'FF' * 8}7F" * 2),
                (1, "overlong", 1, f"81{'80' * 8}0001"),
            ],
            *[
                (1, None, 1, "0101"),
                (1, "no df", None, "0101"),
                (1, "no list", 1, None),
            ],
            *[
                (1, "cut", 1, "0181"),
                (1, "zero gap", 2, "01010001"),
                (1, "zero n", 1, "018000"),
            ],
            *[
                (1, "odd", 1, "010102"),
                (1, "short", 2, "0101"),
                (1, "minus", 1 - 2**63, "0101"),
            ],
            *[(1, "unnamed", 2, "01010101"), (3, "no run", 1, "0101")],
            (2, "wraps", 3, f"{'FF' * 8}7F01" * 2 + "0301"),
        ]
    ],
    "posting_segments": [
        *[
            (1, "a", _utc_datetime(1, 2), 1, "cat", 1),
            (10, "a", _utc_datetime(1, 2), 1, "cat", 3),
        ],
        *[
            (1, "a", _utc_datetime(1, 2), 1, None, None),
            (1, "a", _utc_datetime(1, 2), 1, "zero", 0),
        ],
        *[
            (2, "a", _utc_datetime(1, 1), 9, "late", 1),
            (2, "a", None, 10, "undated", 1),
        ],
        *[
            (-4, "gone", _utc_datetime(1, 5), 2, None, None),
            (10, "gone", _utc_datetime(1, 4), 3, "back", 1),
        ],
        *[(1, "tie", None, 4, "first", 1), (2, "tie", None, 5, "second", 2)],
        *[
            (2, "void", _utc_datetime(1, 1), 6, "x", None),
            (2, "void", _utc_datetime(1, 1), 6, None, 7),
        ],
    ],
    "documents": [
        (1, "x x the", "en", "web"),
        (2, "x the", "en", "web"),
        (10, "x the", None, "book"),
        (11, "y the", None, None),
        (12, None, "de", "mute"),
        (13, " ", "en", ""),
        *[(100 + i, f"the w{i % 5}", "en", "web") for i in range(12)],
    ],
}


def write(data_dir: Path, rows_by_table: dict[str, list[tuple]]) -> str:
    """Write every table to ``data_dir``. Tables missing from ``rows_by_table`` are empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            create_arrow_table(schema, rows_by_table.get(name, [])),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)
