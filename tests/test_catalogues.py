"""Tests for sections and subject headings, checked against brute-force windows and subsets."""

import math
import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from termloom.operators import sections, subjects
from termloom.plans import catalogues
from tests import brute_force
from tests.support import assert_same_rows, create_df, collect_rows

LINES_SCHEMA = "doc string, line_no bigint, text string"
KEYWORDS_SCHEMA = "doc string, term string"


def make_sample_lines():
    """Build rows for a six-chapter document, a periodic text, short files and zero-weight lines."""
    rng = random.Random(0)
    chapter_lines = [
        " ".join(
            rng.choices(
                [*(f"{topic}{i}" for i in range(9)), "the"], k=rng.randint(0, 6)
            )
        )
        for topic in "abcade"
        for _ in range(rng.randint(9, 30))
    ]
    lines_by_doc = {
        "volume": [*chapter_lines, "a1 " * 30_000, None, *chapter_lines[:9]],
        "periodic": [f"w{i % 11}" for i in range(50)],
        "weightless": ["the"] * 12,
        "just enough": [*"the x x x y y y y".split()],
        "too short": [*"the x x x y y y".split()],
        "blank": [None, " "],
    }
    return [
        (doc, 3 * i - 9, text)
        for doc, lines in lines_by_doc.items()
        for i, text in enumerate(lines)
    ]


def compute_expected_sections(rows, n_docs, window):
    doc_freqs = Counter(
        term for _, term in brute_force.count((doc, text) for doc, _, text in rows)
    )

    def cosine_similarity(*blocks):
        counts = [
            Counter(w for line in block for w in brute_force.words(line[2]))
            for block in blocks
        ]
        terms = sorted(counts[0] | counts[1])
        a, b = (
            [tf[t] * math.log10(n_docs / (doc_freqs[t] + 1)) for t in terms]
            for tf in counts
        )
        return math.sumprod(a, b) / (math.hypot(*a) * math.hypot(*b) or 1)

    for doc in {row[0] for row in rows}:
        lines = sorted(
            row for row in rows if row[0] == doc and brute_force.words(row[2])
        )
        gaps = range(window, len(lines) - window + 1)
        cohesion = {
            i: cosine_similarity(lines[i - window : i], lines[i : i + window])
            for i in gaps
        }
        sort_keys, section_no = {
            i: (round(value, 9), i) for i, value in cohesion.items()
        }, 1
        for i, line in enumerate(lines):
            neighbour_keys = [sort_keys[gap] for gap in gaps if abs(gap - i) <= window]
            is_boundary = (
                i in gaps
                and sort_keys[i] == min(neighbour_keys)
                and sort_keys[i][0] < 0.1
            )
            section_no += is_boundary
            yield *line, section_no, cohesion[i] if is_boundary else None


@pytest.mark.parametrize("stretch_lines", [5, 1024])
def test_sections_match_brute_force(spark, as_if_huge, stretch_lines):
    corpus = create_df(spark, LINES_SCHEMA, make_sample_lines())
    expected = list(compute_expected_sections(make_sample_lines(), 5, 4))
    section_counts = {doc: section_no for doc, _, _, section_no, _ in expected}
    assert section_counts["volume"] >= 6 and (
        section_counts["just enough"],
        section_counts["too short"],
    ) == (2, 1)
    assert_same_rows(
        sections.assign_sections(corpus, 5, 4, stretch_lines=stretch_lines), expected
    )


def test_section_postings_sum_to_document_postings(spark, sample_dir, output):
    sections_df = catalogues.document_sections(spark, sample_dir, output)
    postings = spark.read.parquet(f"{output}/postings")
    counts = [(*key, n) for key, n in brute_force.load(sample_dir).counts.items()]
    assert_same_rows(postings.groupBy("doc", "term").sum("n"), counts)
    lengths = collect_rows(sections_df.select("doc", "section_no", "n_tokens"))
    assert_same_rows(postings.groupBy("doc", "section_no").sum("n"), lengths)
    with pytest.raises(FileExistsError):
        catalogues.document_sections(spark, sample_dir, output)


def test_headings_match_closed_frequent_itemsets(spark, as_if_huge):
    rng = random.Random(1)
    vocabulary = [*"abcdefghijklmn", "\N{FULLWIDTH TILDE}", "\N{GRINNING FACE}"]
    keywords = {
        f"doc {i}": {*rng.sample(vocabulary, rng.randint(0, 9)), f"own{i}"}
        for i in range(40)
    }
    keywords |= {f"copy {i}": set(vocabulary[:10]) for i in range(20)}
    keywords |= {
        "twin 1": {"x", "y"},
        "twin 2": {"x", "y"},
        "x only": {"x"},
        "y only": {"y"},
    }
    docs_by_itemset = defaultdict(list)
    for doc, terms in keywords.items():
        for size in range(2, len(terms) + 1):
            for itemset in combinations(sorted(terms), size):
                docs_by_itemset[itemset].append(doc)
    expected = [
        (" ".join(itemset), doc, len(docs))
        for itemset, docs in docs_by_itemset.items()
        if len(docs) >= 3 and set.intersection(*map(keywords.get, docs)) == set(itemset)
        for doc in docs
    ]
    rows = [(doc, term) for doc, terms in keywords.items() for term in terms]
    assert len(expected) > 1000
    assert_same_rows(
        subjects.build_subject_index(create_df(spark, KEYWORDS_SCHEMA, rows)), expected
    )


def test_rejects_too_many_keywords(spark):
    rows = [
        (doc, str(term)) for doc in "abc" for term in range(subjects.MAX_KEYWORDS + 1)
    ]
    with pytest.raises(ValueError, match="17 keywords"):
        subjects.build_subject_index(create_df(spark, KEYWORDS_SCHEMA, rows))
