"""Single-machine reference implementations used to verify the Spark jobs."""

from __future__ import annotations

import gzip
import math
import re
from collections import Counter
from functools import cache, cached_property

import numpy as np
import pyarrow.parquet as pq


def words(text: str | None) -> list[str]:
    return [word for word in re.split("[ \t\n\r\f]", text or "") if word]


def count(lines) -> Counter:
    return Counter((doc, term) for doc, text in lines for term in words(text))


def totals(counts: Counter, key_index: int) -> Counter:
    result = Counter()
    for key, n in counts.items():
        result[key[key_index]] += n
    return result


def score(counts: Counter, n_docs: int) -> dict:
    doc_lengths = totals(counts, 0)
    doc_freqs = Counter(term for _, term in counts)
    return {
        (doc, term): n / doc_lengths[doc] * math.log10(n_docs / (doc_freqs[term] + 1))
        for (doc, term), n in counts.items()
    }


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    row[j] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (left_char != right_char),
                )
            )
    return row[-1]


class InMemoryTables:
    """In-memory view of the Parquet tables in a data directory."""

    def __init__(self, data_dir: str):
        self.data_dir = data_dir

    def table(self, name: str, *columns: str) -> list[tuple]:
        table = pq.read_table(f"{self.data_dir}/{name}.parquet")
        return list(zip(*(table[column].to_pylist() for column in columns)))

    @cached_property
    def lines(self) -> list[tuple]:
        return self.table("corpus_lines", "doc", "text")

    @cached_property
    def n_docs(self) -> int:
        return len(self.table("corpus_entries", "doc"))

    @cached_property
    def counts(self) -> Counter:
        return count(self.lines)

    @cached_property
    def cf(self) -> Counter:
        return totals(self.counts, 1)

    @cached_property
    def df(self) -> Counter:
        return Counter(term for _, term in self.counts)

    @cached_property
    def scores(self) -> dict:
        return score(self.counts, self.n_docs)

    @cached_property
    def searched(self) -> set[str]:
        return {
            term
            for (text,) in self.table("search_requests", "text")
            for term in words(text)
        }

    @cached_property
    def docs(self) -> list[str]:
        """Documents with a non-zero TF-IDF score, in matrix row order."""
        return sorted({doc for (doc, _), value in self.scores.items() if value})

    @cached_property
    def matrix(self) -> np.ndarray:
        doc_index = {doc: i for i, doc in enumerate(self.docs)}
        term_index = {term: i for i, term in enumerate(self.df)}
        matrix = np.zeros((len(doc_index), len(term_index)))
        for (doc, term), value in self.scores.items():
            if value:
                matrix[doc_index[doc], term_index[term]] = value
        return matrix

    @cached_property
    def cosines(self) -> np.ndarray:
        unit_vectors = self.matrix / np.linalg.norm(self.matrix, axis=1, keepdims=True)
        return unit_vectors @ unit_vectors.T

    @cached_property
    def folder_lines(self) -> list[tuple]:
        lines = []
        for doc, content in self.table("raw_files", "doc", "file_bytes"):
            if doc[0] not in "_.":
                content = gzip.decompress(content) if doc.endswith(".gz") else content
                file_lines = re.split(
                    "\r\n|\r|\n", content.decode("utf-8-sig", "replace")
                )
                file_lines = file_lines if file_lines[-1] else file_lines[:-1]
                lines += [(doc, text) for text in file_lines or [None]]
        return lines


load = cache(InMemoryTables)
