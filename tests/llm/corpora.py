"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
CONFLICTING_COLUMN_NAMES = (
    "block cell copies count fingerprint id ids kept key n root row score shard size spans target "
    "weight _salt"
).split()

_SYLLABLES = (
    "an ber co da el fi gu ha in jo ka lu mé no or pi qua re st th ün ve".split()
)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def make_edge_case_docs() -> list[tuple]:
    """Return null, empty, blank, repetitive and very long texts, plus null, extreme and duplicate IDs."""
    shared_text = generate_text(1, 60)
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\v\f "),
        (4, "One"),
        (5, "ONE two"),
        (6, f"{generate_text(2, 30)} {shared_text}\n{generate_text(3, 30)}"),
        (7, shared_text),
        (7, shared_text),
        (7, f"{generate_text(4, 25)} {generate_text(2, 30)}"),
        (8, "  " + shared_text.replace(" ", " \n\t") + "\n"),
        (9, "la " * 400),
        (10, "la " * 90 + "\0" * 200),
        (11, "\0" * 120 + " 日本語 テキスト 🙂 " * 30),
        (12, f"{generate_text(5, 30_000)} {shared_text} {generate_text(5, 300)}"),
        (13, "x" * 20_000),
        (None, f"{shared_text} {generate_text(6, 40)}"),
        (None, None),
        (-(2**63), generate_text(3, 30)),
        (2**62, generate_text(6, 40)),
    ]


def make_overlapping_docs(seed: int, n_docs: int) -> list[tuple]:
    """Generate documents that mix overlapping spans of a shared text with random words."""
    rng = random.Random(seed)
    shared_words = generate_text(seed, 400).split()

    def generate_segment():
        start = rng.randrange(len(shared_words))
        filler = generate_text(rng.random(), rng.randint(0, 12))
        return " ".join([*shared_words[start : start + rng.randint(1, 45)], filler])

    ids = rng.sample(range(10 * n_docs), n_docs)
    return [
        (i, " ".join(generate_segment() for _ in range(rng.randint(0, 5)))) for i in ids
    ]


def components(nodes, has_edge) -> dict:
    """Map each node to its connected component by checking all pairs."""
    component_by_node = {node: {node} for node in nodes}
    for src in component_by_node:
        for dst in component_by_node:
            if component_by_node[src] is not component_by_node[dst] and has_edge(
                src, dst
            ):
                merged = component_by_node[src] | component_by_node[dst]
                component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node
