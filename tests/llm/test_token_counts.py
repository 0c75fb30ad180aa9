"""Tests for the compiled transducer's token counts, using SentencePiece as a reference."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer

from termloom.llm import piece_model as kinds
from termloom.llm import queries, token_counts
from termloom.llm.token_counts import StateMaps, TokenCounter, count_tokens, prefix_scan
from termloom.llm.transducer import Vocabulary
from tests.llm.corpora import make_edge_case_docs, generate_text
from tests.llm.test_pieces import build_test_model, texts
from tests.support import assert_same_rows, get_final_plan


@pytest.fixture(scope="module")
def model(spark):
    return queries.load_piece_model(spark)


@pytest.fixture(scope="module")
def vocabulary(model):
    return Vocabulary(model)


@pytest.fixture(scope="module")
def counter(vocabulary):
    return TokenCounter(vocabulary)


@pytest.fixture(scope="module")
def lengths(model):
    reference = model.original()
    return lambda batch: [
        len(ids) for ids in reference.encode([text or "" for text in batch])
    ]


@settings(deadline=None, max_examples=150)
@given(texts | st.lists(st.text(), min_size=1))
def test_counts_match_reference_for_arbitrary_text(counter, lengths, batch):
    assert counter.count(pa.array(batch)).tolist() == lengths(batch)


def test_counts_match_reference_for_shuffled_vocabulary(vocabulary, counter, lengths):
    pieces = [piece.decode() for piece in vocabulary.pieces]
    random.Random(0).shuffle(pieces)
    batch = ["".join(group) for group in itertools.batched(pieces, 12)]
    assert counter.count(pa.array(batch)).tolist() == lengths(batch)


def test_followers_match_pairs_left_unmerged_by_bpe(model, vocabulary):
    reference = model.original(normalizing=False)
    rng = random.Random(1)
    selected_pieces = [
        b" ",
        b"  ",
        b" " * 14,
        b"=",
        b"==",
        b"t",
        b" the",
        b"in",
        b"s",
        b"er",
    ]
    piece_indices = [
        *map(vocabulary.pieces.index, selected_pieces),
        *rng.sample(range(31_000), 60),
    ]
    for first in piece_indices:
        follower_mask = vocabulary.followers(first)
        for second in piece_indices:
            pair = [
                vocabulary.pieces[i].decode().replace(" ", "▁") for i in (first, second)
            ]
            assert follower_mask >> second & 1 == (
                reference.encode_as_pieces("".join(pair)) == pair
            )


@pytest.mark.parametrize("unit", [" ", "=", "x", "ab", " a", "語", "🫠"])
def test_pass_count_is_bounded_for_runs_spanning_many_chunks(
    counter, lengths, monkeypatch, unit
):
    passes, original_run = [], token_counts._run
    monkeypatch.setattr(
        token_counts, "_run", lambda *args: passes.append(1) or original_run(*args)
    )
    batch = [f"{'q' * (n % 3)}{unit * n}" for n in [*range(40), 30_001]]
    assert counter.count(pa.array(batch)).tolist() == lengths(batch)
    assert len(passes) < 70


def test_state_persists_across_small_scans_and_table_resets(vocabulary, lengths):
    batch = [
        "",
        f"{generate_text(1, 400)} 日本語🙂" * 3,
        "",
        "=" * 999,
        "é" * 700,
        "end",
    ]
    counter = TokenCounter(vocabulary, scan_bytes=200, max_states=10)
    assert counter.count(pa.array(batch)).tolist() == lengths(batch)


def test_prefix_scan_matches_sequential_transitions():
    rng, n_chunks = np.random.default_rng(0), 37
    targets, emitted = rng.integers(5, size=(2, n_chunks, 5))
    chunks, states = np.indices(targets.shape)
    columns = (chunks << 32 | states, chunks + 1 << 32 | targets, emitted)
    entries, prefix_counts = prefix_scan(StateMaps(*map(np.ravel, columns)), n_chunks)
    state = total = 0
    for chunk in range(n_chunks):
        assert (entries[chunk], prefix_counts[chunk]) == (5 * chunk + state, total)
        state, total = targets[chunk, state], total + emitted[chunk, state]


def test_counts_pieces_spanning_word_boundaries():
    model = build_test_model(kinds.BPE, more=["c▁a", "sss"])
    batch = ["".join(chars) for chars in itertools.product(" abcs?", repeat=5)]
    expected = [len(ids) for ids in model.original().encode(batch)]
    assert TokenCounter(Vocabulary(model)).count(pa.array(batch)).tolist() == expected


@pytest.mark.parametrize("byte_fallback", [True, False])
@pytest.mark.parametrize(
    "fixed", [[], ["▁▁", "▁▁▁", "▁b", "ca", "cab", "?語", "<turn>", "|"]]
)
def test_counts_user_defined_pieces_and_unknown_character_runs(byte_fallback, fixed):
    special = [(piece, kinds.USER_DEFINED) for piece in fixed]
    model = build_test_model(kinds.BPE, byte_fallback=byte_fallback, special=special)
    fragments = [*" abc?語", "<turn>", ""]
    rng = random.Random(2)
    batch = ["".join(parts) for parts in itertools.product(fragments, repeat=5)]
    batch += [fragment * 1001 for fragment in fragments]
    batch.append(
        "".join(rng.choices([*fragments, *"▁|\0🙂", "<unk>", "<turn", "the"], k=30_000))
    )
    expected = [len(ids) for ids in model.original().encode(batch)]
    counter = TokenCounter(Vocabulary(model), scan_bytes=20_000, max_states=10)
    assert counter.count(pa.array(batch)).tolist() == expected


@pytest.mark.parametrize("rule_name", [None, "nmt_nfkc_cf"])
def test_counts_match_reference_with_normalization(rule_name):
    rules = b""
    flags = ["add_dummy_prefix", "escape_whitespaces", "remove_extra_whitespaces"]
    if rule_name:
        normalizer = SentencePieceNormalizer(
            rule_name=rule_name, **dict.fromkeys(flags, True)
        )
        rules = normalizer.serialized_model_proto()
    model = build_test_model(kinds.BPE, squeeze=True, rules=rules)
    batch = [
        "".join(chars) for chars in itertools.product([*" ▁\taＢbﬁ\x01", ""], repeat=4)
    ]
    expected = [len(ids) for ids in model.original().encode(batch)]
    assert bool(model.character_map) == bool(rule_name)
    assert TokenCounter(Vocabulary(model)).count(pa.array(batch)).tolist() == expected


@pytest.mark.parametrize(
    ("algorithm", "options"),
    [
        (kinds.UNIGRAM, {}),
        (kinds.BPE, {"special": [("th", kinds.UNUSED)]}),
        (kinds.BPE, {"more": ["ax"]}),
        (kinds.BPE, {"more": ["sst", "ss"]}),
    ],
)
def test_rejects_models_that_do_not_support_exact_counts(algorithm, options):
    with pytest.raises(ValueError):
        Vocabulary(build_test_model(algorithm, **options))


@pytest.mark.parametrize("rows", [make_edge_case_docs(), []], ids=["odd", "empty"])
def test_counts_tokens_in_edge_case_rows_without_shuffle(docs_of, model, lengths, rows):
    docs = docs_of(rows).withColumnRenamed("count", "n_tokens")
    counts_df = count_tokens(docs, model)
    expected = zip(rows, lengths([text for _, text in rows]))
    assert counts_df.columns == docs.columns and "Exchange" not in get_final_plan(
        counts_df
    )
    assert_same_rows(
        counts_df.select("doc_id", "row", "n_tokens"),
        [(i, "extra", n) for (i, _), n in expected],
    )


def test_token_lengths_query(spark, tables_of, sample_texts, lengths):
    rows = [*sample_texts, (-1, None), (-2, "a " * 4095), (-3, "a " * 4096)]
    expected = [
        (doc_id, len((text or "").encode()), n, n > 4096)
        for (doc_id, text), n in zip(rows, lengths([text for _, text in rows]))
    ]
    assert [row[3] for row in expected[-2:]] == [False, True]
    assert_same_rows(queries.token_lengths(spark, tables_of(rows)), expected)
