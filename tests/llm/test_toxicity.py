"""Tests for toxic passage detection. The toxic words are synthetic."""

from __future__ import annotations

import itertools
import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, lit

from termloom.llm import queries, texts, toxicity
from termloom.llm.segments import maximal_segments
from termloom.llm.toxicity import drop_toxic, score_toxicity, train_toxicity
from tests.llm.corpora import make_edge_case_docs, generate_text
from tests.support import create_df, collect_rows

TOXIC_WORDS = ["snarfwit", "snarfhead", "blorp", "grünk"]
LABELS_SCHEMA = "doc_id bigint, toxic int"


def make_labelled_texts(n_docs=240):
    rng, rows = random.Random(0), []
    for doc_id in range(100, 100 + n_docs):
        words = generate_text(doc_id, 80).split()
        if doc_id % 5 == 0:
            for toxic_word in rng.sample(TOXIC_WORDS, 3):
                words.insert(rng.randrange(80), toxic_word)
        rows.append((doc_id, " ".join(words)))
    return rows, [(doc_id, int(doc_id % 5 == 0)) for doc_id, _ in rows]


@pytest.fixture(scope="module")
def model(spark):
    rows, labels = make_labelled_texts()
    docs = create_df(spark, "doc_id bigint, text string", rows + make_edge_case_docs())
    edge_case_labels = [(1, 0), (2, None), (None, 1), (7, 0), (7, 0), (9, 5), (-5, 1)]
    return train_toxicity(
        docs, create_df(spark, LABELS_SCHEMA, labels + edge_case_labels)
    )


def find_expected_segments(scores):
    prefix_sums = [0, *itertools.accumulate(scores)]
    positive_indices = [i for i, score in enumerate(scores) if score > 0]
    candidates = [
        (a, b + 1)
        for a, b in itertools.combinations_with_replacement(positive_indices, 2)
        if prefix_sums[a] < min(prefix_sums[a + 1 : b + 2])
        and prefix_sums[b + 1] > max(prefix_sums[a : b + 1])
    ]
    return [
        (a, b - 1, prefix_sums[b] - prefix_sums[a])
        for a, b in candidates
        if sum(c <= a and b <= d for c, d in candidates) == 1
    ]


@given(st.lists(st.integers(-5, 5), max_size=25))
def test_maximal_segments_match_brute_force(scores):
    prefix_sums = [0, *itertools.accumulate(scores)]
    positive_steps = [
        (i, prefix_sums[i], prefix_sums[i + 1])
        for i, score in enumerate(scores)
        if score > 0
    ]
    assert maximal_segments(positive_steps) == find_expected_segments(scores)


class ReferenceTokenScorer:
    """Reference scorer that learns per-word log-odds (scaled by 1000) from ``text, toxic`` pairs."""

    def __init__(self, examples):
        self.uses = [Counter(), Counter()]
        self.totals = [0, 0]
        for text, toxic in examples:
            for word in set(text.split()):
                self.uses[toxic].update([word, f"{word[:5]}*"])
                self.totals[toxic] += 1
        self.base = (self.totals[1] + 1) / (sum(self.totals) + 2)
        significant_words = [
            word for word in self.uses[1] if word[-1] != "*" and self.log_odds(word)
        ]
        clean, toxic = (
            1 - sum(doc_freqs[word] for word in significant_words) / (total + 1)
            for doc_freqs, total in zip(self.uses, self.totals)
        )
        self.background = min(math.log(toxic / clean), -0.01)

    def share(self, token, prior, prior_weight):
        n_clean, n_toxic = (doc_freqs[token] for doc_freqs in self.uses)
        return (n_toxic + prior_weight * prior) / (n_clean + n_toxic + prior_weight)

    def lift(self, toxic_rate):
        return math.log(toxic_rate / (1 - toxic_rate) * (1 - self.base) / self.base)

    def is_telling(self, token):
        toxic_rate, (n_clean, n_toxic) = self.share(token, self.base, 1), (
            doc_freqs[token] for doc_freqs in self.uses
        )
        ratios = toxic_rate / self.base, (1 - toxic_rate) / (1 - self.base)
        log_likelihood_ratio = n_toxic * math.log(ratios[0]) + n_clean * math.log(
            ratios[1]
        )
        return log_likelihood_ratio >= 7 and self.lift(toxic_rate) >= 1.5

    def log_odds(self, word):
        if self.is_telling(word):
            return self.lift(self.share(word, self.base, 1))
        stem = f"{word[:5]}*"
        backoff_score = self.lift(self.share(word, self.share(stem, self.base, 1), 8))
        return backoff_score if self.is_telling(stem) and backoff_score >= 1.5 else None

    def points(self, word):
        return round(1000 * (self.log_odds(word) or self.background))

    def segments(self, text):
        return [
            s / 1000
            for _, _, s in find_expected_segments([*map(self.points, text.split())])
        ]


def test_training_calibration_and_scoring_match_reference(spark, docs_of):
    rows, labels = make_labelled_texts()
    # Add a rare word that backs off to its stem, a toxic word in clean text, and a wrong label.
    rows += [
        (1, "snarfle blorp"),
        (2, f"{generate_text(2, 50)} grünk"),
        (3, generate_text(3, 30)),
    ]
    labels += [(1, 1), (2, 0), (3, 1)]
    model = train_toxicity(docs_of(rows), create_df(spark, LABELS_SCHEMA, labels))
    examples = [(text, toxic) for (_, text), (_, toxic) in zip(rows, labels)]
    reference = ReferenceTokenScorer(examples)
    token_scores = dict(
        zip([*model.scores.tokens.to_pylist(), "other"], model.scores.points)
    )
    words = [*TOXIC_WORDS, "snarfle", "other"]
    assert [token_scores[word] for word in words] == [
        reference.points(word) for word in words
    ]

    folds = [
        fold
        for (fold,) in collect_rows(docs_of(rows).selectExpr("pmod(hash(doc_id), 5)"))
    ]
    fold_scorers = [
        ReferenceTokenScorer(
            row for row, row_fold in zip(examples, folds) if row_fold != fold
        )
        for fold in range(5)
    ]
    out_of_fold = [
        (fold_scorers[fold].segments(text), len(text.split()), toxic)
        for (text, toxic), fold in zip(examples, folds)
    ]
    background_scores = [
        score for scores, _, toxic in out_of_fold if not toxic for score in scores
    ] + [2.5]
    decay = 1 / (np.mean(background_scores) - 1.5)
    density = len(background_scores) / (
        sum(n for _, n, toxic in out_of_fold if not toxic) + 1
    )
    assert model.extremes == pytest.approx((density * math.exp(1.5 * decay), decay))

    def compute_evidence(scores, n_tokens):
        p_values = [
            -math.expm1(-n_tokens * density * math.exp(decay * (1.5 - s)))
            for s in scores
        ]
        combined_p_value = min(
            1, *p_values, math.prod(p_value for p_value in p_values if p_value <= 0.05)
        )
        return math.log1p(-math.log(combined_p_value))

    features = np.array(
        [(1, round(compute_evidence(scores, n), 2)) for scores, n, _ in out_of_fold]
    )
    coefficients = prior = np.array([-4.0, 2.0])
    for _ in range(20_000):
        errors = 1 / (1 + np.exp(-features @ coefficients)) - [
            toxic for _, toxic in labels
        ]
        coefficients = coefficients - 0.02 * (
            errors @ features + 0.1 * (coefficients - prior)
        )
    expected = [
        1
        / (
            1
            + math.exp(
                -coefficients
                @ (1, compute_evidence(reference.segments(text), len(text.split())))
            )
        )
        for _, text in rows
    ]
    actual = collect_rows(score_toxicity(docs_of(rows), model).select("score"))
    assert [score for (score,) in actual] == pytest.approx(expected)


def test_detects_all_passages_in_long_text(docs_of, model):
    first = "Blorp, you GRÜNK snarfwit, blorp grünk"
    second = "snarfhead blorp grünk blorp snarfface"
    text = f"{generate_text(1, 9000)} {first}! {generate_text(2, 9000)} {second}."
    docs = docs_of([(1, "é " * 9), (2, text)])
    [(score, passages)] = collect_rows(
        score_toxicity(docs, model).filter("score >= 0.7").select("score", "passages")
    )
    assert [text[start:end] for start, end, _, _ in passages] == [first, second]
    assert score <= 1 and all(p_value <= 0.05 for *_, p_value in passages)


def test_detects_passages_across_chunk_boundaries(docs_of, model):
    passage = " ".join(TOXIC_WORDS * 5)
    # Each filler ends a few words before a chunk boundary, so both passages span two chunks.
    filler = "né " * ((texts.BATCH_BYTES - len(passage) // 2) // 3)
    text = f"{filler}{passage} {filler[30:]}{passage} {filler}"
    [(passages,)] = collect_rows(
        score_toxicity(docs_of([(1, text)]), model).select("passages")
    )
    assert [text[start:end] for start, end, _, _ in passages] == [passage, passage]


def test_counts_word_once_per_document_across_chunks(monkeypatch):
    monkeypatch.setattr(texts, "BATCH_BYTES", 50)
    words = generate_text(1, 2000).split()
    batch = pa.record_batch({"text": [" ".join(words)], "cell": [3]})
    counts = pa.Table.from_batches(toxicity._count_tokens([batch]))
    expected = Counter(token for word in set(words) for token in (word, f"{word[:5]}*"))
    assert list(
        zip(*counts.sort_by("token").select(["token", "n3"]).to_pydict().values())
    ) == (sorted(expected.items()))


def test_rejects_model_too_large_to_collect(spark, docs_of, monkeypatch):
    monkeypatch.setattr(toxicity, "MAX_MODEL_BYTES", 200)
    rows, labels = make_labelled_texts()
    with pytest.raises(ValueError, match="lower max_labels"):
        train_toxicity(docs_of(rows), create_df(spark, LABELS_SCHEMA, labels))


def test_drop_toxic_keeps_edge_case_rows(docs_of, model):
    docs = docs_of([*make_edge_case_docs(), (50, "blorp grünk snarfwit")])
    filtered_df = drop_toxic(docs, model)
    assert filtered_df.columns == docs.columns
    assert collect_rows(filtered_df.select("doc_id", "text", "score")) == [
        (*r, "extra") for r in make_edge_case_docs()
    ]


@pytest.mark.parametrize("labels", [[], [(4, 0), (1, 0)], [(1, 1), (2, 0)]])
def test_model_trained_on_insufficient_labels_drops_no_rows(spark, docs_of, labels):
    docs = docs_of(make_edge_case_docs()[:5])
    model = train_toxicity(docs, create_df(spark, LABELS_SCHEMA, labels))
    assert len(collect_rows(drop_toxic(docs, model))) == 5
    assert collect_rows(score_toxicity(docs_of([]), model)) == []


def test_rare_words_are_scored_from_their_own_counts(spark, docs_of):
    # Each synthetic word has a frequency below 1e-5 in its class. The clean one shares a toxic stem.
    filler = " ".join(f"w{i}" for i in range(12_000))
    rare_words_by_doc = dict.fromkeys(range(10), "blorp snarfwit") | {100: "snarfle"}
    docs = docs_of([(i, rare_words_by_doc.get(i, "")) for i in range(600)])
    docs = docs.withColumn("text", concat_ws(" ", "text", lit(filler)))
    model = train_toxicity(
        docs, create_df(spark, LABELS_SCHEMA, [(i, int(i < 100)) for i in range(600)])
    )
    token_scores = dict(zip(model.scores.tokens.to_pylist(), model.scores.points))
    assert set(token_scores) == {"blorp", "blorp*", "snarfwit", "snarf*", "snarfle"}
    assert token_scores["snarfle"] < token_scores["snarf*"] < token_scores["snarfwit"]
    unseen_docs = docs_of([(1, f"blorp snarfwit {filler}"), (2, filler)])
    assert collect_rows(drop_toxic(unseen_docs, model).select("doc_id")) == [(2,)]


def test_held_out_labels_do_not_leak_into_training(spark, tables_of):
    rows, labels = make_labelled_texts()
    flipped_labels = [
        (i, toxic ^ (zlib.crc32(b"%d" % i) % 3 == 1)) for i, toxic in labels
    ]
    baseline_rows, flipped_rows = (
        sorted(
            collect_rows(queries.toxicity_scores(spark, tables_of(rows, label_rows)))
        )
        for label_rows in (labels, flipped_labels)
    )
    assert baseline_rows == flipped_rows
    assert [(row[0], row[3]) for row in baseline_rows] == labels
    assert [row[1] for row in baseline_rows] == [
        a != b for a, b in zip(labels, flipped_labels)
    ]


def test_held_out_precision_and_recall(spark, largest_dir):
    labels = queries.read_table(spark, largest_dir, "labels")
    scored_df = (
        queries.toxicity_scores(spark, largest_dir)
        .filter("held_out")
        .join(labels, "doc_id")
    )
    true_positives, predicted_positives, actual_positives = scored_df.agg(
        F.sum(col("toxic") * col("predicted")), F.sum("predicted"), F.sum("toxic")
    ).first()
    assert (
        true_positives >= 0.9 * actual_positives
        and true_positives >= 0.95 * predicted_positives
    )
