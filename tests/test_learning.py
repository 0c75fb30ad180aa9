"""Validate model output against held-out labels, known synthetic structure or exact linear algebra."""

import math
import random
from collections import Counter, defaultdict
from itertools import accumulate, pairwise

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from termloom.learning import (
    categories,
    clustering,
    search_ranking,
    topics,
)
from termloom.operators.features import unit_vectors
from termloom.operators.scoring import score_counts
from termloom.operators.terms import count_terms
from termloom.plans import indexing
from termloom.sources.tables import SCHEMAS, Tables
from termloom.workspace import materialize
from tests import brute_force
from tests.support import (
    assert_same_rows,
    create_df,
    parametrize_larger_and_awkward,
    collect_rows,
)


@pytest.fixture
def themed_corpus(corpus_of):
    """Return 60 documents, each sampled from one of three topic vocabularies plus shared stop words."""
    rng = random.Random(7)
    rows = []
    for doc_index in range(60):
        topic = "abc"[doc_index % 3]
        vocabulary = [f"{topic}{i}" for i in range(12)] + ["the", "of", "and"]
        rows.append((f"{topic}-{doc_index}", " ".join(rng.choices(vocabulary, k=40))))
    return materialize(corpus_of(*rows))


def _compute_centroid_similarities(cosines, cluster_ids):
    membership = np.eye(8)[cluster_ids]
    dot_products = cosines @ membership
    return dot_products / np.sqrt((dot_products * membership).sum(axis=0))


@pytest.mark.parametrize(("n_distinct", "n_clusters"), [(8, 8), (1, None)])
def test_no_empty_clusters_given_enough_distinct_vectors(
    corpus_of, n_distinct, n_clusters
):
    corpus_df = corpus_of(*((f"d{i}", f"w{i % n_distinct}") for i in range(10)))
    vectors_df = unit_vectors(count_terms(corpus_df), 100)
    rows = collect_rows(clustering.cluster_documents(vectors_df, warm_up=1))
    assert len(rows) == 10
    if n_clusters:
        assert len({cluster for _, cluster, _ in rows}) == n_clusters
    else:
        assert [similarity for _, _, similarity in rows] == pytest.approx([1.0] * 10)


def test_topic_model_recovers_synthetic_topics(themed_corpus):
    model = topics.fit_topic_model(count_terms(themed_corpus), k=3)
    top_term_prefixes = defaultdict(set)
    dominant_topics = {}
    for kind, topic, name, weight in sorted(
        collect_rows(model.overview()), key=lambda row: row[3]
    ):
        if kind == "term":
            top_term_prefixes[topic].add(name[0])
        else:
            dominant_topics[name] = topic
    assert sorted(map(sorted, top_term_prefixes.values())) == [["a"], ["b"], ["c"]]
    assert len(dominant_topics) == 60
    assert all(
        top_term_prefixes[topic] == {doc[0]} for doc, topic in dominant_topics.items()
    )
    assert_same_rows(
        model.terms.groupBy("topic").sum("weight"), [(0, 1.0), (1, 1.0), (2, 1.0)]
    )


def test_no_predictions_without_training_documents(spark, counts_of, output):
    counts_df = counts_of(("a", "oar", 1), ("b", "sail", 2))
    labels_df = create_df(
        spark, SCHEMAS["doc_labels"], [("a", "sea", True), ("gone", "sea", False)]
    )
    categories.train_classifier(counts_df, labels_df, 10, output)
    assert collect_rows(categories.classify(counts_df, output)) == []
    assert collect_rows(categories.naive_bayes(counts_df, labels_df)) == []
    assert (
        collect_rows(
            categories.propagate_categories(score_counts(counts_df, 10), labels_df, 1)
        )
        == []
    )


def test_saved_classifier_labels_unseen_documents(spark, corpus_of, output):
    train_df = corpus_of(("a", "oar sail"), ("b", "sail mast"), ("c", "plough seed"))
    labels_df = spark.createDataFrame(
        [("a", "sea", False), ("b", "sea", False), ("c", "farm", False)],
        "doc string, category string, holdout boolean",
    )
    categories.train_classifier(count_terms(train_df), labels_df, 10, output)
    unseen_df = corpus_of(
        ("clear", "seed"), ("mixed", "seed seed sail"), ("strange", "unheard")
    )
    predictions = {
        row[0]: row[1:]
        for row in collect_rows(categories.classify(count_terms(unseen_df), output))
    }
    assert predictions["clear"] == ("farm", 1.0)
    assert predictions["mixed"][0] == "farm" and 0 < predictions["mixed"][1] < 1
    assert predictions["strange"] == ("sea", 0.0)


def test_classifiers_support_many_categories(spark, corpus_of, output):
    rng = random.Random(1)
    train_texts = {
        f"d{i}": f"w{i} " * rng.randint(1, 3) + f"s{i % 40}" for i in range(1700)
    }
    train_labels = {f"d{i}": f"c{i % 1500}" for i in range(1700)}
    test_texts = {
        "own": "w7 w7 s7",
        "weak": "s39",
        "spread": "s1 s2 s3 s4",
        "strange": "unheard",
    }
    counts_df = materialize(
        count_terms(corpus_of(*train_texts.items(), *test_texts.items()))
    )
    labels_df = create_df(
        spark, SCHEMAS["doc_labels"], [(*pair, False) for pair in train_labels.items()]
    )

    category_sizes = Counter(train_labels.values())
    term_counts = brute_force.count(
        (train_labels[doc], text) for doc, text in train_texts.items()
    )
    token_totals = brute_force.totals(term_counts, 0)
    vocab = brute_force.totals(term_counts, 1)

    def score_category(category, text):
        words = [word for word in text.split() if word in vocab]
        denominator = token_totals[category] + len(vocab)
        likelihood = math.prod(
            (term_counts[category, word] + 1) / denominator for word in words
        )
        score = math.log(category_sizes[category] / 1700 * likelihood)
        return -round(score, 6), category, score

    expected = [
        (doc, *min(score_category(c, text) for c in category_sizes)[1:])
        for doc, text in test_texts.items()
    ]
    assert_same_rows(categories.naive_bayes(counts_df, labels_df), expected)

    categories.train_classifier(counts_df, labels_df, 2000, output)
    predictions = dict(
        collect_rows(categories.classify(counts_df, output).select("doc", "category"))
    )
    assert train_labels.items() <= predictions.items()
    assert (predictions["own"], predictions["strange"]) == ("c7", "c0")

    scores = brute_force.score(
        brute_force.count([*train_texts.items(), *test_texts.items()]), 2000
    )
    doc_scores = {doc: s for (doc, term), s in scores.items() if term == "s39"}
    category_weights = Counter()
    for doc in doc_scores.keys() & train_labels.keys():
        category_weights[train_labels[doc]] += doc_scores[doc] / sum(
            doc_scores.values()
        )
    propagated_df = categories.propagate_categories(
        score_counts(counts_df, 2000), labels_df, 1
    )
    assert_same_rows(
        propagated_df.filter("doc = 'weak'").drop("doc"), category_weights.items()
    )


def _compute_gap_encoding_cost(counts, doc_ids):
    posting_lists = defaultdict(list)
    for doc, term in counts:
        posting_lists[term].append(doc_ids[doc])
    return sum(
        math.log2(b - a)
        for postings in posting_lists.values()
        for a, b in pairwise(sorted(postings))
    )


@parametrize_larger_and_awkward
def test_renumbering_reduces_gap_encoding_cost(spark, data_dir, output):
    counts = brute_force.load(data_dir).counts
    docs, old_ids, new_ids = zip(
        *sorted(collect_rows(indexing.renumber_documents(spark, data_dir, output)))
    )
    assert list(docs) == sorted({doc for doc, _ in counts})
    assert list(old_ids) == sorted(new_ids) == list(range(1, len(docs) + 1))
    costs = [
        _compute_gap_encoding_cost(counts, dict(zip(docs, ids)))
        for ids in (old_ids, new_ids)
    ]
    assert costs[1] <= costs[0] * (0.87 if len(docs) >= 400 else 1)
    assert_same_rows(spark.read.parquet(f"{output}/costs"), [costs])
    new_id_by_doc = dict(zip(docs, new_ids))
    postings = [(term, new_id_by_doc[doc], n) for (doc, term), n in counts.items()]
    assert_same_rows(spark.read.parquet(f"{output}/postings"), postings)


def test_holdout_labels_do_not_leak_into_ranking_model(spark, awkward_dir):
    tables = Tables(spark, awkward_dir)
    requests_df = tables.read("search_requests")
    labels_df = tables.read("relevance_labels")
    flipped_grade = when(col("holdout"), 2 - col("grade")).otherwise(col("grade"))
    flipped_labels_df = labels_df.join(requests_df, "query_id").select(
        "query_id", "doc", flipped_grade.alias("grade")
    )
    expected = collect_rows(
        search_ranking.predict_relevance(tables.corpus(), requests_df, labels_df, 170)
    )
    assert {row[1] for row in expected} == {"a.txt", "b.txt", "gone.txt", "blank.txt"}
    assert all(0 <= row[2] <= 1 for row in expected)
    result_df = search_ranking.predict_relevance(
        tables.corpus(), requests_df, flipped_labels_df, 170
    )
    assert_same_rows(result_df, expected)
