"""Document classification with naive Bayes, a centroid classifier and label propagation.

Labels have the columns ``doc, category, holdout``; held-out labels are excluded from training.
Scores and weights are in long format, keyed by ``category``, to support any number of categories.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    expr,
    isnotnull,
    isnull,
    lit,
    log,
    log1p,
    min_by,
    posexplode,
    struct,
    transform,
    try_divide,
    when,
)

from termloom.functions.arrays import one_hot
from termloom.functions.weights import score_sort_key
from termloom.operators.features import l2_normalize
from termloom.operators.matrix import Links
from termloom.operators.ordering import with_global_row_number
from termloom.operators.scoring import attach_idf, inverse_document_frequency
from termloom.operators.skew import salted_join, top_k
from termloom.operators.terms import document_lengths
from termloom.sources.filesystem import validate_output_paths, literal_pattern
from termloom.sources.tables import store_table
from termloom.workspace import materialize, replace_materialized

_TIE_DECIMALS = 6

# Maximum size of a band: a block of categories whose scores are propagated as one vector.
_CATEGORIES_PER_BAND = 16


def _training_labels(labels: DataFrame) -> DataFrame:
    return labels.filter(~col("holdout") & col("category").isNotNull()).select(
        "doc", "category"
    )


def _label_documents(counts: DataFrame, labels: DataFrame) -> DataFrame:
    """Return every document that has terms, with a null ``category`` outside the training set."""
    return materialize(
        document_lengths(counts).join(_training_labels(labels), "doc", "left")
    )


def _split(counts: DataFrame, documents: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``counts`` into training rows, with their ``category``, and unlabelled rows."""
    joined = salted_join(counts, documents, ["doc"], salt_by="term", size="n_terms")
    return joined.filter(isnotnull("category")), joined.filter(isnull("category"))


def _category_stats(documents: DataFrame) -> DataFrame:
    """Return ``category, n_docs, n_tokens`` for each category in the training set."""
    by_category = documents.dropna().groupBy("category")
    return by_category.agg(
        count("*").alias("n_docs"), F.sum("doc_len").alias("n_tokens")
    )


def _category_sort_key(
    params: Column, n_known: Column, evidence: Column | float
) -> Column:
    """Score a category for a document, as a struct whose minimum is the predicted category."""
    score = params.log_prior - n_known * params.log_mass + evidence
    rank = -score_sort_key(score, _TIE_DECIMALS)
    return struct(
        rank.alias("rank"), params.category.alias("category"), score.alias("log_score")
    )


def _fallback_categories(category_params: DataFrame) -> Column:
    """Return an array of the categories that can rank first without sharing a term with a document.

    Among categories with the same document count, these are the first by name and those tied for
    the fewest tokens. ``D`` documents allow at most ``sqrt(2 * D)`` distinct document counts.
    """
    group_minimums = category_params.groupBy("n_docs").agg(
        F.min("genre.log_mass").alias("least"), F.min("category").alias("first")
    )
    has_min_log_mass = col("genre.log_mass") <= col("least") + 10.0**-_TIE_DECIMALS
    return (
        salted_join(category_params, group_minimums, ["n_docs"], salt_by="category")
        .filter(has_min_log_mass | (col("category") == col("first")))
        .groupBy("n_docs", "n_tokens")
        .agg(F.min("genre").alias("genre"))
        .agg(collect_list("genre"))
        .scalar()
    )


def naive_bayes(counts: DataFrame, labels: DataFrame) -> DataFrame:
    """Predict ``doc, category, log_score`` for the documents outside the training set.

    The model is multinomial naive Bayes with add-one smoothing over the training vocabulary.
    Scores equal to six decimals are tied, and ties go to the first category by name. A term adds
    evidence only to the categories it occurred in, so no other term-category pairs are generated.
    """
    counts = materialize(counts)
    documents = _label_documents(counts, labels)
    training, unlabelled = _split(counts, documents)
    term_category_counts = materialize(
        training.groupBy("term", "category").agg(F.sum("n").alias("seen"))
    )
    vocabulary = materialize(
        term_category_counts.select("term", lit(1).alias("known")).distinct()
    )
    params_struct = struct(
        "category",
        log(col("n_docs") / documents.dropna().count()).alias("log_prior"),
        log(col("n_tokens") + vocabulary.count()).alias("log_mass"),
    )
    category_params = materialize(
        _category_stats(documents).withColumn("genre", params_struct)
    )

    unlabelled = materialize(unlabelled.select("doc", "term", "n"))
    in_vocab_lengths = materialize(
        salted_join(unlabelled, vocabulary, ["term"], salt_by="doc", how="left")
        .groupBy("doc")
        .agg(F.sum(col("n") * coalesce("known", lit(0))).alias("n_known"))
    )
    candidates = (
        salted_join(unlabelled, term_category_counts, ["term"], salt_by="doc")
        .groupBy("doc", "category")
        .agg(F.sum(col("n") * log1p("seen")).alias("evidence"))
    )
    candidates = salted_join(
        candidates, category_params, ["category"], salt_by="doc"
    ).join(in_vocab_lengths, "doc")
    n_known = col("n_known")
    best_fallback = array_min(
        transform("contenders", lambda params: _category_sort_key(params, n_known, 0.0))
    )
    return (
        candidates.select(
            "doc",
            _category_sort_key(col("genre"), n_known, col("evidence")).alias("verdict"),
        )
        .union(
            in_vocab_lengths.withColumn(
                "contenders", _fallback_categories(category_params)
            ).select("doc", best_fallback)
        )
        .filter(isnotnull("verdict"))
        .groupBy("doc")
        .agg(F.min("verdict").alias("verdict"))
        .select("doc", "verdict.category", "verdict.log_score")
    )


def train_classifier(
    counts: DataFrame,
    labels: DataFrame,
    n_docs: int,
    model_path: str,
    *,
    overwrite: bool = False,
) -> None:
    """Train and save a centroid (Rocchio) classifier: each category's mean unit TF-IDF vector.

    Training is non-iterative and keeps the full vocabulary. It writes the tables ``terms``
    (``term, df, idf``), ``categories`` (``category, n_docs, n_tokens``) and ``weights``
    (``term, category, weight``) under ``model_path``.
    """
    validate_output_paths(counts.sparkSession, [model_path], overwrite=overwrite)
    documents = _label_documents(counts, labels)
    category_stats = store_table(
        _category_stats(documents), f"{model_path}/categories", overwrite=overwrite
    )
    vocabulary = inverse_document_frequency(counts, n_docs)
    vocabulary = store_table(vocabulary, f"{model_path}/terms", overwrite=overwrite)
    training = attach_idf(_split(counts, documents)[0], vocabulary)
    weight = (col("n") * col("idf")).alias("weight")
    weight_sums = (
        l2_normalize(training.select("doc", "term", "category", weight))
        .groupBy("term", "category")
        .agg(F.sum("weight").alias("total"))
    )
    centroids = salted_join(
        weight_sums, category_stats, ["category"], salt_by="term", size="n_tokens"
    )
    centroids = centroids.select(
        "term", "category", (col("total") / col("n_docs")).alias("weight")
    )
    store_table(centroids, f"{model_path}/weights", overwrite=overwrite)


def classify(counts: DataFrame, model_path: str) -> DataFrame:
    """Predict ``doc, category, confidence`` using a saved classifier and its IDF values.

    Confidence is the margin between the top two scores, as a fraction of the top score. A document
    with no matching terms is assigned to the majority category.
    """
    terms, categories, weights = (
        counts.sparkSession.read.parquet(literal_pattern(f"{model_path}/{table}"))
        for table in ("terms", "categories", "weights")
    )
    weights = salted_join(weights, terms, ["term"], salt_by="category", size="df")
    scores = (
        salted_join(counts, weights, ["term"], salt_by="doc")
        .groupBy("doc", "category")
        .agg(F.sum(col("n") * col("idf") * col("weight")).alias("score"))
    )
    second_best_score = F.sum(when(col("place") == 2, col("score")).otherwise(0.0))
    top_categories = (
        top_k(scores, ["doc"], [score_sort_key("score").desc(), "category"], 2)
        .groupBy("doc")
        .agg(
            min_by("category", "place").alias("category"),
            (1 - try_divide(second_best_score, F.max("score"))).alias("confidence"),
        )
    )
    predictions = counts.select("doc").distinct().join(top_categories, "doc", "left")
    majority = categories.orderBy(desc("n_docs"), "category").first()
    if majority is None:
        return predictions.limit(0)
    return predictions.fillna({"category": majority.category, "confidence": 0.0})


def exclude_training_docs(counts: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the term counts of the documents outside the training set."""
    return salted_join(
        counts, _training_labels(labels), ["doc"], salt_by="term", how="left_anti"
    )


def holdout_accuracy(predictions: DataFrame, labels: DataFrame) -> DataFrame:
    """Return one ``n_docs, accuracy`` row for the predictions that have a held-out label."""
    ground_truth = (
        labels.filter("holdout").select("doc", col("category").alias("label")).dropna()
    )
    return predictions.join(ground_truth, "doc").agg(
        count("*").alias("n_docs"),
        avg((col("category") == col("label")).cast("double")).alias("accuracy"),
    )


def _weighted_mean_vectors(
    scores: DataFrame, links: Links, total_weights: DataFrame, dim: int
) -> DataFrame:
    """Compute the weighted mean ``vector`` per band for each target in ``total_weights``."""
    sums = links.sums(scores, dim, ["band"]).join(total_weights, links.target)
    mean = array(*(col("vector")[i] / col("weight") for i in range(dim)))
    return sums.select(links.target, "band", mean.alias("vector"))


def propagate_categories(
    scores: DataFrame, labels: DataFrame, iterations: int = 5
) -> DataFrame:
    """Compute ``doc, category, score`` for unlabelled documents by label propagation.

    Documents and terms form a bipartite graph whose edges are the positive TF-IDF scores. Each
    iteration sets every term to the weighted mean of its documents, then every unlabelled document
    to the weighted mean of its terms. Zero scores are omitted.
    """
    edges = materialize(
        scores.filter("tfidf > 0").selectExpr("doc", "term", "tfidf AS weight")
    )
    training = _training_labels(labels)
    category_ids = with_global_row_number(
        training.select("category").distinct(), ["category"], "number", start=0
    )
    dim = min(max(category_ids.count(), 1), _CATEGORIES_PER_BAND)
    band = expr(f"number div {dim:d}")
    vector = one_hot(col("number") % dim, dim)
    seeds = salted_join(training, category_ids, ["category"], salt_by="doc")
    seeds = materialize(seeds.select("doc", band.alias("band"), vector.alias("vector")))
    term_degrees, doc_degrees = (
        edges.groupBy(key).agg(F.sum("weight").alias("weight"))
        for key in ("term", "doc")
    )
    term_degrees = materialize(term_degrees)
    unlabelled_degrees = materialize(doc_degrees.join(training, "doc", "left_anti"))
    doc_vectors = seeds.limit(0)
    with Links(edges, "doc", "term") as doc_to_term:
        for _ in range(iterations):
            term_vectors = _weighted_mean_vectors(
                seeds.union(doc_vectors), doc_to_term, term_degrees, dim
            )
            doc_vectors = replace_materialized(
                doc_vectors,
                _weighted_mean_vectors(
                    term_vectors, doc_to_term.reversed(), unlabelled_degrees, dim
                ),
            )
    exploded = doc_vectors.select(
        "doc", "band", posexplode("vector").alias("place", "score")
    )
    exploded = exploded.filter("score > 0").withColumn(
        "number", col("band") * dim + col("place")
    )
    return salted_join(exploded, category_ids, ["number"], salt_by="doc").select(
        "doc", "category", "score"
    )
