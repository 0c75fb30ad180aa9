"""Build a subject index that groups documents by shared keyword combinations.

The headings are the closed frequent itemsets of the documents' keywords (Pasquier et al., 1999).
Candidates are pruned before counting: infrequent keywords are dropped, documents with the same
remaining keywords are merged into one weighted *profile*, and a profile generates only subsets in
which every pair is frequent. The number of shuffles is fixed regardless of itemset size.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    size,
    sort_array,
    transform,
)

from termloom.operators.skew import salted_join
from termloom.workspace import materialize

#: Maximum keywords per profile. Must stay small because every subset may be a candidate itemset.
MAX_KEYWORDS = 16


def _filter_min_support(df: DataFrame, keys: list[str], min_docs: int) -> DataFrame:
    support = df.groupBy(*keys).agg(F.sum("weight").alias("n_docs"))
    return materialize(support.filter(col("n_docs") >= min_docs))


def _collect_frequent_keywords(keywords: DataFrame, min_docs: int) -> DataFrame:
    """Return ``doc, terms``: the sorted frequent keywords of each document with at least two."""
    keywords = materialize(keywords.select("doc", "term", lit(1).alias("weight")))
    frequent_terms = _filter_min_support(keywords, ["term"], min_docs)
    return (
        salted_join(keywords, frequent_terms, ["term"], salt_by="doc", size="n_docs")
        .groupBy("doc")
        .agg(sort_array(collect_list("term")).alias("terms"))
        .filter(size("terms") >= 2)
    )


def _generate_candidate_itemsets(
    profiles: DataFrame, max_terms: int, min_docs: int
) -> DataFrame:
    """Return ``profile, weight, heading`` for subsets of ``terms`` whose pairs are all frequent."""
    index_pairs = lit([list(pair) for pair in combinations(range(max_terms), 2)])
    pairs = (
        profiles.withColumn("at", explode(index_pairs))
        .filter("at[1] < size(terms)")
        .selectExpr(
            "profile", "weight", "at", "terms[at[0]] AS first", "terms[at[1]] AS second"
        )
    )
    frequent_pairs = _filter_min_support(pairs, ["first", "second"], min_docs)
    # For each term in a profile, build a bitmask of earlier terms it forms a frequent pair with.
    masks = (
        expr(f"bit_or(if(at[1] = {i}, shiftleft(1, at[0]), 0))")
        for i in range(max_terms)
    )
    pair_masks = (
        salted_join(
            pairs, frequent_pairs, ["first", "second"], salt_by="profile", size="n_docs"
        )
        .groupBy("profile")
        .agg(array(*masks).alias("partners"))
    )
    subsets_expr = """aggregate(
        sequence(0, size(terms) - 1),
        array(0),
        (sets, i) -> sets || transform(filter(sets, s -> s & ~partners[i] = 0), s -> s | 1 << i))"""
    return (
        profiles.join(pair_masks, "profile")
        .withColumn("subset", explode(expr(subsets_expr)))
        .filter("bit_count(subset) >= 2")
        .selectExpr(
            "profile",
            "weight",
            "filter(terms, (_, i) -> getbit(subset, i) = 1) heading",
        )
    )


def _filter_closed_itemsets(itemsets: DataFrame) -> DataFrame:
    """Keep only closed itemsets, dropping any that have a superset with the same support."""
    subsets = explode(transform("heading", lambda term: array_remove("heading", term)))
    subset_support = itemsets.select(subsets.alias("heading"), "n_docs").distinct()
    return itemsets.join(subset_support, ["heading", "n_docs"], "left_anti")


def build_subject_index(keywords: DataFrame, min_docs: int = 3) -> DataFrame:
    """Build a ``heading, doc, n_docs`` index from distinct ``doc, term`` keywords.

    A heading is a closed itemset of two or more terms that occur together in at least ``min_docs``
    documents. It is formatted as its sorted terms joined by spaces, and has one row per document
    that contains them all. Raises ``ValueError`` if a document has more than ``MAX_KEYWORDS``
    frequent keywords.
    """
    docs = materialize(_collect_frequent_keywords(keywords, min_docs))
    profiles = materialize(
        docs.groupBy("terms").agg(
            F.min("doc").alias("profile"), count("*").alias("weight")
        )
    )
    max_terms = profiles.agg(F.max(size("terms"))).first()[0] or 2
    if max_terms > MAX_KEYWORDS:
        raise ValueError(
            f"a document has {max_terms} keywords; at most {MAX_KEYWORDS} can be combined"
        )
    candidates = materialize(
        _generate_candidate_itemsets(profiles, max_terms, min_docs)
    )
    frequent = _filter_min_support(candidates, ["heading"], min_docs)
    headings = salted_join(
        candidates,
        _filter_closed_itemsets(frequent),
        ["heading"],
        salt_by="profile",
        size="n_docs",
        sizes=frequent,
    ).select("profile", array_join("heading", " ").alias("heading"), "n_docs")

    members = salted_join(docs, profiles, ["terms"], salt_by="doc", size="weight")
    members = salted_join(
        members, headings, ["profile"], salt_by="doc", size="weight", sizes=profiles
    )
    return members.select("heading", "doc", "n_docs")
