"""Spherical k-means over unit vectors, with the centroids stored as a distributed table.

Each iteration computes every document's dot product with every centroid, where a centroid is the
sum of its cluster's vectors. A centroid's squared norm is the sum of its members' dot products with
it, so only one row per cluster is collected to the driver.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    pmod,
    sqrt,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from termloom.functions.arrays import arg_max, one_hot
from termloom.learning.convergence import warn_not_converged
from termloom.operators.matrix import Links
from termloom.operators.skew import top_k
from termloom.workspace import discard, materialize

# Differences in cosine similarity below this are floating-point noise.
_EPSILON = 1e-12


class _ClusterAssignment:
    """An assignment of documents to clusters, with each document's ``cosines`` to the centroids."""

    def __init__(self, assignment: DataFrame, to_terms: Links, to_docs: Links, k: int):
        self._links = to_terms, to_docs
        cluster_no = col("cluster_no")
        centroids = to_terms.sums(
            assignment.withColumn("vector", one_hot(cluster_no, k)), k
        )
        dot_products = self.stored = materialize(
            to_docs.sums(centroids, k).join(assignment, "doc")
        )
        sq_norms = dict(
            dot_products.groupBy(cluster_no)
            .agg(F.sum(col("vector")[cluster_no]))
            .collect()
        )
        self.lengths = [math.sqrt(sq_norms.get(cluster, 0.0)) for cluster in range(k)]
        cosines = zip_with("vector", lit(self.lengths), try_divide)
        rows = dot_products.withColumn("cosines", cosines)
        self.rows = rows.withColumn("similarity", col("cosines")[cluster_no])

    def after(self, new_cluster: Column) -> _ClusterAssignment:
        """Return a new assignment using ``new_cluster``, or the current cluster where it is null."""
        assignment = self.rows.select(
            "doc", coalesce(new_cluster, "cluster_no").alias("cluster_no")
        )
        return _ClusterAssignment(assignment, *self._links, len(self.lengths))

    def greatest_gain(self) -> Column:
        """Return the cluster whose centroid norm increases most when the document is added.

        The current cluster is evaluated with the document left out. A short text is closest to
        its own centroid simply because it contributes to it, so nearest-centroid reassignment
        alone would barely change a random initialisation.
        """

        def norm_gain(norm: Column, cluster: Column) -> Column:
            sq_norm_sum = norm * norm + 1
            twice_dot = 2 * col("vector")[cluster]
            stay_gain = norm - sqrt(greatest(sq_norm_sum - twice_dot, lit(0.0)))
            move_gain = sqrt(sq_norm_sum + twice_dot) - norm
            return when(col("cluster_no") == cluster, stay_gain).otherwise(move_gain)

        return arg_max(transform(lit(self.lengths), norm_gain))

    def _misfits(self, n: int) -> list[str]:
        """Return up to ``n`` documents least similar to their centroids, at most one per cluster."""
        sort_cols = ["similarity", "doc"]
        candidates = self.rows.filter(col("similarity") < 1 - _EPSILON)
        outliers = top_k(candidates, ["cluster_no"], sort_cols, 1).orderBy(*sort_cols)
        return [row.doc for row in outliers.take(n)]

    def correction(self, tolerance: float) -> Column | None:
        """Return the next reassignment expression, or None if converged.

        Reseeds empty clusters if possible; otherwise assigns documents to the nearest centroid.
        """
        empty_clusters = [
            cluster for cluster, norm in enumerate(self.lengths) if norm == 0
        ]
        if empty_clusters and (outliers := self._misfits(len(empty_clusters))):
            return coalesce(
                *(
                    when(col("doc") == doc, target)
                    for doc, target in zip(outliers, empty_clusters)
                )
            )
        has_nearer = array_max("cosines") > col("similarity") + _EPSILON
        if self.rows.agg(count_if(has_nearer) > tolerance * count("*")).first()[0]:
            return when(has_nearer, arg_max(col("cosines")))
        return None


def cluster_documents(
    vectors: DataFrame,
    k: int = 8,
    *,
    warm_up: int = 4,
    tolerance: float = 0.03,
    max_iterations: int = 100,
) -> DataFrame:
    """Cluster documents and return ``doc, cluster_no, similarity`` (cosine to the centroid).

    Clusters are initialised by hashing document names. The first ``warm_up`` iterations reassign
    documents by greatest gain in centroid norm. Later iterations assign them to the nearest
    centroid until the fraction that has a nearer one is at most ``tolerance``.
    """
    vectors = materialize(vectors)
    hash_bucket = pmod(xxhash64("doc"), lit(k)).cast("int")
    initial_assignment = (
        vectors.select("doc").distinct().withColumn("cluster_no", hash_bucket)
    )
    with Links(vectors, "doc", "term") as to_terms:
        to_docs = to_terms.reversed()
        clusters, move_fraction = (
            _ClusterAssignment(initial_assignment, to_terms, to_docs, k),
            0.8,
        )
        for iteration in range(warm_up):
            is_sampled = (
                F.abs(xxhash64("doc", lit(iteration)) / 2.0**63) < move_fraction
            )
            candidate = clusters.after(when(is_sampled, clusters.greatest_gain()))
            # Simultaneous moves can collapse documents into one cluster, so sample fewer of them
            # if the objective does not improve.
            if sum(candidate.lengths) > sum(clusters.lengths):
                clusters, candidate = candidate, clusters
            else:
                move_fraction /= 3
            discard(candidate.stored)
        for _ in range(max_iterations):
            new_cluster = clusters.correction(tolerance)
            if new_cluster is None:
                break
            previous, clusters = clusters, clusters.after(new_cluster)
            discard(previous.stored)
        else:
            warn_not_converged("the clusters", max_iterations)
    return clusters.rows.select("doc", "cluster_no", "similarity")
