"""Clusters of vectors around moving centroids, in exact integer arithmetic.

Components become integers, ``floor(1024 * x)``, so that every distance and
every centroid is exact and a run gives the same clusters on any cluster of
machines.  The centroids are few and travel inside the query as literal
arrays.  Spark's own functions do the rest: ``zip_with`` and ``aggregate``
compute the distances, ``array_min`` picks the nearest centroid, and one
aggregate with a sum for each component moves the centroids.  A round shuffles
one row of sums for each task and cluster, however large a cluster is.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grossnet.llm.vectors import finite

SCALE = 1024
OUTPUT = "vec_id {id}, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"


def cluster_vectors(
    vectors: DataFrame, clusters: int = 8, rounds: int = 10, dims: int = 64, seed: int = 3, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """The cluster of every vector, with its squared distance from the centroid.

    Returns vec_id, cluster, distance, cluster_inertia (distances summed over
    the cluster), inertia (summed over all) and centroid_sha256 (of the
    centroid's components, joined by commas).

    The first centroids are the vectors with the smallest hash of
    ``seed:vec_id``; fewer vectors than ``clusters`` make fewer centroids.  A
    centroid becomes the floor of its vectors' mean, and stays where it is
    without vectors.  Equally near centroids: the smaller number wins.

    Vectors that are null, have another length than ``dims`` or hold a null or
    non-finite component are left out.  Repeated rows count as often as they
    occur.  An empty table gives an empty result.  Components may reach 2**17;
    beyond 2**27 distances no longer fit 64 bits.
    """
    values = F.transform(F.col(vector_col), lambda x: F.floor(x.cast("double") * SCALE))
    kept = vectors.where(finite(F.col(vector_col)) & (F.size(vector_col) == dims)).select(F.col(id_col).alias("vec_id"), values.alias("v"))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = kept.orderBy(order.asc_nulls_last(), "v").limit(clusters).collect()
    centroids = [list(row["v"]) for row in first]
    if not centroids:
        return kept.sparkSession.createDataFrame([], OUTPUT.format(id=kept.schema["vec_id"].dataType.simpleString()))
    for _ in range(rounds):
        sums = [F.sum(F.col("v")[i]).alias(f"s{i}") for i in range(dims)]
        for moved in _assigned(kept, centroids).groupBy("near.cluster").agg(F.count("*").alias("n"), *sums).collect():
            centroids[moved["cluster"]] = [moved[f"s{i}"] // moved["n"] for i in range(dims)]
    assigned = _assigned(kept, centroids).select("vec_id", "near.cluster", "near.distance")
    inertia = {row["cluster"]: row["total"] for row in assigned.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return assigned.select(
        "vec_id",
        "cluster",
        "distance",
        _longs([inertia.get(c, 0) for c in range(len(centroids))])[F.col("cluster")].alias("cluster_inertia"),
        F.lit(sum(inertia.values())).cast("long").alias("inertia"),
        F.array(*map(F.lit, digests))[F.col("cluster")].alias("centroid_sha256"),
    )


def _assigned(kept: DataFrame, centroids: list[list[int]]) -> DataFrame:
    """``kept`` with ``near``: the squared distance and number of the nearest centroid."""

    def measured(centroid: Column, number: Column) -> Column:
        squares = F.zip_with("v", centroid, lambda a, b: (a - b) * (a - b))
        return F.struct(F.aggregate(squares, F.lit(0).cast("long"), lambda total, x: total + x).alias("distance"), number.alias("cluster"))

    return kept.withColumn("near", F.array_min(F.transform(F.array(*map(_longs, centroids)), measured)))


def _longs(values: list[int]) -> Column:
    return F.expr(f"array({', '.join(f'{value}L' for value in values)})")
