"""Connected components of an edge table, by shrinking every neighbourhood to a star."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from panelfeed.session import work_dir


def written(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a new shared folder and read it back: lineage ends there, and lost executors cost nothing."""
    path = work_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _to_smallest(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Hang the neighbours of each node (its larger ones, or its smaller ones and itself) on its smallest."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    side = both if larger_only else both.where("b < a")
    least = side.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    hung = side.join(least, "a").where("b > a" if larger_only else "b != low")
    hung = hung.select(F.col("b").alias("a"), F.col("low").alias("b"))
    own = least.where("low != a").select("a", F.col("low").alias("b"))
    return (hung if larger_only else hung.unionByName(own)).where("a != b").distinct()


def _summary(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first())


def components(edges: DataFrame) -> DataFrame:
    """Label the nodes of an undirected edge table.

    ``edges`` has columns ``a`` and ``b`` of one orderable type; loops and
    repeated edges are fine, rows with a NULL end are ignored. Returns
    ``node`` and ``component``, the smallest node reachable from it. Nodes
    without an edge to another node do not appear. Every pass halves the
    distances to the smallest node at least, so the passes grow with the
    logarithm of the longest chain.
    """
    edges = written(edges.select("a", "b").where("a != b").distinct(), "links")
    before, now = None, _summary(edges)
    while now != before:
        edges = written(_to_smallest(_to_smallest(edges, True), False), "links")
        before, now = now, _summary(edges)
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
