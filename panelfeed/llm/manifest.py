"""Hash trees over the rows of a dataset, with a proof for every row.

Rows are numbered in order within their group. At every level a row finds its
siblings with lag and lead columns of fixed offsets; an offset that leaves the
run of eight gives NULL and counts as absent. The first child of a run hashes
the parent. The trees' tops are hashed into one root the same way. Every level
is a written table, so a lost executor costs one level at most.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Nodes that share a parent.
RUN = 8
#: Bits of a row number that Spark's increasing ids keep for the place in a partition.
ROW_BITS = 33


def leaf_digest(*fields: str | Column) -> Column:
    """SHA-256 of the fields, each written as its UTF-8 length, a colon and its text, or ``-`` for NULL."""
    texts = [(F.col(f) if isinstance(f, str) else f).cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def folded(leaf: str | Column, path: str | Column) -> Column:
    """The root that a leaf leads to when hashed with its siblings level by level."""
    start = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(path, start, lambda node, run: F.sha2(F.concat(run["before"], node, run["after"]), 256))


def _number(rows: DataFrame, order: list[str], folder: str) -> DataFrame:
    """Add ``place`` (from 0, by ``order`` within each tree) and ``total`` (nodes of the tree).

    Rows are sorted over all tasks by range, so a tree may be of any size. Rows that tie take the order of their digests;
    equal ones are interchangeable, and the number they came with lets a range end among them.
    """
    spark, keys = rows.sparkSession, ["tree", *order, "digest", "tie"]
    (rows.withColumn("tie", F.monotonically_increasing_id()).repartitionByRange(*keys).sortWithinPartitions(*keys).drop("tie")
     .withColumn("at", F.monotonically_increasing_id()).write.parquet(f"{folder}/rows"))
    stored = spark.read.parquet(f"{folder}/rows").withColumn("part", F.shiftright("at", ROW_BITS))
    earlier = Window.partitionBy("tree").orderBy("part")
    (stored.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
     .select("tree", "part", (F.sum("n").over(earlier) - F.col("n") - F.col("first")).alias("shift"),
             F.sum("n").over(Window.partitionBy("tree")).alias("total")).write.parquet(f"{folder}/ranges"))
    return (stored.join(spark.read.parquet(f"{folder}/ranges"), ["tree", "part"])
            .withColumn("place", F.col("at") + F.col("shift")).drop("at", "part", "shift"))


def _with_siblings(nodes: DataFrame) -> DataFrame:
    """Add ``run``, and the digests ``before`` and ``after`` each node in its run."""
    run = Window.partitionBy("tree", "run").orderBy("place")
    return nodes.withColumn("run", F.expr(f"place div {RUN}")).withColumns({
        "before": F.concat_ws("", *[F.lag("digest", k).over(run) for k in range(RUN - 1, 0, -1)]),
        "after": F.concat_ws("", *[F.lead("digest", k).over(run) for k in range(1, RUN)])})


def _climb(rows: DataFrame, order: list[str], folder: str) -> list[DataFrame]:
    """The nodes of every level of all trees, from the rows up; a tree ends where it has one node."""
    spark, levels = rows.sparkSession, [_number(rows, order, folder)]
    largest = spark.read.parquet(f"{folder}/ranges").agg(F.max("total")).first()[0] or 0
    while largest > 1:
        children = _with_siblings(levels[-1].where("total > 1").select("tree", "place", "total", "digest"))
        path = f"{folder}/level-{len(levels)}"
        (children.where(F.col("place") % RUN == 0)
         .select("tree", F.col("run").alias("place"), F.expr(f"(total + {RUN - 1}) div {RUN}").alias("total"),
                 F.sha2(F.concat("digest", "after"), 256).alias("digest")).write.parquet(path))
        levels.append(spark.read.parquet(path))
        largest = -(-largest // RUN)
    return levels


def _tops(levels: list[DataFrame]) -> DataFrame:
    """The last node of every tree and the level it lies on."""
    return reduce(DataFrame.unionByName, [
        nodes.where("total = 1").select("tree", "digest", F.lit(level).alias("height")) for level, nodes in enumerate(levels)])


def _descend(levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """Add ``path`` (siblings per level, up to the root), ``subroot`` and ``root`` to the rows of the lowest level.

    ``above`` has these for the top of every tree, with its ``height``.
    """
    known = None
    for level in range(len(levels) - 1, -1, -1):
        ended = above.where(F.col("height") == level).select(
            "tree", F.lit(0).cast("bigint").alias("run"), F.col("path").alias("higher"), "subroot", "root")
        parents = ended if known is None else ended.unionByName(known.select(
            "tree", F.col("place").alias("run"), F.col("path").alias("higher"), "subroot", "root"))
        own = F.filter(F.array(F.struct("before", "after")), lambda _: F.col("total") > 1)
        known = (_with_siblings(levels[level]).join(parents, ["tree", "run"])
                 .withColumn("path", F.concat(own, "higher")).drop("before", "after", "run", "higher"))
    return known


def build_manifest(rows: DataFrame, group: str, order: str, folder: str) -> DataFrame:
    """Hash trees over ``rows``, one for every value of ``group``, and one root over them.

    ``rows`` has the columns ``group``, ``order``, ``leaf`` (hex digest) and any others, which are kept as they are, unless
    they are named like a column of the result or of the trees (tree, digest, place, total, run, tie, at, part).
    ``folder`` must be new and shared by all executors; the levels are written there.

    Added columns: ``path``, an array of (before, after) with the siblings' digests from the leaf's level up to the root;
    ``subroot``, the top of the row's tree; ``root``. Groups are ordered as UTF-8 bytes, NULL first, and NULL is a group of
    its own. Rows with equal ``order`` are ordered by their leaves; repeated rows are leaves of their own. A NULL in
    ``order`` comes first. An empty table gives an empty result.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    levels = _climb(rows.withColumnsRenamed({"leaf": "digest"}).withColumn("tree", tree), [order], f"{folder}/rows-trees")
    tops = _tops(levels).select(F.lit("").alias("tree"), F.col("tree").alias("member"), F.col("height").alias("own_height"), "digest")
    upper = _climb(tops, ["member"], f"{folder}/groups-tree")
    root = _tops(upper).select(
        "tree", "height", F.expr("cast(array() as array<struct<before: string, after: string>>)").alias("path"),
        F.lit(None).cast("string").alias("subroot"), F.col("digest").alias("root"))
    above = _descend(upper, root).select(
        F.col("member").alias("tree"), F.col("own_height").alias("height"), "path", F.col("digest").alias("subroot"), "root")
    return _descend(levels, above).withColumnRenamed("digest", "leaf").drop("tree", "place", "total")
