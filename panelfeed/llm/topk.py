"""Exact top-k search by inner product, with lower-bound distances from segment means and deviations.

A vector is cut into segments; the means and deviations of two vectors'
segments bound their Euclidean distance from below, and with the norms their
inner product from above. Bounds are taken coarse to fine, and only pairs that
can still enter a query's best k are compared in full.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

LEVELS = (1, 4, 16)
QUERY_BLOCK = 2048
ROW_BLOCK = 16384


def segment_statistics(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Means and deviations of each vector's segments, weighted so that inner products of two rows bound theirs."""
    parts = np.array_split(vectors.astype(np.float64), min(segments, max(vectors.shape[1], 1)), axis=1)
    return np.concatenate([np.stack([f(p, axis=1) * np.sqrt(p.shape[1]) for p in parts if p.shape[1]], axis=1)
                           if vectors.shape[1] else np.zeros((len(vectors), 1)) for f in (np.mean, np.std)], axis=1)


def segment_levels(vectors: np.ndarray) -> list[np.ndarray]:
    """:func:`segment_statistics` from one segment for the whole vector down to segments of two components."""
    finest = max(vectors.shape[1] // 2, 1)
    return [segment_statistics(vectors, s) for s in (*[s for s in LEVELS if s < finest], finest)]


def possible_pairs(near: np.ndarray, queries: list[np.ndarray], rows: list[np.ndarray],
                   least: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the pairs in ``near`` (queries by rows) whose inner product may reach the query's ``least``.

    Each level bounds all pairs in one matrix product; rows that no query can use any more are left out of the next.
    """
    held = np.arange(near.shape[1])
    for coarse_q, coarse_r in zip(queries, rows, strict=True):
        near = near & (coarse_q @ coarse_r[held].T >= least[:, None])
        some = near.any(axis=0)
        near, held = near[:, some], held[some]
    query, row = np.nonzero(near)
    return query, held[row]


def _best(query: np.ndarray, ids: np.ndarray, score: np.ndarray, k: int) -> np.ndarray:
    """Positions of each query's k highest scores, ties to the smaller id, ordered by query and rank."""
    order = np.lexsort((ids, -score, query))
    own = query[order]
    first = np.searchsorted(own, own)
    return order[np.arange(len(own)) - first < k]


def search_block(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, row_ids: np.ndarray,
                 k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query position, row id and score of each query's best k among ``rows``, its own id left out."""
    query_levels, row_levels = segment_levels(queries), segment_levels(rows)
    slack = 1e-9 * np.linalg.norm(queries.astype(np.float64), axis=1) * max(
        np.linalg.norm(rows.astype(np.float64), axis=1).max(initial=0), 1) + 1e-6
    query, ids, score = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)
    floor = np.full(len(queries), -np.inf)
    at, step = 0, 64
    while at < len(rows):
        part = slice(at, at + step)
        a, b = possible_pairs(query_ids[:, None] != row_ids[part], query_levels, [r[part] for r in row_levels], floor - slack)
        b += at
        product = np.einsum("ij,ij->i", queries[a], rows[b])
        high = product >= floor[a]
        query = np.concatenate([query, a[high]])
        ids = np.concatenate([ids, row_ids[b[high]]])
        score = np.concatenate([score, product[high]])
        best = _best(query, ids, score, k)
        query, ids, score = query[best], ids[best], score[best]
        full = np.flatnonzero(np.bincount(query, minlength=len(queries)) >= k)
        floor[full] = score[np.searchsorted(query, full, side="right") - 1]
        at, step = at + step, min(step * 2, 256)
    return query, ids, score


def scaled(vector: Column, scale: int = 256) -> Column:
    """Components as whole numbers, floor(scale * x); NULL if the vector or a component is NULL or not finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def top_k(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """The k rows with the highest inner product for every query row.

    ``vectors`` has vec_id and vector (whole numbers); ``is_query`` marks the query
    rows. Returns query_id, rank from 1, vec_id, score; ties go to the smaller
    vec_id. A vec_id stands for one vector: of repeated rows the smallest vector
    counts. NULL ids and vectors take no part, and only vectors of equal length
    are compared. Queries and rows are dealt into blocks of bounded size, and
    each pair of blocks is one group.
    """
    rows = (vectors.where("vec_id IS NOT NULL AND vector IS NOT NULL").groupBy("vec_id")
            .agg(F.min("vector").alias("vector")))
    queries = rows.where(is_query)
    sizes = vectors.agg(F.count("*").alias("rows"), F.count_if(is_query).alias("queries")).first()
    row_blocks = -(-sizes["rows"] // ROW_BLOCK) or 1
    query_blocks = -(-sizes["queries"] // QUERY_BLOCK) or 1

    def dealt(df: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        return df.select("vec_id", "vector", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias(own),
                         F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(others - 1).cast("bigint"))).alias(other))

    def search(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        found = []
        lengths = held["vector"].map(len)
        for length, own in asked.groupby(asked["vector"].map(len)):
            near = held[lengths == length]
            if len(near):
                own_ids = own["vec_id"].to_numpy()
                query, ids, score = search_block(np.stack(own["vector"].to_list()), own_ids,
                                                 np.stack(near["vector"].to_list()), near["vec_id"].to_numpy(), k)
                found.append(pd.DataFrame({"query_id": own_ids[query], "vec_id": ids, "score": score}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    asked = dealt(queries, "query_block", query_blocks, "row_block", row_blocks).groupBy("query_block", "row_block")
    held = dealt(rows, "row_block", row_blocks, "query_block", query_blocks).groupBy("query_block", "row_block")
    found = asked.cogroup(held).applyInPandas(search, "query_id bigint, vec_id bigint, score bigint")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
