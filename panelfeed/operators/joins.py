"""Equi-joins of the panel: dimension, measures and optional facts.

All are plain ``join`` calls without hints. NULL keys never match and
repeated keys multiply rows. Join strategy is left to Catalyst and adaptive
execution, which broadcast a side only when its measured size is under
``spark.sql.autoBroadcastJoinThreshold`` and otherwise sort-merge.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame


def enrich_dimension(facts: DataFrame, dim: DataFrame, keys: list[str]) -> DataFrame:
    """Inner join with the dimension; facts with an unknown key are dropped."""
    return facts.join(dim, keys, "inner")


def merge_measures(frames: list[DataFrame], keys: list[str]) -> DataFrame:
    """Chained inner join: a key must occur in every input."""
    return reduce(lambda a, b: a.join(b, keys, "inner"), frames)


def attach_optional(panel: DataFrame, extra: DataFrame, keys: list[str]) -> DataFrame:
    """Left join: every panel row is kept, matching extra rows add their columns."""
    return panel.join(extra, keys, "left")
