"""Dimension lookups: equi-joins of facts to value->key maps."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup(facts: DataFrame, mapping: DataFrame, on: list[str], how: str = "inner", null_safe: bool = False) -> DataFrame:
    """Equi-join ``facts`` to a value->key map on ``on``; NULL matches NULL only with ``null_safe``.

    Spark broadcasts a map whose size in bytes is within
    ``spark.sql.autoBroadcastJoinThreshold`` and shuffles both sides otherwise,
    where adaptive execution splits partitions of hot keys.
    """
    if not null_safe:
        return facts.join(mapping, on, how)
    left, right = facts.alias("_l"), mapping.alias("_r")
    cond = reduce(lambda a, b: a & b, [F.col(f"_l.{c}").eqNullSafe(F.col(f"_r.{c}")) for c in on])
    rest = [F.col(f"_r.{c}") for c in mapping.columns if c not in on]
    return left.join(right, cond, how).select(*[F.col(f"_l.{c}") for c in facts.columns], *rest)
