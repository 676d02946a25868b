"""Exact order statistics per group without gathering a group into one task.

Values are first counted per (group, value): a hash aggregate with map-side
combine, so a group holding a third of all rows shrinks to its distinct
values before anything is shuffled. A running sum of those counts over each
group's sorted distinct values then locates any rank exactly. The window is
partitioned by the group, so its work is bounded by the number of distinct
values in a group, not by the number of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def value_counts(df: DataFrame, groups: list[str], value: str) -> DataFrame:
    """Per group, each distinct non-NULL value with its multiplicity ``_c``, its running total ``_cum`` and group size ``_n``."""
    counted = df.where(F.col(value).isNotNull()).groupBy(*groups, value).agg(F.count(F.lit(1)).alias("_c"))
    by_group = Window.partitionBy(*groups)
    running = by_group.orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return counted.select(
        *groups,
        value,
        "_c",
        F.sum("_c").over(running).alias("_cum"),
        F.sum("_c").over(by_group).alias("_n"),
    )


def value_at_rank(counts: DataFrame, groups: list[str], value: str, rank: Column, name: str) -> DataFrame:
    """The value holding 1-based ascending ``rank`` (an expression of ``_n``) in each group."""
    hit = (F.col("_cum") - F.col("_c") < rank) & (F.col("_cum") >= rank)
    return counts.where(hit).select(*groups, F.col(value).alias(name))


def ceil_rank(q: float) -> Column:
    """Rank ceil(q * n), at least 1."""
    return F.greatest(F.lit(1).cast("long"), F.ceil(F.lit(q) * F.col("_n")).cast("long"))


def quantiles_at(df: DataFrame, groups: list[str], value: str, qs: dict[str, float]) -> DataFrame:
    """Per group: ``_n`` and, for each name -> q, the value at rank ceil(q * n)."""
    counts = value_counts(df, groups, value)
    out = counts.select(*groups, "_n").distinct()
    for name, q in qs.items():
        out = out.join(value_at_rank(counts, groups, value, ceil_rank(q), name), groups)
    return out


def lower_median(df: DataFrame, groups: list[str], value: str, name: str = "median") -> DataFrame:
    """The smallest value s with at least half of the group's values at most s."""
    return quantiles_at(df, groups, value, {name: 0.5}).drop("_n")


def middle_median(df: DataFrame, groups: list[str], value: str, name: str = "median") -> DataFrame:
    """The classic median: the middle value, or the mean of the two middle values for an even count."""
    counts = value_counts(df, groups, value)
    lo_rank = F.floor((F.col("_n") + F.lit(1)) / F.lit(2)).cast("long")
    hi_rank = F.floor(F.col("_n") / F.lit(2)).cast("long") + F.lit(1)
    lo = value_at_rank(counts, groups, value, lo_rank, "_lo")
    hi = value_at_rank(counts, groups, value, hi_rank, "_hi")
    return lo.join(hi, groups).select(
        *groups, ((F.col("_lo").cast("double") + F.col("_hi").cast("double")) / F.lit(2.0)).alias(name)
    )
