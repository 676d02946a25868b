"""Dimensions of distinct text values under the warehouse collation.

Building a dimension from a fact-sized input runs in three steps that keep
the expensive part cheap: an exact ``distinct`` of the raw spellings (a hash
aggregate with map-side combine, so one value holding a third of all rows
costs nothing extra), then grouping the far smaller set of spellings by
collation key, keeping the smallest spelling by code points, and finally
dense keys in collation order. The same pass yields a *spelling map* from
every exact raw spelling to its key, so fact rows find their key with a
plain binary equi-join instead of a collation comparison per row.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobstar.functions.text import text_key
from jobstar.operators.keys import dense_keys, written
from jobstar.operators.lookup import lookup


MANY_SPELLINGS = 200_000


@dataclass
class RankedDimension:
    """A ranked dimension: ``rows`` (key + kept spellings) and ``spellings`` (raw spelling -> key)."""

    key: str
    columns: list[str]
    rows: DataFrame
    spellings: DataFrame

    @cached_property
    def key_map(self) -> DataFrame:
        """``spellings`` for looking up facts.

        A long map is hashed in parts. Otherwise each task would sort its facts by the
        text, and the one with the most frequent value would hold them all in memory.
        """
        return self.spellings.hint("shuffle_hash") if self.spellings.count() > MANY_SPELLINGS else self.spellings


def collated_groups(values: DataFrame, columns: list[str]) -> DataFrame:
    """One row per collation-equal group of ``columns``: keys ``_k0..`` and the smallest spelling.

    NULL is its own group. For several columns, all kept spellings come from
    one input row: the smallest tuple by code points.
    """
    kcols = [f"_k{i}" for i in range(len(columns))]
    keyed = values.select(*columns, *[text_key(c).alias(k) for c, k in zip(columns, kcols)])
    if len(columns) == 1:
        agg = F.min(columns[0]).alias(columns[0])
        return keyed.groupBy(*kcols).agg(agg)
    smallest = F.min(F.struct(*columns)).alias("_s")
    return keyed.groupBy(*kcols).agg(smallest).select(*kcols, *[F.col(f"_s.{c}").alias(c) for c in columns])


def ranked_dimension(source: DataFrame, columns: list[str], key: str) -> RankedDimension:
    """Distinct values of ``columns`` under the collation, keyed 1..N in collation order, NULL first."""
    kcols = [f"_k{i}" for i in range(len(columns))]
    # Exact spellings are few next to the rows; they are read twice, so write them once.
    spellings = written(source.select(*columns).distinct(), "spellings")
    groups = collated_groups(spellings, columns)
    numbered = dense_keys(groups, [F.col(k).asc_nulls_first() for k in kcols], key)
    keyed_spellings = spellings.select(*columns, *[text_key(c).alias(k) for c, k in zip(columns, kcols)])
    # NULL is a value of its own here: its spelling must find its key.
    mapping = lookup(keyed_spellings, numbered.select(key, *kcols), kcols, null_safe=True).select(*columns, key)
    # Writing the map fixes the keys and leaves later plans a small leaf to read.
    mapping = written(mapping, "dimension")
    # Every spelling keeps the smallest tuple of its group, so the rows come from the map.
    smallest = F.min(F.struct(*columns)).alias("_s")
    rows = mapping.groupBy(key).agg(smallest).select(key, *[F.col(f"_s.{c}").alias(c) for c in columns])
    return RankedDimension(key, columns, rows, mapping)
