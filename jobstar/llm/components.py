"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobstar.operators.keys import written


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for every node of links (``a``, ``b``).

    Each round a node takes the smallest root among itself and its neighbours
    and then the root of that root, so long chains shrink fast. Rounds are
    written to the work folder; only a count reaches the driver.
    """
    edges = written(links.select("a", "b").union(links.select("b", "a")).distinct(), "edges")
    roots = written(edges.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("root")), "roots")
    while True:
        near = edges.join(roots.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node")).agg(F.min("root").alias("near"))
        stepped = roots.join(near, "node").select("node", F.col("root").alias("old"), F.least("root", "near").alias("root"))
        jumped = stepped.join(roots.select(F.col("node").alias("root"), F.col("root").alias("next")), "root", "left")
        after = written(jumped.select("node", "old", F.least("root", "next").alias("root")), "roots")
        roots = after.select("node", "root")
        if after.where("old != root").isEmpty():
            return roots


def joined(roots: DataFrame, links: DataFrame) -> DataFrame:
    """The components ``roots`` after more links (``a``, ``b``).

    Only links between different components are followed, so the work grows
    with what is new, not with all links so far.
    """
    sides = [roots.select(F.col("node").alias(c), F.col("root").alias(f"r{c}")) for c in "ab"]
    ends = links.join(sides[0], "a", "left").join(sides[1], "b", "left").select(F.coalesce("ra", "a").alias("a"), F.coalesce("rb", "b").alias("b"))
    between = written(ends.where("a != b").distinct(), "links-between")
    if between.isEmpty():
        return roots
    merged = components(between)
    moved = roots.join(merged.select(F.col("node").alias("root"), F.col("root").alias("to")), "root", "left")
    moved = moved.select("node", F.coalesce("to", "root").alias("root"))
    # A component's former root is in both tables, with the same new root.
    return written(moved.union(merged).distinct(), "roots")
