"""Dense surrogate keys 1..N in a global sort order, without a single-partition window.

A global ``row_number()`` moves every row into one task. Instead the rows are
range-partitioned and sorted on the order, each row gets its position inside
its partition, the result is written to the shared work folder (so range
boundaries and positions are fixed even if a task is retried on another
executor), and a running sum
of the per-partition counts -- one row per partition, so its size is bounded
by the partition count -- gives each partition's offset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobstar.functions.text import text_key
from jobstar.session import new_work_dir

_POS_BITS = 33  # monotonically_increasing_id keeps the partition index above bit 33


def dense_keys(
    df: DataFrame,
    order: list[Column],
    key: str,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``key`` numbering the rows 1..N by ``order``.

    The positioned rows are written once and the keys are derived from that
    table: reading the result twice gives the same keys, and nothing is cached
    in executor memory.

    ``order`` must be a total order for the result to be repeatable; rows that
    tie get consecutive keys in an unspecified order.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    staged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_pos", F.monotonically_increasing_id())
    )
    # Writing the positioned rows fixes the sampled range boundaries and the
    # positions: everything below reads the written table, so a retried task
    # on another executor sees the same rows.
    tagged = written(staged, "keys")
    part = F.shiftright(F.col("_pos"), _POS_BITS)
    counts = tagged.groupBy(part.alias("_part")).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_base")
    )
    # One row per partition: the running sum needs no partitioning.
    running = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_part", "_base", F.coalesce(F.sum("_n").over(running), F.lit(0)).alias("_offset")
    )
    out = tagged.join(F.broadcast(offsets), part == F.col("_part"))
    return out.withColumn(
        key, (F.col("_offset") + (F.col("_pos") - F.col("_base")) + F.lit(1)).cast("long")
    ).drop("_pos", "_part", "_base", "_offset")


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to a fresh folder beside the checkpoints and read back."""
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


PRINTABLE_ASCII = "^[ -~]*$"


def binary_text_key(df: DataFrame, column: str, key: str) -> DataFrame:
    """Add ``key``, a plain string that is equal exactly where ``column`` is equal under the collation.

    Comparing collated text is slow, and the tasks of an executor wait for each
    other at it, so sorting many rows by such text takes long. Printable ASCII
    needs no collation: there, texts are equal when their lower case without
    trailing spaces is. Any other text takes the key of the ASCII text that it
    equals, or else its group's smallest spelling.
    """
    ascii_only, folded = F.col(column).rlike(PRINTABLE_ASCII), F.lower(F.rtrim(column))
    others = written(df.where(~ascii_only).select(column).distinct(), "other-texts")
    if others.isEmpty():
        return df.withColumn(key, folded)
    others = others.withColumn("_c", text_key(column))
    known = df.where(ascii_only).select(folded.alias("_a")).distinct().withColumn("_c", text_key("_a"))
    groups = others.join(known, "_c", "left").groupBy("_c").agg(F.coalesce(F.min("_a"), F.min(column)).alias(key))
    found = others.join(groups, "_c").select(column, key)
    return df.join(found, column, "left").withColumn(key, F.coalesce(key, folded))


def competition_rank(df: DataFrame, order: list[Column], name: str) -> DataFrame:
    """Add ``name`` = 1 + number of rows strictly before this one in ``order`` (ties share a rank).

    Rows are range-partitioned on the order -- equal sort keys always land in
    the same range partition -- ranked within each partition and shifted by the
    row counts of all earlier partitions, so no single task sees every row.
    """
    spark = df.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    staged = df.repartitionByRange(n, *order).withColumn("_part", F.spark_partition_id())
    # Fix the sampled range boundaries before counting and ranking against them.
    staged = written(staged, "ranks")
    counts = staged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    local = F.rank().over(Window.partitionBy("_part").orderBy(*order))
    ranked = staged.withColumn("_local", local).join(F.broadcast(offsets), "_part")
    return ranked.withColumn(name, (F.col("_offset") + F.col("_local")).cast("int")).drop("_part", "_offset", "_local")
