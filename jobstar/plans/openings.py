"""How many postings are open at any time, from the validity intervals of their versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobstar.functions.measures import utc_day
from jobstar.functions.text import text_key
from jobstar.operators.keys import written


def open_postings_over_time(versions: DataFrame) -> DataFrame:
    """Per industry and UTC day with a change: versions ``started`` and ``ended``, and postings open at the day's end.

    ``versions`` is the result of the revision history. Each version counts once where it
    starts and once where it ends. These counts are combined by day before they are
    summed up over time, so an industry has one row a day at the most, however many postings it has.
    """
    moves = F.array(F.struct(F.col("valid_from").alias("at"), F.lit(1).alias("step")), F.struct(F.col("valid_to").alias("at"), F.lit(-1).alias("step")))
    steps = versions.select("industry", F.explode(moves).alias("m")).where(F.col("m.at").isNotNull())
    per_spelling = steps.groupBy("industry", utc_day("m.at").alias("day")).agg(
        F.count_if(F.col("m.step") == 1).alias("started"), F.count_if(F.col("m.step") == -1).alias("ended")
    )
    per_spelling = written(per_spelling, "industry-days")
    key = text_key("industry").alias("_k")
    # Every spelling starts a version somewhere, so the smallest one is among these.
    names = per_spelling.groupBy(key).agg(F.min("industry").alias("industry"))
    days = per_spelling.groupBy(key, "day").agg(F.sum("started").alias("started"), F.sum("ended").alias("ended"))
    so_far = Window.partitionBy("_k").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    days = days.withColumn("open_postings", F.sum(F.col("started") - F.col("ended")).over(so_far)).alias("d")
    named = days.join(names.alias("n"), F.col("d._k").eqNullSafe(F.col("n._k")))
    return named.select(F.col("n.industry").alias("industry"), "d.day", "d.started", "d.ended", "d.open_postings")
