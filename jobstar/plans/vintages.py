"""Figures per posting year as each calendar year's end saw them, to show how they were restated."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobstar.functions.measures import utc_day
from jobstar.functions.text import text_key
from jobstar.operators import revisions as rev
from jobstar.operators.keys import written

VALUES = {"salary": "salary_usd", "risk": "automation_risk_score"}


def restated_year_figures(postings: DataFrame, revisions: DataFrame) -> DataFrame:
    """Per ``vintage`` (a calendar year with events) and posting year: postings then current, their mean pay and risk.

    Of each posting only the last event of a calendar year matters to that
    year's figures. It adds to them, and is taken off again in the year that
    brings the posting's next event. What is left to add up over time has one
    row per vintage and posting year.
    """
    events = rev.events(postings, revisions).withColumn("vintage", F.year(utc_day("_t")))
    told = F.struct(*rev.ORDER_FIELDS, "op", "posting_year", *VALUES.values())
    keyed = events.where("job_id is not null").groupBy(text_key("job_id").alias("_k"), "vintage").agg(F.max(told).alias("_e"))
    following = F.lead("vintage").over(Window.partitionBy("_k").orderBy("vintage"))  # a posting has one row a year at the most
    loose = events.where("job_id is null").select("vintage", F.lit(None).cast("int").alias("until"), told.alias("_e"))
    states = keyed.select("vintage", following.alias("until"), "_e").unionByName(loose)
    moves = F.array(F.struct("vintage", F.lit(1).alias("sign")), F.struct(F.col("until").alias("vintage"), F.lit(-1).alias("sign")))
    # Deletes count nothing but still make their year a vintage.
    steps = states.select("_e.*", F.inline(moves)).where("vintage is not null")
    steps = steps.withColumn("sign", F.when(F.col("op") == "delete", 0).otherwise(F.col("sign")))
    sums = [F.sum("sign").alias("postings")]
    for name, column in VALUES.items():
        sums += [F.sum(F.col("sign") * F.col(column)).alias(name), F.sum(F.when(F.col(column).isNotNull(), F.col("sign"))).alias(f"{name}_n")]
    changes = written(steps.groupBy("vintage", "posting_year").agg(*sums), "vintages")
    last = changes.agg(F.max("vintage")).first()[0]
    if last is None:
        last = 0  # no events, no rows
    later = changes.withColumn("vintage", F.explode(F.sequence("vintage", F.lit(last)))).join(changes.select("vintage").distinct(), "vintage")
    totals = [F.sum(c).alias(c) for c in changes.columns[2:]]
    figures = later.where("posting_year is not null").groupBy("vintage", "posting_year").agg(*totals).where("postings > 0")
    means = [F.try_divide(F.col(name).cast("double"), F.col(f"{name}_n")).alias(f"mean_{name}") for name in VALUES]
    return figures.select("vintage", "posting_year", "postings", *means)
