"""What changes between two states of the postings, as a warehouse load would show it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobstar.functions.text import text_key
from jobstar.plans.warehouse import STAGE, Warehouse, flagged_skill_keys
from jobstar.schema import SKILL_COLUMNS

TEXTS = ["country", "region", "company_name", "industry", "job_title", "seniority_level", STAGE]
COMPARED = [
    "posting_year", *TEXTS, "ai_mentioned", "ai_intensity_score", "salary_usd",
    "salary_change_vs_prev_year_percent", "ai_job_displacement_risk_score", "skills",
]


def described_facts(postings: DataFrame) -> DataFrame:
    """Facts with a job id, by their labels and skills instead of keys.

    A label equals the posting's own text under the collation, so no dimension is built.
    """
    facts = Warehouse(postings).facts(keys=[], keep=[*TEXTS, *SKILL_COLUMNS]).where(F.col("job_id").isNotNull())
    return facts.withColumn("skills", flagged_skill_keys()).select("job_id", *COMPARED)


def only_fact(side: str) -> Column:
    """The fact of one side, NULL if there is none; two facts of one job id fail the job."""
    mine = F.col("side") == side
    twice = F.raise_error(F.concat(F.lit("duplicate job_id among facts: "), F.min("job_id")))
    return F.when(F.count_if(mine) > 1, twice).otherwise(F.max(F.when(mine, F.struct("job_id", *COMPARED)))).alias(side)


def refresh_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Facts that a load of the postings ``after`` adds, drops or changes against one of ``before``.

    Both states meet in one shuffle by job id. Texts compare as the warehouse
    compares them, so another spelling is no change, nor are other keys.
    """
    both = described_facts(before).withColumn("side", F.lit("old")).unionByName(described_facts(after).withColumn("side", F.lit("new")))
    met = both.groupBy(text_key("job_id").alias("_k")).agg(only_fact("old"), only_fact("new"))
    value = lambda side, c: text_key(F.col(f"{side}.{c}")) if c in TEXTS else F.col(f"{side}.{c}")
    differs = [F.when(~value("old", c).eqNullSafe(value("new", c)), F.lit(c)) for c in COMPARED]
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "dropped").otherwise("changed")
    columns = F.when(change == "changed", F.array_compact(F.array(*differs))).otherwise(F.array().cast("array<string>"))
    found = met.select(F.coalesce("new.job_id", "old.job_id").alias("job_id"), change.alias("change"), columns.alias("changed_columns"))
    return found.where((F.col("change") != "changed") | (F.size("changed_columns") > 0))
