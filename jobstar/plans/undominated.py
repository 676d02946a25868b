"""Job titles that no other title beats in pay, safety and demand at once."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobstar.operators.keys import written
from jobstar.plans.warehouse import Warehouse

RISK = "ai_job_displacement_risk_score"
PLACES = 6  # means are compared after rounding
BLOCKS = 16  # parts of a level that are reduced on their own first
SCHEMA = "SeniorityLevel_Key long, JobTitle_Key long, postings long, mean_salary double, mean_risk double"


def undominated(titles: pd.DataFrame) -> pd.DataFrame:
    """The rows that no other beats; rows equal in all three values don't beat each other.

    A row can only be beaten by one that pays as much or more. So rows go by
    falling pay, then by risk and demand, and each is compared with those kept before it.
    """
    better = np.column_stack([titles["mean_salary"].round(PLACES), -titles["mean_risk"].round(PLACES), titles["postings"]])
    order, kept = np.lexsort(-better.T[::-1]), []
    for i in order:
        others = better[kept]
        if not ((others >= better[i]).all(axis=1) & (others > better[i]).any(axis=1)).any():
            kept.append(i)
    return titles.iloc[kept]


def undominated_titles(wh: Warehouse) -> DataFrame:
    """Per seniority level, the titles that no other title of the level beats.

    What is beaten within a part of a level is beaten in the whole, so parts are
    reduced first and only what they keep meets.
    """
    facts = wh.facts(keys=["seniority", "job_title"]).where(F.col("salary_usd").isNotNull() & F.col(RISK).isNotNull())
    mean = lambda c: F.sum(c).cast("double") / F.count(F.lit(1))
    titles = facts.groupBy("SeniorityLevel_Key", "JobTitle_Key").agg(
        F.count(F.lit(1)).alias("postings"), mean("salary_usd").alias("mean_salary"), mean(RISK).alias("mean_risk")
    )
    part = F.pmod(F.xxhash64("JobTitle_Key"), F.lit(BLOCKS))
    first = written(titles, "title-values").groupBy("SeniorityLevel_Key", part).applyInPandas(undominated, SCHEMA)
    kept = first.groupBy("SeniorityLevel_Key").applyInPandas(undominated, SCHEMA)
    named = kept.join(wh.dim_seniority_level(), "SeniorityLevel_Key").join(wh.dim_job_title(), "JobTitle_Key")
    return named.select("SeniorityLevel_Key", "JobTitle_Key", "seniority_level", "job_title", "postings", "mean_salary", "mean_risk")
