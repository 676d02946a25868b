"""Ways out of job titles at risk: safer titles that ask for similar skills."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobstar.functions.measures import risk_level
from jobstar.operators.keys import written
from jobstar.plans.warehouse import Warehouse
from jobstar.schema import SKILL_COLUMNS, SKILLS

SCORE = "ai_job_displacement_risk_score"
LEAST_SCORED = 20  # facts with a risk score that a title needs to take part
BEST = 5
BLOCK = 2048  # titles of one side that a task compares
PLACES = 6  # similarities and rises are compared after rounding


def title_profiles(wh: Warehouse) -> DataFrame:
    """Per title its mean risk, its band (0 is the safest) and the share of its facts that ask for each skill."""
    asked = F.array(*[F.avg(F.when(F.col(c) == 1, 1.0).otherwise(0.0)) for c in SKILL_COLUMNS])
    titles = wh.facts(keys=["job_title"], keep=SKILL_COLUMNS).groupBy("JobTitle_Key").agg(
        F.count(SCORE).alias("scored"), (F.sum(SCORE).cast("double") / F.count(SCORE)).alias("risk"), asked.alias("skills")
    )
    level = F.when(risk_level("risk") == "High Risk", 2).when(risk_level("risk") == "Medium Risk", 1).otherwise(0)
    titles = titles.where(F.col("scored") >= LEAST_SCORED).join(wh.dim_job_title(), "JobTitle_Key")
    return written(titles.select(F.col("JobTitle_Key").alias("key"), F.col("job_title").alias("title"), "risk", level.alias("level"), "skills"), "title-profiles")


def most_similar(origins: pd.DataFrame, targets: pd.DataFrame) -> pd.DataFrame:
    """The ``BEST`` targets in a lower band for each origin, of one block each."""
    found = []
    if len(origins) and len(targets):
        a, b = (np.stack(side["skills"].to_numpy()).astype(float) for side in (origins, targets))
        a, b = (x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-300) for x in (a, b))
        alike = np.round(a @ b.T, PLACES)
        keys = targets["key"].to_numpy()
        for origin, level, row in zip(origins["key"], origins["level"], alike):
            safer = np.flatnonzero(targets["level"].to_numpy() < level)
            top = safer[np.lexsort((keys[safer], -row[safer]))[:BEST]]
            found.append(pd.DataFrame({"from_key": origin, "to_key": keys[top], "similarity": row[top]}))
    return pd.concat(found) if found else pd.DataFrame({"from_key": [], "to_key": [], "similarity": []})


def reskilling_paths(wh: Warehouse) -> DataFrame:
    """Per title at high or medium risk, the most similar titles in lower bands and the skill to add.

    Titles meet in blocks of bounded size, each of which keeps its best few.
    """
    titles = title_profiles(wh)
    blocks = -(-titles.count() // BLOCK) or 1
    own, every = F.pmod(F.xxhash64("key"), F.lit(blocks)).cast("int"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    compared = titles.select("key", "level", "skills", own.alias("own"), every.alias("other"))
    origins = compared.where("level > 0").withColumnsRenamed({"own": "i", "other": "j"})
    targets = compared.where("level < 2").withColumnsRenamed({"own": "j", "other": "i"})
    near = origins.groupBy("i", "j").cogroup(targets.groupBy("i", "j")).applyInPandas(most_similar, "from_key long, to_key long, similarity double")
    order = Window.partitionBy("from_key").orderBy(F.desc("similarity"), "to_key")
    near = near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= BEST)
    for side in ("from", "to"):
        near = near.join(titles.select(*[F.col(c).alias(f"{side}_{c}") for c in ("key", "title", "risk", "skills")]), f"{side}_key")
    names = F.array(*[F.lit(name) for _, name, _ in SKILLS])
    rises = F.transform(F.arrays_zip("to_skills", "from_skills"), lambda x: F.round(x["to_skills"] - x["from_skills"], PLACES))
    steepest = F.array_max(rises)
    skill = F.when(steepest > 0, F.element_at(names, F.array_position(rises, steepest).cast("int")))
    return near.select("from_key", "rank", "from_title", "from_risk", "to_key", "to_title", "to_risk", "similarity", skill.alias("skill_to_add"))
