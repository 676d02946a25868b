"""Reports over the posting fact: automation exposure, AI adoption, pay and skill demand.

Every report starts from ``Warehouse.facts`` -- the same rows as the fact
table -- and resolves only the dimension keys it groups on. Aggregations run
on integer keys (map-side combined, so a hot key such as one employer with a
tenth of all postings is reduced before the shuffle); dimension labels are
joined onto the aggregated rows afterwards, where one row per key remains.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobstar.functions.measures import ai_period
from jobstar.operators.keys import competition_rank, written
from jobstar.operators.lookup import lookup
from jobstar.operators.quantiles import lower_median, middle_median, quantiles_at, value_counts
from jobstar.plans.warehouse import Warehouse
from jobstar.schema import AI_LEVELS, DISPLACEMENT_LEVELS, INDUSTRY_AI_STAGES, SKILL_COLUMNS, SKILLS

RISK = "ai_job_displacement_risk_score"
INTENSITY = "ai_intensity_score"
SALARY = "salary_usd"
CHANGE = "salary_change_vs_prev_year_percent"

# Skill keys of type AI in the seeded skill dimension.
AI_SKILL_COLUMNS = [c for (k, _, t), c in zip(SKILLS, SKILL_COLUMNS) if t == "AI"]


def share(cond: Column) -> Column:
    """Fraction of the group's rows where ``cond`` holds (NULL counts as not holding)."""
    return (F.sum(F.when(cond, 1).otherwise(0)) / F.count(F.lit(1))).cast("double")


def mean(col: str | Column) -> Column:
    """Mean as a double, divided once: decimals add up exactly, so equal means are equal doubles in every run.
    A decimal average would keep only four more places than its input."""
    c = F.col(col) if isinstance(col, str) else col
    return F.try_divide(F.sum(c).cast("double"), F.count(c))


def label(wh: Warehouse, rows: DataFrame, name: str) -> DataFrame:
    """Join a ranked dimension's label columns onto aggregated rows by its key."""
    dim = wh.ranked(name)
    table = wh.dim_company() if name == "company" else dim.rows
    return lookup(rows, table, [dim.key], how="left")


def seeded_label(rows: DataFrame, key: str, seeds: list[tuple], label_col: str) -> DataFrame:
    """Label a seeded key (three or eighteen literal rows) with a map lookup, no join."""
    pairs = []
    for k, v in seeds:
        pairs += [F.lit(k).cast("long"), F.lit(v)]
    return rows.withColumn(label_col, F.element_at(F.create_map(*pairs), F.col(key)))


# ---- exposure and augmentation --------------------------------------------------------------
def role_exposure(wh: Warehouse) -> DataFrame:
    f = wh.facts(keys=["job_title"]).where(F.col(RISK).isNotNull())
    per_title = f.groupBy("JobTitle_Key").agg(
        F.count(F.lit(1)).alias("postings"),
        mean(RISK).alias("mean_risk"),
        share(F.col("JobDisp_key") == 1).alias("high_risk_share"),
    )
    ranked = competition_rank(per_title, [F.col("mean_risk").desc()], "exposure_rank")
    out = label(wh, ranked, "job_title")
    return out.select("JobTitle_Key", "job_title", "postings", "mean_risk", "high_risk_share", "exposure_rank")


def role_augmentation(wh: Warehouse) -> DataFrame:
    f = wh.facts(keys=["job_title"]).where(F.col(RISK).isNotNull() & F.col(INTENSITY).isNotNull())
    augmented = F.col("AI_Level_Key").isin(2, 3) & (F.col("JobDisp_key") != 1)
    per_title = f.groupBy("JobTitle_Key").agg(
        F.count(F.lit(1)).alias("postings"),
        F.sum(F.when(augmented, 1).otherwise(0)).cast("long").alias("augmented"),
    )
    out = label(wh, per_title, "job_title")
    return out.select(
        "JobTitle_Key", "job_title", "postings", "augmented",
        (F.col("augmented") / F.col("postings")).cast("double").alias("augmented_share"),
    )


def top_exposed_titles_by_year(wh: Warehouse, top: int = 5, min_postings: int = 20) -> DataFrame:
    f = wh.facts(keys=["job_title"]).where(F.col(RISK).isNotNull())
    per = (
        f.groupBy("posting_year", "JobTitle_Key")
        .agg(F.count(F.lit(1)).alias("postings"), mean(RISK).alias("mean_risk"))
        .where(F.col("postings") >= min_postings)
    )
    per = label(wh, per, "job_title")
    order = Window.partitionBy("posting_year").orderBy(F.col("mean_risk").desc(), F.col("job_title"), F.col("JobTitle_Key"))
    ranked = per.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("posting_year", "rank", "JobTitle_Key", "job_title", "postings", "mean_risk")


# ---- adoption and mentions ------------------------------------------------------------------
def ai_mention_rate_by_year(wh: Warehouse) -> DataFrame:
    f = wh.facts(keys=[])
    per = f.groupBy("posting_year").agg(
        F.count(F.lit(1)).alias("postings"),
        F.sum("ai_mentioned").cast("long").alias("mentioned"),
    )
    return per.select(
        "posting_year", ai_period("posting_year").alias("AI_Period"), "postings", "mentioned",
        (F.col("mentioned") / F.col("postings")).cast("double").alias("mention_rate"),
    )


def industry_stage_intensity(wh: Warehouse) -> DataFrame:
    f = wh.facts(keys=["industry"])
    per = f.groupBy("Industry_Key", "IndustryAi_Key").agg(
        F.count(F.lit(1)).alias("postings"),
        mean(INTENSITY).alias("mean_intensity"),
        share(F.col("AI_Level_Key") == 2).alias("high_share"),
    )
    per = seeded_label(label(wh, per, "industry"), "IndustryAi_Key", INDUSTRY_AI_STAGES, "industry_ai_adoption_stage")
    return per.select(
        "Industry_Key", "IndustryAi_Key", "industry", "industry_ai_adoption_stage", "postings", "mean_intensity", "high_share"
    )


def company_ai_adoption(wh: Warehouse) -> DataFrame:
    f = wh.facts(keys=["company"], keep=AI_SKILL_COLUMNS)
    any_ai = F.lit(False)
    for c in AI_SKILL_COLUMNS:
        any_ai = any_ai | F.coalesce(F.col(c) == 1, F.lit(False))
    per = f.groupBy("Company_Key").agg(
        F.count(F.lit(1)).alias("postings"),
        share(F.col("ai_mentioned") == 1).alias("mention_share"),
        share(any_ai).alias("ai_skill_share"),
        F.min("posting_year").alias("first_year"),
        F.max("posting_year").alias("last_year"),
    )
    out = label(wh, per, "company")
    return out.select(
        "Company_Key", "company_name", "company_group", "postings", "mention_share", "ai_skill_share", "first_year", "last_year"
    )


def company_group_summary(wh: Warehouse) -> DataFrame:
    f = wh.facts(keys=["company"])
    # Pre-aggregate per company, then roll companies up to their group.
    per_company = f.groupBy("Company_Key").agg(
        F.count(F.lit(1)).alias("postings"),
        F.sum(SALARY).alias("_salary_sum"),
        F.count(SALARY).alias("_salary_n"),
        F.sum("ai_mentioned").alias("_mentioned"),
    )
    per_company = label(wh, per_company, "company")
    per = per_company.groupBy("company_group").agg(
        F.count(F.lit(1)).alias("companies"),
        F.sum("postings").cast("long").alias("postings"),
        F.sum("_salary_sum").alias("_salary_sum"),
        F.sum("_salary_n").alias("_salary_n"),
        F.sum("_mentioned").alias("_mentioned"),
    )
    return per.select(
        "company_group", "companies", "postings",
        F.when(F.col("_salary_n") > 0, F.col("_salary_sum").cast("double") / F.col("_salary_n")).alias("mean_salary"),
        (F.col("_mentioned") / F.col("postings")).cast("double").alias("ai_mentioned_share"),
    )


def top_companies_by_year(wh: Warehouse, top: int = 10) -> DataFrame:
    f = wh.facts(keys=["company"])
    per = f.groupBy("posting_year", "Company_Key").agg(F.count(F.lit(1)).alias("postings"))
    totals = f.groupBy("posting_year").agg(F.count(F.lit(1)).alias("_year_total"))
    # Keep a candidate set per year first: ties on the count are settled by name,
    # so every company tied with the top-th count stays in.
    cut = Window.partitionBy("posting_year").orderBy(F.col("postings").desc())
    candidates = per.withColumn("_r", F.rank().over(cut)).where(F.col("_r") <= top)
    named = label(wh, candidates, "company")
    order = Window.partitionBy("posting_year").orderBy(F.col("postings").desc(), F.col("company_name"), F.col("Company_Key"))
    ranked = named.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    out = ranked.join(totals, "posting_year")
    return out.select(
        "posting_year", "rank", "Company_Key", "company_name", "postings",
        (F.col("postings") / F.col("_year_total")).cast("double").alias("share"),
    )


# ---- risk and pay ----------------------------------------------------------------------------
def salary_change_by_risk_band(wh: Warehouse) -> DataFrame:
    f = wh.facts(keys=[])
    per = f.groupBy("JobDisp_key", "posting_year").agg(
        F.count(F.lit(1)).alias("postings"),
        mean(CHANGE).alias("mean_change"),
        share(F.col(CHANGE) < 0).alias("negative_share"),
    )
    per = seeded_label(per, "JobDisp_key", DISPLACEMENT_LEVELS, "ai_job_displacement_risk_level")
    return per.select("JobDisp_key", "posting_year", "ai_job_displacement_risk_level", "postings", "mean_change", "negative_share")


def geography_risk(wh: Warehouse) -> DataFrame:
    f = wh.facts(keys=["geography"])
    per = f.groupBy("Geo_Key").agg(
        F.count(F.lit(1)).alias("postings"),
        mean(RISK).alias("mean_risk"),
        share(F.col("JobDisp_key") == 1).alias("high_risk_share"),
        mean(SALARY).alias("mean_salary"),
    )
    out = label(wh, per, "geography")
    return out.select("Geo_Key", "country", "region", "postings", "mean_risk", "high_risk_share", "mean_salary")


def seniority_risk_profile(wh: Warehouse) -> DataFrame:
    f = wh.facts(keys=["seniority"])
    per = f.groupBy("SeniorityLevel_Key").agg(
        F.count(F.lit(1)).alias("postings"),
        F.count_if(F.col("JobDisp_key") == 1).alias("high_risk"),
        F.count_if(F.col("JobDisp_key") == 2).alias("medium_risk"),
        F.count_if(F.col("JobDisp_key") == 3).alias("low_risk"),
        mean(SALARY).alias("mean_salary"),
    )
    out = label(wh, per, "seniority")
    return out.select("SeniorityLevel_Key", "seniority_level", "postings", "high_risk", "medium_risk", "low_risk", "mean_salary")


def salary_by_intensity_band(wh: Warehouse) -> DataFrame:
    f = wh.facts(keys=[]).select("AI_Level_Key", SALARY)
    per = f.groupBy("AI_Level_Key").agg(
        F.count(F.lit(1)).alias("postings"),
        F.count(SALARY).alias("with_salary"),
        mean(SALARY).alias("mean_salary"),
    )
    med = lower_median(f, ["AI_Level_Key"], SALARY, "median_salary")
    out = seeded_label(per.join(med, "AI_Level_Key", "left"), "AI_Level_Key", AI_LEVELS, "ai_intensity_level")
    return out.select("AI_Level_Key", "ai_intensity_level", "postings", "with_salary", "mean_salary", "median_salary")


def salary_median_by_seniority_year(wh: Warehouse) -> DataFrame:
    f = wh.facts(keys=["seniority"]).where(F.col(SALARY).isNotNull()).select("SeniorityLevel_Key", "posting_year", SALARY)
    groups = ["SeniorityLevel_Key", "posting_year"]
    per = f.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("salaries"), F.min(SALARY).alias("min_salary"), F.max(SALARY).alias("max_salary")
    )
    med = middle_median(f, groups, SALARY, "median_salary")
    out = label(wh, per.join(med, groups), "seniority")
    return out.select("SeniorityLevel_Key", "seniority_level", "posting_year", "salaries", "median_salary", "min_salary", "max_salary")


def approx_salary_quantiles_by_title(wh: Warehouse, accuracy: int = 10000) -> DataFrame:
    """Quartiles from a mergeable quantile sketch: rank error at most 1/accuracy of the group size."""
    f = wh.facts(keys=["job_title"]).where(F.col(SALARY).isNotNull())
    per = f.groupBy("JobTitle_Key").agg(
        F.count(F.lit(1)).alias("salaries"),
        F.percentile_approx(SALARY, [0.25, 0.5, 0.75], accuracy).alias("_q"),
    )
    out = label(wh, per, "job_title")
    return out.select(
        "JobTitle_Key", "job_title", "salaries",
        F.col("_q")[0].cast("int").alias("p25"), F.col("_q")[1].cast("int").alias("p50"), F.col("_q")[2].cast("int").alias("p75"),
    )


def approx_distinct_companies_by_year(wh: Warehouse, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates; ``rsd`` is the relative standard deviation of each estimate."""
    f = wh.facts(keys=["company", "job_title"])
    return f.groupBy("posting_year").agg(
        F.count(F.lit(1)).alias("postings"),
        F.approx_count_distinct("Company_Key", rsd).cast("double").alias("companies_est"),
        F.approx_count_distinct("JobTitle_Key", rsd).cast("double").alias("titles_est"),
    )


def salary_outliers(wh: Warehouse, fence: float = 3.0) -> DataFrame:
    facts = wh.numbered_facts()
    f = facts.select("Job_Key", "job_id", "JobTitle_Key", SALARY).where(F.col(SALARY).isNotNull())
    q = quantiles_at(f, ["JobTitle_Key"], SALARY, {"q1": 0.25, "q3": 0.75}).drop("_n")
    iqr = F.col("q3") - F.col("q1")
    low = F.col(SALARY) < F.col("q1") - F.lit(fence) * iqr
    high = F.col(SALARY) > F.col("q3") + F.lit(fence) * iqr
    flagged = lookup(f, q, ["JobTitle_Key"]).where(low | high)
    out = label(wh, flagged, "job_title")
    return out.select(
        "Job_Key", "job_id", "job_title", SALARY, "q1", "q3",
        F.when(F.col(SALARY) < F.col("q1"), F.lit("low")).otherwise(F.lit("high")).alias("side"),
    )


# ---- bands ---------------------------------------------------------------------------------
def intensity_risk_matrix(wh: Warehouse) -> DataFrame:
    f = wh.facts(keys=[])
    per = f.groupBy("AI_Level_Key", "JobDisp_key").agg(
        F.count(F.lit(1)).alias("_n"), F.sum(SALARY).alias("_s"), F.count(SALARY).alias("_sn")
    )
    per = seeded_label(per, "AI_Level_Key", AI_LEVELS, "ai_intensity_level")
    per = seeded_label(per, "JobDisp_key", DISPLACEMENT_LEVELS, "ai_job_displacement_risk_level")
    # The band rows are few; the rollup of pre-aggregated sums is exact.
    cube = per.cube("ai_intensity_level", "ai_job_displacement_risk_level").agg(
        F.sum("_n").cast("long").alias("postings"), F.sum("_s").alias("_s"), F.sum("_sn").alias("_sn")
    )
    return cube.select(
        "ai_intensity_level", "ai_job_displacement_risk_level", "postings",
        F.when(F.col("_sn") > 0, F.col("_s").cast("double") / F.col("_sn")).alias("mean_salary"),
    )


def posting_cube(wh: Warehouse) -> DataFrame:
    f = wh.facts(keys=["geography", "industry"])
    # Pre-aggregate on keys, then label and cube the far smaller result.
    per = f.groupBy("posting_year", "Geo_Key", "Industry_Key").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("ai_mentioned").alias("_m"),
        F.sum(SALARY).alias("_s"), F.count(SALARY).alias("_sn"),
    )
    per = label(wh, label(wh, per, "geography"), "industry").withColumn("AI_Period", ai_period("posting_year"))
    cube = per.cube("AI_Period", "region", "industry").agg(
        (F.grouping("AI_Period") + F.grouping("region") + F.grouping("industry")).cast("int").alias("level"),
        F.sum("_n").cast("long").alias("postings"),
        F.sum("_m").alias("_m"), F.sum("_s").alias("_s"), F.sum("_sn").alias("_sn"),
    )
    return cube.select(
        "AI_Period", "region", "industry", "level", "postings",
        (F.col("_m") / F.col("postings")).cast("double").alias("ai_mentioned_share"),
        F.when(F.col("_sn") > 0, F.col("_s").cast("double") / F.col("_sn")).alias("mean_salary"),
    )


# ---- skills --------------------------------------------------------------------------------
def _skill_rows(wh: Warehouse) -> DataFrame:
    return wh.dim_skill()


def _flag(c: str) -> Column:
    return F.coalesce(F.col(c) == 1, F.lit(False))


def _unpivot_skills(per: DataFrame, ids: list[str], prefix: str, names: list[str]) -> DataFrame:
    """Turn per-skill columns ``<name>_<k>`` into one row per skill key."""
    structs = []
    for k, _, _ in SKILLS:
        structs.append(F.struct(F.lit(k).cast("long").alias("Skill_Key"), *[F.col(f"{n}_{k}").alias(n) for n in names]))
    return per.select(*ids, F.explode(F.array(*structs)).alias(prefix)).select(*ids, f"{prefix}.*")


def skill_trend(wh: Warehouse) -> DataFrame:
    f = wh.facts(keys=[], keep=SKILL_COLUMNS)
    # One pass: per year, the fact count and each skill's linked-fact count.
    aggs = [F.count(F.lit(1)).alias("_total")]
    for (k, _, _), c in zip(SKILLS, SKILL_COLUMNS):
        aggs.append(F.count_if(_flag(c)).alias(f"postings_{k}"))
    per_year = f.groupBy("posting_year").agg(*aggs)
    rows = _unpivot_skills(per_year, ["posting_year", "_total"], "_s", ["postings"])
    rows = rows.withColumn("share", (F.col("postings") / F.col("_total")).cast("double"))
    prev = F.lag("share").over(Window.partitionBy("Skill_Key").orderBy("posting_year"))
    rows = rows.withColumn("share_change", F.col("share") - prev)
    skills = F.broadcast(_skill_rows(wh))  # eighteen seeded rows
    return rows.join(skills, "Skill_Key").select(
        "Skill_Key", "Skill_Name", "Skill_Type", "posting_year", "postings", "share", "share_change"
    )


def skill_salary_premium(wh: Warehouse) -> DataFrame:
    f = wh.facts(keys=[], keep=SKILL_COLUMNS).where(F.col(SALARY).isNotNull())
    s = F.col(SALARY).cast("decimal(38,0)")
    aggs = [F.count(F.lit(1)).alias("_n"), F.sum(s).alias("_sum")]
    for (k, _, _), c in zip(SKILLS, SKILL_COLUMNS):
        aggs += [F.count_if(_flag(c)).alias(f"n_{k}"), F.sum(F.when(_flag(c), s)).alias(f"sum_{k}")]
    total = f.agg(*aggs)
    rows = _unpivot_skills(total, ["_n", "_sum"], "_s", ["n", "sum"])
    with_n, with_sum = F.col("n"), F.coalesce(F.col("sum"), F.lit(0))
    without_n = F.col("_n") - with_n
    mean_with = F.when(with_n > 0, with_sum.cast("double") / with_n)
    mean_without = F.when(without_n > 0, (F.coalesce(F.col("_sum"), F.lit(0)) - with_sum).cast("double") / without_n)
    rows = rows.select("Skill_Key", with_n.alias("with_skill"), mean_with.alias("mean_with"), mean_without.alias("mean_without"))
    rows = rows.withColumn("premium", F.col("mean_with") / F.col("mean_without") - F.lit(1.0))
    return F.broadcast(_skill_rows(wh)).join(rows, "Skill_Key", "left").select(
        "Skill_Key", "Skill_Name", "Skill_Type",
        F.coalesce(F.col("with_skill"), F.lit(0)).cast("long").alias("with_skill"),
        "mean_with", "mean_without", "premium",
    )


def risk_by_skill(wh: Warehouse) -> DataFrame:
    f = wh.facts(keys=[], keep=SKILL_COLUMNS)
    r = F.col(RISK)
    has_r = r.isNotNull()
    high = r >= F.lit(0.70).cast("decimal(3,2)")
    aggs = [F.sum(r).alias("_rsum"), F.count(r).alias("_rn")]
    for (k, _, _), c in zip(SKILLS, SKILL_COLUMNS):
        aggs += [
            F.count_if(_flag(c)).alias(f"postings_{k}"),
            F.sum(F.when(_flag(c), r)).alias(f"rsum_{k}"),
            F.count_if(_flag(c) & has_r).alias(f"rn_{k}"),
            F.count_if(_flag(c) & has_r & high).alias(f"high_{k}"),
        ]
    total = f.agg(*aggs)
    rows = _unpivot_skills(total, ["_rsum", "_rn"], "_s", ["postings", "rsum", "rn", "high"])
    rn, rsum = F.col("rn"), F.coalesce(F.col("rsum"), F.lit(0))
    out_n = F.col("_rn") - rn
    rows = rows.select(
        "Skill_Key", "postings",
        F.when(rn > 0, rsum.cast("double") / rn).alias("mean_risk_with"),
        F.when(out_n > 0, (F.coalesce(F.col("_rsum"), F.lit(0)) - rsum).cast("double") / out_n).alias("mean_risk_without"),
        F.when(rn > 0, (F.col("high") / rn).cast("double")).alias("high_risk_share_with"),
    )
    return F.broadcast(_skill_rows(wh)).join(rows, "Skill_Key", "left").select(
        "Skill_Key", "Skill_Name",
        F.coalesce(F.col("postings"), F.lit(0)).cast("long").alias("postings"),
        "mean_risk_with", "mean_risk_without", "high_risk_share_with",
    )


def skill_cooccurrence(wh: Warehouse) -> DataFrame:
    """Pair counts in one aggregation: 153 conditional counts per fact, summed map-side."""
    f = wh.facts(keys=[], keep=SKILL_COLUMNS)
    keys = [k for k, _, _ in SKILLS]
    col_of = dict(zip(keys, SKILL_COLUMNS))
    aggs = [F.count(F.lit(1)).alias("_N")]
    aggs += [F.count_if(_flag(col_of[k])).alias(f"n_{k}") for k in keys]
    pairs = [(a, b) for i, a in enumerate(keys) for b in keys[i + 1:]]
    aggs += [F.count_if(_flag(col_of[a]) & _flag(col_of[b])).alias(f"both_{a}_{b}") for a, b in pairs]
    total = f.agg(*aggs)
    structs = [
        F.struct(
            F.lit(a).cast("long").alias("skill_a"), F.lit(b).cast("long").alias("skill_b"),
            F.col(f"both_{a}_{b}").alias("both"), F.col(f"n_{a}").alias("_na"), F.col(f"n_{b}").alias("_nb"),
        )
        for a, b in pairs
    ]
    rows = total.select("_N", F.explode(F.array(*structs)).alias("_p")).select("_N", "_p.*").where(F.col("both") > 0)
    names = {k: n for k, n, _ in SKILLS}
    name_of = F.create_map(*[x for k in keys for x in (F.lit(k).cast("long"), F.lit(names[k]))])
    return rows.select(
        "skill_a", "skill_b",
        F.element_at(name_of, F.col("skill_a")).alias("name_a"),
        F.element_at(name_of, F.col("skill_b")).alias("name_b"),
        "both",
        (F.col("both") / F.col("_N")).cast("double").alias("support"),
        (F.col("both").cast("double") * F.col("_N") / (F.col("_na").cast("double") * F.col("_nb"))).alias("lift"),
    )


def skill_masks(wh: Warehouse) -> DataFrame:
    """Facts grouped by their exact set of linked skills, as an 18-bit mask (bit k-1 for Skill_Key k).

    At most 2^18 distinct masks exist, so the result is small whatever the fact count,
    and the grouping combines map-side.
    """
    f = wh.facts(keys=[], keep=SKILL_COLUMNS)
    mask = F.lit(0).cast("long")
    for (k, _, _), c in zip(SKILLS, SKILL_COLUMNS):
        mask = mask + F.when(_flag(c), F.lit(1 << (k - 1))).otherwise(F.lit(0)).cast("long")
    return f.groupBy(mask.alias("mask")).agg(F.count(F.lit(1)).alias("n"))


def superset_counts(masks: DataFrame, bits: int = len(SKILLS), chunk: int = 6) -> DataFrame:
    """For every set c, ``support`` = total ``n`` of the masks that contain c.

    A superset-sum transform, ``chunk`` bits per pass: each mask also counts for
    every mask obtained by clearing some of its bits in the chunk. After all
    passes each subset has collected every superset exactly once. Each pass
    is one grouped sum over at most 2^bits rows.
    """
    cur = masks.select("mask", F.col("n").alias("support"))
    for start in range(0, bits, chunk):
        width = min(chunk, bits - start)
        clear = F.transform(F.sequence(F.lit(0), F.lit((1 << width) - 1)), lambda t: F.shiftleft(t.cast("long"), start))
        m = F.col("mask")
        subsets = F.filter(clear, lambda c: c.bitwiseAND(m) == c)
        cur = (
            cur.select(F.explode(subsets).alias("_c"), "mask", "support")
            .select(F.col("mask").bitwiseXOR(F.col("_c")).alias("mask"), "support")
            .groupBy("mask").agg(F.sum("support").alias("support"))
        )
    return cur


def mask_keys(mask: Column, bits: int = len(SKILLS)) -> Column:
    """Ascending Skill_Keys of the bits set in ``mask``."""
    pairs = F.array(*[F.struct(F.lit(k).cast("long").alias("k"), F.lit(1 << (k - 1)).cast("long").alias("bit")) for k in range(1, bits + 1)])
    hits = F.filter(pairs, lambda p: mask.bitwiseAND(p["bit"]) != 0)
    return F.transform(hits, lambda p: p["k"])


def skill_association_rules(wh: Warehouse, min_support: float = 0.01, min_confidence: float = 0.3) -> DataFrame:
    """Exact frequent skill sets and rules X -> y.

    Facts collapse to at most 2^18 skill masks; a superset-sum transform gives
    every set's support; a rule joins a frequent set Z with Z minus one skill
    on the mask, an equi-join. Nothing scales with the fact count after the
    first grouping.
    """
    masks = skill_masks(wh).checkpoint(eager=True)
    # One number: the fact count N that every support is divided by.
    n_total = masks.agg(F.sum("n")).first()[0] or 0
    frequent = (
        superset_counts(masks).where(F.col("mask") != 0)
        .where(F.col("support") >= F.lit(min_support) * F.lit(n_total))
        .withColumn("N", F.lit(n_total).cast("long"))
        .checkpoint(eager=True)
    )
    z = frequent.where(F.bit_count("mask") >= 2)
    rules = z.select(
        "mask", "support", "N",
        F.explode(mask_keys(F.col("mask"))).alias("consequent"),
    ).withColumn("ante_mask", F.col("mask").bitwiseXOR(F.expr("shiftleft(1L, cast(consequent - 1 as int))")))
    ante = frequent.select(F.col("mask").alias("ante_mask"), F.col("support").alias("ante_support"))
    single = frequent.where(F.bit_count("mask") == 1).select(
        F.element_at(mask_keys(F.col("mask")), 1).alias("consequent"), F.col("support").alias("y_support")
    )
    out = rules.join(ante, "ante_mask").join(F.broadcast(single), "consequent")
    conf = (F.col("support") / F.col("ante_support")).cast("double")
    return out.where(conf >= F.lit(min_confidence)).select(
        mask_keys(F.col("ante_mask")).alias("antecedent"),
        F.col("consequent").cast("long").alias("consequent"),
        (F.col("support") / F.col("N")).cast("double").alias("support"),
        conf.alias("confidence"),
        (conf / (F.col("y_support") / F.col("N"))).cast("double").alias("lift"),
    )


# ---- trends for market reports --------------------------------------------------------------
def employer_concentration(wh: Warehouse, top: int = 10) -> DataFrame:
    """Per year, the share of postings held by its largest employers and the sum of all squared shares."""
    per = wh.facts(keys=["company"]).groupBy("posting_year", "Company_Key").agg(F.count(F.lit(1)).alias("_n"))
    # Employers of equal size count together, so a year's window holds its distinct sizes only.
    sizes = per.groupBy("posting_year", "_n").agg(F.count(F.lit(1)).alias("_employers"))
    larger = Window.partitionBy("posting_year").orderBy(F.col("_n").desc()).rowsBetween(Window.unboundedPreceding, -1)
    places = F.greatest(F.lit(0), F.least("_employers", F.lit(top) - F.coalesce(F.sum("_employers").over(larger), F.lit(0))))
    exact = F.col("_n").cast("decimal(18,0)")
    years = sizes.withColumn("_top", F.col("_n") * places).groupBy("posting_year").agg(
        F.sum(F.col("_n") * F.col("_employers")).alias("postings"),
        F.sum("_employers").alias("employers"),
        F.sum("_top").alias("_top"),
        F.sum((exact * exact * F.col("_employers")).cast("decimal(38,0)")).cast("double").alias("_squares"),
    )
    total = F.col("postings").cast("double")
    return years.select(
        "posting_year", "postings", "employers", (F.col("_top") / total).alias("top10_share"),
        (F.col("_squares") / (total * total)).alias("concentration_index"),
    )


def salary_trend_by_title(wh: Warehouse) -> DataFrame:
    """Exact median salary per title and year, and its change since the title's latest earlier year with one."""
    groups = ["JobTitle_Key", "posting_year"]
    f = wh.facts(keys=["job_title"]).select(*groups, SALARY)
    # Both middle ranks come out of one pass over the counted values.
    low, high = F.floor((F.col("_n") + 1) / 2), F.floor(F.col("_n") / 2) + 1
    before = F.col("_cum") - F.col("_c")
    middle = value_counts(f, groups, SALARY).groupBy(*groups).agg(
        F.first("_n").alias("salaries"),
        F.max(F.when((before < low) & (F.col("_cum") >= low), F.col(SALARY))).cast("double").alias("_low"),
        F.max(F.when((before < high) & (F.col("_cum") >= high), F.col(SALARY))).cast("double").alias("_high"),
    )
    medians = middle.withColumn("median_salary", (F.col("_low") + F.col("_high")) / 2)
    earlier = F.lag("median_salary").over(Window.partitionBy("JobTitle_Key").orderBy("posting_year"))
    out = label(wh, medians.withColumn("change", F.col("median_salary") - earlier), "job_title")
    return out.select("JobTitle_Key", "posting_year", "job_title", "salaries", "median_salary", "change")


def title_risk_drift(wh: Warehouse) -> DataFrame:
    """Per title, how its mean automation risk moved between its first and its last year."""
    f = wh.facts(keys=["job_title"]).where(F.col(RISK).isNotNull())
    years = f.groupBy("JobTitle_Key", "posting_year").agg(mean(RISK).alias("risk"), F.count(F.lit(1)).alias("postings"))
    year = F.struct("posting_year", "risk", "postings")
    ends = years.groupBy("JobTitle_Key").agg(F.min(year).alias("_first"), F.max(year).alias("_last"))
    return label(wh, ends, "job_title").select(
        "JobTitle_Key", "job_title",
        F.col("_first.posting_year").alias("first_year"), F.col("_last.posting_year").alias("last_year"),
        F.col("_first.risk").alias("first_risk"), F.col("_last.risk").alias("last_risk"),
        F.col("_first.postings").alias("first_postings"), F.col("_last.postings").alias("last_postings"),
        (F.col("_last.risk") - F.col("_first.risk")).alias("drift"),
    )


def employer_pay_ratio(wh: Warehouse) -> DataFrame:
    """Per employer, its mean salary over what other employers pay for the same title, level, place and year.

    Facts are added up per employer and market first. A market's pay without one
    employer is then the market's total less that employer's own.
    """
    market = ["JobTitle_Key", "SeniorityLevel_Key", "Geo_Key", "posting_year"]
    f = wh.facts(keys=["company", "job_title", "seniority", "geography"]).where(F.col(SALARY) > 0)
    own = written(f.groupBy("Company_Key", *market).agg(F.count(F.lit(1)).alias("_n"), F.sum(SALARY).alias("_pay")), "employer-markets")
    totals = own.groupBy(*market).agg(F.sum("_n").alias("_all"), F.sum("_pay").alias("_all_pay"))
    others = own.join(totals, market).where(F.col("_all") > F.col("_n"))
    elsewhere = (F.col("_all_pay") - F.col("_pay")) / (F.col("_all") - F.col("_n"))
    per = others.groupBy("Company_Key").agg(
        F.sum("_n").alias("compared"),
        (F.sum("_pay") / F.sum("_n")).alias("own_pay"),
        (F.sum(F.col("_n") * elsewhere) / F.sum("_n")).alias("market_pay"),
    )
    ratio = (F.col("own_pay") / F.col("market_pay")).alias("pay_ratio")
    return label(wh, per, "company").select("Company_Key", "company_name", "compared", "own_pay", "market_pay", ratio)


def risk_change_sources(wh: Warehouse) -> DataFrame:
    """Per year, the change in mean risk since the last year with facts, split into two parts that add up to it.

    ``within_titles`` is what titles changed themselves, ``between_titles`` what
    their shares of demand changed, new and vanished titles included.
    """
    f = wh.facts(keys=["job_title"]).where(F.col(RISK).isNotNull())
    titles = written(f.groupBy("posting_year", "JobTitle_Key").agg(F.count(F.lit(1)).alias("_n"), F.sum(RISK).alias("_risk")), "title-years")
    in_order = Window.orderBy("posting_year")  # one row per year
    years = titles.groupBy("posting_year").agg(F.sum("_n").alias("_all"), (F.sum("_risk").cast("double") / F.sum("_n")).alias("mean_risk"))
    years = years.select(
        "posting_year", "_all", "mean_risk",
        F.lag("posting_year").over(in_order).alias("previous_year"),
        F.lead("posting_year").over(in_order).alias("_next"),
        (F.col("mean_risk") - F.lag("mean_risk").over(in_order)).alias("change"),
    )
    # Each title counts in its own year and, as what was before, in the next one.
    told = F.struct((F.col("_n") / F.col("_all")).alias("share"), (F.col("_risk").cast("double") / F.col("_n")).alias("risk"))
    spread = titles.join(F.broadcast(years), "posting_year").select(
        "JobTitle_Key", F.explode(F.array(
            F.struct(F.col("posting_year").alias("year"), told.alias("now"), F.lit(None).cast("struct<share:double,risk:double>").alias("before")),
            F.struct(F.col("_next").alias("year"), F.lit(None).cast("struct<share:double,risk:double>").alias("now"), told.alias("before")),
        )).alias("_y"),
    ).select("JobTitle_Key", "_y.*")
    pairs = spread.groupBy("year", "JobTitle_Key").agg(F.max("now").alias("now"), F.max("before").alias("before"))
    share, risk, old_share, old_risk = F.col("now.share"), F.col("now.risk"), F.col("before.share"), F.col("before.risk")
    both = F.col("now").isNotNull() & F.col("before").isNotNull()
    within = F.when(both, (risk - old_risk) * (share + old_share) / 2).otherwise(0.0)
    between = F.when(both, (share - old_share) * (risk + old_risk) / 2).otherwise(F.coalesce(share * risk, -old_share * old_risk))
    parts = pairs.groupBy(F.col("year").alias("posting_year")).agg(F.sum(within).alias("within_titles"), F.sum(between).alias("between_titles"))
    changes = years.where("previous_year is not null").join(parts, "posting_year")
    return changes.select("posting_year", "previous_year", "mean_risk", "change", "within_titles", "between_titles")
