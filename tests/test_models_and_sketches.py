"""Sketch-based jobs stay within their stated error; models beat their simple baselines on held-out facts."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from jobstar import tasks
from jobstar.plans.warehouse import Warehouse
from jobstar.sources.postings import read_postings


@pytest.fixture(scope="module")
def facts(spark, sf001):
    return Warehouse(read_postings(spark, sf001)).numbered_facts().persist()


def test_distinct_estimates_within_five_percent(spark, sf001, facts):
    exact = {
        r["posting_year"]: (r["c"], r["t"])
        for r in facts.groupBy("posting_year").agg(F.countDistinct("Company_Key").alias("c"), F.countDistinct("JobTitle_Key").alias("t")).collect()
    }
    for r in tasks.approx_distinct_companies_by_year(spark, sf001).collect():
        c, t = exact[r["posting_year"]]
        assert abs(r["companies_est"] - c) <= 0.05 * c
        assert abs(r["titles_est"] - t) <= 0.05 * t


def test_quartiles_within_one_percent_rank(spark, sf001, facts):
    per_title = {}
    for r in facts.where(F.col("salary_usd").isNotNull()).select("JobTitle_Key", "salary_usd").collect():
        per_title.setdefault(r["JobTitle_Key"], []).append(r["salary_usd"])
    for r in tasks.approx_salary_quantiles_by_title(spark, sf001).collect():
        vals = sorted(per_title[r["JobTitle_Key"]])
        n = len(vals)
        assert r["salaries"] == n
        for q, got in ((0.25, r["p25"]), (0.5, r["p50"]), (0.75, r["p75"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9


def test_salary_model_beats_seniority_baseline(spark, sf001, facts):
    train = facts.where((F.col("Job_Key") % 5 != 0) & (F.col("salary_usd") > 0))
    base = train.groupBy("SeniorityLevel_Key").agg(F.avg(F.log("salary_usd")).alias("b"))
    pred = tasks.salary_model(spark, sf001).join(facts.select("Job_Key", "SeniorityLevel_Key"), "Job_Key").join(base, "SeniorityLevel_Key")
    assert pred.where(F.col("predicted") <= 0).count() == 0
    r = pred.agg(
        F.avg(F.abs(F.log("predicted") - F.log("salary_usd"))).alias("m"), F.avg(F.abs(F.col("b") - F.log("salary_usd"))).alias("b")
    ).first()
    assert r["m"] <= 0.98 * r["b"]


def test_risk_classifier_not_worse_than_majority(spark, sf001, facts):
    from pyspark.sql import Window

    scored = facts.where(F.col("ai_job_displacement_risk_score").isNotNull())
    train = scored.where(F.col("Job_Key") % 5 != 0)
    counts = train.groupBy("SeniorityLevel_Key", "JobDisp_key").count()
    best = counts.withColumn("r", F.row_number().over(Window.partitionBy("SeniorityLevel_Key").orderBy(F.col("count").desc(), F.col("JobDisp_key"))))
    majority = best.where("r = 1").select("SeniorityLevel_Key", F.col("JobDisp_key").alias("m"))
    test = scored.where(F.col("Job_Key") % 5 == 0).join(majority, "SeniorityLevel_Key", "left")
    base = test.agg(F.avg((F.col("m") == F.col("JobDisp_key")).cast("double"))).first()[0]
    out = tasks.automation_risk_classifier(spark, sf001)
    assert out.count() == test.count()
    acc = out.agg(F.avg((F.col("actual") == F.col("predicted")).cast("double"))).first()[0]
    assert acc >= base
