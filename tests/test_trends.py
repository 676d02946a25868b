"""Trend reports on a few made-up postings, with results derived by hand."""

from __future__ import annotations

import datetime
from decimal import Decimal as D

import pytest

from jobstar.operators.revisions import stage_changes
from jobstar.plans import reports
from jobstar.plans.warehouse import Warehouse

from fixtures import staged


def row(job_id, year, company, title, salary, risk):
    salary, risk = (None if x is None else D(x) for x in (salary, risk))
    return (job_id, year, "Kenya", "Africa", company, "Tech", title, "Mid", "Growing", "1", D("0.5"), salary, D("0"), risk)


ROWS = [
    row("a", 2015, "Solo", "Clerk", "100", "0.2"),
    row("b", 2015, "SOLO ", "clerk", "200", "0.3"),
    row("c", 2015, "Duo", "Clerk", None, None),
    row("d", 2018, "Duo", "Clerk", "400", "0.75"),
    row("e", 2018, "Duo", "Analyst", "50", "0.1"),
]


@pytest.fixture(scope="module")
def wh(spark):
    return Warehouse(staged(spark, ROWS, {}))


def test_employer_concentration(wh):
    found = {r["posting_year"]: tuple(r)[1:] for r in reports.employer_concentration(wh, top=1).collect()}
    assert found[2015] == (3, 2, pytest.approx(2 / 3), pytest.approx(5 / 9))
    assert found[2018] == (2, 1, 1.0, 1.0)


def test_salary_trend_by_title(wh):
    found = {tuple(r)[1:] for r in reports.salary_trend_by_title(wh).collect()}
    assert found == {(2015, "Clerk", 2, 150.0, None), (2018, "Clerk", 1, 400.0, 250.0), (2018, "Analyst", 1, 50.0, None)}


def test_title_risk_drift(wh):
    found = {r["job_title"]: tuple(r)[2:] for r in reports.title_risk_drift(wh).collect()}
    assert found == {"Clerk": (2015, 2018, 0.25, 0.75, 2, 1, 0.5), "Analyst": (2018, 2018, 0.1, 0.1, 1, 1, 0.0)}


def test_stage_changes_pass_over_unknown_stages_and_respellings(spark):
    stages = ["Emerging", "emerging ", "other", "GROWING", None, "Mature"]
    at = [datetime.datetime(2024, 1, d) for d in range(1, 7)]
    rows = [("J" if i % 2 else "j ", i + 1, at[i], "Tech", s) for i, s in enumerate(stages)]
    versions = spark.createDataFrame(rows, "job_id string, version int, valid_from timestamp, industry string, industry_ai_adoption_stage string")
    found = sorted((r["version"], r["changed_at"], r["from_stage"], r["to_stage"]) for r in stage_changes(versions).collect())
    assert found == [(4, at[3], "Emerging", "Growing"), (6, at[5], "Growing", "Mature")]
