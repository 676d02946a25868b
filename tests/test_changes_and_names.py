"""Changes between two states, names with typing errors, and very long lines; all rows are made up."""

from __future__ import annotations

import random
from decimal import Decimal as D

from pyspark.sql import functions as F

from jobstar.plans import changes, reports, similar_names
from jobstar.plans.warehouse import Warehouse
from jobstar.schema import POSTING_COLUMNS, SKILL_COLUMNS
from jobstar.sources import posting_files

from fixtures import GOLDEN_ROWS, GOLDEN_SKILLS, staged


def test_changes_are_told_by_content(spark):
    rows, skills = [list(r) for r in GOLDEN_ROWS], dict(GOLDEN_SKILLS)
    at = {c: i for i, c in enumerate(POSTING_COLUMNS)}
    rows[0][at["job_id"]], rows[0][at["company_name"]], rows[0][at["ai_mentioned"]] = "J01 ", "ACME LABS ", "1"  # respelled only
    rows[1][at["salary_usd"]], skills[1] = D("60001.2"), {"skill_sql": 1}  # rounds to the same salary
    rows[2][at["country"]], rows[2][at["automation_risk_score"]] = "Chile", None
    rows[3][at["region"]] = None  # no longer a fact
    rows[6][at["industry_ai_adoption_stage"]] = "growing"  # now a fact
    rows[7][at["salary_usd"]] = D("1")  # has no job id
    got = changes.refresh_changes(staged(spark), staged(spark, [tuple(r) for r in rows], skills)).collect()
    assert sorted((r["job_id"], r["change"], r["changed_columns"]) for r in got) == [
        ("j02", "changed", ["skills"]),
        ("j03", "changed", ["country", "ai_job_displacement_risk_score"]),
        ("j04", "dropped", []),
        ("j07", "added", []),
    ]


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_names_one_edit_apart_equal_those_of_all_pairs(spark):
    rng = random.Random(8)
    names = sorted({"".join(rng.choice("abc ") for _ in range(rng.randrange(0, 7))) for _ in range(250)})
    table = spark.createDataFrame(list(enumerate(names)), "k long, name string")
    got = {(r["a"], r["b"]) for r in similar_names.one_edit_apart(table, "k", "name").collect()}
    assert got == {(i, j) for i, a in enumerate(names) for j, b in enumerate(names) if i < j and edits(a, b) <= 1}


def test_names_compare_without_case_accents_and_trailing_spaces(spark):
    table = spark.createDataFrame([("ÉCOLE & Co.  ",), (" a b",)], "name string")
    assert [r[0] for r in table.select(similar_names.plain("name")).collect()] == ["ecole & co.", " a b"]


def test_cube_of_known_postings(spark):
    got = {tuple(r)[:4]: r for r in reports.posting_cube(Warehouse(staged(spark))).collect()}
    whole = got[None, None, None, 3]
    assert (whole["postings"], whole["ai_mentioned_share"], whole["mean_salary"]) == (6, 0.5, 58000.2)
    assert got["Early AI", "Americas", "Finance", 0]["postings"] == 2
    assert got["Pre-AI", None, None, 2]["mean_salary"] == 55000.5


def test_lines_of_very_many_fields_are_judged(spark):
    names = ",".join([*POSTING_COLUMNS, *SKILL_COLUMNS])
    lines = [("a", 1, names), ("a", 2, "," * 200_000), ("a", 3, '"x",' * 50_000 + '"'), ("b", 1, "," * 200_000)]
    table = spark.createDataFrame(lines, "file_name string, line_no int, line string")
    parsed = posting_files.rejected(posting_files.parsed_lines(table))
    assert sorted((r["line_no"], r["reason"]) for r in parsed.select("line_no", "reason", F.length("line")).collect()) == [(2, "field_count"), (3, "quote")]
