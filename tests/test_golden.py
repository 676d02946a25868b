"""The warehouse built from the hand-made postings in fixtures.py matches hand-derived tables."""

from __future__ import annotations

from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from jobstar.plans import quality
from jobstar.plans.load import Build
from jobstar.plans.warehouse import Warehouse, skill_links
from jobstar.schema import FACT_COLUMNS, SKILL_COLUMNS

from fixtures import staged


@pytest.fixture(scope="module")
def wh(spark):
    return Warehouse(staged(spark))


def collect(df):
    return [tuple(r) for r in df.orderBy(df.columns[0]).collect()]


def test_dim_year(wh):
    assert collect(wh.dim_year()) == [
        (0, 2010, "Pre-AI"), (5, 2015, "Pre-AI"), (6, 2016, "Early AI"),
        (11, 2021, "Early AI"), (12, 2022, "Modern AI"), (15, 2025, "Modern AI"),
    ]


def test_ranked_dimensions(wh):
    assert collect(wh.dim_geography()) == [(1, None, "Africa"), (2, "Kenya", "Africa"), (3, "Peru", "Americas"), (4, "Peru", "Andes")]
    assert collect(wh.dim_company()) == [
        (1, "ACME LABS", "ACME"), (2, "beta works", "beta"), (3, "Diaz, Lee and Co", "Diaz,"), (4, "Solo", "Solo"),
    ]
    assert collect(wh.dim_industry()) == [(1, "Finance"), (2, "Retail"), (3, "Tech")]
    assert collect(wh.dim_job_title()) == [(1, "Analyst"), (2, "Clerk"), (3, "Engineer")]
    assert collect(wh.dim_seniority_level()) == [(1, "Junior"), (2, "Mid"), (3, "Senior")]


def test_seeded_dimensions(wh):
    assert collect(wh.dim_ai_level()) == [(1, "Low"), (2, "High"), (3, "Medium")]
    assert collect(wh.dim_job_displacement()) == [(1, "High Risk"), (2, "Medium Risk"), (3, "Low Risk")]
    assert collect(wh.dim_industry_ai()) == [(1, "Emerging"), (2, "Growing"), (3, "Mature")]
    assert len(collect(wh.dim_skill())) == 18


def test_fact(wh):
    facts = wh.fact_job_posting().select(*FACT_COLUMNS)
    assert collect(facts) == [
        (1, 3, 1, 1, 1, 2, 3, 4, 2, 12, None, 2022, 0, D("0.00"), 30000, D("0.0000"), D("0.0000")),
        (2, 1, 1, 1, 1, 1, 3, 1, 2, 0, "j01", 2010, 1, D("0.20"), 50000, D("1.5000"), D("0.7000")),
        (3, 2, 3, 2, 3, 1, 3, 1, 2, 5, "j02", 2015, 1, D("0.21"), 60001, D("-2.2500"), D("0.7000")),
        (4, 2, 3, 3, 2, 3, 1, 4, 3, 6, "j03", 2016, 1, D("0.65"), 70000, D("3.1416"), D("0.4000")),
        (5, 3, 2, 3, 2, 3, 1, 3, 3, 11, "j04", 2021, 0, D("0.66"), 80000, D("0.0000"), D("0.3999")),
        (6, 3, 2, 2, 1, 2, 3, 2, 4, 12, "j05", 2022, 0, None, None, None, None),
    ]


def test_bridge_links_only_flags_equal_to_one(wh):
    facts = wh.numbered_facts(keep=SKILL_COLUMNS)
    assert collect(skill_links(facts, "Job_Key").orderBy("Job_Key", "Skill_Key")) == [
        (1, 17), (2, 6), (2, 8), (3, 11), (4, 10),
    ]


def test_rejected_rows_complete_the_facts(spark, wh):
    rejected = quality.rejected_postings(wh.postings)
    assert collect(rejected) == [(6, "j06", ["geography"]), (7, "j07", ["stage"])]
    rec = quality.load_reconciliation(wh)
    assert all(r["balanced"] for r in rec.collect())


def test_constraint_report_clean_then_violated(spark):
    assert Build(staged(spark)).violations().count() == 0
    # A made-up year before 2010 gives a negative year key, and a long first word a too-wide group.
    rows = [("j99", 2009, "Kenya", "Africa", "X" * 60 + " Ltd", "Tech", "Clerk", "Junior", "Growing", "1", D("0.5"), D("1"), D("0"), D("0.5"))]
    found = {(r["table_name"], r["check"], r["column_names"]) for r in Build(staged(spark, rows, {})).violations().collect()}
    assert ("Dim_Year", "range", "Year_Key") in found
    assert ("Dim_Company", "length", "company_group") in found


def test_distributed_paths_give_the_same_keys(spark):
    """Many partitions and shuffle lookups change no key."""
    expected = collect(Warehouse(staged(spark)).fact_job_posting().select(*FACT_COLUMNS))
    before = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.autoBroadcastJoinThreshold")}
    spark.conf.set("spark.sql.shuffle.partitions", "23")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        got = collect(Warehouse(staged(spark)).fact_job_posting().select(*FACT_COLUMNS))
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert got == expected


def test_facts_are_neither_sorted_by_a_looked_up_text_nor_in_ever_larger_parts(spark, monkeypatch, capsys):
    """Long maps are hashed, and more postings are numbered in more parts; both leave the facts as they are."""
    expected = collect(Warehouse(staged(spark)).fact_job_posting().select(*FACT_COLUMNS))
    monkeypatch.setattr("jobstar.operators.dimension.MANY_SPELLINGS", 0)
    monkeypatch.setattr("jobstar.plans.warehouse.SORTED_ROWS", 1)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "2")
    try:
        wh = Warehouse(staged(spark))
        facts = wh.numbered_facts()
        got, files = collect(facts.select(*FACT_COLUMNS)), facts.inputFiles()
        capsys.readouterr()
        wh.facts(keys=["company"]).explain()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert got == expected
    assert len(files) > 2
    plan = capsys.readouterr().out
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan


def test_facts_have_the_same_numbers_without_all_lookups(spark):
    base = ("Tech", "Clerk", "Junior", "Growing", "1", D("0.5"), D("100"), D("1"), D("0.5"))
    # Made-up postings without a job id, which only their places and companies put in order.
    names = [("Peru", "b Ltd"), ("Kenya", "\u00c9cole"), ("peru ", "Zed"), ("Kenya", "eagle"), ("Kenya", "A Ltd"), ("Peru", "B LTD")]
    wh = Warehouse(staged(spark, [(None, 2020, country, "South", company, *base) for country, company in names], {}))
    whole = wh.numbered_facts(keep=["record_id"])
    for keys in ([], ["industry", "company"], ["geography", "industry", "job_title", "seniority"]):
        some = wh.numbered_facts(keep=["record_id"], keys=keys)
        assert ("Company_Key" in some.columns) == ("company" in keys)
        assert collect(some.select("Job_Key", "record_id")) == collect(whole.select("Job_Key", "record_id"))


def test_every_violation_kind_is_reported_and_blocks_the_load(spark, tmp_path):
    from jobstar.plans.load import warehouse_load

    base = ("Kenya", "Africa", "Solo", "Tech", "Clerk", "Junior", "Growing", "1", D("0.5"), D("100"), D("1"), D("0.5"))
    # Made-up rows, each breaking one declared constraint.
    rows = [
        ("dup", 2020, *base),
        ("DUP ", 2021, *base),  # the same job id under the collation
        ("big", 2020, *base[:9], D("3000000000"), D("1"), D("0.5")),  # salary beyond a 32-bit int
        ("long", 2020, "Kenya", "Africa", "Solo", "Tech", "T" * 120, *base[5:]),  # title wider than 100
    ]
    build = Build(staged(spark, rows, {}))
    found = {(r["table_name"], r["check"], r["column_names"]) for r in build.violations().collect()}
    assert ("Fact_JobPosting", "unique_job_id", "job_id") in found
    assert ("Fact_JobPosting", "range", "salary_usd") in found
    assert ("Dim_JobTitle", "length", "job_title") in found
    with pytest.raises(ValueError):
        warehouse_load(staged(spark, rows, {}), str(tmp_path / "wh"))
    assert not (tmp_path / "wh").exists() or not any((tmp_path / "wh").glob("load-*"))


def test_broken_keys_are_reported(spark):
    build = Build(staged(spark))
    industry = build.tables["Dim_Industry"]
    # The first row again, and one without a key.
    again = industry.where("Industry_Key = 1")
    build.tables["Dim_Industry"] = industry.unionByName(again).unionByName(again.withColumn("Industry_Key", F.lit(None).cast("long")))
    assert {tuple(r) for r in quality.constraint_report(build).collect()} == {
        ("Dim_Industry", "primary_key", "Industry_Key", "1", 2),
        ("Dim_Industry", "primary_key", "Industry_Key", None, 1),
        ("Dim_Industry", "not_null", "Industry_Key", None, 1),
    }
    assert [tuple(r) for r in quality.check_not_null(build).collect()] == [("Dim_Industry", "Industry_Key", 1)]


def test_readers_keep_the_old_load_until_the_next_is_whole(spark, tmp_path, monkeypatch):
    from jobstar.plans import load

    base = str(tmp_path / "wh")
    load.warehouse_load(staged(spark), base)
    before = load.current_folder(spark, base)

    def stop(*args):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(load, "publish", stop)
        with pytest.raises(RuntimeError):
            load.warehouse_load(staged(spark), base)
    assert load.current_folder(spark, base) == before
    load.warehouse_load(staged(spark), base)
    assert load.current_folder(spark, base) != before
