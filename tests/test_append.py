"""Appends to a warehouse and loads of delivered files; all postings are made up."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from jobstar.plans import append, deliveries, load
from jobstar.plans.warehouse import RANKED
from jobstar.schema import FACT_COLUMNS, POSTING_COLUMNS, SKILL_COLUMNS

from fixtures import GOLDEN_ROWS, staged


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def snapshot(spark, base):
    return {name: rows(df) for name, df in load.open_warehouse(spark, base).items()}


@pytest.fixture
def begun(spark, tmp_path):
    """A warehouse of the first four postings, and all eight."""
    base, postings = str(tmp_path / "wh"), staged(spark)
    load.warehouse_load(postings.where("record_id <= 4"), base)
    return base, postings


def test_keys_stay_and_new_ones_follow(spark, begun):
    base, postings = begun
    before = snapshot(spark, base)
    facts = append.warehouse_append(postings.where("record_id > 4"), base)
    after = snapshot(spark, base)
    assert facts.columns == FACT_COLUMNS
    assert all(set(before[name]) <= set(after[name]) for name in before)
    # New values in their dimension's order, above the old ones; NULL is a value.
    assert [r for r in after["Dim_Company"] if r not in before["Dim_Company"]] == [(4, "beta works", "beta")]
    assert [r for r in after["Dim_Geography"] if r not in before["Dim_Geography"]] == [(3, None, "Africa"), (4, "Peru", "Andes")]
    assert [r for r in after["Dim_Year"] if r not in before["Dim_Year"]] == [(12, 2022, "Modern AI"), (15, 2025, "Modern AI")]
    assert [(r[0], r[10]) for r in after["Fact_JobPosting"]] == [(1, "j01"), (2, "j02"), (3, "j03"), (4, "j04"), (5, None), (6, "j05")]
    assert [r for r in after["Bridge_Skill_JobPosting"] if r[0] > 4] == [(5, 17)]
    # By labels, the facts are those of a load of all postings at once.
    whole = load.Build(postings).tables

    def labelled(tables):
        found = tables["Fact_JobPosting"]
        for table, key, _ in RANKED.values():
            found = found.join(tables[table], key).drop(key)
        return rows(found.drop("Job_Key").select(*sorted(set(found.columns) - {"Job_Key"})))

    # The kept spelling is the first one loaded, so text compares in lower case.
    assert str(labelled(load.open_warehouse(spark, base))).lower() == str(labelled(whole)).lower()


def test_repeated_append_adds_nothing(spark, begun):
    base, postings = begun
    append.warehouse_append(postings.where("record_id > 4"), base)
    once, parts = snapshot(spark, base), load.current_parts(spark, base)
    append.warehouse_append(postings, base)
    assert snapshot(spark, base) == once and load.current_parts(spark, base) == parts


def test_failed_appends_change_nothing(spark, begun, monkeypatch):
    base, postings = begun
    before = snapshot(spark, base)
    # The same job id in another spelling, under a new staging row.
    again = postings.where("record_id = 1").withColumn("record_id", F.lit(99).cast("long")).withColumn("job_id", F.lit("J01 "))
    with pytest.raises(ValueError, match="j01"):
        append.warehouse_append(again, base)
    write = load.write_tables

    def stops_halfway(tables, folder):
        write({name: tables[name] for name in list(tables)[:3]}, folder)
        raise OSError("disk full")

    monkeypatch.setattr(load, "write_tables", stops_halfway)
    with pytest.raises(OSError):
        append.warehouse_append(postings.where("record_id > 4"), base)
    assert snapshot(spark, base) == before
    monkeypatch.undo()
    assert append.warehouse_append(postings.where("record_id > 4"), base).count() == 6


def test_every_delivered_file_is_accounted_for(spark, tmp_path):
    names = [*POSTING_COLUMNS[:-1], "automation_risk_score", *SKILL_COLUMNS]
    line = lambda i: ",".join(["" if v is None else f'"{v}"' if "," in str(v) else str(v) for v in GOLDEN_ROWS[i]] + ["0"] * len(SKILL_COLUMNS))
    files = {
        "a.csv": [",".join(names), line(0), line(5), "", "broken"],
        "a.retry.csv": [",".join(names).upper(), line(0), line(5), "", "broken"],
        "b.csv": [",".join(names), line(2), line(3)],
        "c.csv": [",".join(names[1:]), line(2)],
        # A copy of a file that isn't loaded is no copy.
        "d.csv": [",".join(names[1:]), line(2), line(3)],
        "e.csv": [",".join(names)],
    }
    lines = [(name, i + 1, text) for name, texts in files.items() for i, text in enumerate(texts)]
    table = spark.createDataFrame(lines, "file_name string, line_no int, line string")
    base = str(tmp_path / "delivered")
    assert rows(deliveries.load_delivered_files(table, base)) == [
        ("a.csv", "loaded", 2, 1, 1, 1), ("a.retry.csv", "copy", 0, 0, 0, 0), ("b.csv", "loaded", 2, 0, 2, 0),
        ("c.csv", "bad_header", 0, 1, 0, 0), ("d.csv", "bad_header", 0, 2, 0, 0), ("e.csv", "loaded", 0, 0, 0, 0),
    ]
    first = snapshot(spark, f"{base}/warehouse")
    assert len(first["Fact_JobPosting"]) == 3
    deliveries.load_delivered_files(table, base)
    assert snapshot(spark, f"{base}/warehouse") == first
