"""Revision merge, history and the streaming jobs against brute force and against each other.

Postings and revisions here are made up for the tests.
"""

from __future__ import annotations

import datetime
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from jobstar.operators import revisions as rev
from jobstar.schema import RAW_FIELDS, SKILL_COLUMNS
from jobstar.streaming import jobs as streams
from jobstar.streaming.current import CurrentPostings

from fixtures import STAGED_SCHEMA

T0 = datetime.datetime(2024, 1, 1)


def ts(day: int) -> datetime.datetime:
    return T0 + datetime.timedelta(days=day)


def posting(record_id, job_id, day, company):
    values = [job_id, 2024, "Kenya", "Africa", company, "Tech", "Clerk", "Junior", "Growing", "1", D("0.5"), D("100"), D("1"), D("0.5")]
    return (record_id, *values, *[0] * len(SKILL_COLUMNS), "f.csv", ts(day))


def revision(revision_id, job_id, op, day, company):
    values = [None] * 13 if op == "delete" else [2024, "Kenya", "Africa", company, "Tech", "Clerk", "Junior", "Growing", "1", D("0.5"), D("100"), D("1"), D("0.5")]
    flags = [None] * len(SKILL_COLUMNS) if op == "delete" else [0] * len(SKILL_COLUMNS)
    return (revision_id, job_id, op, ts(day), *values, *flags)


REVISION_SCHEMA = "revision_id long, job_id string, op string, scraped_at timestamp, " + ", ".join(
    f"{f.name} {f.dataType.simpleString()}" for f in RAW_FIELDS if f.name != "job_id"
)


@pytest.fixture(scope="module")
def tables(spark):
    postings = spark.createDataFrame([
        posting(1, "A", 0, "a0"),
        posting(2, "b ", 0, "b0"),
        posting(3, None, 0, "loose"),
        posting(4, "C", 5, "c5"),
        posting(5, "D", 1, "d1"),
    ], STAGED_SCHEMA)
    revisions = spark.createDataFrame([
        revision(10, "a", "upsert", 2, "a2"),        # newer, other case: replaces A, takes its spelling
        revision(11, "A", "upsert", 1, "a1-late"),   # older than the one above: loses
        revision(12, "B", "delete", 3, None),        # deletes b
        revision(12, "B", "delete", 3, None),        # re-delivered copy
        revision(13, "C", "upsert", 5, "c5-rev"),    # same time as the staged row: the revision wins
        revision(14, "D", "delete", 2, None),
        revision(15, "D", "upsert", 2, "d2"),        # same time as the delete: larger revision id wins
        revision(16, "E", "upsert", 4, "e4"),        # a new posting
    ], REVISION_SCHEMA)
    return postings, revisions


EXPECTED = {("a", "a2"), (None, "loose"), ("C", "c5-rev"), ("D", "d2"), ("E", "e4")}


def test_current_postings(tables):
    postings, revisions = tables
    got = {(r["job_id"], r["company_name"]) for r in rev.current_postings(postings, revisions).collect()}
    assert got == EXPECTED


def test_snapshot_as_of(tables):
    postings, revisions = tables
    got = {(r["job_id"], r["company_name"]) for r in rev.current_postings(postings, revisions, as_of=F.lit(ts(1))).collect()}
    assert got == {("A", "a1-late"), ("b ", "b0"), (None, "loose"), ("D", "d1")}


def test_history_versions(tables):
    postings, revisions = tables
    h = rev.history(postings, revisions).where(F.col("job_id").isin("A", "a")).orderBy("version").collect()
    assert [(r["version"], r["company_name"], r["is_current"]) for r in h] == [(1, "a0", False), (2, "a1-late", False), (3, "a2", True)]
    assert h[0]["valid_to"] == ts(1) and h[2]["valid_to"] is None


def test_history_of_some_values_has_the_same_versions(tables):
    postings, revisions = tables
    some = rev.history(postings, revisions, rev.STAGE_VALUES)
    assert some.columns == ["job_id", "version", "valid_from", "valid_to", "is_current", *rev.STAGE_VALUES]
    assert sorted(some.collect(), key=str) == sorted(rev.history(postings, revisions).select(some.columns).collect(), key=str)


def test_stream_merge_equals_batch_and_survives_restart(spark, tables, tmp_path):
    postings, revisions = tables
    feed = tmp_path / "feed"
    # The feed arrives as two files, newest first; the second run sees one more, repeated, file.
    revisions.where("revision_id >= 13").write.parquet(str(feed / "part1"))
    state, ckpt = str(tmp_path / "state"), str(tmp_path / "ckpt")
    streams.posting_revisions_merge(spark, postings, str(feed / "*"), state, ckpt)
    revisions.where("revision_id < 13").write.parquet(str(feed / "part2"))
    out = streams.posting_revisions_merge(spark, postings, str(feed / "*"), state, ckpt)
    assert {(r["job_id"], r["company_name"]) for r in out.collect()} == EXPECTED


def test_an_unfinished_batch_is_not_seen_and_a_finished_one_not_repeated(spark, tables, tmp_path):
    postings, revisions = tables
    table = CurrentPostings(spark, str(tmp_path / "table"), buckets=3)
    table.start(postings)
    start = {(r["job_id"], r["company_name"]) for r in rev.visible(table.events()).collect()}
    events = rev.revision_events(revisions)
    # A batch that stopped before its log entry has left files behind.
    events.withColumn("bucket", F.lit(0)).write.partitionBy("bucket").parquet(str(tmp_path / "table/rows/version=1"))
    assert {(r["job_id"], r["company_name"]) for r in rev.visible(table.events()).collect()} == start
    table.merge(events, 1)
    table.merge(events.withColumn("company_name", F.lit("repeated")), 1)
    reopened = CurrentPostings(spark, str(tmp_path / "table"), buckets=7)
    assert reopened.buckets == 3
    assert {(r["job_id"], r["company_name"]) for r in rev.visible(reopened.events()).collect()} == EXPECTED


def test_a_table_without_staged_postings_starts_empty(spark, tables, tmp_path):
    postings, revisions = tables
    table = CurrentPostings(spark, str(tmp_path / "table"), buckets=2)
    table.start(postings.limit(0))
    assert rev.visible(table.events()).count() == 0
    table.merge(rev.revision_events(revisions.where("revision_id = 16")), 1)
    assert [r["job_id"] for r in rev.visible(table.events()).collect()] == ["E"]


def test_ids_outside_ascii_meet_their_equals_in_every_order(spark, tmp_path):
    spellings = ["cafe-1", "Café-1 ", "CAFÉ-1", "cafe-1"]
    for i, order in enumerate([[0, 1, 2, 3], [1, 0, 2, 3], [1, 2, 3, 0], [2, 3, 1, 0]]):
        table = CurrentPostings(spark, str(tmp_path / f"table{i}"), buckets=3)
        table.start(spark.createDataFrame([posting(1, "other", 0, "o"), posting(2, spellings[order[0]], 0, "first")], STAGED_SCHEMA))
        for version, n in enumerate(order[1:], 1):
            one = spark.createDataFrame([revision(version, spellings[n], "upsert", version, f"v{version}")], REVISION_SCHEMA)
            table.merge(rev.revision_events(one), version)
        assert {(r["job_id"], r["company_name"]) for r in rev.visible(table.events()).collect()} == {("other", "o"), (spellings[order[-1]], "v3")}


def test_a_first_batch_moves_the_staged_postings_once(spark, tables, tmp_path):
    postings, revisions = tables
    table = CurrentPostings(spark, str(tmp_path / "table"), buckets=2)
    table.start(postings)
    table.merge(rev.revision_events(revisions), 1)
    assert {r["version"] for r in table.log().collect()} == {1}
    unchanged = CurrentPostings(spark, str(tmp_path / "unchanged"), buckets=2)
    unchanged.start(postings)
    unchanged.settle()
    assert {r["record_id"] for r in postings.collect()} == {r["_rec"] for r in unchanged.rows(unchanged.paths()).collect()}


def test_dashboard_moves_postings_between_groups_across_a_restart(spark, tables, tmp_path):
    postings, revisions = tables
    feed, base, ckpt = tmp_path / "feed", str(tmp_path / "table"), str(tmp_path / "ckpt")
    industry = F.concat(F.lit("I"), F.substring("company_name", 1, 1))
    postings = postings.withColumn("industry", industry)
    revisions = revisions.withColumn("industry", F.concat(F.lit("moved "), F.lower("job_id")))
    for part, some in [("part1", "revision_id >= 13"), ("part2", "revision_id < 13")]:
        revisions.where(some).write.parquet(str(feed / part))
        got = streams.market_dashboard(spark, postings, str(feed / "*"), base, ckpt)
    now = rev.current_postings(postings, revisions).groupBy("posting_year", F.lower(F.rtrim("industry")).alias("k")).count()
    assert {(r["posting_year"], r["industry"].lower().rstrip(), r["postings"]) for r in got.collect()} == {tuple(r) for r in now.collect()}


def test_dashboard_keeps_only_what_it_reads_and_goes_on_with_a_table_of_all_columns(spark, tables, tmp_path):
    postings, revisions = tables
    got = {}
    for name in ["narrow", "whole"]:
        feed, base, ckpt = tmp_path / f"feed-{name}", str(tmp_path / name), str(tmp_path / f"ckpt-{name}")
        revisions.where("revision_id >= 13").write.parquet(str(feed / "part1"))
        if name == "whole":
            table = CurrentPostings(spark, base, figures=streams.market_figures)
            streams.follow_revisions(table, postings, str(feed / "*"), ckpt)
        else:
            streams.market_dashboard(spark, postings, str(feed / "*"), base, ckpt)
            assert not {"company_name", "skill_python"} & set(spark.read.parquet(f"{base}/rows").columns)
        revisions.where("revision_id < 13").write.parquet(str(feed / "part2"))
        got[name] = sorted(map(str, streams.market_dashboard(spark, postings, str(feed / "*"), base, ckpt).collect()))
    assert got["narrow"] == got["whole"]


def test_revision_dedup_stream(spark, tables, tmp_path):
    _, revisions = tables
    src = tmp_path / "src"
    revisions.write.parquet(str(src / "a"))
    out = streams.revision_dedup(spark, str(src / "*"), str(tmp_path / "sink"), str(tmp_path / "ckpt"))
    revisions.where("revision_id = 12").write.parquet(str(src / "b"))
    out = streams.revision_dedup(spark, str(src / "*"), str(tmp_path / "sink"), str(tmp_path / "ckpt"))
    assert sorted(r["revision_id"] for r in out.collect()) == [10, 11, 12, 13, 14, 15, 16]


def test_first_seen_and_volume_streams(spark, tmp_path):
    rows = [posting(1, "X", 3, "c"), posting(2, "x ", 1, "c"), posting(3, None, 1, "c"), posting(4, "Y", 1, "c")]
    src = tmp_path / "src"
    df = spark.createDataFrame(rows, STAGED_SCHEMA)
    df.where("record_id = 1").write.parquet(str(src / "a"))
    streams.first_seen_postings(spark, str(src / "*"), str(tmp_path / "ids"), str(tmp_path / "c1"))
    df.where("record_id > 1").write.parquet(str(src / "b"))  # a late, earlier arrival
    first = streams.first_seen_postings(spark, str(src / "*"), str(tmp_path / "ids"), str(tmp_path / "c1"))
    assert {(r["record_id"], r["job_id"], r["copies"]) for r in first.collect()} == {(2, "x ", 2), (4, "Y", 1)}
    days = streams.ingest_volume_by_day(spark, str(src / "*"), str(tmp_path / "days"), str(tmp_path / "c2"))
    assert {(str(r["day"]), r["postings"], r["missing_id"]) for r in days.collect()} == {("2024-01-04", 1, 0), ("2024-01-02", 3, 1)}


def test_stream_merge_equals_batch_on_sample_tables(spark, sf001):
    from jobstar import tasks

    from helpers import same_rows

    batch = tasks.apply_posting_revisions(spark, sf001).toPandas()
    stream = tasks.stream_posting_revisions(spark, sf001).toPandas()
    assert list(stream.columns) == list(batch.columns)
    assert same_rows(stream, batch)


def test_history_of_a_posting_spread_over_many_partitions(spark):
    # One made-up posting with many events, so its events span several range partitions.
    rows = [posting(i, "H", i, f"h{i}") for i in range(1, 150)] + [posting(500 + i, f"K{i}", i, "k") for i in range(20)]
    revs = [revision(1000 + i, "h", "delete" if i % 7 == 0 else "upsert", i + 0.5, f"r{i}") for i in range(1, 150, 3)]
    postings = spark.createDataFrame(rows, STAGED_SCHEMA)
    revisions = spark.createDataFrame(revs, REVISION_SCHEMA)
    got = [(r["version"], r["company_name"], r["valid_to"]) for r in rev.history(postings, revisions).where(F.col("job_id").isin("H", "h")).orderBy("valid_from").collect()]
    events = sorted([(ts(i), 0, f"h{i}", "upsert") for i in range(1, 150)] + [(ts(i + 0.5), 1, f"r{i}", "delete" if i % 7 == 0 else "upsert") for i in range(1, 150, 3)])
    expected, version = [], 0
    for k, (t, _, name, op) in enumerate(events):
        if op == "delete":
            continue
        version += 1
        nxt = events[k + 1][0] if k + 1 < len(events) else None
        expected.append((version, None if op == "delete" else name, nxt))
    assert got == expected
