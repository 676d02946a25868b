"""Delivered CSV files: every data line is accepted or quarantined with the first rule it breaks.

All file contents are made up for the tests.
"""

from __future__ import annotations

from jobstar.schema import RAW_COLUMNS
from jobstar.sources import posting_files

HEADER = ",".join(RAW_COLUMNS)
GOOD = "JP-1,2016,Peru,Americas,\"Diaz, Lee \"\"and\"\" Co\",Tech,Analyst,Mid,Mature,1,0.5,52300,1.5,0.4," + ",".join(["0"] * 17 + ["1"])


def lines_df(spark, files: dict[str, list[str]]):
    rows, i = [], 0
    for name, lines in files.items():
        for n, text in enumerate(lines, start=1):
            i += 1
            rows.append((i, name, n, text))
    return spark.createDataFrame(rows, "line_id long, file_name string, line_no int, line string")


def test_rules_in_order(spark):
    bad_salary = GOOD.replace(",52300,", ',"$52,300",')
    files = {
        "a.csv": [
            "\ufeff" + HEADER.upper() + ",source_site",
            GOOD + ",site",
            "",
            GOOD.replace("JP-1", "JP-2").replace(",2016,", ",,") + ",site",
            GOOD.replace(",2016,", ",2O16,") + ",site",
            bad_salary + ",site",
            GOOD,
            'JP-9,2016,"unclosed,Tech' + ",site",
        ],
        "b.csv": [HEADER.replace(",industry,", ",sector,"), GOOD],
        "c.csv": [HEADER, GOOD, GOOD.replace(",0.5,52300,", ",0.5,,"), GOOD.replace("JP-1", "")],
    }
    lines = lines_df(spark, files)
    parsed = posting_files.parsed_lines(lines)
    reasons = {(r["file_name"], r["line_no"]): r["reason"] for r in posting_files.rejected(parsed).collect()}
    assert reasons == {
        ("a.csv", 4): "missing_year",
        ("a.csv", 5): "bad_number",
        ("a.csv", 6): "bad_number",
        ("a.csv", 7): "field_count",
        ("a.csv", 8): "quote",
        ("b.csv", 2): "header",
    }
    ok = {(r["file_name"], r["line_no"]): r for r in posting_files.accepted(parsed).collect()}
    assert set(ok) == {("a.csv", 2), ("c.csv", 2), ("c.csv", 3), ("c.csv", 4)}
    assert ok[("c.csv", 4)]["job_id"] is None
    row = ok[("a.csv", 2)]
    assert row["company_name"] == 'Diaz, Lee "and" Co'
    assert row["posting_year"] == 2016 and row["skill_reinforcement_learning"] == 1
    assert ok[("c.csv", 3)]["salary_usd"] is None
    report = {r["file_name"]: tuple(r)[1:] for r in posting_files.file_report(lines, parsed).collect()}
    assert report == {"a.csv": (8, 1, 1, 5, True), "b.csv": (2, 0, 0, 1, False), "c.csv": (4, 0, 3, 0, True)}


def test_rerun_adds_nothing_and_retry_copy_is_its_own_file(spark, tmp_path):
    files = {"x.csv": [HEADER, GOOD], "x.retry.csv": [HEADER, GOOD], "y.csv": [HEADER, GOOD.replace("JP-1", "JP-7")]}
    lines = lines_df(spark, files)
    base = str(tmp_path / "ingest")
    posting_files.ingest(lines, base)
    posting_files.ingest(lines, base)
    assert posting_files.ingested(spark, base).count() == 3
    copies = {r["file_name"]: (r["original"], r["copies"]) for r in posting_files.redelivered(lines).collect()}
    assert copies == {"x.csv": ("x.csv", 2), "x.retry.csv": ("x.csv", 2)}


def test_run_stopped_before_its_end_loses_and_repeats_nothing(spark, tmp_path):
    bad = GOOD.replace(",2016,", ",,")
    first = lines_df(spark, {"x.csv": [HEADER, GOOD, bad]})
    both = lines_df(spark, {"x.csv": [HEADER, GOOD, bad], "y.csv": [HEADER, bad, GOOD]})
    base = str(tmp_path / "ingest")
    posting_files.ingest(first, base)
    # A batch whose lines were written, but not the names of its files.
    posting_files.parsed_lines(lines_df(spark, {"y.csv": [HEADER, GOOD]})).write.parquet(f"{base}/lines/batch=2")
    assert posting_files.ingested(spark, base).count() == 1
    posting_files.ingest(both, base)
    good = {(r["file_name"], r["line_no"]) for r in posting_files.ingested(spark, base).collect()}
    failed = sorted((r["file_name"], r["line_no"], r["reason"], r["line"]) for r in posting_files.quarantined(spark, base).collect())
    assert good == {("x.csv", 2), ("y.csv", 3)}
    assert failed == [("x.csv", 3, "missing_year", bad), ("y.csv", 2, "missing_year", bad)]


def test_files_whose_lines_arrive_in_several_batches_are_whole(spark, tmp_path):
    bad = GOOD.replace(",2016,", ",,")
    lines = lines_df(spark, {"x.csv": [HEADER, GOOD, bad, GOOD, bad], "y.csv": [HEADER, GOOD, bad], "z.csv": ["other", GOOD]})
    base = str(tmp_path / "ingest")
    late_header = "file_name = 'y.csv' and line_no = 1"
    for part in (f"line_no < 4 and not ({late_header})", f"line_no >= 4 or {late_header}", "true"):
        posting_files.ingest(lines.where(part), base, ends_run=False)
    good = sorted((r["file_name"], r["line_no"]) for r in posting_files.ingested(spark, base).collect())
    failed = sorted((r["file_name"], r["line_no"], r["reason"]) for r in posting_files.quarantined(spark, base).collect())
    assert good == [("x.csv", 2), ("x.csv", 4), ("y.csv", 2)]
    assert failed == [("x.csv", 3, "missing_year"), ("x.csv", 5, "missing_year"), ("y.csv", 3, "missing_year"), ("z.csv", 2, "header")]


def test_a_file_of_an_earlier_run_is_not_read_again(spark, tmp_path):
    base = str(tmp_path / "ingest")
    later = {"x.csv": [HEADER, GOOD, GOOD], "y.csv": [HEADER, GOOD]}
    posting_files.ingest(lines_df(spark, {"x.csv": [HEADER, GOOD]}), base, ends_run=False)
    posting_files.end_run(spark, base)
    for _ in range(2):
        posting_files.ingest(lines_df(spark, later), base)
    got = sorted((r["file_name"], r["line_no"]) for r in posting_files.ingested(spark, base).collect())
    assert got == [("x.csv", 2), ("y.csv", 2)]


def test_redelivered_files_match_in_order_and_length(spark):
    other = GOOD.replace("JP-1", "JP-2")
    files = {"a": [HEADER, GOOD, other], "b": ["other header", GOOD, other], "c": [HEADER, other, GOOD], "d": [HEADER, GOOD], "e": [HEADER], "f": [HEADER]}
    found = {tuple(r) for r in posting_files.redelivered(lines_df(spark, files)).collect()}
    assert found == {("a", "a", 2), ("b", "a", 2), ("e", "e", 2), ("f", "e", 2)}


def test_file_stream_equals_batch_ingest(spark, data_root):
    from jobstar import tasks

    from helpers import same_rows

    folder = str(data_root / "sf0.1")
    batch = tasks.ingest_posting_files(spark, folder).toPandas()
    stream = tasks.stream_ingest_posting_files(spark, folder).toPandas()
    assert same_rows(stream[list(batch.columns)], batch)
