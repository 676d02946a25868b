"""Odd values that once gave wrong results; all of them are made up."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from jobstar.functions.measures import ai_mentioned_flag, utc_day
from jobstar.plans.load import CSV_OPTIONS, read_csv
from jobstar.sources.posting_files import split_fields


def test_only_plain_numbers_count_as_one(spark):
    texts = ["1", " 1", "1.0", "+1", "1e0", "1d", "1f", "1D", "0x1p0", "2", "", None, "TRUE", "yes"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, ai_mentioned string")
    got = [r[0] for r in rows.orderBy("i").select(ai_mentioned_flag()).collect()]
    assert got == [1, 1, 1, 1, 1, 0, 0, 0, 0, 0, 0, 0, 1, 0]


def test_long_quoted_fields_are_split(spark):
    long, doubled = "x," * 25_000, '""' * 20_000
    line = spark.createDataFrame([(f'a,"{long}","{doubled}",',)], "line string")
    assert [len(f) for f in line.select(split_fields(F.col("line"))).first()[0]] == [1, 50_002, 40_002, 0]


def test_days_are_utc_in_any_session(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    rows = spark.range(1).select(F.timestamp_seconds(F.lit(1_700_006_400 - 1)).alias("t"), F.timestamp_seconds(F.lit(1_700_006_400)).alias("u"))
    try:
        for zone in ("UTC", "America/New_York", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert tuple(rows.select(utc_day("t"), utc_day("u")).first()) == (datetime.date(2023, 11, 14), datetime.date(2023, 11, 15))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_empty_strings_survive_csv(spark, tmp_path):
    rows = [(1, ""), (2, None), (3, 'say "x", y'), (4, " z ")]
    df = spark.createDataFrame(rows, "a int, b string")
    df.write.options(**CSV_OPTIONS, emptyValue='""').csv(str(tmp_path / "t"))
    back = read_csv(spark, df.schema, str(tmp_path / "t"))
    assert sorted(map(tuple, back.collect())) == rows
