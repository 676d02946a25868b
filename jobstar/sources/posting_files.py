"""Delivered CSV posting files, validated line by line on Spark.

Files arrive as a table of physical lines (``file_name``, ``line_no``,
``line``). Each line is split into RFC 4180 fields with a JVM regular
expression -- no Python per row -- and checked against its file's header,
which is parsed the same way and joined on ``file_name``. Valid lines
become typed postings; every other non-blank data line goes to a
quarantine with the first rule it breaks, in this order: ``header`` (the
file's header lacks a posting column, or the file has none), ``quote``
(the line is not a sequence of well-formed fields), ``field_count``,
``bad_number`` and ``missing_year``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, LongType, StringType, StructField, StructType

from jobstar.operators.lookup import lookup
from jobstar.schema import RAW_FIELDS, SKILL_COLUMNS

# One RFC 4180 field: quoted (doubled quotes inside) or unquoted without quotes or commas.
# Possessive runs keep the matcher from recursing over long fields and lines.
FIELD = r'"[^"]*+(?:""[^"]*+)*+"|[^,"]*+'
WELL_FORMED = rf"^(?:{FIELD})(?:,(?:{FIELD}))*+$"
EACH_FIELD = rf",({FIELD})"

BOM = "\ufeff"  # byte-order mark some exports start with
PLAIN_INT = r"^[+-]?[0-9]+$"
PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"

POSTING_FIELDS = RAW_FIELDS
POSTING_NAMES = [f.name for f in POSTING_FIELDS]
DECIMAL_COLUMNS = [f.name for f in POSTING_FIELDS if f.dataType.typeName() == "decimal"]
REJECT_REASONS = ["header", "quote", "field_count", "bad_number", "missing_year"]


def split_fields(line: Column) -> Column:
    """The raw fields of a well-formed line, quotes still on.

    A comma is put in front of the line so that every field, the first
    included, is found as "comma, field": no match is ever empty, so a
    leading or doubled empty field cannot be skipped.
    """
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(EACH_FIELD), 1)


def unquote(field: Column) -> Column:
    """Field value: quoted text without its quotes and with doubled quotes undone; empty unquoted is NULL."""
    quoted = field.startswith('"')
    inner = F.regexp_replace(F.substring(field, 2, 1 << 30), r'"$', "")
    return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).when(field == "", F.lit(None)).otherwise(field)


def field_at(name: str) -> Column:
    """The unquoted value under posting column ``name``; NULL when the header or line lacks it."""
    pos = F.col(f"_pos_{name}")
    return F.when(pos > 0, F.try_element_at(F.col("_vals"), pos))


def headers(lines: DataFrame) -> DataFrame:
    """Per file with a line 1: the column position of each posting column (0 if absent) and the field count."""
    h = lines.where(F.col("line_no") == 1).select("file_name", F.col("line").alias("_header"))
    raw = F.regexp_replace(F.col("_header"), f"^{BOM}", "")
    names = F.transform(split_fields(raw), lambda x: F.lower(unquote(x)))
    h = h.select("file_name", names.alias("_names"), F.rlike(raw, F.lit(WELL_FORMED)).alias("_ok_syntax"))
    pos = [F.array_position("_names", F.lit(n)).cast("int").alias(f"_pos_{n}") for n in POSTING_NAMES]
    h = h.select("file_name", F.size("_names").alias("_nfields"), "_ok_syntax", *pos)
    ok = reduce(lambda a, b: a & b, [F.col(f"_pos_{n}") > 0 for n in POSTING_NAMES]) & F.col("_ok_syntax")
    return h.withColumn("header_ok", ok).drop("_ok_syntax")


def parsed_lines(lines: DataFrame) -> DataFrame:
    """Every data line (line 2 on, and any line of a file without line 1) with its verdict.

    Columns: file_name, line_no, line, blank, reason (NULL when valid) and the
    32 typed posting columns (meaningful when reason is NULL).
    """
    h = headers(lines)
    data = lines.where(F.col("line_no") > 1).select("file_name", "line_no", "line")
    data = lookup(data, h, ["file_name"], how="left")
    # Split and unquote once per line; the checks below read the resulting array.
    data = data.withColumn("_fields", split_fields(F.col("line")))
    data = data.withColumn("_vals", F.transform("_fields", unquote))
    typed, bad_number = [], F.lit(False)
    for f in POSTING_FIELDS:
        raw = field_at(f.name)
        if f.name == "posting_year":
            bad = raw.isNotNull() & (~raw.rlike(PLAIN_INT) | raw.try_cast("int").isNull())
            value = raw.try_cast("int")
        elif f.name in DECIMAL_COLUMNS:
            bad = raw.isNotNull() & (~raw.rlike(PLAIN_DECIMAL) | raw.try_cast("decimal(20,10)").isNull())
            value = raw.try_cast("decimal(20,10)")
        elif f.name in SKILL_COLUMNS:
            bad = raw.isNotNull() & ~raw.isin("0", "1")
            value = raw.try_cast("int")
        else:
            bad, value = None, raw
        if bad is not None:
            bad_number = bad_number | F.coalesce(bad, F.lit(False))
        typed.append(value.cast(f.dataType).alias(f.name))
    reason = (
        F.when(~F.coalesce(F.col("header_ok"), F.lit(False)), F.lit("header"))
        .when(~F.col("line").rlike(WELL_FORMED), F.lit("quote"))
        .when(F.size("_fields") != F.col("_nfields"), F.lit("field_count"))
        .when(bad_number, F.lit("bad_number"))
        .when(field_at("posting_year").isNull(), F.lit("missing_year"))
    )
    return data.select(
        "file_name", "line_no", "line", (F.length("line") == 0).alias("blank"), reason.alias("reason"), *typed
    )


def accepted(parsed: DataFrame) -> DataFrame:
    """Valid data lines as typed postings, keyed by (file_name, line_no)."""
    return parsed.where(~F.col("blank") & F.col("reason").isNull()).select("file_name", "line_no", *POSTING_NAMES)


def rejected(parsed: DataFrame) -> DataFrame:
    """The quarantine: non-blank data lines that fail, with the first failing rule."""
    return parsed.where(~F.col("blank") & F.col("reason").isNotNull()).select("file_name", "line_no", "reason", "line")


def file_report(lines: DataFrame, parsed: DataFrame) -> DataFrame:
    """Per file: lines, blank data lines, accepted and rejected lines, header verdict."""
    per_file = lines.groupBy("file_name").agg(F.count(F.lit(1)).alias("lines"))
    per_parsed = parsed.groupBy("file_name").agg(
        F.count_if(F.col("blank")).alias("blank_lines"),
        F.count_if(~F.col("blank") & F.col("reason").isNull()).alias("accepted"),
        F.count_if(~F.col("blank") & F.col("reason").isNotNull()).alias("rejected"),
    )
    h = headers(lines).select("file_name", "header_ok")
    out = per_file.join(per_parsed, "file_name", "left").join(h, "file_name", "left")
    return out.select(
        "file_name", "lines",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ["blank_lines", "accepted", "rejected"]],
        F.coalesce("header_ok", F.lit(False)).alias("header_ok"),
    )


def redelivered(lines: DataFrame) -> DataFrame:
    """Files whose data lines, in order, equal another file's byte for byte.

    Each file is reduced to its line count and two hashes that combine
    map-side, so no file is ever held in one row. Files that agree are then
    compared with the first of them line by line.
    """
    digests = [F.bit_xor(F.when(F.col("line_no") > 1, F.xxhash64(F.lit(seed), "line_no", "line"))) for seed in (1, 2)]
    parts = ["_n", "_a", "_b"]
    per_file = lines.groupBy("file_name").agg(
        F.count_if(F.col("line_no") > 1).alias("_n"), *[F.coalesce(d, F.lit(0)).alias(n) for d, n in zip(digests, parts[1:])]
    )
    groups = per_file.groupBy(*parts).agg(F.min("file_name").alias("original"), F.count(F.lit(1)).alias("_size")).where("_size > 1")
    alike = per_file.join(groups, parts).select("file_name", "original", "_n")
    body = lines.where(F.col("line_no") > 1).select("file_name", "line_no", "line")
    first = body.select(F.col("file_name").alias("original"), "line_no", "line")
    same = (
        body.join(alike.drop("_n"), "file_name").join(first, ["original", "line_no", "line"], "left_semi")
        .groupBy("file_name").agg(F.count(F.lit(1)).alias("_same"))
    )
    copies = alike.join(same, "file_name", "left").where(F.coalesce("_same", F.lit(0)) == F.col("_n")).select("file_name", "original")
    sizes = copies.groupBy("original").agg(F.count(F.lit(1)).alias("copies")).where("copies > 1")
    return copies.join(sizes, "original").select("file_name", "original", "copies")


# ---- ingest ------------------------------------------------------------------------------------
# Under an ingest folder: the parsed lines of every batch, the header lines it held, the names of the files of each
# finished batch, and the last batch of each run that ended.
PARSED_SCHEMA = StructType(
    [StructField("file_name", StringType()), StructField("line_no", IntegerType()), StructField("line", StringType()),
     StructField("blank", BooleanType()), StructField("reason", StringType()), *POSTING_FIELDS, StructField("batch", LongType())]
)
HEADER_SCHEMA = "file_name string, line_no int, line string, batch long"
FINISHED_SCHEMA = "file_name string, batch long"
ENDED_SCHEMA = "ended timestamp, batch long"


def _stored(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """A table of the ingest folder; empty before the first batch."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def last_batch(spark: SparkSession, base: str) -> int:
    """Number of the last finished batch, 0 before the first."""
    return _stored(spark, f"{base}/finished", FINISHED_SCHEMA).agg(F.max("batch")).first()[0] or 0


def last_ended(spark: SparkSession, base: str) -> int:
    """Number of the last batch of the last run that ended, 0 before the first."""
    return _stored(spark, f"{base}/ended", ENDED_SCHEMA).agg(F.max("batch")).first()[0] or 0


def end_run(spark: SparkSession, base: str) -> None:
    """Close the files ingested so far: whatever arrives under their names later is not read."""
    batch = last_batch(spark, base)
    if batch > last_ended(spark, base):
        spark.range(1).select(F.current_timestamp().alias("ended")).write.mode("overwrite").parquet(f"{base}/ended/batch={batch}")


def ingest(lines: DataFrame, base: str, ends_run: bool = True) -> None:
    """Add the files not ingested before to the ingest folder ``base``, as its next batch.

    A run may bring a file in several batches, all but the last with
    ``ends_run`` false. Until the run ends its files stay open: new lines are
    told from old ones by their numbers, the header is kept for later lines, and
    lines that came before their header are parsed again with it. Files of
    earlier runs are skipped by name, so their lines are never read again. A
    ``.retry.csv`` copy has its own name and is ingested on its own.

    Valid and failing lines are written together, then the names of the
    batch's files. Readers see finished batches only, and a run that stopped
    before that last step is continued by the next one, so no line is lost or
    repeated. One ingest at a time may write to a folder.
    """
    spark = lines.sparkSession
    place = ["file_name", "line_no"]
    last, ended = last_batch(spark, base), last_ended(spark, base)
    closed = _stored(spark, f"{base}/finished", FINISHED_SCHEMA).where(F.col("batch") <= ended)
    new = lines.select(*place, "line").join(closed, "file_name", "left_anti")
    known, earlier = (df.where(F.col("batch") > ended) for df in (_ingested_headers(spark, base), _ingested_lines(spark, base)))
    if last > ended:
        new = new.join(earlier.select(place).union(known.select(place)), place, "left_anti")
    if not new.isEmpty():
        batch, first, pending = last + 1, new.where("line_no = 1"), new
        if last > ended:
            early = earlier.where("reason = 'header'").join(first, "file_name", "left_semi").select(*place, "line")
            headed = known.join(new, "file_name", "left_semi").select(*place, "line")
            pending = new.union(early).union(headed)
        parsed_lines(pending).write.mode("overwrite").parquet(f"{base}/lines/batch={batch}")
        first.write.mode("overwrite").parquet(f"{base}/headers/batch={batch}")
        new.select("file_name").distinct().write.mode("overwrite").parquet(f"{base}/finished/batch={batch}")
    if ends_run:
        end_run(spark, base)


def _ingested_lines(spark: SparkSession, base: str) -> DataFrame:
    return _stored(spark, f"{base}/lines", PARSED_SCHEMA).where(F.col("batch") <= last_batch(spark, base))


def _ingested_headers(spark: SparkSession, base: str) -> DataFrame:
    return _stored(spark, f"{base}/headers", HEADER_SCHEMA).where(F.col("batch") <= last_batch(spark, base))


def ingested(spark: SparkSession, base: str) -> DataFrame:
    """The typed postings of all finished batches."""
    return accepted(_ingested_lines(spark, base))


def quarantined(spark: SparkSession, base: str) -> DataFrame:
    """The failing lines of all finished batches, with the first rule each breaks."""
    lines, later = _ingested_lines(spark, base).alias("l"), _ingested_headers(spark, base).alias("h")
    # Lines that came before their header count as parsed with it.
    again = (F.col("l.file_name") == F.col("h.file_name")) & (F.col("l.reason") == "header") & (F.col("l.batch") < F.col("h.batch"))
    return rejected(lines.join(later, again, "left_anti"))
