"""A warehouse load from delivered files, with an account of every file."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobstar.operators.keys import written
from jobstar.plans import load
from jobstar.plans.quality import failed_lookups
from jobstar.session import new_work_dir
from jobstar.sources import posting_files


def redundant_files(lines: DataFrame) -> DataFrame:
    """``file_name`` of files with an accepted header whose data lines another such file, earlier by name, has as well."""
    usable = lines.join(posting_files.headers(lines).where("header_ok").select("file_name"), "file_name", "left_semi")
    return posting_files.redelivered(usable).where(F.col("file_name") != F.col("original")).select("file_name")


def load_delivered_files(lines: DataFrame, base: str | None = None) -> DataFrame:
    """Load the postings of delivered files as a warehouse under ``base``; one row per file.

    Of files that are copies of each other only the first by name is read.
    Failing lines go to the quarantine of the ingest folder, ``base``/files, with the
    first rule they break. The rest becomes the warehouse, all or nothing. A file's
    postings are its facts and those that a lookup dropped.
    """
    spark = lines.sparkSession
    base = base or new_work_dir(spark, "delivered")
    copies = written(redundant_files(lines), "redundant-files")
    files = f"{base}/files"
    posting_files.ingest(lines.join(copies, "file_name", "left_anti"), files)
    postings = posting_files.ingested(spark, files)
    load.warehouse_load(postings, f"{base}/warehouse")
    dropped = F.size(failed_lookups()) > 0
    per_file = postings.groupBy("file_name").agg(F.count(F.lit(1)).alias("postings"), F.count_if(dropped).alias("dropped"))
    rejected = posting_files.quarantined(spark, files).groupBy("file_name").agg(F.count(F.lit(1)).alias("rejected"))
    headers = posting_files.headers(lines).select("file_name", "header_ok")
    every = lines.select("file_name").distinct().join(headers, "file_name", "left").join(copies.withColumn("copy", F.lit(True)), "file_name", "left")
    status = F.when(F.col("copy"), "copy").when(F.col("header_ok"), "loaded").otherwise("bad_header")
    found = every.join(per_file, "file_name", "left").join(rejected, "file_name", "left").fillna(0, ["postings", "rejected", "dropped"])
    return found.select("file_name", status.alias("status"), "postings", "rejected", (F.col("postings") - F.col("dropped")).alias("facts"), "dropped")
