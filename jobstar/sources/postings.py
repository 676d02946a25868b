"""Staged job postings and the revision feed, read from Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobstar.schema import RAW_COLUMNS
from jobstar.session import table_path

STAGING_EXTRA = ["record_id", "source_file", "ingested_at"]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The staged postings table ``job_postings`` with all its columns."""
    return read_table(spark, data_dir, "job_postings")


def read_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The change feed ``posting_revisions``."""
    return read_table(spark, data_dir, "posting_revisions")


def read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered CSV files, one row per physical line (``posting_lines``)."""
    return read_table(spark, data_dir, "posting_lines")


def raw_data(postings: DataFrame) -> DataFrame:
    """The load's input as the warehouse names it: the 14 posting columns and 18 skill flags.

    Values are passed through unchanged; staging bookkeeping columns are dropped.
    """
    return postings.select(*[F.col(c) for c in RAW_COLUMNS])
