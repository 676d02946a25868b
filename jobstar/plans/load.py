"""The full warehouse load: build all twelve tables, check them, write them together.

A load is all or nothing. Ranked keys depend on the whole set of values, so
facts are never appended against rebuilt dimensions: every load numbers all
tables from scratch and writes them into a fresh folder under the output
location. A small log names the folder of each complete load; an entry is
added only after every table has been written, so readers that follow the
newest entry never see a half-written warehouse, nor one that is gone. An entry
may extend an earlier one, whose rows then count as well.
"""

from __future__ import annotations

import time
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from jobstar.functions.measures import MEASURES
from jobstar.plans import quality
from jobstar.plans.warehouse import Warehouse, assert_unique_job_ids, skill_links
from jobstar.schema import FACT_COLUMNS, SKILL_COLUMNS, TABLE_ORDER, TABLES
from jobstar.session import new_work_dir

RAW_MEASURES = [f"raw_{src}" for src, _, _, _ in MEASURES]
POINTER = "loads"
LOG_SCHEMA = "published long, folder string, extends string"
SEEDED = ["Dim_IndustryAI", "Dim_JobDisplacement", "Dim_Skill", "Dim_AI_Level"]
LOADED = "loaded_records"  # beside the tables: the staged rows that a load has seen


class Build:
    """All twelve warehouse tables for one staged postings DataFrame, not yet written.

    The numbered facts are computed once (their numbering reads a written table),
    and the bridge is derived from the same rows, so ``Job_Key`` agrees.
    ``fact_raw`` keeps each fact's unrounded measures for the range check.
    ``wh`` may be a warehouse that builds on earlier rows.
    """

    def __init__(self, postings: DataFrame, wh: Warehouse | None = None):
        self.wh = wh or Warehouse(postings)
        self.spark = postings.sparkSession
        numbered = self.wh.numbered_facts(keep=SKILL_COLUMNS + RAW_MEASURES)
        self.fact_raw = numbered
        wh = self.wh
        self.tables: dict[str, DataFrame] = {
            "Dim_Year": wh.dim_year(strict=False),
            "Dim_Geography": wh.dim_geography(),
            "Dim_Company": wh.dim_company(),
            "Dim_Industry": wh.dim_industry(),
            "Dim_IndustryAI": wh.dim_industry_ai(),
            "Dim_JobTitle": wh.dim_job_title(),
            "Dim_JobDisplacement": wh.dim_job_displacement(),
            "Dim_SeniorityLevel": wh.dim_seniority_level(),
            "Dim_Skill": wh.dim_skill(),
            "Dim_AI_Level": wh.dim_ai_level(),
            "Fact_JobPosting": numbered.select(*FACT_COLUMNS),
            "Bridge_Skill_JobPosting": skill_links(numbered, "Job_Key"),
        }

    def violations(self) -> DataFrame:
        return quality.constraint_report(self)

    def check(self) -> None:
        """Fail on any constraint violation, naming a few of them."""
        found = self.violations().limit(5).collect()
        if found:
            shown = "; ".join(f"{r['table_name']}.{r['column_names']} {r['check']} {r['value']!r} x{r['rows']}" for r in found)
            raise ValueError(f"warehouse load rejected, constraint violations: {shown}")


def write_tables(tables: dict[str, DataFrame], folder: str) -> dict[str, str]:
    """Write each table as Parquet under ``folder``; returns table -> path."""
    paths = {}
    for name in [n for n in TABLE_ORDER if n in tables]:
        path = f"{folder}/{name}"
        tables[name].select(*TABLES[name][0].names).write.mode("errorifexists").parquet(path)
        paths[name] = path
    return paths


def publish(spark: SparkSession, base: str, folder: str, extends: str | None = None) -> None:
    """Point readers at ``folder`` by adding an entry to the load log under ``base``; earlier entries stay."""
    entry = spark.createDataFrame([(time.time_ns(), folder, extends)], LOG_SCHEMA)
    entry.coalesce(1).write.mode("append").parquet(f"{base}/{POINTER}")


def write_part(tables: dict[str, DataFrame], postings: DataFrame, base: str, extends: str | None = None) -> dict[str, str]:
    """Write ``tables``, built from ``postings``, into a fresh folder under ``base``, then let readers see them."""
    folder = f"{base.rstrip('/')}/load-{uuid.uuid4().hex[:12]}"
    paths = write_tables(tables, folder)
    if "record_id" in postings.columns:
        postings.select("record_id").write.parquet(f"{folder}/{LOADED}")
    publish(postings.sparkSession, base, folder, extends)
    return paths


def current_folder(spark: SparkSession, base: str) -> str:
    """The folder of the last complete load under ``base``."""
    return current_parts(spark, base)[-1]


def current_parts(spark: SparkSession, base: str) -> list[str]:
    """The folders whose rows make up the warehouse under ``base``: a whole load and what extends it, in order."""
    log = spark.read.schema(LOG_SCHEMA).parquet(f"{base}/{POINTER}").orderBy("published").collect()  # one row per load
    extends, parts = {r["folder"]: r["extends"] for r in log}, [log[-1]["folder"]]
    while extends[parts[0]]:
        parts.insert(0, extends[parts[0]])
    return parts


def open_warehouse(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    """The twelve tables of the warehouse under ``base``; seeded ones are in its first part only."""
    parts = current_parts(spark, base)
    grown = lambda name: parts[:1] if name in SEEDED else parts
    return {name: spark.read.schema(TABLES[name][0]).parquet(*[f"{part}/{name}" for part in grown(name)]) for name in TABLE_ORDER}


def loaded_records(spark: SparkSession, base: str) -> DataFrame:
    """``record_id`` of every staged row that the warehouse under ``base`` was built from."""
    return spark.read.schema("record_id long").parquet(*[f"{part}/{LOADED}" for part in current_parts(spark, base)])


def row_counts(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """One row per written table with the rows read back from it."""
    frames = [
        spark.read.parquet(path).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name, path in paths.items()
    ]
    return reduce(lambda a, b: a.unionByName(b), frames)


def warehouse_load(postings: DataFrame, base: str | None = None) -> DataFrame:
    """Build, check and write the twelve tables into a fresh folder under ``base``; report row counts.

    Fails before writing anything when a constraint is violated. ``base`` is
    created when absent; each run writes a new folder and then adds it to
    the load log, so reruns never overwrite or append to an earlier load.
    """
    spark = postings.sparkSession
    base = base or new_work_dir(spark, "warehouse")
    build = Build(postings)
    build.check()
    return row_counts(spark, write_part(build.tables, postings, base))


# CSV options that keep every value as it is: RFC 4180 quoting with doubled
# quotes, NULL as an empty field, the empty string as "", no whitespace trimming.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
    "encoding": "UTF-8",
}


# What the reader puts for "", which it could not tell from NULL otherwise.
EMPTY_MARK = "\x01"


def read_csv(spark: SparkSession, schema: StructType, path: str) -> DataFrame:
    """A table exported with ``CSV_OPTIONS``, with NULL and the empty string told apart."""
    reader = spark.read.schema(schema).options(**CSV_OPTIONS, emptyValue=EMPTY_MARK, mode="FAILFAST", enforceSchema="false")
    texts = [f.name for f in schema if isinstance(f.dataType, StringType)]
    return reader.csv(path).replace(EMPTY_MARK, "", subset=texts) if texts else reader.csv(path)


def csv_round_trip(postings: DataFrame, base: str | None = None) -> DataFrame:
    """Export the twelve tables to CSV, read them back under their schemas, compare as multisets."""
    spark = postings.sparkSession
    folder = base or new_work_dir(spark, "csv")
    build = Build(postings)
    frames = []
    for name in TABLE_ORDER:
        schema = TABLES[name][0]
        written = build.tables[name].select(*schema.names)
        path = f"{folder}/{name}"
        written.write.mode("errorifexists").options(**CSV_OPTIONS, emptyValue='""').csv(path)
        back = read_csv(spark, schema, path)
        # Multiset equality: each distinct row must occur as often in both.
        tagged = written.withColumn("_w", F.lit(1)).unionByName(back.withColumn("_w", F.lit(-1)))
        per_row = tagged.groupBy(*schema.names).agg(
            F.sum("_w").alias("_d"), F.count_if(F.col("_w") == -1).alias("_back")
        )
        frames.append(per_row.agg(
            F.coalesce(F.sum("_back"), F.lit(0)).cast("long").alias("row_count"),
            (F.count_if(F.col("_d") != 0) == 0).alias("equal"),
        ).select(F.lit(name).alias("table_name"), "row_count", "equal"))
    return reduce(lambda a, b: a.unionByName(b), frames)


def fact_by_year_partitions(postings: DataFrame, path: str | None = None) -> DataFrame:
    """Write the fact partitioned by posting_year (replacing the table) and report each partition."""
    spark = postings.sparkSession
    path = path or new_work_dir(spark, "fact_by_year")
    wh = Warehouse(postings)
    facts = wh.fact_job_posting()
    # Range partitions on (year, key) keep every write task bounded even when
    # one year holds a large share of the facts; a year spans several files.
    facts.repartitionByRange("posting_year", "Job_Key").write.mode("overwrite").partitionBy("posting_year").parquet(path)
    back = spark.read.parquet(path)
    return back.groupBy("posting_year").agg(
        F.count(F.lit(1)).alias("rows"), F.min("Job_Key").alias("min_job_key"), F.max("Job_Key").alias("max_job_key")
    ).select(F.col("posting_year").cast("int").alias("posting_year"), "rows", "min_job_key", "max_job_key")


def written_fact(postings: DataFrame, path: str | None = None) -> DataFrame:
    """The fact table after a checked write: uniqueness is verified, then the rows are written and read back."""
    spark = postings.sparkSession
    path = path or new_work_dir(spark, "fact")
    wh = Warehouse(postings)
    facts = wh.fact_job_posting(check=False)
    assert_unique_job_ids(facts)
    facts.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
