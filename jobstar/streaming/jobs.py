"""Structured Streaming jobs over the staged postings, the change feed and delivered files.

Each job reads its table as a file stream, keeps its progress in a
checkpoint folder (so a restart neither loses nor repeats input) and
writes to Parquet sinks that are safe to replay:

* per-batch folders ``batch=<id>``, overwritten when a batch is replayed
  after a failure, so a batch's output is written exactly once;
* an *update changelog* for aggregations: each batch appends the groups it
  changed, and readers keep the latest version of every group;
* state kept by the stream itself (deduplicated ids, aggregates), saved
  in the checkpoint with the progress.

Jobs run with ``availableNow``: they process everything present and stop,
which is how a scheduled incremental job runs; the same code runs
continuously with another trigger.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobstar.functions.measures import ai_mentioned_flag, utc_day
from jobstar.functions.text import text_key
from jobstar.operators import revisions as rev
from jobstar.plans.quality import is_late
from jobstar.sources import posting_files
from jobstar.streaming.current import CurrentPostings


# State per posting id outgrows the JVM heap, so it is kept on disk.
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
BATCH_BYTES = 256 << 30  # input per batch: enough work for a large cluster, little to repeat after a failure


def stream_of(spark: SparkSession, path: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """A file stream over a Parquet table, with the schema taken from the table.

    A table stored as a folder is streamed as it is; a table stored as one
    file is streamed from its folder, filtered to that file's name.
    """
    table = spark.read.parquet(path)
    reader = spark.readStream.schema(table.schema).option("maxBytesPerTrigger", batch_bytes)
    folder, name = path.rstrip("/").rsplit("/", 1)
    some_file = table.select("_metadata.file_name").first()
    if some_file and some_file[0] == name:
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def run(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str, mode: str = "append") -> None:
    """Process everything available with ``handler(batch, batch_id)``, then stop."""
    spark = stream.sparkSession
    before = spark.conf.get(STATE_STORE, None)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        q = (
            stream.writeStream.foreachBatch(handler)
            .outputMode(mode)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
    finally:
        if before is None:
            spark.conf.unset(STATE_STORE)
        else:
            spark.conf.set(STATE_STORE, before)
    q.awaitTermination()


def write_batch(df: DataFrame, sink: str, batch_id: int) -> None:
    """Write one batch into its own folder; a replayed batch replaces its earlier attempt."""
    df.write.mode("overwrite").parquet(f"{sink}/batch={batch_id}")


def latest_per_key(changelog: DataFrame, keys: list[str]) -> DataFrame:
    """The newest version of each group in an update changelog (largest batch id wins)."""
    return changelog.withColumn("_v", F.struct(F.col("batch"), *[F.col(c) for c in changelog.columns if c != "batch"])).groupBy(
        *keys
    ).agg(F.max("_v").alias("_v")).select("_v.*").drop("batch")


# ---- change feed -------------------------------------------------------------------------------
def revision_dedup(spark: SparkSession, revisions_path: str, sink: str, checkpoint: str) -> DataFrame:
    """Pass each revision on once, however often it is delivered, also across restarts.

    The seen revision ids live in the stream's state store (checkpointed).
    """
    stream = stream_of(spark, revisions_path).dropDuplicates(["revision_id"])
    run(stream, lambda df, bid: write_batch(df, sink, bid), checkpoint)
    return spark.read.parquet(sink).drop("batch")


def posting_revisions_merge(spark: SparkSession, postings: DataFrame, revisions_path: str, base: str, checkpoint: str) -> DataFrame:
    """Keep a stored table of the current postings up to date from the revision stream; returns its postings.

    ``base`` and ``checkpoint`` belong together: batches are known by their
    number. The table holds the last event of every posting by event time, so
    late revisions never override newer ones, and a re-delivered or replayed
    revision has no further effect.
    """
    table = CurrentPostings(spark, base)
    follow_revisions(table, postings, revisions_path, checkpoint)
    return rev.visible(table.events())


def follow_revisions(table: CurrentPostings, postings: DataFrame, revisions_path: str, checkpoint: str) -> None:
    """Fill ``table`` with the staged postings if it is new, then merge every batch of revisions into it."""
    table.start(postings)
    merge = lambda df, bid: table.merge(rev.revision_events(df, dedup=False, values=table.values), bid + 1)
    run(stream_of(table.spark, revisions_path), merge, checkpoint)
    table.settle()


# What the figures read of a posting; the table behind the dashboard keeps nothing else.
MARKET_VALUES = ["posting_year", "industry", "ai_mentioned", "salary_usd", "automation_risk_score"]


def market_figures(rows: DataFrame) -> DataFrame:
    """Postings, AI mentions, high risks and pay per bucket, year and industry, as numbers that add up."""
    return rows.where("op <> 'delete'").groupBy("bucket", "posting_year", "industry").agg(
        F.count(F.lit(1)).alias("postings"),
        F.count_if(ai_mentioned_flag("ai_mentioned") == 1).alias("mentioned"),
        F.count_if(F.col("automation_risk_score") >= F.lit(0.70).cast("decimal(3,2)")).alias("high_risk"),
        F.sum("salary_usd").alias("pay"),
        F.count("salary_usd").alias("paid"),
    )


def market_dashboard(spark: SparkSession, postings: DataFrame, revisions_path: str, base: str, checkpoint: str) -> DataFrame:
    """Current postings, pay and automation risk per year and industry, corrected with every batch of revisions.

    Each batch counts anew only the buckets of postings that it rewrote. So a
    posting that moves to another year or industry leaves its old group, without
    subtracting anything, and the dashboard adds up small figures per bucket.
    """
    table = CurrentPostings(spark, base, figures=market_figures, values=MARKET_VALUES)
    follow_revisions(table, postings, revisions_path, checkpoint)
    totals = [F.sum(c).alias(c) for c in ("postings", "mentioned", "high_risk", "pay", "paid")]
    groups = table.figures().groupBy("posting_year", text_key("industry").alias("_k")).agg(F.min("industry").alias("industry"), *totals)
    mean = F.try_divide(F.col("pay").cast("double"), F.col("paid")).alias("mean_salary")
    return groups.select("posting_year", "industry", "postings", "mentioned", "high_risk", mean)


# ---- staged postings ----------------------------------------------------------------------------
def ingest_volume_by_day(spark: SparkSession, postings_path: str, sink: str, checkpoint: str) -> DataFrame:
    """Postings per UTC day of ingestion, updated when late rows arrive.

    One-day event-time windows without a watermark: a day's counts stay open
    for late rows, and the aggregation state (one row per day) is kept in the
    checkpoint. Each batch appends the days it changed to a changelog.
    """
    rows = stream_of(spark, postings_path)
    counts = rows.groupBy(F.window("ingested_at", "1 day").alias("w")).agg(
        F.count(F.lit(1)).alias("postings"),
        F.count_if(ai_mentioned_flag("ai_mentioned") == 1).alias("ai_flagged"),
        F.count_if(F.col("job_id").isNull()).alias("missing_id"),
        F.count_if(is_late()).alias("late"),
    ).select(utc_day(F.col("w.start")).alias("day"), "postings", "ai_flagged", "missing_id", "late")
    run(counts, lambda df, bid: write_batch(df, sink, bid), checkpoint, mode="update")
    return latest_per_key(spark.read.parquet(sink), ["day"])


def first_seen_postings(spark: SparkSession, postings_path: str, sink: str, checkpoint: str) -> DataFrame:
    """First arrival of each job id and its number of copies, kept as streaming state.

    State is kept per exact spelling (a binary key the state store can hold);
    spellings equal under the collation are combined when the result is read,
    which is exact because both ``min`` and ``count`` combine.
    """
    rows = stream_of(spark, postings_path).where(F.col("job_id").isNotNull())
    per_id = rows.groupBy("job_id").agg(
        F.min(F.struct("ingested_at", "record_id")).alias("first"), F.count(F.lit(1)).alias("copies")
    )
    run(per_id, lambda df, bid: write_batch(df, sink, bid), checkpoint, mode="update")
    latest = latest_per_key(spark.read.parquet(sink), ["job_id"])
    combined = latest.groupBy(text_key("job_id").alias("_k")).agg(
        F.min(F.struct(F.col("first.ingested_at"), F.col("first.record_id"), F.col("job_id"))).alias("_f"),
        F.sum("copies").alias("copies"),
    )
    return combined.select(
        F.col("_f.record_id").alias("record_id"), F.col("_f.job_id").cast("string").alias("job_id"),
        F.col("_f.ingested_at").alias("first_seen"), F.col("copies").cast("long").alias("copies"),
    )


# ---- delivered files ----------------------------------------------------------------------------
def ingest_posting_files(spark: SparkSession, lines_path: str, base: str, checkpoint: str) -> DataFrame:
    """Ingest delivered files as they land into the ingest folder ``base``; returns its postings.

    The lines of a file may be spread over the batches of a run, whose files
    stay open until it has ended. A replayed batch or a restart never adds a
    line twice, and a file that an earlier run brought is not read again.
    """
    run(stream_of(spark, lines_path), lambda df, bid: posting_files.ingest(df, base, ends_run=False), checkpoint)
    posting_files.end_run(spark, base)
    return posting_files.ingested(spark, base)
