"""The current postings as a stored table that each batch of events updates in place.

The table keeps the last event of every posting (deletes too, so that a late,
older revision cannot bring a posting back), dealt into buckets by job id. A
batch reads and rewrites only the buckets that its postings fall into. Their new
files go into a folder of the batch's own; then one file added to the table's
log makes all of them current at once. So readers see a batch whole or not at
all, and a batch that is replayed after a failure changes nothing twice.

    rows/version=<n>/bucket=<n>/   events, as ``jobstar.operators.revisions`` defines them
    figures/version=<n>/           optional figures of the rewritten buckets
    log/                           which version rewrote which buckets
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from jobstar.operators import revisions as rev
from jobstar.operators.keys import PRINTABLE_ASCII, binary_text_key, written

LOG_SCHEMA = "version int, bucket int, buckets int"
WITHOUT_ID = -1  # bucket of staged rows that no revision can name
OTHER_IDS = -2  # bucket of postings whose id was not known to equal an ASCII text when they came


class CurrentPostings:
    """The table under ``base``; one writer at a time.

    ``buckets`` counts for a new table only (default: the session's shuffle
    partitions). ``figures`` turns rows with their ``bucket`` into figures per
    bucket, which every batch renews for the buckets it rewrites. ``values`` are
    the posting columns that the table keeps.
    """

    def __init__(
        self, spark: SparkSession, base: str, buckets: int | None = None,
        figures: Callable[[DataFrame], DataFrame] | None = None, values: list[str] = rev.VALUE_COLUMNS,
    ):
        self.spark, self.base, self.make_figures, self.values = spark, base.rstrip("/"), figures, values
        self.schema = StructType()  # known once the table is started
        self.staged: DataFrame | None = None  # what a new table starts with, until it is written
        spark.createDataFrame([], LOG_SCHEMA).write.mode("ignore").parquet(f"{self.base}/log")
        first = self.log().first()
        self.buckets = first["buckets"] if first else buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))

    def log(self) -> DataFrame:
        return self.spark.read.schema(LOG_SCHEMA).parquet(f"{self.base}/log")

    def latest(self) -> DataFrame:
        """Per bucket the version that wrote it last: one row a bucket."""
        return self.log().groupBy("bucket").agg(F.max("version").alias("version"))

    def paths(self, buckets: set[int] | None = None) -> list[str]:
        found = [r for r in self.latest().collect() if buckets is None or r["bucket"] in buckets]
        return [f"{self.base}/rows/version={r['version']}/bucket={r['bucket']}" for r in found]

    def rows(self, paths: list[str]) -> DataFrame:
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.option("basePath", f"{self.base}/rows").parquet(*paths).drop("version")

    def events(self) -> DataFrame:
        """The last event of every posting."""
        if self.staged is not None:
            return rev.latest_events(self.staged, self.values)
        return self.rows(self.paths()).drop("bucket")

    def figures(self) -> DataFrame:
        """The figures of all buckets as they are now."""
        stored = self.spark.read.parquet(f"{self.base}/figures")
        return stored.join(F.broadcast(self.latest()), ["version", "bucket"]).drop("version", "bucket")

    def start(self, postings: DataFrame) -> None:
        """Begin a new table with the staged postings; a table that has been filled stays as it is.

        They are written together with the first batch, so they move only once.
        """
        staged = rev.posting_events(postings, self.values)
        self.schema = staged.withColumn("bucket", F.lit(0)).schema
        self.staged = staged if self.log().isEmpty() else None

    def settle(self) -> None:
        """Write the staged postings of a new table if no batch has come to do it."""
        if self.staged is not None:
            self.merge(self.staged.limit(0), 0)

    def dealt(self, events: DataFrame) -> DataFrame:
        """The last event of each posting with its ``bucket``: where the table has it already, or else by its id.

        ``events`` has a ``bucket`` too, which is NULL for those that are not in the table.
        """
        last = binary_text_key(events, "job_id", "_k").groupBy("_k").agg(F.max(rev.event_payload(self.values)).alias("_e"), F.max("bucket").alias("_b"))
        # Groups are shuffled by this hash as well, so a task has whole buckets if there are as many as partitions.
        by_id = F.when(F.col("_k").rlike(PRINTABLE_ASCII), F.pmod(F.hash("_k"), F.lit(self.buckets))).otherwise(F.lit(OTHER_IDS))
        found = last.select(F.coalesce("_b", by_id).alias("bucket"), "_e.*")
        same = self.buckets == int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        return found if same else found.hint("rebalance", "bucket")

    def merge(self, events: DataFrame, version: int) -> None:
        """Bring the table up to date with ``events``; a ``version`` that the log already names is passed over.

        Events without a job id change nothing.
        """
        if not self.log().where(F.col("version") == version).isEmpty():
            return
        new = lambda rows: rows.withColumn("bucket", F.lit(None).cast("int"))
        events = events.where("job_id is not null")
        if self.staged is not None:
            loose = self.staged.where("job_id is null").withColumn("bucket", F.lit(WITHOUT_ID))
            changed = self.dealt(new(self.staged.where("job_id is not null").unionByName(events))).unionByName(loose)
        else:
            changed = written(self.dealt(new(events)), "changed")
            touched = {r["bucket"] for r in changed.select("bucket").distinct().collect()}  # no more than there are buckets
            # An id outside ASCII may equal one in any bucket, and one of those may equal any id.
            before = self.paths(None if OTHER_IDS in touched else touched | {OTHER_IDS})
            if touched and before:
                both = new(changed).unionByName(self.rows(before).select(*changed.columns))
                changed = self.dealt(both.where("job_id is not null")).unionByName(both.where("job_id is null"))
        changed.write.mode("overwrite").partitionBy("bucket").parquet(f"{self.base}/rows/version={version}")
        self.finish(version, changed.schema)
        self.staged = None

    def finish(self, version: int, schema: StructType) -> None:
        """Make the written rows of ``version`` current, with their figures."""
        stored = self.spark.read.schema(schema).parquet(f"{self.base}/rows/version={version}")
        if self.make_figures:
            self.make_figures(stored).write.mode("overwrite").parquet(f"{self.base}/figures/version={version}")
        entries = stored.select(F.lit(version).alias("version"), "bucket", F.lit(self.buckets).alias("buckets")).distinct()
        entries.coalesce(1).write.mode("append").parquet(f"{self.base}/log")
