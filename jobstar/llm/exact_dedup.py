"""Exact deduplication with keyed streaming state on disk.

Every document is reduced to the digest of its normalised text (A-Z in lower
case). The digests run through a stream whose state never expires and lives in
RocksDB: for each digest it keeps the identifier of the document that stays,
the place of that document's content (file and row), and the number of texts.
Later deliveries continue from the same state. Where a digest was seen before,
the full bytes of both texts are compared; texts that merely share a digest
form groups of their own.

Only digests pass the stream, combined before they are shuffled. Texts are read
again, from their places, only to compare bytes; the copies of one text are
compared in parts of about ``COPIES``, each with the kept text beside it.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobstar.llm.blocks import map_texts
from jobstar.operators.keys import written
from jobstar.session import new_work_dir

# State on disk; without space reserved ahead, as a partition's state may be small.
STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}
COPIES = 1000
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def fingerprints(docs: DataFrame, digest: Callable[[bytes], str] = sha256, keep: tuple[str, ...] = ()) -> DataFrame:
    """``doc_id``, ``file`` and ``row`` of each document, the ``digest`` of its normalised text, and columns ``keep``.

    ``docs`` is read from Parquet files, whose rows keep their places.
    """
    placed = docs.select("doc_id", "text", *keep, F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))

    def make():
        # bytes.lower() changes A-Z only.
        return lambda texts: [[digest(t.encode("utf-8").lower()) for t in texts]]

    return map_texts(placed, "text", make, "_digest string", ["doc_id", "_file", "_row", *keep])


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """The session with ``STATE_CONF``, which is taken back afterwards."""
    before = {key: spark.conf.get(key, None) for key in STATE_CONF}
    for key, value in STATE_CONF.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


class SeenTexts:
    """The digests seen so far, kept under ``folder`` from one delivery to the next."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.arrivals, self.checkpoint = spark, f"{folder}/arrivals", f"{folder}/checkpoint"

    def add(self, prints: DataFrame) -> DataFrame:
        """Take in the fingerprints of one more delivery; returns them as written."""
        delivery = f"{self.arrivals}/delivery={uuid.uuid4().hex}"
        prints.write.parquet(delivery)
        with state_on_disk(self.spark):
            stream = self.spark.readStream.schema(prints.schema).parquet(f"{self.arrivals}/*")
            keeper = F.struct("doc_id", F.col("_file").alias("file"), F.col("_row").alias("row"))
            query = (
                stream.groupBy("_digest").agg(F.max(keeper).alias("keeper"), F.count(F.lit(1)).alias("texts"))
                .writeStream.outputMode("update").format("noop")
                .option("checkpointLocation", self.checkpoint).trigger(availableNow=True).start()
            )
            query.awaitTermination()
        return self.spark.read.parquet(delivery)

    def state(self) -> DataFrame:
        """One row per digest, written out: ``_digest``, ``keeper`` (doc_id, file, row) and ``texts``."""
        with state_on_disk(self.spark):
            rows = self.spark.read.format("statestore").load(self.checkpoint)
            return written(rows.select("key._digest", "value.*").toDF("_digest", "keeper", "texts"), "seen-state")


def same_digest_other_text(hits: DataFrame, texts: DataFrame) -> DataFrame:
    """The right ``keeper`` and ``texts`` of documents whose digest also stands for another text.

    ``hits`` has the documents of digests with several texts, ``texts`` the
    placed texts. The full bytes of each are compared with those of the
    digest's keeper; where any differ, the digest's documents are grouped by
    their whole texts.
    """
    parts = F.ceil(F.col("texts") / COPIES).cast("int")
    full = written(
        hits.join(texts, ["_file", "_row"])
        .withColumn("_text", F.translate(F.coalesce("text", F.lit("")), UPPER, LOWER)).drop("text")
        .withColumn("_parts", parts).withColumn("_part", F.pmod(F.xxhash64("_file", "_row"), "_parts").cast("int")),
        "hit-texts",
    )
    every_part = F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)).alias("_part")
    stays = (F.col("keeper.file") == F.col("_file")) & (F.col("keeper.row") == F.col("_row"))
    kept = full.where(stays).select("_digest", F.col("_text").alias("_kept_text"), every_part)
    differs = full.join(kept, ["_digest", "_part"]).where(F.col("_text") != F.col("_kept_text"))
    mixed = written(differs.select("_digest", "_parts").distinct(), "mixed-digests")
    members = full.join(mixed.select("_digest", every_part), ["_digest", "_part"], "left_semi")
    keeper = F.struct("doc_id", F.col("_file").alias("file"), F.col("_row").alias("row"))
    groups = members.groupBy("_digest", "_text", "_parts").agg(F.max(keeper).alias("_keeper"), F.count(F.lit(1)).alias("_texts"))
    groups = groups.select("_digest", "_text", "_keeper", "_texts", every_part)
    return members.join(groups, ["_digest", "_text", "_part"]).select("_file", "_row", "_keeper", "_texts")


def deduplicate(
    docs: DataFrame,
    digest: Callable[[bytes], str] = sha256,
    folder: str | None = None,
    earlier: DataFrame | None = None,
) -> DataFrame:
    """One row per document: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``digest``, ``file`` and ``row``.

    Of equal texts the document with the largest ``doc_id`` stays, and of rows
    that repeat an id, the last one by place. NULL texts count as empty; a row
    without an id stays only where no equal text has one. An empty table gives
    no rows. Other columns play no part.

    ``folder`` holds the state of earlier deliveries, whose documents
    ``earlier`` reads; without them a new state begins.
    """
    spark = docs.sparkSession
    seen = SeenTexts(spark, folder or new_work_dir(spark, "seen-texts"))
    prints = seen.add(fingerprints(docs, digest))
    state = seen.state()
    found = prints.join(state, "_digest")
    place = [F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row")]
    texts = docs.select("text", *place)
    hits = found.where(F.col("texts") > 1)
    if earlier is not None:
        texts = texts.unionByName(earlier.select("text", *place))
        known = spark.read.schema(prints.schema).parquet(f"{seen.arrivals}/*")
        hits = known.join(state.where(F.col("texts") > 1), "_digest")
    other = written(same_digest_other_text(hits, texts), "same-digest")
    keeper = F.coalesce("_keeper", "keeper")
    return found.join(other, ["_file", "_row"], "left").select(
        "doc_id",
        keeper["doc_id"].alias("keep_id"),
        F.coalesce("_texts", "texts").alias("group_size"),
        ((keeper["file"] == F.col("_file")) & (keeper["row"] == F.col("_row"))).alias("kept"),
        F.col("_digest").alias("digest"),
        F.col("_file").alias("file"),
        F.col("_row").alias("row"),
    )


def distinct_documents(docs: DataFrame) -> DataFrame:
    """The documents that stay, with all their columns."""
    stay = deduplicate(docs).where("kept").select(F.col("file").alias("_file"), F.col("row").alias("_row"))
    placed = docs.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    return placed.join(stay, ["_file", "_row"], "left_semi").drop("_file", "_row")
