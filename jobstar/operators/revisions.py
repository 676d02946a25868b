"""Merging the revision feed into the staged postings.

Staged rows and revisions become one stream of *events*: a staged row at
its ``ingested_at``, a revision at its ``scraped_at``. Events of one posting
(job ids compared under the warehouse collation) are ordered by time, then
a revision before a staged row, then revision id, then record id; the last
event decides the posting's current state. Picking that last event is a
``max`` over an ordered struct, which Spark combines map-side, so a posting
with very many events never needs all of them in one task. Re-delivered
revisions (same ``revision_id``) are dropped first.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobstar.functions.measures import utc_day
from jobstar.functions.text import text_key
from jobstar.operators.keys import binary_text_key, written
from jobstar.schema import INDUSTRY_AI_STAGES, RAW_COLUMNS

VALUE_COLUMNS = [c for c in RAW_COLUMNS if c != "job_id"]
ORDER_FIELDS = ["_t", "_kind", "_rid", "_rec"]
CURRENT_COLUMNS = ["job_id", *VALUE_COLUMNS, "changed_at"]

POSTING_KIND, REVISION_KIND = 0, 1


def unique_revisions(revisions: DataFrame) -> DataFrame:
    """One row per revision_id (re-deliveries are identical copies)."""
    return revisions.dropDuplicates(["revision_id"])


def posting_events(postings: DataFrame, values: list[str] = VALUE_COLUMNS) -> DataFrame:
    """Staged rows as events: an upsert at ``ingested_at``."""
    return postings.select(
        "job_id", *values,
        F.lit("upsert").alias("op"),
        F.col("ingested_at").alias("_t"),
        F.lit(POSTING_KIND).alias("_kind"),
        F.lit(None).cast("long").alias("_rid"),
        F.col("record_id").alias("_rec"),
    )


def revision_events(revisions: DataFrame, dedup: bool = True, values: list[str] = VALUE_COLUMNS) -> DataFrame:
    """Revisions as events at ``scraped_at``, re-deliveries dropped unless ``dedup`` is off.

    Merging by ``max`` is idempotent, so a merge may skip the de-duplication.
    """
    source = unique_revisions(revisions) if dedup else revisions
    return source.select(
        "job_id", *values,
        "op",
        F.col("scraped_at").alias("_t"),
        F.lit(REVISION_KIND).alias("_kind"),
        F.col("revision_id").alias("_rid"),
        F.lit(None).cast("long").alias("_rec"),
    )


def events(postings: DataFrame, revisions: DataFrame) -> DataFrame:
    """Staged rows and de-duplicated revisions as one event table with order fields."""
    return posting_events(postings).unionByName(revision_events(revisions))


def event_payload(values: list[str] = VALUE_COLUMNS) -> Column:
    """An event as one struct whose ordering is the event order."""
    return F.struct(*[F.col(c) for c in ORDER_FIELDS], "op", "job_id", *values)


def last_event_per_id(ev: DataFrame) -> DataFrame:
    """Per exact job id, its last event as the struct ``_e`` (a map-side combined ``max``)."""
    return ev.groupBy("job_id").agg(F.max(event_payload()).alias("_e"))


def _latest(ev: DataFrame, values: list[str] = VALUE_COLUMNS) -> DataFrame:
    """Per posting, the last event in event order: one shuffle, after a map-side combine."""
    return binary_text_key(ev, "job_id", "_k").groupBy("_k").agg(F.max(event_payload(values)).alias("_e")).select("_e.*")


def latest_events(ev: DataFrame, values: list[str] = VALUE_COLUMNS) -> DataFrame:
    """Per posting its last event, deletes kept as tombstones; events without a job id pass through.

    The result is itself an event table, so merging more events into it later
    gives the same answer as merging everything at once.
    """
    keyed = _latest(ev.where(F.col("job_id").isNotNull()), values)
    return keyed.unionByName(ev.where(F.col("job_id").isNull()).select(*keyed.columns))


def visible(state: DataFrame) -> DataFrame:
    """The current postings of an event state: every event but deletes, with its time."""
    return state.where(F.col("op") != "delete").select("job_id", *VALUE_COLUMNS, F.col("_t").alias("changed_at"))


def current_postings(postings: DataFrame, revisions: DataFrame, as_of: Column | None = None) -> DataFrame:
    """The posting set after applying every event (or every event at or before ``as_of``).

    Staged rows without a job id never match anything and pass through.
    """
    ev = events(postings, revisions)
    if as_of is not None:
        ev = ev.where(F.col("_t") <= as_of)
    keyed = ev.where(F.col("job_id").isNotNull())
    latest = _latest(keyed).where(F.col("op") != "delete")
    loose = ev.where(F.col("job_id").isNull())
    cols = ["job_id", *VALUE_COLUMNS, F.col("_t").alias("changed_at")]
    return latest.select(*cols).unionByName(loose.select(*cols))


def partition_edges(tagged: DataFrame, opens: Column) -> DataFrame:
    """What a partition of sorted events must know of the others, in one row per partition.

    ``_first_k`` is its first posting and ``_offset`` the versions which that
    has in earlier partitions; ``_after_k`` and ``_after_t`` are the event that follows.
    """
    ends = tagged.groupBy("_part").agg(F.min(F.struct("_pos", "_k", "_t")).alias("_f"), F.max(F.struct("_pos", "_k")).alias("_l"))
    ends = ends.select("_part", F.col("_f._k").alias("_first_k"), F.col("_f._t").alias("_first_t"), F.col("_l._k").alias("_last_k"))
    last = tagged.join(F.broadcast(ends.select("_part", "_last_k")), "_part").where(F.col("_k") == F.col("_last_k"))
    last = last.groupBy("_part").agg(F.max("_last_k").alias("_last_k"), F.sum(opens).alias("_n"))
    reach = last.select(F.col("_part").alias("_from"), F.col("_last_k").alias("_first_k"), "_n")
    offsets = ends.join(reach, "_first_k").where(F.col("_from") < F.col("_part")).groupBy("_part").agg(F.sum("_n").alias("_offset"))
    following = Window.orderBy("_part")
    ends = ends.withColumn("_after_k", F.lead("_first_k").over(following)).withColumn("_after_t", F.lead("_first_t").over(following))
    return ends.join(offsets, "_part", "left").select("_part", "_first_k", "_after_k", "_after_t", F.coalesce("_offset", F.lit(0)).alias("_offset"))


def history(postings: DataFrame, revisions: DataFrame, values: list[str] = VALUE_COLUMNS) -> DataFrame:
    """Every version of each posting with its validity interval and ``values``.

    Each staged row or upsert opens a version that lasts until the posting's
    next event; a delete closes the open version and opens none.

    Events are range-partitioned on (posting, event order), so a posting
    with very many events spans several partitions instead of one task. The
    events of a partition are then walked in their order, which needs no second
    comparison of ids for sorting. Only a partition's first and last posting
    can reach into others: one row per partition tells what follows its last
    event, and how many versions its first posting has in earlier partitions.
    """
    spark = postings.sparkSession
    ev = events(postings, revisions).where(F.col("job_id").isNotNull())
    # Only what the result shows is sorted and written.
    ev = ev.select("job_id", *values, "op", *ORDER_FIELDS, text_key("job_id").alias("_k"))
    order = [F.col("_k"), *[F.col(c).asc_nulls_first() for c in ORDER_FIELDS]]
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    staged = (
        ev.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id())
        .drop("_k")
    )
    # Written once, so every step below sees the same partitions and positions.
    tagged = written(staged, "history").withColumn("_k", text_key("job_id"))
    opens = F.when(F.col("op") != "delete", 1).otherwise(0)
    edges = F.broadcast(partition_edges(tagged, opens))
    in_part = Window.partitionBy("_part").orderBy("_pos")
    so_far = in_part.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Ranges of partition numbers deal the partitions evenly to tasks, which hashes of so few numbers do not.
    walked = tagged.select("_part", "_pos", "_k", "_t", "op").repartitionByRange(n, "_part").select(
        "*", F.sum(opens).over(so_far).alias("_opened"), F.lag("_k").over(in_part).alias("_before_k"),
        F.lead("_k").over(in_part).alias("_next_k"), F.lead("_t").over(in_part).alias("_next_t"),
    )
    starts = F.col("_before_k").isNull() | (F.col("_before_k") != F.col("_k"))
    walked = walked.withColumn("_earlier", F.max(F.when(starts, F.col("_opened") - opens)).over(so_far))
    versions = walked.where(F.col("op") != "delete").join(edges, "_part")
    follows = F.coalesce("_next_k", "_after_k") == F.col("_k")
    versions = versions.withColumn("valid_to", F.when(follows, F.when(F.col("_next_k").isNull(), F.col("_after_t")).otherwise(F.col("_next_t"))))
    offset = F.when((F.col("_offset") > 0) & (F.col("_k") == F.col("_first_k")), F.col("_offset")).otherwise(0)
    versions = versions.withColumn("version", (F.col("_opened") - F.col("_earlier") + offset).cast("int"))
    # Only now do the events' values come along.
    versions = tagged.where(F.col("op") != "delete").drop("_part", "_k").join(versions.select("_pos", "version", "valid_to"), "_pos")
    return versions.select(
        F.col("job_id").cast("string").alias("job_id"), "version", F.col("_t").alias("valid_from"), "valid_to",
        F.col("valid_to").isNull().alias("is_current"), *values,
    )


STAGE_VALUES = ["industry", "industry_ai_adoption_stage"]  # what stage_changes reads of a version


def stage_changes(versions: DataFrame) -> DataFrame:
    """Versions whose industry's adoption stage differs from the posting's previous version with a known stage.

    ``versions`` is the result of ``history``, which needs only ``STAGE_VALUES``; versions with an unknown stage are passed over.
    """
    stage = reduce(
        lambda found, name: found.when(text_key("industry_ai_adoption_stage") == F.lit(name), F.lit(name)),
        [name for _, name in INDUSTRY_AI_STAGES], F,
    )
    known = versions.select("job_id", "version", "valid_from", "industry", stage.alias("to_stage")).where(F.col("to_stage").isNotNull())
    order = Window.partitionBy(text_key("job_id")).orderBy("version")
    moved = known.withColumn("from_stage", F.lag("to_stage").over(order)).where(F.col("from_stage") != F.col("to_stage"))
    return moved.select("job_id", "version", F.col("valid_from").alias("changed_at"), "industry", "from_stage", "to_stage")


def activity_by_week(revisions: DataFrame) -> DataFrame:
    """Per ISO week of scraped_at: upserts, deletes and distinct postings touched."""
    revs = unique_revisions(revisions).withColumn("week_start", F.trunc(utc_day("scraped_at"), "week"))
    counts = revs.groupBy("week_start").agg(
        F.count_if(F.col("op") == "upsert").alias("upserts"), F.count_if(F.col("op") == "delete").alias("deletes")
    )
    exact = revs.select("week_start", "job_id").distinct()
    touched = exact.groupBy("week_start", text_key("job_id").alias("_k")).agg(F.lit(1).alias("_one")).groupBy(
        "week_start"
    ).agg(F.count(F.lit(1)).alias("postings_touched"))
    return counts.join(touched, "week_start", "left").select(
        "week_start", "upserts", "deletes", F.coalesce("postings_touched", F.lit(0)).cast("long").alias("postings_touched")
    )
