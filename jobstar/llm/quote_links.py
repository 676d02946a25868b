"""Conversations from messages that quote each other.

Replies repeat what they answer behind quote marks, one mark for each level.
A reply may repeat all of a message, a part of it, or its lines one by one
between the answers. So messages are taken apart into units: all lines of one
level, runs of them, paragraphs, neighbouring lines and single lines. The
normalised text of each quoted unit is hashed and joined to the latest earlier
message that wrote the same unit itself. Of those messages, the one that wrote
most of a reply's first-level units is its parent; where nobody wrote any of
them, deeper quotes tell which earlier message the reply belongs to. Following
the parents leads to the first message of the conversation, in a number of
joins that grows with the logarithm of its length.

A unit that very many messages share is cut into slices of time, which hold
about equally many messages each, however unevenly these were sent. Each slice
looks up its own units and takes over the last one from before, so no task
holds all of them. Everything is DataFrame operations, without Python in tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobstar.operators.keys import written

MARKS = r"^(?:[ ]?>)*+"


def quote_lines(text: str = "text") -> Column:
    """The lines of a message with their quote ``level`` (0: its own), the ``line`` without marks, and whether it is ``first`` after a blank one.

    Blank lines and lines that only introduce a quote ("On ... wrote:") are left out.
    """
    lines = F.split(F.coalesce(F.col(text), F.lit("")), r"\r?\n")
    levels = F.zip_with(
        lines,
        F.concat(F.array(F.lit("")), lines),
        lambda line, before: F.struct(
            F.length(F.regexp_replace(F.regexp_extract(line, MARKS, 0), " ", "")).alias("level"),
            F.trim(F.regexp_replace(line, MARKS, "")).alias("line"),
            before.rlike(r"^[ >]*$").alias("first"),
        ),
    )
    return F.filter(levels, lambda x: (x["line"] != "") & ~x["line"].rlike(r"^On .* wrote:$"))


def passages(lines: Column, paragraphs: bool = False) -> Column:
    """Runs of lines of one level, each with its ``level`` and its lines as ``passage``; blank lines end ``paragraphs`` too."""

    def begins(x: Column, i: Column) -> Column:
        other = (i == 0) | (F.get(lines, i - 1)["level"] != x["level"])
        return F.when(other | x["first"] if paragraphs else other, i).otherwise(-1)

    starts = F.filter(F.transform(lines, begins), lambda i: i >= 0)
    ends = F.concat(F.slice(starts, 2, 1 << 30), F.array(F.size(lines)))
    return F.zip_with(
        starts,
        F.slice(ends, 1, F.size(starts)),
        lambda i, end: F.struct(F.get(lines, i)["level"].alias("level"), F.array_join(F.slice(lines, i + 1, end - i)["line"], " ").alias("passage")),
    )


def plain(lines: Column) -> Column:
    """The lines without regard to case and spacing."""
    text = lambda x: F.lower(F.trim(F.regexp_replace(x["line"], r"\s+", " ")))
    return F.transform(lines, lambda x: F.struct(x["level"].alias("level"), text(x).alias("line"), x["first"].alias("first")))


def units(lines: Column) -> Column:
    """The distinct units of a message's plain lines, each with its ``level`` and the ``hash`` of its text."""
    told = lambda level, text: F.concat_ws(" ", level, text)
    levels = F.transform(F.array_distinct(lines["level"]), lambda n: told(n, F.array_join(F.filter(lines, lambda x: x["level"] == n)["line"], " ")))
    runs = F.transform(F.concat(passages(lines), passages(lines, paragraphs=True)), lambda x: told(x["level"], x["passage"]))
    following = F.slice(lines, 2, 1 << 30)
    pairs = F.zip_with(lines, following, lambda x, y: F.when(x["level"] == y["level"], told(x["level"], F.concat_ws(" ", x["line"], y["line"]))))
    single = F.transform(lines, lambda x: told(x["level"], x["line"]))
    every = F.array_distinct(F.array_compact(F.concat(levels, runs, pairs, single)))
    level = lambda x: F.substring_index(x, " ", 1)
    return F.transform(
        every, lambda x: F.struct(level(x).cast("int").alias("level"), F.unhex(F.md5(F.substr(x, F.length(level(x)) + 2))).alias("hash"))
    )


def latest_writer(rows: DataFrame) -> DataFrame:
    """Each quoted unit with ``source``, the last message before it that wrote the unit itself.

    ``rows`` has ``hash``, ``slice``, ``sent``, ``message_id`` and ``level``; slices
    follow the order of ``sent`` and ``message_id``.
    """
    own = F.when(F.col("level") == 0, F.struct("sent", "message_id"))
    sliced = rows.withColumn("own", own)
    ends = sliced.groupBy("hash", "slice").agg(F.max("own").alias("end"))
    before = F.max("end").over(Window.partitionBy("hash").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1))
    ends = ends.select("hash", "slice", before.alias("before"))
    # A message's quotes come before its own lines, so it never finds itself.
    order = Window.partitionBy("hash", "slice").orderBy("sent", "message_id", F.col("level").desc())
    inside = F.max("own").over(order.rowsBetween(Window.unboundedPreceding, -1))
    found = sliced.withColumn("inside", inside).where("level > 0").join(ends, ["hash", "slice"])
    return found.select("message_id", "level", F.coalesce("inside", "before").alias("source"))


def sources(rows: DataFrame) -> DataFrame:
    """``message_id`` and ``source``, the earlier message that wrote most of the units of its shallowest level that anyone wrote.

    Equal numbers go to the later message. ``rows`` is that of ``latest_writer``.
    """
    found = latest_writer(rows).where("source is not null").groupBy("message_id").agg(F.collect_set(F.struct("level", "source")).alias("found"))
    level = F.array_min("found")["level"]
    found = found.select("message_id", level.alias("level"), F.filter("found", lambda x: x["level"] == level)["source"].alias("sources"))
    found = written(found, "quoted-sources")
    # Only where the units name several messages are those compared.
    several = found.where(F.size("sources") > 1).select("message_id", "level", F.explode("sources").alias("source"))
    quoted = several.join(rows.select("message_id", "level", "hash"), ["message_id", "level"]).select("message_id", "source", "hash")
    own = rows.where("level = 0").select(F.col("message_id").alias("writer"), F.col("hash").alias("own"))
    shared = quoted.join(own, (F.col("source.message_id") == F.col("writer")) & (F.col("hash") == F.col("own")))
    shared = shared.groupBy("message_id", "source").agg(F.count(F.lit(1)).alias("units"))
    most = shared.groupBy("message_id").agg(F.max(F.struct("units", "source"))["source"].alias("source"))
    return found.where(F.size("sources") == 1).select("message_id", F.get("sources", F.lit(0)).alias("source")).union(most)


def conversations(messages: DataFrame) -> DataFrame:
    """One row per message: ``conversation_id``, ``turn``, ``message_id``, ``parent_id``, ``sent`` and ``text`` without quotes.

    ``messages`` has ``message_id``, ``sent`` (a whole number that grows with
    time) and ``text``. A conversation is named after its first message, where
    ``turn`` is 0; a reply's turn is one more than its parent's, and replies to
    one message follow each other by ``sent``. Of messages sent at the same time, the
    one with the smaller id counts as earlier. Where nobody wrote what a reply
    quotes first-hand, its parent is the writer of its next deeper quotes. Messages
    without quotes, or whose quotes nobody wrote before, start conversations. Rows without an id
    or time are left out, rows that repeat an id count once, and a message with
    no text of its own keeps its place with an empty text.
    """
    rows = messages.where("message_id is not null and sent is not null").select("message_id", "sent", "text").dropDuplicates(["message_id"])
    slices = int(messages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = rows.repartitionByRange(slices, "sent", "message_id").withColumn("slice", F.spark_partition_id())
    lines = rows.withColumn("lines", quote_lines())
    own = F.array_join(F.filter("lines", lambda x: x["level"] == 0)["line"], "\n")
    split = lines.select("message_id", "sent", "slice", own.alias("text"), plain(F.col("lines")).alias("plain"))
    split = written(split.select("message_id", "sent", "slice", "text", units(F.col("plain")).alias("units")), "units")
    parents = sources(split.select("message_id", "sent", "slice", F.inline("units")))
    step = split.select("message_id").join(parents, "message_id", "left")
    parent = F.col("source.message_id")
    step = step.select("message_id", parent.alias("parent_id"), F.coalesce(parent, "message_id").alias("root"), F.when(parent.isNull(), 0).otherwise(1).alias("turn"))
    columns = step.columns
    step = written(step, "parents")
    settled, open_ = step.where("turn = 0"), step.where("turn > 0")
    while not open_.isEmpty():
        # Everyone who does not point to a first message yet jumps to where the message they point to points.
        ahead = settled.where("turn > 0").union(open_).select(F.col("message_id").alias("root"), F.col("root").alias("next"), F.col("turn").alias("more"))
        jumped = written(open_.join(ahead, "root", "left"), "roots")
        settled = settled.union(jumped.where("next is null").select(columns))
        open_ = jumped.where("next is not null").select("message_id", "parent_id", F.col("next").alias("root"), (F.col("turn") + F.col("more")).alias("turn"))
    return split.join(settled, "message_id").select(F.col("root").alias("conversation_id"), "turn", "message_id", "parent_id", "sent", "text")
