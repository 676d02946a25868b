"""Mixing sources to target weights by capped water-filling.

A mix of a given size is shared among sources in proportion to their weights.
No source may be repeated more than ``max_epochs`` times: a source whose share
would exceed that keeps its cap, and the excess goes to the others by weight,
until no share is above its cap.

A source's target then becomes whole repetitions of all its documents and one
fractional repetition: the documents with the smallest seeded hashes, up to
the missing size. The hash range is cut into bins whose sizes are summed
first, so that only the documents of the one bin that holds the cut are put in
order, however large the source is.

Rows with NULL sources form one source of their own. Empty texts have size 0
and follow their hash. An empty table gives an empty mix. The same rows and
seed give the same mix; rows equal in id and source share their fate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobstar.operators.keys import written

BINS = 1 << 14


def word_count(text: str = "text") -> Column:
    """Number of runs without ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def fill_targets(sources: DataFrame, total_share: float, max_epochs: float) -> DataFrame:
    """Add ``target`` to sources with ``weight`` and ``source_size``.

    The level is raised until the shares add up: one small aggregation each
    time, whose single row is all that reaches the driver.
    """
    cap = F.col("source_size") * F.lit(max_epochs)
    total = (sources.agg(F.sum("source_size")).first()[0] or 0) * total_share
    level = 0.0
    while True:
        free = cap > F.col("weight") * F.lit(level)
        capped, weight = sources.agg(F.sum(F.when(~free, cap)), F.sum(F.when(free, F.col("weight")))).first()
        if not weight or (total - (capped or 0)) / weight <= level:
            break
        level = (total - (capped or 0)) / weight
    return sources.withColumn("target", F.least(cap, F.col("weight") * F.lit(level)).cast("double"))


def mix_sources(
    docs: DataFrame, weights: DataFrame, total_share: float = 1.5, max_epochs: float = 2.0, seed: int = 17
) -> DataFrame:
    """Every document as struct ``row``, with its ``size``, ``source_size``, ``target`` and ``repeats``.

    ``docs`` has ``doc_id``, ``source`` and ``text``; ``weights`` has one row for
    each source (NULL too) with its ``weight``. A document enters the mix
    ``repeats`` times, at most ``max_epochs`` rounded up.
    """
    draw = F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("source"))
    place = F.pmod(F.col("_draw"), F.lit(BINS)).cast("int")
    sized = written(docs.select(F.col("source").alias("_source"), word_count().alias("_size"), draw.alias("_draw")), "mix-sizes")
    bins = written(sized.groupBy("_source", place.alias("_bin")).agg(F.sum("_size").alias("_n")), "mix-bins")
    sources = bins.groupBy(F.col("_source").alias("source")).agg(F.sum("_n").alias("source_size"))
    known = weights.select(F.col("source").alias("_s"), "weight")
    sources = sources.join(known, F.col("source").eqNullSafe(F.col("_s"))).drop("_s")
    targets = fill_targets(written(sources, "mix-sources"), total_share, max_epochs)
    epochs = F.coalesce(F.try_divide(F.col("target"), F.col("source_size")), F.lit(0.0))
    whole = F.floor(epochs + F.lit(1e-9))
    targets = targets.select(
        F.col("source").alias("_s"), "source_size", "target", whole.cast("int").alias("_whole"),
        F.greatest(F.col("target") - whole * F.col("source_size"), F.lit(0.0)).alias("_part"),
    )
    # The bin that holds the cut: the bins before it are taken, it is taken up to _left.
    before = F.sum("_n").over(Window.partitionBy("_source").orderBy("_bin")) - F.col("_n")
    cuts = (
        bins.withColumn("_before", before)
        .join(targets.select("_s", "_part"), F.col("_source").eqNullSafe(F.col("_s")))
        .where((F.col("_before") <= F.col("_part")) & (F.col("_part") < F.col("_before") + F.col("_n")))
        .select(F.col("_s").alias("_c"), F.col("_bin").alias("_cut"), (F.col("_part") - F.col("_before")).alias("_left"))
    )
    cuts = written(cuts, "mix-cuts")
    running = F.sum("_size").over(Window.partitionBy("_source").orderBy("_draw"))
    last = (
        sized.join(cuts, F.col("_source").eqNullSafe(F.col("_c")) & (place == F.col("_cut")))
        .withColumn("_running", running)
        .where(F.col("_running") - F.col("_size") / 2 <= F.col("_left"))
        .groupBy(F.col("_source").alias("_l")).agg(F.max("_draw").alias("_last"))
    )
    plan = (
        targets.join(cuts.drop("_left"), F.col("_s").eqNullSafe(F.col("_c")), "left")
        .join(last, F.col("_s").eqNullSafe(F.col("_l")), "left")
        .drop("_c", "_l", "_part")
    )
    # What is left to do for a document needs only its source's row of the plan.
    chosen = docs.select(
        F.struct(*docs.columns).alias("row"), F.col("source").alias("_source"), word_count().alias("size"), draw.alias("_draw")
    ).join(written(plan, "mix-plan"), F.col("_source").eqNullSafe(F.col("_s")))
    extra = (place < F.col("_cut")) | ((place == F.col("_cut")) & (F.col("_draw") <= F.col("_last")))
    return chosen.select(
        "row", "size", "source_size", "target",
        (F.col("_whole") + F.coalesce(extra, F.lit(False)).cast("int")).alias("repeats"),
    )


def mixed_documents(docs: DataFrame, weights: DataFrame, total_share: float = 1.5, max_epochs: float = 2.0, seed: int = 17) -> DataFrame:
    """The mix itself: each document as often as the mix repeats it, with all its columns."""
    mix = mix_sources(docs, weights, total_share, max_epochs, seed).where("repeats > 0")
    return mix.select("row", F.explode(F.sequence(F.lit(1), "repeats"))).select("row.*")
