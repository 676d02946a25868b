"""Near-duplicate groups by Order MinHash, verified by banded alignment.

A text is the sequence of its k-mers of five words, where repeats of a k-mer
are told apart by their number. A sample is the few k-mers with the smallest
hashes, kept in text order; texts that share one of their samples are
candidates, and since order counts, candidates are close in edit distance.
A pair's similarity is the number of k-mers that an alignment matches in order,
over the number of k-mers in either text.

Copies of one word sequence are compared once. A key that many texts share is
not expanded into pairs. All its texts are compared with one of them, the
pivot, and those within the threshold are linked to it. Distances obey the
triangle inequality, so a linked and an unlinked text can be similar only if
their distances to the pivot differ by no more than the threshold. The other
linked texts are done, and so is a group whose texts links have joined.

What is left of a pivot's texts is dealt to blocks. A task looks at all pairs of a
block that are in different components and returns only links that join them.
Groups of several blocks that are still apart then compare every two blocks in
the same way, so no link is missed and no table of pairs is made.
"""

from __future__ import annotations

import hashlib
import math
import uuid
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobstar.llm.blocks import map_texts, mix, word_hashes
from jobstar.llm.components import components, joined
from jobstar.operators.keys import written
from jobstar.session import new_work_dir

WORDS = 5  # words of one k-mer
SAMPLED = 3  # k-mers of one sample
MISSED = 2e-5  # chance that two texts at the threshold share no sample
GROUP = 512  # texts of one block; a task compares those of one or two blocks
GROUP_KMERS = 2_000_000  # k-mers of one block, so that blocks of long texts hold fewer
LOWEST = 128  # smallest k-mer hashes, which estimate a pair's similarity before an alignment
DEVIATIONS = 4  # standard deviations by which that estimate may fall short
FAR = 1.0  # stands for every distance that is too large to matter


def kmers(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the occurrence-labelled k-mers of all texts in text order, and their number per text."""
    words, counts = word_hashes(texts)
    numbers = np.where(counts > 0, np.maximum(counts - WORDS + 1, 1), 0)
    text = np.repeat(np.arange(len(texts)), counts)
    padded = np.append(words, np.zeros(WORDS, np.uint64))
    owner = np.append(text, np.full(WORDS, -1))
    sums = np.zeros(len(words), np.uint64)
    for i in range(WORDS):
        sums = mix(sums + np.where(owner[i : i + len(words)] == text, padded[i : i + len(words)], np.uint64(0)))
    place = np.arange(len(words)) - np.repeat(np.cumsum(counts) - counts, counts)
    inner = place < numbers[text]
    sums, text = sums[inner], text[inner]
    # Label repeats of a k-mer within its text by their number.
    order = np.lexsort((sums, text))
    same = np.append(False, (sums[order][1:] == sums[order][:-1]) & (text[order][1:] == text[order][:-1]))
    at = np.arange(len(order))
    repeat = at - np.maximum.accumulate(np.where(same, 0, at))
    sums[order] = mix(sums[order] + repeat.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    return sums, numbers


def smallest(values: np.ndarray, text: np.ndarray, numbers: np.ndarray, k: int) -> np.ndarray:
    """Places of each text's ``k`` smallest values, by text and then value."""
    found, share, todo = [], 2 * k + 8, numbers > 0
    while todo.any():
        # Only values below a bound that about ``share`` of a text's values meet are sorted.
        part = np.minimum(share / np.maximum(numbers, 1), 1.0)
        bound = np.where(todo, (part * (2.0**64 - 4096)).astype(np.uint64), np.uint64(0))
        bound[todo & (part >= 1)] = np.uint64(2**64 - 1)
        low = np.flatnonzero(values <= bound[text])
        low = low[todo[text[low]]]
        low = low[np.lexsort((values[low], text[low]))]
        n = np.bincount(text[low], minlength=len(numbers))
        full = todo & (n >= np.minimum(k, numbers))
        rank = np.arange(len(low)) - (np.cumsum(n) - n)[text[low]]
        found.append(low[(rank < k) & full[text[low]]])
        todo, share = todo & ~full, share * 4
    return np.concatenate(found) if found else np.zeros(0, np.int64)


def sketch(hashes: np.ndarray, numbers: np.ndarray, similarity: float, sampled: int = SAMPLED) -> np.ndarray:
    """The keys of each text: one for every sample of k-mers, hashed in text order; 0 for texts without words.

    The number of samples follows from their size and the similarity to find.
    """
    text = np.repeat(np.arange(len(numbers)), numbers)
    bands = math.ceil(math.log(MISSED) / math.log(1 - min(similarity**sampled, 0.99)))
    keys = np.zeros((len(numbers), bands), np.uint64)
    for band in range(bands):
        seed = mix(np.uint64([sampled * 1000 + band]))[0] | np.uint64(1)
        values = hashes * seed
        picked = np.sort(smallest(values ^ (values >> np.uint64(32)), text, numbers, sampled))
        n = np.minimum(numbers, sampled)
        first = np.cumsum(n) - n
        key = np.full(len(numbers), seed)
        for i in range(sampled):
            has = n > i
            key[has] = mix(key[has] + hashes[picked[first[has] + i]])
        keys[:, band] = np.where(n > 0, key, np.uint64(0))
    return keys


def distance(a: np.ndarray, b: np.ndarray, most: float) -> float:
    """1 - (k-mers matched in order) / (k-mers of either text); ``FAR`` if over ``most``."""
    total = len(a) + len(b)
    need = total * (1 - most) / (2 - most)
    _, i, j = np.intersect1d(a, b, return_indices=True)
    # An alignment of that many matches strays from the diagonal by no more than its gaps.
    inside = np.abs(i - j) <= total - 2 * need
    j = j[inside][np.argsort(i[inside])]
    if len(j) < need - 1e-9:
        return FAR
    if (j[1:] < j[:-1]).any():  # the longest increasing run of places is the best alignment
        ends: list[int] = []
        for x in j.tolist():
            at = bisect_left(ends, x)
            ends[at : at + 1] = [x]
        matched = len(ends)
    else:
        matched = len(j)
    d = 1 - matched / (total - matched)
    return d if d <= most + 1e-9 else FAR


def sketches(docs: DataFrame, similarity: float) -> DataFrame:
    """``doc_id``, ``copy`` (digest of the word sequence), ``n`` (k-mers) and ``keys`` of every text."""

    def make():
        def compute(texts: list[str]) -> list:
            hashes, numbers = kmers(texts)
            ends = np.cumsum(numbers)
            copies = [hashlib.blake2b(hashes[e - n : e].tobytes(), digest_size=16).digest() for e, n in zip(ends, numbers)]
            return [copies, numbers, list(sketch(hashes, numbers, similarity).view(np.int64))]

        return compute

    return map_texts(docs, "text", make, "copy binary, n long, keys array<long>", ["doc_id"])


def kmer_table(texts: DataFrame) -> DataFrame:
    """``node``, ``kmers`` (32-bit hashes as bytes), the smallest of them as ``low`` and their number ``n`` for each text."""

    def make():
        def compute(texts: list[str]) -> list:
            hashes, numbers = kmers(texts)
            own = [hashes[e - n : e].astype(np.uint32) for e, n in zip(np.cumsum(numbers), numbers)]
            return [[k.tobytes() for k in own], [np.unique(k.view(np.int32))[:LOWEST] for k in own], numbers]

        return compute

    return map_texts(texts, "text", make, "kmers binary, low array<int>, n long", ["node"])


def by_node(table: DataFrame, name: str) -> DataFrame:
    """The table written in buckets by ``node`` and named, so that joins on it move only the other side."""
    spark = table.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    writer = table.repartition(buckets, "node").write.bucketBy(buckets, "node").sortBy("node")
    writer.option("path", new_work_dir(spark, "kmers")).saveAsTable(name)
    return spark.table(name)


def estimate(common, n, m, similarity, least, most):
    """Highest likely similarity of two texts of ``n`` and ``m`` k-mers whose lists of smallest hashes have ``common`` entries.

    The longer text's list reaches less far, and so covers a part of the
    other's. The more of the texts the lists hold, the less is left to chance.
    What chance may take from texts of these lengths at ``similarity`` is added.
    Takes numbers, arrays or columns, and the functions for the least and greatest of two.
    """
    held, ratio = least(most(n, m), LOWEST), least(n, m) / most(n, m)
    # The part of the longer text's list that the other shares, as expected and at its lowest.
    part = least(similarity * (1 + ratio) / (1 + similarity), ratio)
    low = part - DEVIATIONS * (part * (1 - part) / held * (1 - held / most(n, m))) ** 0.5
    return common / (held * (1 + ratio) - common) + 0.03 + part / (1 + ratio - part) - low / (1 + ratio - low)


def likely(pairs: DataFrame, table: DataFrame, most: float) -> DataFrame:
    """The distinct pairs ``a``, ``b`` that may be within ``most``, with their estimate as ``about``."""
    lows = [table.select(F.col("node").alias(c), F.col("n").alias(f"n{c}"), F.col("low").alias(f"l{c}")) for c in "ab"]
    both = pairs.select("a", "b").distinct().join(lows[0], "a").join(lows[1], "b")
    column = lambda x: x if isinstance(x, Column) else F.lit(x)
    about = estimate(
        F.size(F.array_intersect("la", "lb")), F.col("na"), F.col("nb"), 1 - most,
        lambda x, y: F.least(column(x), column(y)), lambda x, y: F.greatest(column(x), column(y)),
    )
    return written(both.select("a", "b", about.alias("about")).where(F.col("about") >= 1 - most), "likely-pairs")


def compare(pairs: DataFrame, table: DataFrame, most: float) -> DataFrame:
    """``a``, ``b`` and ``d`` of the pairs whose distance is ``most`` at the most."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [
                distance(np.frombuffer(x.as_py(), np.uint32), np.frombuffer(y.as_py(), np.uint32), most)
                for x, y in zip(batch.column("ka"), batch.column("kb"))
            ]
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array(found, pa.float64())], ["a", "b", "d"])

    sides = [table.select(F.col("node").alias(c), F.col("kmers").alias(f"k{c}")) for c in "ab"]
    both = pairs.join(sides[0], "a").join(sides[1], "b")
    return both.select("a", "b", "ka", "kb").mapInArrow(run, "a long, b long, d double").where(F.col("d") < FAR)


def with_roots(groups: DataFrame, roots: DataFrame) -> DataFrame:
    """The texts of groups that hold several components, with their ``root``."""
    rooted = groups.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    several = rooted.groupBy("pivot").agg(F.min("root").alias("r"), F.max("root").alias("s")).where("r != s")
    return rooted.join(several.select("pivot"), "pivot")


def blocks_alone(groups: DataFrame, roots: DataFrame) -> DataFrame:
    """Each text of a group that holds several components in its own block only (``x`` = ``y``)."""
    return with_roots(groups, roots).select("pivot", "node", "root", F.col("block").alias("x"), F.col("block").alias("y"), F.lit(True).alias("left"))


def blocks_in_pairs(groups: DataFrame, roots: DataFrame) -> DataFrame:
    """The texts of every two blocks (``x`` < ``y``) of one group that hold several components.

    A large component has blocks to itself, which need not meet one another.
    """
    rooted = written(with_roots(groups.where("blocks > 1"), roots), "rooted")
    large = rooted.groupBy("pivot", "root").agg(F.count(F.lit(1)).alias("members")).where(F.col("members") >= GROUP)
    placed = rooted.join(large, ["pivot", "root"], "left")
    own = F.when(F.col("members").isNotNull(), F.col("root"))
    placed = placed.select("pivot", "node", "root", F.struct(own.alias("own"), F.col("block").alias("number")).alias("block"))
    blocks = placed.groupBy("pivot", "block").agg(F.min("root").alias("r"), F.max("root").alias("s"))
    x, y = (blocks.select("pivot", F.col("block").alias(c), F.col("r").alias(f"r{c}"), F.col("s").alias(f"s{c}")) for c in "xy")
    meet = x.join(y, "pivot").where("x < y and least(rx, ry) != greatest(sx, sy)")
    sides = meet.select("pivot", "x", "y", F.explode(F.array("x", "y")).alias("block"))
    return placed.join(sides, ["pivot", "block"]).select("pivot", "node", "root", "x", "y", (F.col("block") == F.col("x")).alias("left"))


def joining_links(dealt: DataFrame, table: DataFrame, most: float) -> DataFrame:
    """Links ``a``, ``b`` within ``most`` that join what such links can join among the texts of ``x`` and ``y``.

    No pair leaves its task unless it joins two components there, so a task
    returns fewer links than it has texts.
    """

    def run(group: pa.Table) -> pa.Table:
        nodes, roots, left = (group.column(c).to_numpy() for c in ("node", "root", "left"))
        own = [np.frombuffer(k.as_py(), np.uint32) for k in group.column("kmers")]
        pairs = links_among(own, roots, left, most, group.column("x")[0] == group.column("y")[0])
        a, b = (nodes[[p[side] for p in pairs]] if pairs else nodes[:0] for side in (0, 1))
        return pa.table({"a": a, "b": b})

    told = dealt.join(table.select("node", "kmers"), "node").select("pivot", "x", "y", "node", "root", "left", "kmers")
    return told.groupBy("pivot", "x", "y").applyInArrow(run, "a long, b long")


def links_among(own: list[np.ndarray], roots: np.ndarray, left: np.ndarray, most: float, alone: bool) -> list[tuple[int, int]]:
    """Places of pairs within ``most`` that join different ``roots``: any pairs if ``alone``, else of a left and another text."""
    n = np.array([len(k) for k in own])
    _, at, times = np.unique(np.concatenate(own), return_inverse=True, return_counts=True)
    text = np.repeat(np.arange(len(own)), n)
    shared = times[at] > 1
    at, text = at[shared], text[shared]
    held = np.bincount(text, minlength=len(own))
    # A text that shares too few of its k-mers with all others together is close to none of them.
    near = held >= n * (1 - most) - 1e-9
    inside = near[text]
    at, text = at[inside], text[inside]
    ends = np.cumsum(np.bincount(text, minlength=len(own)))
    marked = np.zeros(len(times), bool)
    pairs = []
    for i in np.flatnonzero(near & left):
        mine = at[(ends[i - 1] if i else 0) : ends[i]]
        marked[mine] = True
        common = np.bincount(text[marked[at]], minlength=len(own))
        marked[mine] = False
        close = near & (roots != roots[i]) & (common >= (n + n[i]) * (1 - most) / (2 - most) - 1e-9)
        if not alone:
            close &= ~left
        js = np.flatnonzero(close)
        for j in js[np.argsort(-common[js], kind="stable")]:
            if roots[i] != roots[j] and distance(own[i], own[j], most) < FAR:
                roots = np.where(roots == roots[j], roots[i], roots)
                pairs.append((i, j))
    return pairs


def linked(docs: DataFrame, open_: DataFrame, similarity: float, apart: float, window: float) -> DataFrame | None:
    """``node`` and ``root`` of texts that links within ``apart`` join to others; None if no texts share a key.

    ``open_`` has the keys of the distinct texts.
    """
    shared = open_.groupBy("key").agg(F.count(F.lit(1)).alias("texts")).where("texts > 1")
    held = written(open_.join(shared, "key"), "held")
    if held.isEmpty():
        return None
    # The text that meets most others is the likeliest to lie amid them.
    met = held.groupBy("node").agg(F.sum("texts").alias("met"))
    pivots = held.join(met, "node").groupBy("key").agg(F.max(F.struct("met", "node", "n")).alias("p"))
    # Keys with the same pivot form one group, so texts that share many keys meet once.
    members = held.join(pivots, "key").where(F.col("node") != F.col("p.node"))
    members = written(members.select("node", "n", F.col("p.node").alias("pivot"), F.col("p.n").alias("pivot_n")).distinct(), "members")
    some = written(held.select("node").distinct(), "candidates")
    name = f"kmers_{uuid.uuid4().hex}"
    table = by_node(kmer_table(docs.select(F.col("doc_id").alias("node"), "text").join(some, "node").dropDuplicates(["node"])), name)
    # Texts of too different lengths are far apart without a comparison.
    alike = F.least("n", "pivot_n") >= F.greatest("n", "pivot_n") * (1 - window)
    pairs = members.where(alike).select(F.col("node").alias("a"), F.col("pivot").alias("b"))
    found = written(compare(likely(pairs, table, window), table, window), "distances")
    roots = components(found.where(F.col("d") <= apart + 1e-9).select("a", "b"))
    placed = members.join(found.toDF("node", "pivot", "d"), ["node", "pivot"], "left").fillna(FAR, ["d"])
    placed = written(placed.join(roots, "node", "left").select("pivot", "node", "n", "d", F.coalesce("root", "node").alias("root")), "placed")
    # A linked text can only be similar to an unlinked one that is little further from the pivot.
    nearest = placed.where(F.col("d") > apart + 1e-9).groupBy("pivot").agg(F.min("d").alias("nearest"))
    rest = placed.join(nearest, "pivot").where((F.col("d") > apart + 1e-9) | (F.col("nearest") - F.col("d") <= apart + 1e-9))
    # A group is done once links have joined all texts that it still holds.
    blocks = F.ceil(F.greatest(F.count(F.lit(1)) / GROUP, F.sum("n") / GROUP_KMERS)).alias("blocks")
    undone = rest.groupBy("pivot").agg(F.min("root").alias("r"), F.max("root").alias("s"), blocks).where("r != s")
    rest = rest.join(undone.select("pivot", "blocks"), "pivot")
    rest = written(rest.select("pivot", "node", "blocks", F.pmod(F.xxhash64("node"), "blocks").alias("block")), "rest")
    for dealt in (blocks_alone, blocks_in_pairs):
        links = joining_links(dealt(rest, roots), table, apart)
        roots = joined(roots, written(links, "joining-links"))
    # The result is written, so the name can go; its files stay in the work folder.
    docs.sparkSession.sql(f"DROP TABLE IF EXISTS {name}")
    return roots


def near_duplicates(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """``doc_id``, ``class_id``, ``class_size`` and ``kept`` of every document.

    A class is a connected component of links between texts of at least
    ``similarity``; its id is its smallest ``doc_id``, and that document is
    kept. Texts without words are in classes of their own, as are rows without
    an id, which are kept; rows that repeat an id count as one document. An
    empty table gives no rows.
    """
    apart, window = 1 - similarity, 2 * (1 - similarity)
    rows = written(sketches(docs.where("doc_id is not null"), similarity), "sketches")
    texts = rows.where("n > 0").groupBy("copy").agg(F.min("doc_id").alias("node"), F.first("n").alias("n"), F.first("keys").alias("keys"))
    texts = written(texts, "distinct-texts")
    ids = rows.join(texts.select("copy", "node"), "copy", "left").select("doc_id", F.coalesce("node", "doc_id").alias("node"))
    roots = linked(docs, texts.select("node", "n", F.explode("keys").alias("key")), similarity, apart, window)
    if roots is not None:
        ids = ids.join(roots, "node", "left").select("doc_id", F.coalesce("root", "node").alias("node"))
    classes = ids.distinct().groupBy("node").agg(F.min("doc_id").alias("class_id"), F.count(F.lit(1)).alias("class_size"))
    found = ids.join(classes, "node").select("doc_id", "class_id", "class_size", (F.col("doc_id") == F.col("class_id")).alias("kept"))
    alone = docs.where("doc_id is null").select("doc_id", F.col("doc_id").alias("class_id"), F.lit(1).cast("long").alias("class_size"), F.lit(True).alias("kept"))
    return found.unionByName(alone)


def without_near_duplicates(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """The documents that are kept, with all their columns; rows without an id stay."""
    found = near_duplicates(docs, similarity)
    return docs.join(found.where(~F.col("kept")).select("doc_id"), "doc_id", "left_anti").select(docs.columns)
