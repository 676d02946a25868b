"""Exact top-k search by integer inner product, with a uniform threshold in three phases.

Vectors are stored by halves, one column each, and a half's inner products with
a query are its local scores. The sum of both is the score. A task reads one of
the columns only.

1. Each half gives its best local scores for every query. The full scores of
   those few entries yield a safe cutoff: the k-th best of them is reached by
   every right answer.
2. An entry that reaches the cutoff has a local score of at least half of it in
   one of the columns. Only such entries are collected. Those found in both
   columns are complete, and may raise the cutoff.
3. Entries found in one column could still gain just under half of the first
   cutoff from the other. Where that suffices, their missing scores are computed.

So a query moves a number of entries that grows like the square root of the
number of vectors, and no answer is approximate.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobstar.operators.keys import dense_keys, written

HALVES = 2
QUERIES = 16_384  # of one block, which goes to every task
CELLS = 4_000_000  # local scores held at once by a task
LONGER = 4  # length of the first lists, in multiples of k
LARGEST = 1 << 27  # components count up to this, so that a score fits a long
ABSENT = -(1 << 62)  # below every score


def whole_parts(vector: str, factor: int) -> Column:
    """floor(factor x component), in double precision, of every component."""
    one = lambda x: F.greatest(F.least(F.floor(x.cast("double") * factor), F.lit(LARGEST)), F.lit(-LARGEST)).cast("long")
    return F.transform(vector, one)


def finite(vector: str) -> Column:
    """Whether a vector is known in full; NULL, infinite and undefined components are not."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def rows_of(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A column of equally long lists as a matrix."""
    whole = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return whole.flatten().to_numpy(zero_copy_only=False).reshape(len(whole), -1)


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of all rows of ``a`` with all rows of ``b``, in the fastest type that keeps them exact."""
    lengths = [np.sqrt((x.astype(np.float64) ** 2).sum(axis=1).max(initial=0)) for x in (a, b)]
    most = lengths[0] * lengths[1]  # no partial sum exceeds it
    kind = np.float32 if most < 2**23 else np.float64 if most < 2**52 else np.int64
    return a.astype(kind) @ b.astype(kind).T


def local_scores(batches: Iterator[pa.RecordBatch], own: np.ndarray, queries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Numbers of some rows and their local scores for every query, ``ABSENT`` for the query itself."""
    step = max(1, CELLS // len(own))
    for batch in batches:
        rows, ids, values = batch.column("row").to_numpy(), batch.column("id").to_numpy(), rows_of(batch.column("part"))
        for at in range(0, len(rows), step):
            some = slice(at, at + step)
            yield rows[some], np.where(own[:, None] == ids[some], ABSENT, products(queries, values[some]))


def entries(query: np.ndarray, row: np.ndarray, score: np.ndarray) -> pa.RecordBatch:
    columns = [np.asarray(query, np.int32), np.asarray(row, np.int64), np.asarray(score).astype(np.int64)]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["query", "row", "score"])


ENTRY = "query int, row long, score long"


class Block:
    """A bounded number of queries, searched in the table of halves."""

    def __init__(self, table: DataFrame, queries: pa.Table, k: int) -> None:
        self.table, self.k = table, k
        self.ids = queries.column("id").to_numpy()
        halves = [rows_of(queries.column(f"part{i}")) for i in range(HALVES)]
        self.queries: Broadcast = table.sparkSession.sparkContext.broadcast((self.ids, halves))

    def half(self, i: int) -> DataFrame:
        return self.table.select("row", "id", F.col(f"part{i}").alias("part"))

    def best(self, found: DataFrame, n: int, *groups: str) -> DataFrame:
        """The ``n`` best entries of each query."""
        order = Window.partitionBy("query", *groups).orderBy(F.desc("score"), "row")
        return found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= n)

    def first_lists(self) -> DataFrame:
        """The best local scores of each half."""
        shared, length = self.queries, LONGER * self.k

        def listing(i: int):
            def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
                own, halves = shared.value
                rows, scores = np.zeros((len(own), 0), np.int64), np.zeros((len(own), 0))
                for more, found in local_scores(batches, own, halves[i]):
                    rows = np.concatenate([rows, np.broadcast_to(more, found.shape)], axis=1)
                    scores = np.concatenate([scores, found], axis=1)
                    if scores.shape[1] > length:
                        top = np.argpartition(-scores, length - 1, axis=1)[:, :length]
                        rows, scores = np.take_along_axis(rows, top, 1), np.take_along_axis(scores, top, 1)
                query, at = np.nonzero(scores > ABSENT)
                yield entries(query, rows[query, at], scores[query, at])

            return run

        lists = [self.half(i).mapInArrow(listing(i), ENTRY).withColumn("half", F.lit(i)) for i in range(HALVES)]
        return self.best(reduce(DataFrame.union, lists), length, "half")

    def resolved(self, pairs: DataFrame) -> DataFrame:
        """The full scores of pairs of ``query`` and ``row``."""
        shared = self.queries

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            _, halves = shared.value
            for batch in batches:
                query = batch.column("query").to_numpy()
                score = sum((halves[i][query] * rows_of(batch.column(f"part{i}"))).sum(axis=1) for i in range(HALVES))
                yield entries(query, batch.column("row").to_numpy(), score)

        return pairs.select("query", "row").join(self.table.drop("id"), "row").mapInArrow(run, ENTRY)

    def collected(self, cutoffs: np.ndarray) -> DataFrame:
        """Every entry whose local score reaches its share of the query's cutoff in one of the halves."""
        shared, bounds = self.queries, self.table.sparkSession.sparkContext.broadcast(cutoffs)

        def collecting(i: int):
            def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
                own, halves = shared.value
                least = bounds.value[:, None]
                for rows, scores in local_scores(batches, own, halves[i]):
                    query, at = np.nonzero((scores >= least) & (scores > ABSENT))
                    yield entries(query, rows[at], scores[query, at])

            return run

        return reduce(DataFrame.union, [self.half(i).mapInArrow(collecting(i), ENTRY) for i in range(HALVES)])

    def search(self) -> DataFrame:
        """``query_id``, ``row`` and ``score`` of entries that hold each query's ``k`` best."""
        listed = self.first_lists().select("query", "row").distinct()
        # One number a query, and a block has a bounded number of queries.
        safe = self.best(self.resolved(listed), self.k).where(F.col("place") == self.k).select("query", "score").toArrow()
        cutoffs = np.full(len(self.ids), 2 * ABSENT + 2)  # fewer than k candidates: all are collected
        cutoffs[safe.column("query").to_numpy()] = safe.column("score").to_numpy()
        shares = -(-cutoffs // HALVES)  # rounded up: scores are whole numbers
        sums = self.collected(shares).groupBy("query", "row").agg(F.sum("score").alias("score"), F.count(F.lit(1)).alias("halves"))
        sums = written(sums, "collected")
        complete = sums.where(F.col("halves") == HALVES).select("query", "row", "score")
        raised = self.best(complete, self.k).where(F.col("place") == self.k).select("query", F.col("score").alias("raised"))
        known = {"query": np.arange(len(shares), dtype=np.int32), "query_id": self.ids, "cutoff": cutoffs, "share": shares}
        known = self.table.sparkSession.createDataFrame(pa.table(known))
        partial = sums.where(F.col("halves") < HALVES).join(known, "query").join(raised, "query", "left")
        could_reach = F.col("score") + (HALVES - F.col("halves")) * (F.col("share") - 1)
        open_ = partial.where(could_reach >= F.greatest("cutoff", "raised"))
        return complete.union(self.resolved(open_)).join(known, "query").select("query_id", "row", "score")


def top_k(vectors: DataFrame, is_query: Column, k: int = 10, factor: int = 1024, id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``id`` and ``score`` of the ``k`` best rows for each query.

    Components are turned into the whole numbers floor(factor x component); the
    score is their inner product. Queries are the rows for which ``is_query``
    holds; of those that repeat an id, the smallest vector asks. A query's own id is never among its results, and equal
    scores go by the smaller id. Vectors that are NULL or hold NULL or non-finite
    components take no part, nor do rows without an id; shorter vectors count as
    continued by zeros. Rows that repeat an id are candidates of their own.
    Other columns play no part. An empty table gives no rows.

    Of equal vectors only the ``k + 1`` smallest ids can be among any query's
    results, so the others aren't searched.
    """
    usable = vectors.where(finite(vector) & F.col(id).isNotNull()).select(
        F.col(id).cast("long").alias("id"), whole_parts(vector, factor).alias("whole"), F.coalesce(is_query, F.lit(False)).alias("asks")
    )
    width = usable.agg(F.max(F.size("whole"))).first()[0] or 1
    half = -(-width // HALVES)
    part = lambda i: F.transform(F.sequence(F.lit(i * half), F.lit((i + 1) * half - 1)), lambda at: F.coalesce(F.get("whole", at), F.lit(0)))
    parts = [f"part{i}" for i in range(HALVES)]
    usable = usable.select("id", "asks", *[part(i).alias(name) for i, name in enumerate(parts)])
    copies = Window.partitionBy(*parts).orderBy("id")
    table = usable.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1)
    table = written(table.select(F.monotonically_increasing_id().alias("row"), "id", *parts), "halves")
    asked = usable.where("asks").groupBy("id").agg(F.min(F.struct(*parts)).alias("first")).select("id", "first.*")
    asked = dense_keys(asked, [F.col("id")], "number")
    found = []
    for block in range(-(-asked.count() // QUERIES)):
        queries = asked.where((F.col("number") > block * QUERIES) & (F.col("number") <= (block + 1) * QUERIES)).drop("number")
        found.append(written(Block(table, queries.toArrow(), k).search(), "found"))
    if not found:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    every = reduce(DataFrame.union, found).join(table.select("row", "id"), "row")
    return every.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
