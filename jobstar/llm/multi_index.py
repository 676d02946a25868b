"""Nearest neighbours by inner product, with an inverted multi-index.

The two halves of the vectors are quantised separately, so K centroids a half
make K x K cells. A query visits cells in the order of the summed inner
products of its halves with the cells' centroids, taken from a heap, until
they hold a given share of all distinct vectors; the vectors of those cells, and
no others, are scored by the inner product itself, in double precision.

Centroids are learnt from a bounded sample (``SAMPLE`` vectors, those with the
smallest hashes of their ids); every vector is indexed. The share to visit
decides the recall: vectors without clusters, whose neighbours are spread over
all cells, need 0.45 for a recall of 0.9, and 0.5 leaves a margin; clustered ones
need far less, and larger tables, which get more centroids, somewhat less.

Vectors are stored by cell in blocks of bounded size, a large cell in several
of them. A query goes to the blocks that hold cells it visits. A task holds one
block in memory while its queries stream past, and returns the best few of each.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SAMPLE = 20_000
VECTORS = 65536  # held by one block at the most
QUERIES = 1 << 20  # that stream past one copy of a block
_STEP = 256  # queries scored at once


def usable(vector: str) -> Column:
    """Whether a vector has components, all of them finite and not all of them zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def train(points: np.ndarray, k: int, seed: int = 5, rounds: int = 15) -> np.ndarray:
    """Centroids of the points by Lloyd's rounds; an empty cluster restarts at a random point."""
    rng = np.random.default_rng(seed)
    centroids = points[rng.choice(len(points), min(k, len(points)), replace=False)]
    for _ in range(rounds):
        own = nearest(points, centroids)
        sums = np.zeros_like(centroids)
        np.add.at(sums, own, points)
        n = np.bincount(own, minlength=len(centroids))
        centroids = np.where(n[:, None] > 0, sums / np.maximum(n, 1)[:, None], points[rng.integers(len(points), size=len(n))])
    return centroids


def nearest(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((centroids**2).sum(axis=1) - 2 * points @ centroids.T).argmin(axis=1)


def visit(first: np.ndarray, second: np.ndarray, sizes: np.ndarray, wanted: float, rows: np.ndarray, least: int) -> np.ndarray:
    """Which cells a query visits, given its inner products with both halves' centroids.

    They hold ``wanted`` distinct vectors, counted by ``sizes``, and ``least`` vectors with copies, counted by ``rows``.

    Pairs of centroids leave the heap by falling sum; a pair enters it once
    both pairs before it have left, so only the border of the visited pairs is held.
    """
    a, b = np.argsort(-first, kind="stable"), np.argsort(-second, kind="stable")
    fa, sb = (-first[a]).tolist(), (-second[b]).tolist()
    held, copies = (n.reshape(len(a), len(b))[np.ix_(a, b)].tolist() for n in (sizes, rows))
    reached = [0] * (len(a) + 1)  # pairs that have left, per row
    seen = np.zeros((len(a), len(b)), bool)
    heap, total, every = [(fa[0] + sb[0], 0, 0)], 0, 0
    while heap and (total < wanted or every < least):
        _, i, j = heapq.heappop(heap)
        seen[a[i], b[j]] = True
        total += held[i][j]
        every += copies[i][j]
        reached[i] = j + 1
        if i + 1 < len(a) and reached[i + 1] == j:
            heapq.heappush(heap, (fa[i + 1] + sb[j], i + 1, j))
        if j + 1 < len(b) and (i == 0 or reached[i - 1] > j + 1):
            heapq.heappush(heap, (fa[i] + sb[j + 1], i, j + 1))
    return seen.ravel()


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Vectors of equal length, one per row."""
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def codebook_size(vectors: int) -> int:
    """Centroids a half: more for larger tables, as long as finding the cells costs less than scoring their vectors."""
    return int(np.clip(vectors**0.5 / 12, 64, 256))


class Layout:
    """Which blocks hold the vectors of each cell: ``parts[cell]`` blocks from ``first[cell]`` on."""

    def __init__(self, copies: np.ndarray, size: int) -> None:
        self.first, self.parts = np.zeros(len(copies), np.int64), np.maximum(1, -(-copies // size))
        block = held = 0
        for cell, (n, parts) in enumerate(zip(copies.tolist(), self.parts.tolist())):
            if held and held + n > size:
                block, held = block + 1, 0
            self.first[cell] = block
            block, held = block + parts - 1, held + n if parts == 1 else size
        self.blocks = block + 1
        # Cells from low[block] up to, not including, high[block].
        cells = np.arange(len(copies))
        self.low, self.high = np.full(self.blocks, len(copies)), np.zeros(self.blocks, np.int64)
        for cell in cells[self.parts > 1]:
            inside = slice(self.first[cell], self.first[cell] + self.parts[cell])
            self.low[inside], self.high[inside] = cell, cell + 1
        np.minimum.at(self.low, self.first, cells)
        np.maximum.at(self.high, self.first, cells + 1)

    def visited(self, seen: np.ndarray) -> Iterator[tuple[int, bytes]]:
        """The blocks with cells that are ``seen``, and which of their cells are, as bits."""
        before = np.concatenate([[0], np.cumsum(seen)])
        for block in np.flatnonzero(before[self.high] > before[self.low]).tolist():
            yield block, np.packbits(seen[self.low[block] : self.high[block]]).tobytes()


class Block:
    """The vectors of one block, ordered by cell."""

    def __init__(self, vectors: pa.Table, low: int) -> None:
        cells = vectors.column("cell").to_numpy() - low
        order = np.argsort(cells, kind="stable")
        self.ids, self.x = vectors.column("id").to_numpy()[order], matrix(vectors.column("vector"))[order]
        self.cells, starts = np.unique(cells[order], return_index=True)
        self.edges = np.append(starts, len(order)).tolist()

    def best(self, queries: pa.Table | pa.RecordBatch, k: int) -> Iterator[pa.RecordBatch]:
        """The ``k`` best vectors for each query among the cells that it visits."""
        for start in range(0, len(queries), _STEP):
            some = queries.slice(start, _STEP)
            q, own = matrix(some.column("vector")), some.column("id").to_numpy()
            visits = np.array([np.unpackbits(np.frombuffer(v, np.uint8)) for v in some.column("visits").to_pylist()], bool)
            scores = np.full((len(q), len(self.ids)), -np.inf)
            for cell, a, b in zip(self.cells.tolist(), self.edges, self.edges[1:]):
                who = np.flatnonzero(visits[:, cell])
                scores[who, a:b] = q[who] @ self.x[a:b].T
            scores[own[:, None] == self.ids] = -np.inf
            last = max(0, len(self.ids) - k)
            found = []
            for i, bound in enumerate(np.partition(scores, last, axis=1)[:, last]):
                at = np.flatnonzero((scores[i] >= bound - 1e-9 * abs(bound)) if bound > -np.inf else scores[i] > -np.inf)
                exact = (self.x[at] * q[i]).sum(axis=1)  # equal vectors get equal scores
                top = np.lexsort((self.ids[at], -exact))[:k]
                found.append((np.full(len(top), own[i]), self.ids[at][top], exact[top]))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], ["query_id", "id", "score"])


def neighbours(
    vectors: DataFrame, is_query: Column, k: int = 20, centroids: int | None = None, share: float = 0.5, id: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``id`` and ``score`` of the ``k`` nearest found for each query.

    Queries are the rows for which ``is_query`` holds; a row is never its own
    neighbour, and equal scores go by the smaller id. Vectors that are NULL,
    empty or zero, or that hold NULL or non-finite components, take no part, nor do rows
    without an id; all others must have the same length. An empty table gives
    no rows.
    """
    usable_rows = vectors.where(usable(vector) & F.col(id).isNotNull()).select(
        F.col(id).cast("long").alias("id"), F.col(vector).alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks")
    )
    total, asked = usable_rows.agg(F.count(F.lit(1)), F.count_if("asks")).first()
    sample = usable_rows.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("vector").toArrow().column("vector")
    points = matrix(sample) if total else np.zeros((0, 2))
    half = (points.shape[1] + 1) // 2
    size = centroids or codebook_size(total)
    books = [train(p, size) if len(p) else np.zeros((1, p.shape[1])) for p in (points[:, :half], points[:, half:])]

    def cells(batch: pa.RecordBatch) -> np.ndarray:
        x = matrix(batch.column("vector"))
        return nearest(x[:, :half], books[0]) * len(books[1]) + nearest(x[:, half:], books[1])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                yield pa.RecordBatch.from_arrays([pa.array(cells(batch), pa.int32()), batch.column("value")], ["cell", "value"])

    sizes, copies = np.zeros((2, len(books[0]) * len(books[1])), np.int64)
    placed = usable_rows.select("vector", F.xxhash64("vector").alias("value")).mapInArrow(place, "cell int, value long")
    distinct = placed.groupBy("cell", "value").agg(F.count(F.lit(1)).alias("n"))
    for cell, different, n in distinct.groupBy("cell").agg(F.count(F.lit(1)), F.sum("n")).collect():  # one row per cell
        sizes[cell], copies[cell] = different, n
    # Small tables are cut finer, so that every core gets a block.
    cores = vectors.sparkSession.sparkContext.defaultParallelism
    layout = Layout(copies, min(VECTORS, max(1024, total // (2 * cores))))
    streams = -(-asked // QUERIES) or 1

    kind = usable_rows.schema["vector"].dataType.simpleString()
    schema = f"block int, asks boolean, id long, vector {kind}, cell int, visits binary"
    names = ["block", "asks", "id", "vector", "cell", "visits"]

    def store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                cell, n = cells(batch), len(batch)
                block = layout.first[cell] + batch.column("spread").to_numpy() % layout.parts[cell]
                filled = [pa.array(block, pa.int32()), pa.array(np.zeros(n, bool)), batch.column("id"), batch.column("vector")]
                yield pa.RecordBatch.from_arrays([*filled, pa.array(cell, pa.int32()), pa.nulls(n, pa.binary())], names)

    def traverse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in (whole.slice(i, _STEP) for i in range(0, len(whole), _STEP)):
                x = matrix(batch.column("vector"))
                first, second = x[:, :half] @ books[0].T, x[:, half:] @ books[1].T
                visits = [
                    (i, *found)
                    for i, (a, b) in enumerate(zip(first, second))
                    for found in layout.visited(visit(a, b, sizes, share * sizes.sum(), copies, k + 1))
                ]
                query, block, bits = zip(*visits)
                own, n = batch.take(pa.array(query)), len(visits)
                filled = [pa.array(block, pa.int32()), pa.array(np.ones(n, bool)), own.column("id"), own.column("vector")]
                yield pa.RecordBatch.from_arrays([*filled, pa.nulls(n, pa.int32()), pa.array(bits, pa.binary())], names)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, held, block = None, [], None
        for batch in batches:
            keys = np.stack([batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in ("block", "stream", "asks")])
            edges = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1).tolist(), len(batch)]
            for a, b in zip(edges, edges[1:]):
                if a == b:
                    continue
                *own, asks = keys[:, a].tolist()
                if own != group:
                    group, held, block = own, [], None
                if not asks:
                    held.append(batch.slice(a, b - a))
                elif held or block:
                    if block is None:
                        block, held = Block(pa.Table.from_batches(held), int(layout.low[own[0]])), []
                    yield from block.best(batch.slice(a, b - a), k)

    spread = F.pmod(F.xxhash64("id"), F.lit(1 << 30))
    entries = usable_rows.select("id", "vector", spread.alias("spread")).mapInArrow(store, schema)
    entries = entries.withColumn("stream", F.explode(F.sequence(F.lit(0), F.lit(streams - 1))))
    queries = usable_rows.where("asks").select("id", "vector").mapInArrow(traverse, schema)
    queries = queries.withColumn("stream", F.pmod(F.xxhash64("id"), F.lit(streams)).cast("int"))
    # A block's vectors come before its queries.
    met = entries.union(queries).repartition(layout.blocks * streams, "block", "stream").sortWithinPartitions("block", "stream", "asks")
    found = met.mapInArrow(search, "query_id long, id long, score double")
    order = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", order).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
