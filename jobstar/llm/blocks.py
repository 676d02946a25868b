"""Helpers for Arrow tasks that work on texts with numpy in blocks of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

# Text handled at once by one task; a longer single text forms its own block.
BLOCK_CHARS = 2_000_000
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_PRIME = np.uint64(0x100000001B3)


def text_blocks(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Slices of the batches with their texts (NULL as empty), each slice of bounded text size."""
    for batch in batches:
        texts = [t or "" for t in batch.column(column).to_pylist()]
        start = size = 0
        for i, t in enumerate(texts):
            if size and size + len(t) > BLOCK_CHARS:
                yield batch.slice(start, i - start), texts[start:i]
                start, size = i, 0
            size += len(t)
        if start < len(texts):
            yield batch.slice(start), texts[start:]


def map_texts(df: DataFrame, column: str, make: Callable, schema: str, keep: list[str]) -> DataFrame:
    """Columns ``keep`` and those that ``make()`` computes for each block of texts.

    ``make`` runs once per task and returns a function from a list of texts to
    a list of Arrow-compatible columns, in the order of ``schema``.
    """
    names = [f"{df.schema[c].name}" for c in keep]
    types = ", ".join(f"`{c}` {df.schema[c].dataType.simpleString()}" for c in keep)
    fields = [part.split()[0] for part in schema.split(",")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = make()
        for batch, texts in text_blocks(batches, column):
            columns = [batch.column(n) for n in names]
            yield pa.RecordBatch.from_arrays(
                [*columns, *(c if isinstance(c, pa.Array) else pa.array(c) for c in compute(texts))], [*names, *fields]
            )

    return df.select(*dict.fromkeys([*keep, column])).mapInArrow(run, f"{types}, {schema}" if types else schema)


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indices start, start + 1, ... of every range, one range after the other."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total) + np.repeat(starts - (ends - lengths), lengths)


def mix(x: np.ndarray) -> np.ndarray:
    """A well-spread 64-bit hash of 64-bit integers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all lower-cased words (runs without ASCII white space), and the words per text."""
    raw = [t.lower().encode("utf-8", "surrogatepass") for t in texts]
    data = np.frombuffer(b" ".join([b"", *raw, b""]), np.uint8)
    space = _SPACE[data]
    edge = np.flatnonzero(space[1:] != space[:-1]) + 1
    starts, ends = edge[::2], edge[1::2]
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(texts), np.int64)
    lengths = ends - starts
    powers = np.full(int(lengths.max()), _PRIME, np.uint64).cumprod()
    at = ranges(starts, lengths)
    sums = np.add.reduceat((data[at].astype(np.uint64) + np.uint64(1)) * powers[ranges(np.zeros(len(starts), np.int64), lengths)], np.cumsum(lengths) - lengths)
    # A text begins one byte after the space that ends the text before it.
    bounds = np.cumsum([1, *(len(r) + 1 for r in raw)])
    return mix(sums), np.diff(np.searchsorted(starts, bounds))
