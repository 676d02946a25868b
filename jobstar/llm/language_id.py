"""Language identification by rank-order profiles.

A profile lists the most frequent letter n-grams (one to three letters, words
padded with a space) of a language by falling frequency. A text's own profile
is compared with that of each language by the out-of-place distance: how far
each of its n-grams stands from its place there, with the largest distance for
n-grams that the language's profile lacks.

Profiles are counted over all labelled texts: each task sums up its own counts
before they are shuffled. What tasks receive to predict is a few hundred
n-grams per language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobstar.llm.blocks import map_texts, text_blocks

PROFILE = 300
_BITS = np.int64(21)  # of a code point


def letter_table() -> np.ndarray:
    """Every code point that is a letter, as itself; all others as a space."""
    return np.array([i if chr(i).isalpha() else 32 for i in range(0x110000)], np.int64)


def ngrams(text: str, letters: np.ndarray) -> np.ndarray:
    """Codes of all n-grams of a text; none if it has no letters."""
    points = letters[np.frombuffer(f" {text} ".lower().encode("utf-32-le", "surrogatepass"), np.uint32)]
    blank = points == 32
    points = points[~(blank & np.append(False, blank[:-1]))]
    if len(points) < 3:
        return np.zeros(0, np.int64)
    one, two = points[points != 32], points[:-1] | (points[1:] << _BITS)
    inner = points[1:-1] != 32
    return np.concatenate([one, two, (two[:-1] | (points[2:] << (2 * _BITS)))[inner]])


def ranked(codes: np.ndarray, n: np.ndarray) -> np.ndarray:
    """The most frequent of sorted codes, by falling count and rising code."""
    return codes[np.argsort(-n, kind="stable")[:PROFILE]]


def learn(docs: DataFrame, language: str = "lang", text: str = "text") -> dict[str, np.ndarray]:
    """Each language's profile, from all rows that name a language."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters, sums = letter_table(), {}
        for batch, texts in text_blocks(batches, text):
            own: dict[str, list[np.ndarray]] = {}
            for name, t in zip(batch.column(language).to_pylist(), texts):
                own.setdefault(name, []).append(ngrams(t, letters))
            for name, parts in own.items():
                codes, n = np.unique(np.concatenate(parts), return_counts=True)
                if name in sums:
                    both = np.concatenate([sums[name][0], codes])
                    merged, at = np.unique(both, return_inverse=True)
                    n = np.bincount(at, np.concatenate([sums[name][1], n]), len(merged)).astype(np.int64)
                    codes = merged
                sums[name] = codes, n
        for name, (codes, n) in sums.items():
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(codes), pa.string()), pa.array(codes), pa.array(n)], ["language", "code", "n"])

    rows = docs.where(F.col(language).isNotNull()).select(language, text)
    counts = rows.mapInArrow(count, "language string, code long, n long").groupBy("language", "code").agg(F.sum("n").alias("n"))
    place = F.row_number().over(Window.partitionBy("language").orderBy(F.desc("n"), "code"))
    top = counts.withColumn("place", place).where(F.col("place") <= PROFILE).orderBy("language", "place").collect()
    profiles: dict[str, list[int]] = {}
    for row in top:
        profiles.setdefault(row["language"], []).append(row["code"])
    return {name: np.array(codes, np.int64) for name, codes in profiles.items()}


def identify(
    docs: DataFrame, profiles: dict[str, np.ndarray], text: str = "text", keep: tuple[str, ...] = ("doc_id",)
) -> DataFrame:
    """Columns ``keep``, the nearest language as ``lang_pred`` and a ``score`` from 0 to 1.

    The score is 1 for a text whose n-grams stand exactly as in the language's
    profile and 0 for one that shares none of them. Texts that are NULL or have
    no letters are ``und`` with score 0, as are all texts where no language was
    learnt; languages at equal distance go by name.
    """
    names = sorted(profiles)

    def make():
        letters = letter_table()
        known = np.unique(np.concatenate([profiles[n] for n in names])) if names else np.zeros(0, np.int64)
        places = np.full((len(names), len(known) + 1), 2 * PROFILE)
        for i, name in enumerate(names):
            places[i, np.searchsorted(known, profiles[name])] = np.arange(len(profiles[name]))

        def compute(texts: list[str]) -> list:
            best, scores = [], []
            for t in texts:
                codes, n = np.unique(ngrams(t, letters), return_counts=True)
                own = ranked(codes, n)
                if not len(own) or not names:
                    best.append("und")
                    scores.append(0.0)
                    continue
                at = np.searchsorted(known, own)
                at[known[np.minimum(at, len(known) - 1)] != own] = len(known)
                apart = np.minimum(np.abs(places[:, at] - np.arange(len(own))), PROFILE).sum(axis=1)
                best.append(names[int(apart.argmin())])
                scores.append(1 - float(apart.min()) / (PROFILE * len(own)))
            return [best, scores]

        return compute

    return map_texts(docs, text, make, "lang_pred string, score double", list(keep))


def held_out(id: str = "doc_id") -> Column:
    """A fifth of all rows, by the checksum of their ids; rows without an id are not held out."""
    return F.coalesce(F.crc32(F.col(id).cast("string")) % 5 == 0, F.lit(False))
