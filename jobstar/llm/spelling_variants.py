"""Spelling variants of words, found with a bit-sliced position index.

Two words are near if one inserted, deleted or replaced letter turns one into
the other. For every position and letter, the index holds a bit set of the
words with that letter there. A word to look up is read once, letter by letter.
Machine words of 64 bits advance two sets at once: the words that agree so far,
and those that agree but for one letter; the latter has a second form for words
with a letter more, whose sets are read one position further on.

One error leaves either the first half or the second half of the shorter word
unchanged. So only words that share such a half meet in one index, and an index
is of bounded size: where more words share a half, they are dealt to blocks, and
every two blocks meet.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobstar.operators.keys import written

LETTERS = r"[A-Za-zÀ-ÿ]"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LEAST_LENGTH, LEAST_COUNT = 7, 2  # of words that are compared
TIMES = 10  # how much more frequent a form is than its variant
WORDS, CODES = 8192, 1 << 22  # most words, and about as many letters, of one index
CELLS = 1 << 17  # machine words advanced at once


def runs(docs: DataFrame, least: int = LEAST_LENGTH) -> DataFrame:
    """``doc_id`` and ``word`` for every unbroken run of at least ``least`` letters, with A-Z in lower case."""
    found = F.regexp_extract_all("text", F.lit(f"{LETTERS}{{{least},}}+"), F.lit(0))
    return docs.select("doc_id", F.explode(found).alias("word")).withColumn("word", F.translate("word", UPPER, LOWER))


def vocabulary(words: DataFrame) -> DataFrame:
    """``word`` and its number ``n`` for the words that are long and frequent enough."""
    counted = words.where(F.length("word") >= LEAST_LENGTH).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return counted.where(F.col("n") >= LEAST_COUNT)


def position_sets(codes: np.ndarray) -> list[dict[int, np.ndarray]]:
    """For every position, the bit set of the words that have a letter there, by letter."""
    bits = lambda has: np.packbits(np.append(has, np.zeros(-len(has) % 64, bool)), bitorder="little").view(np.uint64)
    return [{int(letter): bits(column == letter) for letter in np.unique(column)} for column in codes.T]


def members(sets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and word number of every bit that is set."""
    row, at = np.nonzero(sets)
    some, bit = np.nonzero(np.unpackbits(sets[row, at][:, None].view(np.uint8), axis=1, bitorder="little"))
    return row[some], at[some] * 64 + bit


def one_error(words: list[str], length: int) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of each word of ``length`` letters and of each word near it; all words have ``length`` or one letter more."""
    codes = np.zeros((len(words), length + 1), np.uint32)
    long = np.array([len(w) > length for w in words])
    for some, width in ((~long, length), (long, length + 1)):
        text = "".join(w for w, has in zip(words, some) if has)
        codes[some, :width] = np.frombuffer(text.encode("utf-32-le"), np.uint32).reshape(-1, width)
    index, asked = position_sets(codes), np.flatnonzero(~long)
    longer = np.packbits(np.append(long, np.zeros(-len(long) % 64, bool)), bitorder="little").view(np.uint64)
    none, found = np.zeros_like(longer), []
    step = max(1, CELLS // len(longer))
    for start in range(0, len(asked), step):
        some = asked[start : start + step]
        exact = np.full((len(some), len(longer)), ~np.uint64(0))
        replaced, later = np.zeros_like(exact), np.zeros_like(exact)
        for at in range(length):
            letters, of = np.unique(codes[some, at], return_inverse=True)
            here = np.stack([index[at][x] for x in letters.tolist()])[of]
            further = np.stack([index[at + 1].get(x, none) for x in letters.tolist()])[of]
            later = (later | exact) & further
            replaced = (replaced & here) | (exact & ~here)
            exact &= here
        row, near = members((replaced & ~longer) | ((later | exact) & longer))
        inside = near < len(words)
        found.append((some[row[inside]], near[inside]))
    return tuple(np.concatenate([f[i] for f in found]) if found else np.zeros(0, np.int64) for i in (0, 1))


def near_words(vocabulary: DataFrame) -> DataFrame:
    """``word``, ``near`` and the number ``near_n`` of the latter, both ways round; some pairs come twice."""
    shorter = F.explode(F.array(F.length("word"), F.length("word") - 1)).alias("length")
    half = F.floor(F.col("length") / 2).cast("int")
    # Of words with a letter more, the same ends are compared.
    ends = F.explode(F.array(F.struct(F.lit(0).alias("end"), F.substring("word", F.lit(1), half).alias("part")), F.struct(F.lit(1).alias("end"), F.right("word", half).alias("part"))))
    keyed = vocabulary.select("word", "n", shorter).select("word", "n", "length", ends.alias("e")).select("word", "n", "length", "e.*")
    most = F.greatest(F.lit(16), F.least(F.lit(WORDS), F.floor(F.lit(CODES) / F.col("length"))))
    sizes = keyed.groupBy("length", "end").agg(F.ceil(F.count(F.lit(1)) / most).alias("shares"))
    dealt = keyed.join(sizes, ["length", "end"]).withColumn("share", F.pmod(F.xxhash64("part"), F.col("shares"))).drop("part", "shares")
    place = ["length", "end", "share"]
    blocks = dealt.groupBy(*place).agg(F.ceil(F.count(F.lit(1)) / (2 * most)).alias("blocks"))
    own = F.pmod(F.xxhash64("word"), F.col("blocks"))
    met = dealt.join(blocks, place).withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    met = met.select("word", "n", *place, F.least("own", "other").alias("first"), F.greatest("own", "other").alias("second"))

    def look_up(key: tuple, group: pa.Table) -> pa.Table:
        words, n, length = group.column("word").to_pylist(), group.column("n").to_numpy(), key[0].as_py()
        a, b = one_error(words, length)
        # Words with a letter more weren't looked up themselves.
        long = np.array([len(w) > length for w in words], bool)[b]
        a, b = np.concatenate([a, b[long]]), np.concatenate([b, a[long]])
        texts = group.column("word")
        return pa.table({"word": texts.take(pa.array(a)), "near": texts.take(pa.array(b)), "near_n": pa.array(n[b])})

    return met.groupBy(*place, "first", "second").applyInArrow(look_up, "word string, near string, near_n long")


def last_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, where following ``form`` from word to word ends.

    A form is more frequent than its word, so there are no circles, and each
    round doubles the steps taken.
    """
    roots = written(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = written(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        roots = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return roots


def group_variants(words: DataFrame) -> DataFrame:
    """``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` of every distinct word.

    ``words`` has a row for every occurrence; other columns play no part. Words
    of under ``LEAST_LENGTH`` letters or ``LEAST_COUNT`` occurrences are left out,
    and so is NULL. A word's form is its most frequent near word (of equal ones,
    the first by code points), if that is at least ``TIMES`` as frequent, and NULL
    otherwise; ``root`` is where following the forms ends, the word itself if it
    has none. An empty table gives no rows.
    """
    known = written(vocabulary(words), "vocabulary")
    none = F.lit(None)
    every = near_words(known).select("word", none.cast("long").alias("n"), F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("word")).alias("near"))
    every = every.union(known.select("word", "n", none.alias("near")))
    # The letters of a word bound the number of words near it.
    sets = every.groupBy("word").agg(F.max("n").alias("n"), F.collect_set("near").alias("near"))
    best: Column = F.array_min("near")
    found = sets.select("word", "n", F.size("near").cast("long").alias("n_near"), F.when(-best["less"] >= TIMES * F.col("n"), best).alias("best"))
    found = written(found.select("word", "n", "n_near", F.col("best.word").alias("form"), (-F.col("best.less")).alias("form_n")), "forms")
    roots = last_forms(found.where(F.col("form").isNotNull()))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
