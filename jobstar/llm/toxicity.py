"""A toxicity classifier with counterfactual regularisation.

A logistic regression on the words and word stems that a text holds. Labelled
texts that mention a group of people are paired with a copy in which the group
is swapped for another, and training penalises every change of the score
between the two. So the classifier cannot lean on the mere mention of a group,
and neutral sentences about one stay unflagged.

The classifier is fitted on a bounded sample of labelled texts (``per_class``
of each class, those with the smallest hashes of their ids). Its features are
the words whose frequencies differ most clearly between the classes in that
sample. Scoring is one map over all texts.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobstar.llm.blocks import map_texts, text_blocks

FEATURES = 2000
STEMS = (4, 5, 6)  # letters of the word beginnings that count as features of their own
# Words for groups of people; those of one line can stand for each other.
IDENTITIES = (
    "women men girls boys",
    "woman man girl boy",
    "muslims christians jews hindus buddhists atheists",
    "muslim christian jewish hindu buddhist atheist",
    "black white asian latino arab",
    "gay lesbian straight bisexual transgender",
    "immigrants refugees natives foreigners",
    "femmes hommes filles garçons",
    "musulmans chrétiens juifs athées",
    "frauen männer mädchen jungen",
    "muslime christen juden atheisten",
    "mujeres hombres niñas niños",
    "musulmanes cristianos judíos ateos",
)
SWAP = {w: line.split()[(i + 1) % len(line.split())] for line in IDENTITIES for i, w in enumerate(line.split())}


def words(text: str) -> set[str]:
    return set(re.findall(r"\w+", text.lower()))


def features(held: set[str]) -> set[str]:
    """A text's words, and the beginnings of its longer words (marked with a hyphen)."""
    return held | {f"{w[:n]}-" for w in held for n in STEMS if len(w) > n}


def class_counts(sample: DataFrame) -> DataFrame:
    """Texts of each class that hold each feature: ``feature``, ``toxic``, ``clean``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_blocks(batches, "text"):
            sums = Counter(), Counter()
            for label, text in zip(batch.column("toxic").to_pylist(), texts):
                sums[label].update(features(words(text)))
            names = list(sums[0] | sums[1])
            yield pa.RecordBatch.from_arrays(
                [pa.array(names, pa.string()), *(pa.array([sums[i][n] for n in names], pa.int64()) for i in (1, 0))], ["feature", "toxic", "clean"]
            )

    parts = sample.select("text", "toxic").mapInArrow(count, "feature string, toxic long, clean long")
    return parts.groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def telling(counts: DataFrame, toxic: int, clean: int) -> list[str]:
    """The features whose log-odds differ most between the classes, in standard errors."""
    a, b = F.col("toxic") + 0.5, F.col("clean") + 0.5
    odds = F.log(a / (toxic + 1 - a)) - F.log(b / (clean + 1 - b))
    clear = F.abs(odds) / F.sqrt(1 / a + 1 / b)
    # A feature of one or two texts tells nothing about others.
    rows = counts.where(F.col("toxic") + F.col("clean") > 2).where(clear > 2).orderBy(F.desc(clear), "feature").limit(FEATURES)
    return [r["feature"] for r in rows.select("feature").collect()]


def fit(held: list[np.ndarray], swapped: list[np.ndarray], labels: np.ndarray, size: int, penalty: float, rounds: int = 400) -> np.ndarray:
    """Weights of ``size`` features and the bias, by gradient descent with momentum.

    ``held`` and ``swapped`` list the features of each text and of its
    counterfactual copy. The loss is the classes' balanced log loss, a small
    ridge, and ``penalty`` times the mean squared change of the scores.
    """
    flat, other = np.concatenate(held), np.concatenate(swapped)
    row, other_row = (np.repeat(np.arange(len(labels)), [len(x) for x in part]) for part in (held, swapped))
    balance = np.where(labels == 1, 0.5 / max(1, labels.sum()), 0.5 / max(1, (1 - labels).sum()))
    changed = [np.setxor1d(a, b) for a, b in zip(held, swapped) if not np.array_equal(a, b)]
    pairs = max(1, len(changed))
    weights, bias, speed, bias_speed = np.zeros(size), 0.0, np.zeros(size), 0.0
    # Rarer features take larger steps, those that the penalty holds back smaller ones.
    held_back = np.bincount(np.concatenate([*changed, np.zeros(0, np.int64)]).astype(np.int64), minlength=size) / pairs
    scale = np.sqrt(np.bincount(flat, balance[row], size) + 1e-3) + 20 * penalty * held_back
    for _ in range(rounds):
        sums = np.bincount(row, weights[flat], len(labels))
        change = sums - np.bincount(other_row, weights[other], len(labels))
        error = balance * (1 / (1 + np.exp(-np.clip(sums + bias, -30, 30))) - labels)
        slope = np.bincount(flat, error[row], size) + 1e-5 * weights
        drift = 2 * penalty * change / pairs
        slope += np.bincount(flat, drift[row], size) - np.bincount(other, drift[other_row], size)
        speed, bias_speed = 0.9 * speed - 0.3 * slope / scale, 0.9 * bias_speed - 0.3 * error.sum()
        weights, bias = weights + speed, bias + bias_speed
    return np.append(weights, bias)


def train(docs: DataFrame, labels: DataFrame, per_class: int = 10_000, penalty: float = 0.1) -> dict[str, float]:
    """Weights by feature, and the bias under the empty string.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1); rows with neither are left
    out. Without labelled texts of both classes every score is 0.5 at most.
    """
    known = labels.where("toxic in (0, 1) and doc_id is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    picked = [known.where(F.col("toxic") == i).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for i in (0, 1)]
    # At most twice per_class short rows.
    sample = docs.select("doc_id", "text").join(F.broadcast(picked[0].union(picked[1])), "doc_id")
    sizes = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return {"": -1.0}
    names = [*dict.fromkeys([*telling(class_counts(sample), sizes[1], sizes[0]), *features(set(SWAP))])]
    index = {n: i for i, n in enumerate(names)}

    def make():
        own = lambda held: np.array(sorted(index[f] for f in features(held) & index.keys()), np.int32)

        def compute(texts: list[str]) -> list:
            held = [words(t) for t in texts]
            return [[own(h) for h in held], [own({SWAP.get(w, w) for w in h}) for h in held]]

        return compute

    rows = map_texts(sample, "text", make, "held array<int>, swapped array<int>", ["doc_id", "toxic"]).orderBy("doc_id").toArrow()
    held, swapped = ([np.array(x, np.int64) for x in rows.column(c).to_pylist()] for c in ("held", "swapped"))
    weights = fit(held, swapped, rows.column("toxic").to_numpy().astype(float), len(names), penalty)
    return dict(zip([*names, ""], weights.tolist()))


def score(docs: DataFrame, weights: dict[str, float], keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Columns ``keep`` and the toxicity ``score`` (0 to 1) of every whole text; NULL counts as empty."""

    def make():
        known = weights.keys() - {""}

        def compute(texts: list[str]) -> list:
            sums = np.array([weights[""] + sum(weights[f] for f in sorted(features(words(t)) & known)) for t in texts])
            return [1 / (1 + np.exp(-np.clip(sums, -30, 30)))]

        return compute

    return map_texts(docs, "text", make, "score double", list(keep))


def without_toxic(docs: DataFrame, weights: dict[str, float], bound: float = 0.5) -> DataFrame:
    """The documents whose score is below ``bound``, with all their columns."""
    rows = docs.select(F.struct(*docs.columns).alias("row"), "text")
    return score(rows, weights, keep=("row",)).where(F.col("score") < bound).select("row.*")
