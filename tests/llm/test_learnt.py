"""Language, toxicity and neighbours: what is learnt holds on rows that were not seen."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from jobstar.llm import language_id, multi_index, toxicity


def test_languages_of_held_out_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").withColumn("out", language_id.held_out())
    found = language_id.identify(docs, language_id.learn(docs.where("not out")), keep=("lang", "out"))
    assert found.where("out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95


def test_texts_without_letters_have_no_language(documents):
    docs = documents([(1, "the cat", "en"), (2, "le chat", "fr"), (3, None), (4, "12 ?!"), (5, "the")])
    profiles = language_id.learn(docs)
    got = {r["doc_id"]: r["lang_pred"] for r in language_id.identify(docs, profiles).collect()}
    assert got == {1: "en", 2: "fr", 3: "und", 4: "und", 5: "en"}
    assert {r["lang_pred"] for r in language_id.identify(docs, {}).collect()} == {"und"}


@pytest.fixture
def labelled(spark, documents):
    """Made-up sentences where insults mark the toxic ones, and most of those also mention one group."""
    rng = random.Random(2)
    filler = ["meeting", "garden", "train", "music", "winter", "paper", "window", "river"]
    rows, labels = [(9999, None)], [(9999, 1), (8888, 0), (None, 1)]
    for i in range(400):
        words = rng.sample(filler, 5) + (["awful", "liar"] if i % 2 else ["kind"]) + (["women"] if i % 2 and i % 10 else [])
        rows.append((i, " ".join(words)))
        labels.append((i, i % 2))
    return documents(rows), spark.createDataFrame(labels, "doc_id long, toxic int")


def test_neutral_mentions_of_a_group_are_not_flagged(labelled, documents):
    docs, labels = labelled
    probe = documents([(1, "women music garden"), (2, "awful liar train"), (3, ""), (4, None)])
    read = lambda penalty: {r["doc_id"]: r["score"] for r in toxicity.score(probe, toxicity.train(docs, labels, penalty=penalty)).collect()}
    plain, fair = read(0.0), read(10.0)
    assert fair[1] < 0.5 < fair[2] and fair[1] < plain[1]
    assert fair[3] == fair[4] and all(0 <= s <= 1 for s in fair.values())


def test_without_labels_nothing_is_rejected(labelled):
    docs, labels = labelled
    kept = toxicity.without_toxic(docs, toxicity.train(docs, labels.limit(0)))
    assert kept.columns == docs.columns and kept.count() == docs.count()


def test_neighbours_are_found_among_copies_and_in_small_tables(spark):
    rng = np.random.default_rng(8)
    read = lambda x: spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    few = multi_index.neighbours(read(rng.normal(size=(25, 16))), F.lit(True))
    assert few.count() == 25 * 20
    vectors = rng.normal(size=(1500, 16))
    vectors[1000:] = vectors[7]
    found = {(r["query_id"], r["id"]) for r in multi_index.neighbours(read(vectors), F.col("vec_id") % 10 == 0).collect()}
    hits = []
    for q in range(0, 1000, 10):
        scores = (vectors * vectors[q]).sum(axis=1)
        want = sorted((i for i in range(1500) if i != q), key=lambda i: (-scores[i], i))[:20]
        hits += [(q, i) in found for i in want]
    assert np.mean(hits) >= 0.9


def test_neighbours_equal_brute_force_where_all_cells_are_visited(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(300, 6)).round(3)
    vectors[100:130] = vectors[100]  # equal vectors go by their ids
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(900, None), (901, [0.0] * 6), (902, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (903, [float("nan")] * 6), (None, [1.0] * 6)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = multi_index.neighbours(df, F.col("vec_id") % 20 == 0, k=5, centroids=4, share=1.0).orderBy("query_id", "rank").collect()
    for q in range(0, 300, 20):
        scores = (vectors * vectors[q]).sum(axis=1)
        want = sorted((i for i in range(300) if i != q), key=lambda i: (-scores[i], i))[:5]
        assert [r["id"] for r in got if r["query_id"] == q] == want
    assert multi_index.neighbours(df.limit(0), F.lit(True)).count() == 0


def test_blocks_hold_whole_cells_or_parts_of_one_large_cell():
    copies = np.array([3, 0, 5, 25, 4, 4, 4])
    layout = multi_index.Layout(copies, 10)
    assert layout.parts.tolist() == [1, 1, 1, 3, 1, 1, 1]
    held = np.zeros(layout.blocks)
    for n, first, parts in zip(copies, layout.first, layout.parts):
        held[first : first + parts] += n / parts
    assert round(held.sum(), 6) == copies.sum() and held.max() <= 10
    only = lambda *cells: [block for block, _ in layout.visited(np.isin(np.arange(7), cells))]
    assert only(3) == list(range(layout.first[3], layout.first[3] + 3))
    assert only(0, 2) == [0] and only(6) == [layout.blocks - 1] and only() == []
