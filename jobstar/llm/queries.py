"""The operators of this package, each applied to the tables of one folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobstar.llm import bpe_codec, exact_dedup, exact_topk, language_id, mixing, multi_index, order_minhash, secret_scan, token_counts, toxicity
from jobstar.session import table_path


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def vocabulary(name: str) -> str:
    """Path of a vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stays of each set of equal texts."""
    found = exact_dedup.deduplicate(_table(spark, data_dir, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    found = multi_index.neighbours(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)
    return found.withColumnRenamed("id", "vec_id")


def best_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 vectors with the largest whole-number inner product for every hundredth vector."""
    found = exact_topk.top_k(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)
    return found.withColumnRenamed("id", "vec_id")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of every document and the text they decode to, as digests."""
    tokens = bpe_codec.read_ranks(vocabulary("byte_bpe_multi_50k.tiktoken"))
    return bpe_codec.round_trip(_table(spark, data_dir, "documents"), tokens)


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near-duplicates that each document is in."""
    return order_minhash.near_duplicates(_table(spark, data_dir, "documents"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 512 tokens."""
    return token_counts.count_tokens(_table(spark, data_dir, "documents"), vocabulary("byte_bpe_50k.json"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learnt from those that are not held out."""
    docs = _table(spark, data_dir, "documents").withColumn("held_out", language_id.held_out())
    profiles = language_id.learn(docs.where(~F.col("held_out") & F.col("doc_id").isNotNull()))
    return language_id.identify(docs, profiles, keep=("doc_id", "held_out"))


def cycled_weights(docs: DataFrame) -> DataFrame:
    """Sources by code point, NULL last, with the weights 3, 1 and 2 in turn."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return docs.select("source").distinct().withColumn("weight", F.element_at(F.array(*map(F.lit, (3, 1, 2))), F.pmod(place, F.lit(3)) + 1))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of 150% of the corpus takes."""
    docs = _table(spark, data_dir, "documents")
    mix = mixing.mix_sources(docs.select("doc_id", "source", "text"), cycled_weights(docs))
    return mix.select("row.doc_id", "size", "source_size", "target", (F.col("size") * F.col("repeats")).alias("taken"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds credentials or random-looking strings."""
    return secret_scan.scan(_table(spark, data_dir, "documents"))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from labelled ones that are not held out."""
    docs = _table(spark, data_dir, "documents").withColumn("held_out", language_id.held_out())
    weights = toxicity.train(docs, _table(spark, data_dir, "labels").where(~language_id.held_out()))
    scored = toxicity.score(docs, weights, keep=("doc_id", "held_out"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
