"""Prepare a text corpus for training: judge it, remove what repeats, and pack the rest.

``run(spark, data_dir)`` reads ``documents`` and ``labels`` from a folder and applies the stages
in order.  Each stage works on what the one before it kept, and its result is stored on
shared storage before the next one starts.  All stages but the last return the columns of
``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.llm import line_quality, minhash, packing, quality_rules, suffixes
from airshed.llm.arrays import stored


def _only(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` named in ``ids``; a row without an id belongs to those without one."""
    ids = ids.select(F.col("doc_id").alias("_chosen")).distinct()
    return docs.join(ids, docs["doc_id"].eqNullSafe(ids["_chosen"]), "left_semi")


def judge_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose lines are mostly bad, as learned from all quality labels.

    Null and empty texts are one empty line.  Rows that repeat a ``doc_id`` stay if one of them is good.
    """
    model = line_quality.learn(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return _only(docs, line_quality.score(docs, model).where(F.col("score") >= line_quality.GOOD))


def apply_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules vote out.

    Null and empty texts have too few words and go.  Rows that repeat a ``doc_id`` stay if one of them does.
    """
    return _only(docs, quality_rules.judge(docs).where("kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies.

    Null and empty texts are no copies of anything and stay.  Rows that repeat a ``doc_id`` count as
    one document and stay together.
    """
    return _only(docs, minhash.near_copies(docs).where("kept"))


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 100 bytes or more that occur earlier; ``n_chars`` follows the text.

    A character that is cut in part goes as a whole.  Null and empty texts, rows without a
    ``doc_id`` and texts without repeats stay as they are.  Rows that repeat a ``doc_id`` get the same
    text.
    """
    cut = suffixes.remove_repeats(docs, whole=True).where("size(removed) > 0").select(
        F.col("doc_id").alias("_cut"), F.col("kept").cast("string").alias("_rest")
    ).dropDuplicates(["_cut"])
    out = docs.join(cut, docs["doc_id"] == cut["_cut"], "left").withColumn("text", F.when(F.col("_cut").isNull(), F.col("text")).otherwise(F.col("_rest")))
    return out.withColumn("n_chars", F.when(F.col("_cut").isNull(), F.col("n_chars")).otherwise(F.length("text"))).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into training sequences.

    A null or empty text is packed as its end mark alone, and repeated rows as often as they occur.
    """
    return packing.pack_documents(docs)


STAGES = [
    ("quality classifier", judge_lines),
    ("quality rules", apply_rules),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeats),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), "corpus")
    return docs
