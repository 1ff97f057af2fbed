"""Prepares a corpus for training, stage by stage.

Each stage takes the documents its predecessor kept and returns those it keeps,
with the columns of ``documents``; the last one returns token ids. Between
stages the documents are written to the session's shared folder, so that a lost
executor costs part of one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm import bpe, contamination, quality, repeats, simhash
from starloom.llm.text import tokenizer_file
from starloom.operators.staging import stage


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality.keep_good(docs)


def one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies, that with the smallest id."""
    return simhash.keep_one_of_each(docs)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without passages that an earlier one has. ``n_chars``
    follows the text."""
    cleaned = repeats.remove_repeats(docs)
    changed = {"text": F.col("text"), "n_chars": F.length("text").cast(docs.schema["n_chars"].dataType)}
    return cleaned.select(*(changed.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns))


def without_benchmark_questions(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no question of the benchmark."""
    return contamination.drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def tokenized(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, and the text that they decode to."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    encoded = bpe.encode_and_decode(docs, ["doc_id", "lang", "source"], ranks)
    return encoded.select("doc_id", "lang", "source", "ids", F.size("ids").alias("n_tokens"),
                          F.col("decoded").cast("string").alias("text"))


STAGES = [
    ("quality rules", good_quality),
    ("near copies", one_of_near_copies),
    ("repeated passages", without_repeated_passages),
    ("benchmark questions", without_benchmark_questions),
    ("tokens", tokenized),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies every stage to the documents under ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, step in STAGES:
        docs = stage(step(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
