"""From raw documents to token ids: five stages, each of which works on what the one before has kept.

``run`` writes every stage's result to the shared folder before the next stage
reads it, so a stage never repeats the work of an earlier one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.llm import bpe, decontamination, line_dedup, near_dedup, quality
from meterflow.llm.tables import read_table, stored


def _counted(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars``, where there is such a column, brought up to date with the text."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that break a quality rule."""
    return quality.keep_good_documents(docs)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove passages of lines that appeared before, and documents of which nothing is left."""
    found = line_dedup.remove_repeated_lines(docs)
    left = found.where((F.col("n_removed") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    return _counted(left.select(F.col("row").withField("text", F.col("text")).alias("row")).select("row.*"))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_dedup.keep_one_of_each_group(docs)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove passages of benchmark items, and documents that consist mostly of them."""
    return _counted(decontamination.remove_passages(docs, read_table(spark, tables_dir, "benchmark")))


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document, and the text that they decode to."""
    coded = bpe.encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return coded.select("row.doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids", "decoded")


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", keep_one_of_near_copies),
    ("decontamination", remove_benchmark_passages),
    ("tokens", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name)
    return docs
