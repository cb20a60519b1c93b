"""Reading text tables, storing intermediate results, and joining results back to rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.config import work_dir


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


#: Whether Spark removes the shuffle files of a job when it ends.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written as Parquet to the shared folder and read back.

    This cuts the lineage: what follows survives a lost executor without
    computing ``df`` again, and several readers share one computation. The
    shuffle files behind ``df`` are then of no more use and go at once.
    """
    spark = df.sparkSession
    folder = work_dir(spark, job)
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(folder, compression="zstd")
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(folder)


def text_hash() -> Column:
    """Tells apart rows that share a ``doc_id``; rows equal in both are one document."""
    return F.xxhash64(F.coalesce("text", F.lit("")), F.col("text").isNull())


def attach(docs: DataFrame, found: DataFrame, *columns: str) -> DataFrame:
    """``docs`` (with ``doc_id``, ``text_hash``) and ``columns`` of ``found``, null where it has no row.

    ``found`` has at most one row for each ``doc_id`` and ``text_hash``. Null ids match null ids.
    """
    right = found.select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), *columns)
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash"))
    return docs.join(right, same, "left").drop("_id", "_hash")
