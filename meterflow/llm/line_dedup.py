"""Remove passages of lines that appeared before, in the same document or another.

Every three consecutive lines form a window. Windows are compared over the
whole corpus; the first occurrence, by ``doc_id`` and then by position, stays.
The lines that later occurrences cover are merged and removed, but for those that
also belong to the first occurrence of another window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.llm.tables import attach, read_table, stored, text_hash

WINDOW_LINES = 3


def _lines_of(text: str) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def repeated_windows(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text_hash`` and the line numbers where repeated windows begin: ``later`` occurrences, and ``firsts``.

    Windows without a word are ignored. Groups of equal windows are reduced to
    their first occurrence before any shuffle, so frequent lines stay cheap.
    """
    lines = docs.select("doc_id", text_hash().alias("text_hash"), _lines_of("text").alias("lines"))
    window = lambda i: [F.get("lines", i + k) for k in range(WINDOW_LINES)]
    hashed = F.transform(
        F.sequence(F.lit(0), F.size("lines") - WINDOW_LINES),
        lambda i: F.struct(
            i.alias("start"),
            F.when(F.concat(*window(i)).rlike(r"[^\x20\x09-\x0D]"), F.xxhash64(*window(i))).alias("key"),
            F.hash(*window(i)).alias("check"),
        ),
    )
    windows = stored(
        lines.where(F.size("lines") >= WINDOW_LINES)
        .select("doc_id", "text_hash", F.inline(hashed))
        .where("key is not null"),
        "line_windows",
    )
    place = F.struct("doc_id", "text_hash", "start")
    firsts = windows.groupBy("key", "check").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    found = windows.join(firsts, ["key", "check"]).withColumn("is_first", place.eqNullSafe(F.col("first")))
    starts = [F.collect_set(F.when(F.col("is_first") == wanted, F.col("start"))).alias(name) for name, wanted in [("later", False), ("firsts", True)]]
    return found.groupBy("doc_id", "text_hash").agg(*starts).where(F.size("later") > 0)


def _covered(starts: str) -> Column:
    return F.flatten(F.transform(starts, lambda s: F.sequence(s, s + WINDOW_LINES - 1)))


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """``row`` (each row of ``docs`` as it came), ``text`` without repeated passages, ``n_lines`` and ``n_removed``.

    Needs ``doc_id`` and ``text``; other columns may have any name. A null text
    stays null and counts one empty line; texts under three lines stay as they
    are. Rows equal in id and text are one document and keep the same lines.
    """
    rows = docs.select(F.struct("*").alias("row"), "doc_id", text_hash().alias("text_hash"))
    joined = attach(rows, repeated_windows(docs), "later", "firsts").select("row", F.col("row.text").alias("text"), "later", "firsts", _lines_of("row.text").alias("lines"))
    removed = F.array_except(_covered("later"), _covered("firsts"))
    numbers = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), removed)
    kept = joined.select("row", "text", "lines", F.size("lines").alias("n"), F.when(F.col("later").isNotNull(), numbers).alias("numbers"))
    return kept.select(
        "row",
        F.when(F.col("numbers").isNull(), F.col("text")).otherwise(F.array_join(F.transform("numbers", lambda i: F.get("lines", i)), "\n")).alias("text"),
        F.col("n").cast("long").alias("n_lines"),
        F.coalesce(F.col("n") - F.size("numbers"), F.lit(0)).cast("long").alias("n_removed"),
    )


def document_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text without the passages that appeared before, and how many lines went."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return remove_repeated_lines(docs).select("row.doc_id", "n_lines", "n_removed", "text")
