"""Readers for monthly trip files: CSV (plain or gzip) and Parquet.

Every reader tags each row with the base name of the file it came from
(``source_file``), taken from Spark's hidden ``_metadata`` column at the scan,
so many months can be read in one job and still be told apart.

Gzip files cannot be split, so each is read by one task; reading many months
together keeps all executors busy, and a repartition after the read spreads
one large month over many tasks.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Hashable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from meterflow.feeds import SOURCE_FILE, FeedSpec
from meterflow.functions.casting import typed_column

#: Files whose header or footer is looked at together.
FILES_AT_ONCE = 16


def by_layout(paths: list[str], layout: Callable[[str], Hashable]) -> dict[Hashable, list[str]]:
    """``paths`` grouped by their ``layout``, for which only a header or footer of each is read."""
    with ThreadPoolExecutor(FILES_AT_ONCE) as pool:
        layouts = list(pool.map(layout, paths))
    groups: dict[Hashable, list[str]] = {}
    for path, found in zip(paths, layouts):
        groups.setdefault(found, []).append(path)
    return groups


def file_name_column(name_pattern: str | None) -> Column:
    """The file's name, or what the first group of ``name_pattern`` matches in its path."""
    return F.regexp_extract("_metadata.file_path", name_pattern, 1) if name_pattern else F.col("_metadata.file_name")


def present_months(spark: SparkSession, folder: str, spec: FeedSpec, months: list[str]) -> tuple[list[str], list[str]]:
    """Split ``months`` into those with a monthly file below ``folder`` and those without.

    A monthly file may be a plain file or a directory of part files named like
    the file, as Spark writes one.
    """
    names = "|".join(re.escape(spec.file_name(m)) for m in months)
    # The binaryFile source reads no content unless asked; only month names come to the driver.
    listing = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    name = F.regexp_extract("path", rf"/({names})(?:/|$)", 1)
    found = {r[0] for r in listing.select(name).distinct().collect()}
    present = [m for m in months if spec.file_name(m) in found]
    return present, [m for m in months if m not in present]


def read_csv_text(
    spark: SparkSession,
    paths: list[str],
    columns: list[str] | None = None,
    null_tokens: list[str] | None = None,
    spread: bool = False,
    name_pattern: str | None = None,
) -> DataFrame:
    """CSV files with a header, every field as text, tagged with ``source_file``.

    Only empty fields are NULL, unless ``null_tokens`` lists more texts (such
    as ``N/A``) to read as NULL. With ``columns`` the header of every file
    must name exactly those columns, in any order: files are grouped by header
    and each group is read in its own order. With ``spread`` the rows are
    rebalanced right after the read, so the typing and writing that follow run
    in many evenly sized tasks even when one large gzip file was read by a
    single task. ``source_file`` is the name of the file, or with
    ``name_pattern`` what its first group matches in the path, for files that
    are stored as folders of parts.
    """
    reader = lambda: spark.read.option("header", True).option("mode", "FAILFAST")
    tokens = null_tokens or []

    def text(c: str) -> Column:
        col = F.col(f"`{c}`").cast("string")
        return F.when(col.isin(tokens), F.lit(None).cast("string")).otherwise(col) if tokens else col

    def rows(df: DataFrame) -> DataFrame:
        return df.select(*[text(c).alias(c) for c in columns or df.columns], file_name_column(name_pattern).alias(SOURCE_FILE))

    if columns is None:
        out = rows(reader().csv(paths))
    else:
        groups = by_layout(paths, lambda path: tuple(reader().csv(path).columns) or tuple(columns))
        for header, found in groups.items():
            if sorted(header) != sorted(columns):
                raise ValueError(f"{found[0]} has the columns {list(header)} instead of {columns}")
        schemas = {header: StructType([StructField(c, StringType(), True) for c in header]) for header in groups}
        parts = [rows(reader().schema(schemas[header]).option("enforceSchema", False).csv(found)) for header, found in groups.items()]
        out = reduce(DataFrame.unionAll, parts)
    return out.hint("rebalance") if spread else out


def read_csv_inferred(spark: SparkSession, paths: list[str], sampling_ratio: float = 1.0) -> DataFrame:
    """CSV files with a header and column types inferred from the data.

    Inference scans ``sampling_ratio`` of the rows across all files (all of
    them by default) in a distributed pass, rather than a fixed first chunk.
    """
    return (
        spark.read.option("header", True)
        .option("inferSchema", True)
        .option("samplingRatio", sampling_ratio)
        .csv(paths)
        .withColumn(SOURCE_FILE, F.col("_metadata.file_name"))
    )


def read_parquet_files(spark: SparkSession, pattern: str | list[str]) -> DataFrame:
    """All Parquet files matching a wildcard (or list) as one table, tagged by file."""
    paths = [pattern] if isinstance(pattern, str) else pattern
    df = spark.read.parquet(*paths)
    if SOURCE_FILE in df.columns:
        return df
    return df.withColumn(SOURCE_FILE, F.col("_metadata.file_name"))


def read_parquet_as(spark: SparkSession, paths: list[str], schema: StructType, name_pattern: str | None = None) -> DataFrame:
    """Parquet files whose columns differ in type, order or case, as rows of ``schema`` and ``source_file``.

    Spark reads files of one schema at a time, so they are grouped by the schema in
    their footers, and each group is typed alone. A column that a file lacks is NULL. A value
    that does not fit, such as a fraction in an integer column, fails the job.
    """

    def typed(found: list[str]) -> DataFrame:
        df = spark.read.parquet(*found)
        present = {f.name.lower(): f for f in df.schema.fields}
        columns = []
        for field in schema.fields:
            own = present.get(field.name.lower())
            value = typed_column(F.col(f"`{own.name}`"), own.dataType, field.dataType, field.name) if own else F.lit(None).cast(field.dataType)
            columns.append(value.alias(field.name))
        return df.select(*columns, file_name_column(name_pattern).alias(SOURCE_FILE))

    groups = by_layout(paths, lambda path: spark.read.parquet(path).schema.simpleString())
    return reduce(DataFrame.unionAll, [typed(found) for found in groups.values()])


def monthly_paths(folder: str, spec: FeedSpec, months: list[str]) -> list[str]:
    """Paths of a feed's monthly files for ``yyyy-MM`` labels."""
    return [f"{folder.rstrip('/')}/{spec.file_name(m)}" for m in months]


def read_months(
    spark: SparkSession, folder: str, spec: FeedSpec, months: list[str], text: bool = True, spread: bool = False
) -> tuple[DataFrame | None, list[str]]:
    """Read a feed's files for ``months`` in one scan, skipping missing months.

    Returns the rows (``None`` when no month is present) and the list of
    months whose file is missing, so the caller can report the gaps.
    """
    present, missing_months = present_months(spark, folder, spec, months)
    if not present:
        return None, missing_months
    paths = monthly_paths(folder, spec, present)
    name = "(" + re.escape(spec.file_prefix) + r"\d{4}-\d{2}" + re.escape(spec.file_suffix) + ")"
    if spec.file_suffix.endswith(".parquet"):
        return read_parquet_as(spark, paths, spec.schema, name), missing_months
    return read_csv_text(spark, paths, spec.columns if text else None, spread=spread, name_pattern=name), missing_months
