"""Table operations in the session catalog, stored as Parquet.

These wrap the catalog statements a loading pipeline needs, each with the
care Spark requires to make them safe to rerun:

* inserts bind columns by *name* (a positional insert silently swaps columns
  when two files order them differently);
* replacing some partitions of a table uses *dynamic* partition overwrite, so
  every other partition survives;
* rewriting rows that the same job reads first cuts the lineage with a
  reliable ``checkpoint()`` in the shared checkpoint folder;
* tables over files (external tables) are dropped without deleting files.
"""

from __future__ import annotations

from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meterflow.config import shared_root, work_dir
from meterflow.functions.timeparts import calendar_day
from meterflow.operators.filters import day_span, time_closed


def quote(name: str) -> str:
    """Backtick-quote each part of a possibly qualified table name."""
    return ".".join(f"`{p}`" for p in name.split("."))


@contextmanager
def session_conf(spark: SparkSession, settings: dict[str, str]):
    """Temporarily set session settings, restoring earlier values after."""
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        yield
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def create_external_table(
    spark: SparkSession, name: str, location: str, fmt: str = "parquet", schema: StructType | None = None
) -> DataFrame:
    """Create or replace a table over existing files, without copying them.

    ``location`` may hold wildcards. Dropping or replacing the table never
    deletes the files. With ``schema`` the table is declared with it and no
    file footer has to be read to infer one.
    """
    columns = ""
    if schema is not None:
        columns = " (" + ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields) + ")"
    spark.sql(f"DROP TABLE IF EXISTS {quote(name)}")
    spark.sql(f"CREATE TABLE {quote(name)}{columns} USING {fmt} OPTIONS (path '{location}')")
    return spark.table(name)


def replace_table(df: DataFrame, name: str) -> DataFrame:
    """Materialize ``df`` as the managed table ``name``, replacing any earlier version in one step.

    The new version is written to a folder of its own, and the table then switches to it,
    so a write that fails leaves the old version in place and readers always
    see one whole version; ``df`` may read the table itself. Only where the columns change
    is the table declared anew, after the write. Files of the version before stay, for readers under way.
    """
    spark = df.sparkSession
    if not spark.catalog.tableExists(name):
        df.write.format("parquet").saveAsTable(name)
        return spark.table(name)
    folder = work_dir(spark, f"{name}_version")
    df.write.parquet(folder)
    if spark.table(name).schema.simpleString() == df.schema.simpleString():
        spark.sql(f"ALTER TABLE {quote(name)} SET LOCATION '{folder}'")
        return spark.table(name)
    return create_external_table(spark, name, folder, schema=df.schema)


def create_table_if_absent(
    spark: SparkSession, name: str, schema: StructType, partition_by: list[str] | None = None
) -> DataFrame:
    """Declare a typed Parquet table unless one of that name exists.

    An existing table, its schema and its rows are left untouched.
    """
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    parts = f" PARTITIONED BY ({', '.join(f'`{p}`' for p in partition_by)})" if partition_by else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {quote(name)} ({ddl}) USING parquet{parts}")
    return spark.table(name)


def read_in_order(spark: SparkSession, name: str, columns: list[str]) -> DataFrame:
    """A table's rows with columns in ``columns`` order.

    Spark keeps partition columns last in a table's schema; readers select
    them back into the declared position.
    """
    return spark.table(name).select(*[F.col(f"`{c}`") for c in columns])


def insert_by_name(df: DataFrame, name: str) -> None:
    """Append ``df`` to table ``name``, binding columns by name; repeats are kept."""
    target = df.sparkSession.table(name).columns
    missing = set(target) - set(df.columns)
    if missing:
        raise ValueError(f"rows lack columns {sorted(missing)} of {name}")
    df.select(*[F.col(f"`{c}`") for c in target]).write.insertInto(name, overwrite=False)


def overwrite_partitions(df: DataFrame, name: str) -> None:
    """Replace exactly the partitions of ``name`` that ``df`` holds rows for.

    Dynamic partition overwrite: partitions absent from ``df`` keep their
    rows, so reloading one month never touches the others. Columns bind by
    name.
    """
    spark = df.sparkSession
    target = spark.table(name).columns
    ordered = df.select(*[F.col(f"`{c}`") for c in target])
    with session_conf(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        ordered.write.insertInto(name, overwrite=True)


def reliable_copy(df: DataFrame) -> DataFrame:
    """``df`` with its lineage cut by a checkpoint in the shared checkpoint folder.

    Needed before overwriting data the same plan reads; the checkpoint
    survives the loss of any executor.
    """
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_root(df.sparkSession) + "/checkpoints")
    return df.checkpoint(eager=True)


#: Name of the day column a day-partitioned table is split by.
DAY_PARTITION = "partition_day"


def write_day_partitioned(
    df: DataFrame,
    name: str,
    day_source: str,
    cluster_by: list[str],
) -> DataFrame:
    """Rewrite ``df`` as table ``name`` partitioned by the calendar day of ``day_source``.

    Rows are shuffled by day with a ``rebalance`` hint: adaptive execution
    then cuts the shuffle into tasks of the advisory size, splitting a hot day
    over several tasks and merging quiet days, so output files come out evenly
    sized whatever the skew. Each task sorts its rows by day and the cluster
    columns, so every file holds rows clustered by those columns and Parquet
    min/max statistics can skip row groups.
    """
    spark = df.sparkSession
    with_day = df.withColumn(DAY_PARTITION, calendar_day(F.col(day_source)))
    laid_out = with_day.hint("rebalance", DAY_PARTITION).sortWithinPartitions(DAY_PARTITION, *cluster_by)
    laid_out.write.mode("overwrite").format("parquet").partitionBy(DAY_PARTITION).saveAsTable(name)
    return read_day_partitioned(spark, name, df.columns)


def read_day_partitioned(spark: SparkSession, name: str, columns: list[str]) -> DataFrame:
    """A day-partitioned table read back with its original columns only."""
    return read_in_order(spark, name, columns)


def closed_range_on_day_table(
    spark: SparkSession, name: str, columns: list[str], ts_column: str, start: str, end: str
) -> DataFrame:
    """Rows of a day-partitioned table with ``start <= ts_column <= end``.

    The timestamp predicate alone does not prune partitions; the added
    predicate on the day column restricts the scan to the days the range
    touches, and the timestamp predicate keeps the answer exact.
    """
    t = spark.table(name)
    picked = t.where(day_span(DAY_PARTITION, start, end) & time_closed(ts_column, start, end))
    return picked.select(*[F.col(f"`{c}`") for c in columns])


def merge_upsert(target: DataFrame, staged: DataFrame, keys: list[str]) -> DataFrame:
    """Target rows updated from ``staged`` by key, with new staged rows inserted.

    Every matched target row is replaced by its staged row (all columns);
    staged rows with no match are added; target rows without a staged match
    stay. NULL keys never match, so such staged rows are inserted. The caller
    must supply keys unique on both sides: a key repeated in ``staged`` fails.
    """
    all_keys = reduce(lambda a, b: a & b, [F.col(f"`{k}`").isNotNull() for k in keys])
    repeated = staged.where(all_keys).groupBy(*keys).count().where(F.col("count") > 1).limit(1).collect()
    if repeated:
        raise ValueError(f"staged rows repeat key {tuple(repeated[0])[:-1]}")
    probe = staged.select(*[F.col(f"`{k}`").alias(f"__k{i}") for i, k in enumerate(keys)])
    cond = reduce(lambda a, b: a & b, [target[k] == probe[f"__k{i}"] for i, k in enumerate(keys)])
    kept = target.join(probe, on=cond, how="left_anti")
    return kept.unionByName(staged.select(*target.columns))


def partition_values(rows: DataFrame, column: str) -> set:
    """The partitions ``column`` takes in ``rows``; never more than the table has directories."""
    return {r[0] for r in rows.select(column).distinct().collect()}


def in_partitions(column: str, values: set) -> Column:
    """Predicate for rows in ``values``, listed literally so that Spark does not read the other partitions."""
    listed = F.col(column).isin([v for v in values if v is not None])
    return listed | F.col(column).isNull() if None in values else listed


def upsert_into(spark: SparkSession, name: str, staged: DataFrame, keys: list[str], partition_by: str | None = None) -> None:
    """Upsert ``staged`` into table ``name`` by ``keys`` and write the result back.

    With ``partition_by``, only the partitions that hold a staged key now or
    will hold it are read, merged and replaced; all others are left alone. A partition
    that the merge empties is dropped. The merged rows are checkpointed first,
    because the write replaces files the merge reads. An upsert that breaks off can be repeated.
    """
    target = spark.table(name)
    if not partition_by:
        merged = reliable_copy(merge_upsert(target, staged, keys))
        merged.select(*target.columns).write.insertInto(name, overwrite=True)
        return
    current = partition_values(target.join(staged.select(*keys), keys, "left_semi"), partition_by)
    touched = current | partition_values(staged, partition_by)
    merged = reliable_copy(merge_upsert(target.where(in_partitions(partition_by, touched)), staged, keys))
    overwrite_partitions(merged, name)
    for value in current - partition_values(merged, partition_by):
        text = "null" if value is None else "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"
        spark.sql(f"ALTER TABLE {quote(name)} DROP IF EXISTS PARTITION (`{partition_by}` = {text})")


def describe_database(spark: SparkSession, database: str) -> DataFrame:
    """One row per (table, column) of a database: SQL type and the table's rows.

    Table and column names come from the catalog; row counts are computed by
    Spark, one count job per table.
    """
    rows = []
    for table in spark.catalog.listTables(database):
        if table.isTemporary:
            continue
        full = f"{database}.{table.name}"
        count = spark.table(full).count()
        for field in spark.table(full).schema.fields:
            rows.append((table.name, field.name, field.dataType.simpleString(), count))
    return spark.createDataFrame(rows, "table_name string, column_name string, data_type string, row_count bigint")
