"""Lake landing and master-table loads for the monthly trip feeds.

The monthly pipeline of a feed:

1. *land*: type each monthly file and write it to the lake as Parquet under
   ``raw/``, one object per file named by the file's stem;
2. *register*: expose each landed month as an external table;
3. *consolidate*: declare the feed's master table if absent (``file_name``
   first, partitioned by it) and replace the partitions of the loaded files.

Loading several files at once is one Spark job: each file's rows form their
own master partition, and dynamic partition overwrite replaces exactly the
partitions present, so the result equals loading the files one after another.
Reloading a file replaces its rows; other files are untouched; repeated rows
are kept; rows dated outside their file's month stay under that file.

Landed objects are written by one partitioned write in which each object is
a directory ``lake_object=<stem>.parquet``; a rerun overwrites only the objects
it writes.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from meterflow.config import fresh_database, work_dir
from meterflow.feeds import FHV, FILE_NAME, GREEN, SOURCE_FILE, YELLOW, FeedSpec, months_between
from meterflow.functions.timeparts import month_of_file
from meterflow.operators.tables import (
    create_external_table,
    create_table_if_absent,
    insert_by_name,
    overwrite_partitions,
    read_in_order,
    replace_table,
)
from meterflow.plans.approx import row_identity
from meterflow.plans.trip_queries import GREEN_COLUMNS_SQL, GREEN_TYPED_CTE
from meterflow.sources.catalog import TripTables, typed_trips
from meterflow.sources.files import read_months

#: Partition column naming each landed object in the lake.
LAKE_OBJECT = "lake_object"
#: File name ending of the monthly CSV files the lake converts.
CSV_SUFFIX = ".csv.gz"


#: Endings stripped from a monthly file name to get its stem.
FILE_ENDINGS = r"(\.csv\.gz|\.csv|\.parquet)$"


def parquet_object(file_name: str) -> str:
    """``<stem>.parquet`` for a monthly file name, e.g. ``green_tripdata_2019-10.parquet``."""
    return re.sub(FILE_ENDINGS, "", file_name) + ".parquet"


def parquet_name(source_file: Column, required_suffix: str | None = None) -> Column:
    """``<stem>.parquet`` for a column of monthly file names.

    With ``required_suffix`` a name not ending in it fails the job.
    """
    if required_suffix is None:
        return F.concat(F.regexp_replace(source_file, FILE_ENDINGS, ""), F.lit(".parquet"))
    stem = F.regexp_replace(source_file, re.escape(required_suffix) + "$", "")
    ok = source_file.endswith(required_suffix)
    return F.when(ok, F.concat(stem, F.lit(".parquet"))).otherwise(
        F.raise_error(F.concat(F.lit(f"refusing a file not ending in {required_suffix}: "), source_file))
    )


def land(rows: DataFrame, raw_dir: str, required_suffix: str | None = None) -> None:
    """Write typed rows to the lake, one Parquet object per monthly file.

    ``rows`` carry ``source_file``; each file becomes the object
    ``raw_dir/lake_object=<stem>.parquet``. Only the objects written are
    replaced. No shuffle: each task writes its rows into the objects they
    belong to.
    """
    tagged = rows.withColumn(LAKE_OBJECT, parquet_name(F.col(SOURCE_FILE), required_suffix))
    (
        tagged.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(LAKE_OBJECT)
        .parquet(raw_dir)
    )


def landed_schema(spec: FeedSpec) -> StructType:
    """Schema of a landed object: the feed's typed columns and ``source_file``."""
    return StructType(list(spec.schema.fields) + [StructField(SOURCE_FILE, StringType(), True)])


def read_landed(spark: SparkSession, raw_dir: str, objects: list[str] | None = None) -> DataFrame:
    """Landed rows, optionally only those of the named objects."""
    df = spark.read.parquet(raw_dir)
    if objects is not None:
        df = df.where(F.col(LAKE_OBJECT).isin(objects))
    return df


def object_counts(df: DataFrame, column: str) -> DataFrame:
    return df.groupBy(column).agg(F.count(F.lit(1)).alias("n"))


# --- publish and verify -------------------------------------------------------


def publish_verified(rows: DataFrame, lake_dir: str) -> DataFrame:
    """Write each monthly file's rows to the lake and verify them by reading back.

    Returns one row per file: rows written (counted from the input), rows
    read back from its lake object, and whether they agree. A failed write
    raises; a count that disagrees raises after the report is built.
    """
    spark = rows.sparkSession
    written = object_counts(rows.select(SOURCE_FILE), SOURCE_FILE).withColumnRenamed("n", "rows_written")
    land(rows, lake_dir)
    read_back = object_counts(read_landed(spark, lake_dir).select(SOURCE_FILE), SOURCE_FILE).withColumnRenamed("n", "rows_read")
    report = written.join(read_back, SOURCE_FILE, "full").select(
        SOURCE_FILE,
        F.coalesce("rows_written", F.lit(0)).cast("bigint").alias("rows_written"),
        F.coalesce("rows_read", F.lit(0)).cast("bigint").alias("rows_read"),
        (F.coalesce("rows_written", F.lit(0)) == F.coalesce("rows_read", F.lit(0))).alias("verified"),
    )
    rows_ = report.collect()
    bad = [r[SOURCE_FILE] for r in rows_ if not r["verified"]]
    if bad:
        raise RuntimeError(f"lake objects do not hold all rows of {bad}")
    return spark.createDataFrame(rows_, report.schema)


def lake_publish_verified(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish every yellow monthly file to a fresh lake folder and verify it."""
    lake = work_dir(spark, "lake_publish") + "/lake"
    return publish_verified(TripTables(spark, tables_dir).raw_trips(YELLOW), lake)


# --- CSV to Parquet ---------------------------------------------------------------


def convert_csv_files(rows: DataFrame, spec: FeedSpec, raw_dir: str) -> DataFrame:
    """Convert monthly ``.csv.gz`` files (as text rows) to typed Parquet objects.

    A file name with another suffix fails the job. Returns one row per file
    with both names and both row counts, which must agree.
    """
    spark = rows.sparkSession
    typed = typed_trips(rows, spec)
    source_counts = object_counts(rows.select(SOURCE_FILE), SOURCE_FILE).withColumnRenamed("n", "source_rows")
    land(typed, raw_dir, required_suffix=CSV_SUFFIX)
    landed = read_landed(spark, raw_dir).select(SOURCE_FILE, LAKE_OBJECT)
    parquet_counts = landed.groupBy(SOURCE_FILE, LAKE_OBJECT).agg(F.count(F.lit(1)).alias("parquet_rows"))
    parquet_rows = F.coalesce(F.col("parquet_rows"), F.lit(0)).cast("bigint")
    lost = F.raise_error(F.concat(F.lit("rows differ after conversion of "), F.col(SOURCE_FILE)))
    return source_counts.join(parquet_counts, SOURCE_FILE, "left").select(
        SOURCE_FILE,
        F.col(LAKE_OBJECT).alias("parquet_file"),
        F.col("source_rows").cast("bigint"),
        F.when(parquet_rows == F.col("source_rows"), parquet_rows).otherwise(lost.cast("bigint")).alias("parquet_rows"),
    )


def green_csv_to_parquet(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = work_dir(spark, "green_csv_to_parquet") + "/raw"
    return convert_csv_files(TripTables(spark, tables_dir).raw_trips(GREEN), GREEN, raw)


def read_csv_month_range(spark: SparkSession, folder: str, spec: FeedSpec, first: str, last: str) -> tuple[DataFrame, list[str]]:
    """Typed trips of the monthly CSV files from ``first`` to ``last`` (``yyyy-MM``), and the months without a file.

    ``file_name`` comes first. A file that is present but unreadable, or holds
    text that does not fit its column, fails the job.
    """
    rows, missing = read_months(spark, folder, spec, months_between(first, last), spread=True)
    if rows is None:
        return spark.createDataFrame([], spec.master_schema), missing
    return typed_trips(rows, spec).select(F.col(SOURCE_FILE).alias(FILE_NAME), *spec.columns), missing


def load_parquet_month_range(spark: SparkSession, folder: str, spec: FeedSpec, first: str, last: str, table: str) -> tuple[DataFrame, list[str]]:
    """Replace ``table`` with the monthly Parquet files from ``first`` to ``last``, whatever their columns' types, order and case.

    Returns the table as read back, ``file_name`` first, and the months without a file.
    """
    rows, missing = read_months(spark, folder, spec, months_between(first, last))
    loaded = spark.createDataFrame([], spec.master_schema) if rows is None else rows.select(F.col(SOURCE_FILE).alias(FILE_NAME), *spec.columns)
    return replace_table(loaded, table), missing


def land_month(
    spark: SparkSession, rows: DataFrame, spec: FeedSpec, month: str, lake_dir: str, database: str
) -> DataFrame:
    """Land one month's file as ``raw/<stem>.parquet`` and expose it as an external table.

    A month without a file fails with a clear error.
    """
    wanted = spec.file_name(month)
    present = rows.where(F.col(SOURCE_FILE) == F.lit(wanted)).limit(1).count()
    if not present:
        raise FileNotFoundError(f"no {spec.name} file for month {month} ({wanted})")
    typed = typed_trips(rows.where(F.col(SOURCE_FILE) == F.lit(wanted)), spec)
    stem = wanted[: -len(spec.file_suffix)]
    target = f"{lake_dir.rstrip('/')}/raw/{stem}.parquet"
    typed.select(*spec.columns).write.mode("overwrite").parquet(target)
    name = f"{database}.{spec.name}_tripdata_{month.replace('-', '_')}_external"
    return create_external_table(spark, name, target)


def green_lake_landing(spark: SparkSession, tables_dir: str, month: str = "2019-10") -> DataFrame:
    """Land one green month in a fresh lake and return its external table's rows."""
    root = work_dir(spark, "green_lake_landing")
    db = fresh_database(spark, "landing", root + "/warehouse")
    return land_month(spark, TripTables(spark, tables_dir).raw_trips(GREEN), GREEN, month, root + "/lake", db)


# --- master tables ------------------------------------------------------------------


@dataclass
class MasterLoad:
    """What a master load did: the table, files loaded, tables made, gaps."""

    master: str
    files: list[str] = field(default_factory=list)
    external_tables: list[str] = field(default_factory=list)
    missing_months: list[str] = field(default_factory=list)


def master_name(database: str, spec: FeedSpec) -> str:
    return f"{database}.{spec.name}_tripdata_master"


def declare_master(spark: SparkSession, database: str, spec: FeedSpec) -> str:
    """Create the feed's typed master table when absent; return its name."""
    name = master_name(database, spec)
    create_table_if_absent(spark, name, spec.master_schema, partition_by=[FILE_NAME])
    return name


def read_master(spark: SparkSession, name: str, spec: FeedSpec) -> DataFrame:
    """Master rows with ``file_name`` first, then the feed's columns."""
    return read_in_order(spark, name, [FILE_NAME] + spec.columns)


def load_master(
    spark: SparkSession,
    rows: DataFrame,
    spec: FeedSpec,
    lake_dir: str,
    database: str,
    months: list[str] | None = None,
) -> MasterLoad:
    """Land, register and consolidate a feed's monthly files into its master.

    ``rows`` are the rows of the monthly files, with ``source_file``; values
    are typed by ``spec`` (text fails the job when it does not fit). Only files
    of this feed are accepted. ``months`` restricts the load to some months
    (default: every file present). Months of the feed's range without a file
    are reported in the result and in the table ``<feed>_missing_months``.
    """
    if months is not None:
        rows = rows.where(F.col(SOURCE_FILE).isin([spec.file_name(m) for m in months]))
    files = sorted(r[0] for r in rows.select(SOURCE_FILE).distinct().collect())
    foreign = [f for f in files if not f.startswith(spec.file_prefix)]
    if foreign:
        raise ValueError(f"{foreign[0]} is not a {spec.name} file")
    raw_dir = f"{lake_dir.rstrip('/')}/raw/{spec.name}"
    master = declare_master(spark, database, spec)
    result = MasterLoad(master=master, files=files)
    if files:
        land(typed_trips(rows, spec), raw_dir)
        objects = []
        for f in files:
            obj = parquet_object(f)
            objects.append(obj)
            month = f[len(spec.file_prefix): len(spec.file_prefix) + 7]
            ext = f"{database}.{spec.name}_tripdata_{month.replace('-', '_')}_external"
            create_external_table(spark, ext, f"{raw_dir}/{LAKE_OBJECT}={obj}", schema=landed_schema(spec))
            result.external_tables.append(ext)
        landed = read_landed(spark, raw_dir, objects)
        overwrite_partitions(landed.select(F.col(SOURCE_FILE).alias(FILE_NAME), *spec.columns), master)
    present_months = {f[len(spec.file_prefix): len(spec.file_prefix) + 7] for f in files}
    in_range = spec.months()
    wanted = in_range if months is None else [m for m in in_range if m in set(months)]
    result.missing_months = [m for m in wanted if m not in present_months]
    report = spark.createDataFrame([(m,) for m in result.missing_months], "month string")
    replace_table(report, f"{database}.{spec.name}_missing_months")
    return result


def _master_job(spark: SparkSession, tables_dir: str, spec: FeedSpec) -> DataFrame:
    root = work_dir(spark, f"{spec.name}_master_load")
    db = fresh_database(spark, f"{spec.name}_lake", root + "/warehouse")
    load = load_master(spark, TripTables(spark, tables_dir).raw_trips(spec), spec, root + "/lake", db)
    return read_master(spark, load.master, spec)


def yellow_master_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every yellow monthly file into a fresh yellow master and read it back."""
    return _master_job(spark, tables_dir, YELLOW)


def green_master_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every green monthly file into a fresh green master and read it back."""
    return _master_job(spark, tables_dir, GREEN)


def fhv_master_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every for-hire monthly file into a fresh for-hire master and read it back."""
    return _master_job(spark, tables_dir, FHV)


def rows_per_file(master: DataFrame) -> DataFrame:
    return master.groupBy(FILE_NAME).agg(F.count(F.lit(1)).alias("row_count"))


def master_month_rerun(spark: SparkSession, tables_dir: str, reload: list[str] | None = None) -> DataFrame:
    """Load all green months, reload some, and count the master's rows per file.

    Default reloads: the first and the last month present, then the first
    again. Each count must equal the file's rows: reloads replace, never add.
    """
    root = work_dir(spark, "master_month_rerun")
    db = fresh_database(spark, "rerun", root + "/warehouse")
    rows = TripTables(spark, tables_dir).raw_trips(GREEN)
    first = load_master(spark, rows, GREEN, root + "/lake", db)
    months = sorted({f[len(GREEN.file_prefix): len(GREEN.file_prefix) + 7] for f in first.files})
    if reload is None:
        reload = [months[0], months[-1], months[0]] if months else []
    for m in reload:
        load_master(spark, rows, GREEN, root + "/lake", db, months=[m])
    return rows_per_file(read_master(spark, first.master, GREEN))


def append_months(spark: SparkSession, rows: DataFrame, spec: FeedSpec, master: str, months: list[str]) -> None:
    """Append the listed months' rows to ``master`` by column name, keeping repeats.

    A month listed k times is appended k times. Months listed the same number
    of times go in one append job, so the number of jobs is the largest
    multiplicity, not the length of the list.
    """
    typed = typed_trips(rows, spec).withColumnRenamed(SOURCE_FILE, FILE_NAME)
    times = Counter(months)
    for round_ in range(1, max(times.values(), default=0) + 1):
        batch = sorted(m for m, k in times.items() if k >= round_)
        insert_by_name(typed.where(month_of_file(F.col(FILE_NAME)).isin(batch)), master)


def master_append_keep_duplicates(spark: SparkSession, tables_dir: str, months: list[str] | None = None) -> DataFrame:
    """Append green months to a fresh master; a month listed twice appears twice.

    Default list: every month present once, then the first month again.
    """
    root = work_dir(spark, "master_append")
    db = fresh_database(spark, "append", root + "/warehouse")
    rows = TripTables(spark, tables_dir).raw_trips(GREEN)
    if months is None:
        present = sorted(r[0] for r in rows.select(month_of_file(F.col(SOURCE_FILE))).distinct().collect() if r[0])
        months = present + present[:1]
    master = declare_master(spark, db, GREEN)
    append_months(spark, rows, GREEN, master, months)
    return rows_per_file(read_master(spark, master, GREEN))


def content_digest(rows: DataFrame) -> tuple:
    """The number of rows and the sum of their hashes, equal for equal rows in any order."""
    return tuple(rows.agg(F.count(F.lit(1)), F.sum(row_identity(rows, rows.columns).cast("decimal(20,0)"))).first())


def redeclare_loaded_master(spark: SparkSession, rows: DataFrame, spec: FeedSpec, database: str) -> str:
    """Load ``rows`` into the feed's master, declare it again, and fail if that changed its rows; return its name."""
    master = declare_master(spark, database, spec)
    insert_by_name(typed_trips(rows, spec).withColumnRenamed(SOURCE_FILE, FILE_NAME), master)
    before = content_digest(read_master(spark, master, spec))
    declare_master(spark, database, spec)
    after = content_digest(read_master(spark, master, spec))
    if after != before:
        raise RuntimeError(f"declaring {master} again changed its rows: {before[0]} before, {after[0]} after")
    return master


def create_master_if_absent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Declare the green master in a fresh catalog database and read it back.

    On a fresh catalog the table is empty. That declaring never changes an
    existing table is checked first, on a master that holds the stored trips.
    """
    root = work_dir(spark, "create_master")
    loaded = fresh_database(spark, "declare_again", root + "/loaded")
    redeclare_loaded_master(spark, TripTables(spark, tables_dir).raw_trips(GREEN), GREEN, loaded)
    db = fresh_database(spark, "declare", root + "/warehouse")
    name = declare_master(spark, db, GREEN)
    return read_master(spark, name, GREEN)


# DuckDB queries stating the expected results over the stored tables.

def _master_sql(columns: list[str], source: str) -> str:
    return f"SELECT source_file AS file_name, {', '.join(columns)} FROM {source}"


YELLOW_MASTER_LOAD_SQL = _master_sql(YELLOW.columns, "yellow_trips")
FHV_MASTER_LOAD_SQL = _master_sql(FHV.columns, "fhv_trips")
GREEN_MASTER_LOAD_SQL = f"WITH {GREEN_TYPED_CTE}\n" + _master_sql(GREEN.columns, "green")
CREATE_MASTER_IF_ABSENT_SQL = GREEN_MASTER_LOAD_SQL + " WHERE false"
GREEN_LAKE_LANDING_SQL = f"""WITH {GREEN_TYPED_CTE}
SELECT {GREEN_COLUMNS_SQL} FROM green WHERE source_file = 'green_tripdata_2019-10.csv.gz'"""
LAKE_PUBLISH_VERIFIED_SQL = """
SELECT source_file, count(*) AS rows_written, count(*) AS rows_read, true AS verified FROM yellow_trips GROUP BY 1"""
GREEN_CSV_TO_PARQUET_SQL = """
SELECT source_file, replace(source_file, '.csv.gz', '.parquet') AS parquet_file,
       count(*) AS source_rows, count(*) AS parquet_rows
FROM green_trips GROUP BY 1"""
MASTER_MONTH_RERUN_SQL = "SELECT source_file AS file_name, count(*) AS row_count FROM green_trips GROUP BY 1"
MASTER_APPEND_KEEP_DUPLICATES_SQL = """
SELECT source_file AS file_name,
       count(*) * CASE WHEN source_file = (SELECT min(source_file) FROM green_trips) THEN 2 ELSE 1 END AS row_count
FROM green_trips GROUP BY 1"""


# --- end-to-end reconciliation --------------------------------------------------------


def reconcile_load(spark: SparkSession, rows: DataFrame, spec: FeedSpec, lake_dir: str, database: str) -> DataFrame:
    """Per monthly file: rows in the input, in its lake object and in the master.

    Loads the files (landing, registration, consolidation) and then counts each
    stage in one grouped pass per stage; ``consistent`` is true when all three
    agree. Files are never dropped from the report: a stage that lost a file
    shows 0 there.
    """
    load = load_master(spark, rows, spec, lake_dir, database)
    source = rows.groupBy(SOURCE_FILE).agg(F.count(F.lit(1)).alias("source_rows"))
    landed = read_landed(spark, f"{lake_dir.rstrip('/')}/raw/{spec.name}").groupBy(SOURCE_FILE).agg(
        F.count(F.lit(1)).alias("lake_rows")
    )
    master = read_master(spark, load.master, spec).groupBy(F.col(FILE_NAME).alias(SOURCE_FILE)).agg(
        F.count(F.lit(1)).alias("master_rows")
    )
    out = source.join(landed, SOURCE_FILE, "full").join(master, SOURCE_FILE, "full")
    counts = [F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("source_rows", "lake_rows", "master_rows")]
    out = out.select(F.lit(spec.name).alias("feed"), F.col(SOURCE_FILE).alias("file_name"), *counts)
    return out.withColumn(
        "consistent", (F.col("source_rows") == F.col("lake_rows")) & (F.col("lake_rows") == F.col("master_rows"))
    )


def feed_month_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every feed into fresh masters and reconcile row counts per monthly file."""
    root = work_dir(spark, "feed_month_reconciliation")
    db = fresh_database(spark, "reconcile", root + "/warehouse")
    t = TripTables(spark, tables_dir)
    parts = [reconcile_load(spark, t.raw_trips(spec), spec, root + "/lake", db) for spec in (YELLOW, GREEN, FHV)]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


FEED_MONTH_RECONCILIATION_SQL = """
WITH f AS (
  SELECT 'yellow' AS feed, source_file FROM yellow_trips
  UNION ALL SELECT 'green', source_file FROM green_trips
  UNION ALL SELECT 'fhv', source_file FROM fhv_trips)
SELECT feed, source_file AS file_name, count(*) AS source_rows, count(*) AS lake_rows, count(*) AS master_rows,
       true AS consistent
FROM f GROUP BY 1, 2"""
