import os

import duckdb
import pytest
from pyspark.sql import functions as F

from meterflow.config import fresh_database
from meterflow.feeds import FHV, GREEN, YELLOW
from meterflow.plans import lake
from meterflow.sources.catalog import TripTables
from table_folders import tables
from oracle import assert_matches_sql


def _counts(sf, table):
    con = duckdb.connect()
    return dict(con.sql(f"SELECT source_file, count(*) FROM read_parquet('{tables(sf)}/{table}.parquet') GROUP BY 1").fetchall())


def test_publish_verified(spark):
    got = {r.source_file: (r.rows_written, r.rows_read, r.verified) for r in lake.lake_publish_verified(spark, tables("sf0.01")).collect()}
    want = _counts("sf0.01", "yellow_trips")
    assert got == {f: (n, n, True) for f, n in want.items()}


def test_csv_to_parquet_counts_and_names(spark):
    rows = lake.green_csv_to_parquet(spark, tables("odd")).collect()
    want = _counts("odd", "green_trips")
    assert {r.source_file: (r.parquet_file, r.source_rows, r.parquet_rows) for r in rows} == {
        f: (f.replace(".csv.gz", ".parquet"), n, n) for f, n in want.items()
    }


def test_csv_to_parquet_refuses_other_suffix(spark, scratch):
    raw = TripTables(spark, tables("sf0.001")).raw_trips(GREEN)
    bad = raw.withColumn("source_file", F.regexp_replace("source_file", r"\.csv\.gz$", ".csv"))
    with pytest.raises(Exception, match="refusing a file"):
        lake.convert_csv_files(bad, GREEN, os.path.join(scratch, "raw")).collect()


def test_lake_landing_one_month(spark):
    got = lake.green_lake_landing(spark, tables("sf0.01"))
    typed = TripTables(spark, tables("sf0.01")).green().where("source_file = 'green_tripdata_2019-10.csv.gz'").drop("source_file")
    assert got.columns == GREEN.columns
    assert got.count() == typed.count() > 0
    assert got.exceptAll(typed).count() == 0 and typed.exceptAll(got).count() == 0


def test_lake_landing_missing_month_fails(spark, scratch):
    db = fresh_database(spark, "t", os.path.join(scratch, "wh"))
    rows = TripTables(spark, tables("sf0.01")).raw_trips(GREEN)
    with pytest.raises(FileNotFoundError):
        lake.land_month(spark, rows, GREEN, "2020-08", os.path.join(scratch, "lake"), db)


@pytest.mark.parametrize("spec, func", [(YELLOW, lake.yellow_master_load), (GREEN, lake.green_master_load), (FHV, lake.fhv_master_load)])
def test_master_load_keeps_every_row(spark, spec, func):
    master = func(spark, tables("odd"))
    assert master.columns == ["file_name"] + spec.columns
    src = TripTables(spark, tables("odd")).trips(spec)
    src = src.select(F.col("source_file").alias("file_name"), *spec.columns)
    assert master.count() == src.count()
    assert master.exceptAll(src).count() == 0 and src.exceptAll(master).count() == 0


def test_master_reports_missing_month_and_rejects_foreign_files(spark, scratch):
    db = fresh_database(spark, "t", os.path.join(scratch, "wh"))
    rows = TripTables(spark, tables("sf0.001")).raw_trips(GREEN)
    load = lake.load_master(spark, rows, GREEN, os.path.join(scratch, "lake"), db)
    assert load.missing_months == ["2020-08"]
    assert len(load.external_tables) == len(load.files) == 30
    mixed = rows.unionByName(rows.limit(1).withColumn("source_file", F.lit("yellow_tripdata_2024-01.parquet")))
    with pytest.raises(ValueError):
        lake.load_master(spark, mixed, GREEN, os.path.join(scratch, "lake"), db)


def test_rerun_replaces_months(spark):
    got = {r.file_name: r.row_count for r in lake.master_month_rerun(spark, tables("sf0.01")).collect()}
    assert got == _counts("sf0.01", "green_trips")


def test_rerun_after_b_keeps_b(spark, scratch):
    db = fresh_database(spark, "t", os.path.join(scratch, "wh"))
    rows = TripTables(spark, tables("sf0.001")).raw_trips(GREEN)
    lk = os.path.join(scratch, "lake")
    lake.load_master(spark, rows, GREEN, lk, db, months=["2019-01"])
    lake.load_master(spark, rows, GREEN, lk, db, months=["2019-02"])
    load = lake.load_master(spark, rows, GREEN, lk, db, months=["2019-01"])
    got = {r.file_name: r.row_count for r in lake.rows_per_file(lake.read_master(spark, load.master, GREEN)).collect()}
    want = _counts("sf0.001", "green_trips")
    assert got == {f: want[f] for f in ("green_tripdata_2019-01.csv.gz", "green_tripdata_2019-02.csv.gz")}


def test_append_keeps_duplicates(spark):
    got = {r.file_name: r.row_count for r in lake.master_append_keep_duplicates(spark, tables("sf0.01")).collect()}
    want = _counts("sf0.01", "green_trips")
    first = min(want)
    assert got == {f: n * (2 if f == first else 1) for f, n in want.items()}


def test_create_master_if_absent_keeps_existing(spark, scratch):
    empty = lake.create_master_if_absent(spark, tables("sf0.01"))
    assert empty.count() == 0
    assert [(f.name, f.dataType.simpleString()) for f in empty.schema.fields] == [("file_name", "string")] + [
        (f.name, f.dataType.simpleString()) for f in GREEN.schema.fields
    ]
    db = fresh_database(spark, "t", os.path.join(scratch, "wh"))
    rows = TripTables(spark, tables("sf0.001")).raw_trips(GREEN)
    load = lake.load_master(spark, rows, GREEN, os.path.join(scratch, "lake"), db)
    before = lake.read_master(spark, load.master, GREEN).count()
    lake.declare_master(spark, db, GREEN)
    assert lake.read_master(spark, load.master, GREEN).count() == before == 700


def test_create_master_fails_if_an_existing_one_changes(spark, monkeypatch):
    declare = lake.create_table_if_absent

    def replace(spark, name, *args, **kwargs):
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        return declare(spark, name, *args, **kwargs)

    monkeypatch.setattr(lake, "create_table_if_absent", replace)
    with pytest.raises(RuntimeError, match="changed its rows: 700 before, 0 after"):
        lake.create_master_if_absent(spark, tables("sf0.001"))





@pytest.mark.parametrize(
    "func, sql",
    [
        (lake.yellow_master_load, lake.YELLOW_MASTER_LOAD_SQL),
        (lake.fhv_master_load, lake.FHV_MASTER_LOAD_SQL),
        (lake.green_master_load, lake.GREEN_MASTER_LOAD_SQL),
        (lake.create_master_if_absent, lake.CREATE_MASTER_IF_ABSENT_SQL),
        (lake.green_lake_landing, lake.GREEN_LAKE_LANDING_SQL),
        (lake.lake_publish_verified, lake.LAKE_PUBLISH_VERIFIED_SQL),
        (lake.green_csv_to_parquet, lake.GREEN_CSV_TO_PARQUET_SQL),
        (lake.master_month_rerun, lake.MASTER_MONTH_RERUN_SQL),
        (lake.master_append_keep_duplicates, lake.MASTER_APPEND_KEEP_DUPLICATES_SQL),
    ],
    ids=lambda x: getattr(x, "__name__", "sql"),
)
def test_matches_sql(spark, func, sql):
    assert_matches_sql(func(spark, tables("sf0.01")), tables("sf0.01"), sql)


def test_reconciliation_matches_sql(spark):
    assert_matches_sql(lake.feed_month_reconciliation(spark, tables("odd")), tables("odd"), lake.FEED_MONTH_RECONCILIATION_SQL)
