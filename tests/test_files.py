import os

import pytest
from pyspark.sql import functions as F

from meterflow.feeds import GREEN, YELLOW
from meterflow.plans import lake
from meterflow.sources import files
from meterflow.sources.catalog import TripTables, typed_trips
from table_folders import tables


def _write_month_csv(spark, rows, folder, name, columns):
    """Write one monthly file's rows as a single gzip CSV named ``name``."""
    tmp = os.path.join(folder, "_" + name)
    rows.select(*columns).coalesce(1).write.option("header", True).option("compression", "gzip").csv(tmp)
    part = [f for f in os.listdir(tmp) if f.endswith(".csv.gz")][0]
    os.rename(os.path.join(tmp, part), os.path.join(folder, name))


@pytest.fixture()
def green_files(spark, scratch):
    raw = TripTables(spark, tables("sf0.001")).raw_trips(GREEN)
    folder = os.path.join(scratch, "landing")
    os.makedirs(folder)
    months = ["2019-01", "2019-02", "2020-08", "2020-09"]
    for m in months:
        name = GREEN.file_name(m)
        part = raw.where(F.col("source_file") == name)
        if part.limit(1).count():
            _write_month_csv(spark, part, folder, name, GREEN.columns)
    return raw, folder, months


def test_read_months_round_trip_and_gaps(spark, green_files):
    raw, folder, months = green_files
    rows, missing = files.read_months(spark, folder, GREEN, months)
    assert missing == ["2020-08"]
    want = raw.where(F.col("source_file").isin([GREEN.file_name(m) for m in months]))
    assert rows.columns == GREEN.columns + ["source_file"]
    assert rows.count() == want.count()
    assert rows.exceptAll(want).count() == 0 and want.exceptAll(rows).count() == 0


def test_csv_files_convert_to_parquet(spark, green_files, scratch):
    raw, folder, months = green_files
    rows, _ = files.read_months(spark, folder, GREEN, months)
    report = {r.source_file: (r.parquet_file, r.source_rows, r.parquet_rows) for r in lake.convert_csv_files(rows, GREEN, os.path.join(scratch, "raw")).collect()}
    assert set(report) == {GREEN.file_name(m) for m in ("2019-01", "2019-02", "2020-09")}
    assert all(p == s.replace(".csv.gz", ".parquet") and a == b for s, (p, a, b) in report.items())


def test_header_mismatch_raises(spark, green_files):
    raw, folder, _ = green_files
    # a green file read with the yellow column list: its header does not match
    with pytest.raises(Exception):
        files.read_csv_text(spark, [os.path.join(folder, GREEN.file_name("2019-01"))], YELLOW.columns).collect()


def test_columns_bind_by_name_across_orders(spark, scratch):
    raw = TripTables(spark, tables("sf0.001")).raw_trips(GREEN).where(F.col("source_file") == GREEN.file_name("2019-01"))
    folder = os.path.join(scratch, "swapped")
    os.makedirs(folder)
    _write_month_csv(spark, raw, folder, GREEN.file_name("2019-01"), list(reversed(GREEN.columns)))
    rows = files.read_csv_text(spark, [os.path.join(folder, GREEN.file_name("2019-01"))])
    got = typed_trips(rows, GREEN).drop("source_file")
    want = typed_trips(raw, GREEN).drop("source_file")
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_inferred_schema_over_all_rows(spark, green_files):
    _, folder, _ = green_files
    df = files.read_csv_inferred(spark, [os.path.join(folder, "*.csv.gz")])
    types = dict((f.name, f.dataType.simpleString()) for f in df.schema.fields)
    assert types["trip_distance"] == "double"
    assert types["ehail_fee"] == "string"  # empty in every row
    assert "source_file" in types


def test_null_tokens(spark, scratch):
    folder = os.path.join(scratch, "z")
    os.makedirs(folder)
    zones = TripTables(spark, tables("sf0.001")).zones()
    _write_month_csv(spark, zones, folder, "zones.csv.gz", zones.columns)
    path = [os.path.join(folder, "zones.csv.gz")]
    kept = files.read_csv_text(spark, path).where("LocationID = '264'").first()
    assert kept.Zone == "N/A"
    nulled = files.read_csv_text(spark, path, null_tokens=["N/A"]).where("LocationID = '264'").first()
    assert nulled.Zone is None and nulled.Borough == "Unknown"


def test_spread_read_keeps_rows(spark, green_files):
    raw, folder, months = green_files
    plain, _ = files.read_months(spark, folder, GREEN, months)
    spread, _ = files.read_months(spark, folder, GREEN, months, spread=True)
    assert "Rebalance" in spread._jdf.queryExecution().optimizedPlan().toString()
    assert spread.exceptAll(plain).count() == 0 and plain.exceptAll(spread).count() == 0


def test_months_with_other_column_orders_load_together(spark, scratch):
    """Values keep their blanks, commas and quotes; made up for the test."""
    blank = dict.fromkeys(GREEN.columns, "1") | {"lpep_pickup_datetime": "2019-01-01 00:00:00", "lpep_dropoff_datetime": "2019-01-01 00:00:00"}
    row = blank | {"store_and_fwd_flag": ' N, "x" ', "PULocationID": "7"}
    options = {"header": True, "compression": "gzip", "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    for month, columns in (("2019-01", GREEN.columns), ("2019-02", GREEN.columns[::-1])):
        df = spark.createDataFrame([tuple(row[c] for c in columns)], ", ".join(f"`{c}` string" for c in columns))
        df.write.options(**options).csv(f"{scratch}/{GREEN.file_name(month)}")
    rows, missing = lake.read_csv_month_range(spark, scratch, GREEN, "2019-01", "2019-03")
    assert missing == ["2019-03"]
    found = {r["file_name"]: (r["store_and_fwd_flag"], r["PULocationID"]) for r in rows.collect()}
    assert found == {GREEN.file_name(m): (' N, "x" ', 7) for m in ("2019-01", "2019-02")}


def test_text_with_blanks_around_a_number_fails(spark, scratch):
    df = spark.createDataFrame([(" 3 ",)], "PULocationID string").select(*[F.col("PULocationID").alias(c) for c in GREEN.columns])
    df.write.options(header=True, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(f"{scratch}/{GREEN.file_name('2019-01')}")
    with pytest.raises(Exception, match="cannot type"):
        lake.read_csv_month_range(spark, scratch, GREEN, "2019-01", "2019-01")[0].collect()


def test_parquet_months_of_other_types_load_together(spark, scratch):
    wanted = YELLOW.schema
    whole = spark.createDataFrame([(5, 2.5)], "passenger_count bigint, trip_distance double")
    drifted = spark.createDataFrame([("N", 2.0, 6.0), ("Y", 1.0, None)], "store_and_fwd_flag string, Trip_Distance double, passenger_count double")
    fraction = spark.createDataFrame([(0.5000000001,)], "passenger_count double")
    for month, df in (("2024-01", whole), ("2024-02", drifted), ("2024-03", fraction)):
        df.write.parquet(f"{scratch}/{YELLOW.file_name(month)}")
    rows, missing = files.read_months(spark, scratch, YELLOW, ["2024-01", "2024-02", "2024-04"])
    assert missing == ["2024-04"] and [f.dataType for f in rows.schema][:-1] == [f.dataType for f in wanted]
    found = rows.select("source_file", "passenger_count", "trip_distance", "store_and_fwd_flag", "VendorID").collect()
    one, two = (YELLOW.file_name(m) for m in ("2024-01", "2024-02"))
    assert sorted(map(tuple, found), key=str) == sorted([(one, 5, 2.5, None, None), (two, 6, 2.0, "N", None), (two, None, 1.0, "Y", None)], key=str)
    with pytest.raises(Exception, match="cannot type"):
        files.read_months(spark, scratch, YELLOW, ["2024-03"])[0].collect()
