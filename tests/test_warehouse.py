import pytest

from meterflow.feeds import YELLOW
from meterflow.plans import warehouse as w
from table_folders import tables
from oracle import assert_matches_sql

YELLOW_COLS = YELLOW.columns + ["source_file"]

CASES = [
    (w.yellow_row_count, w.YELLOW_ROW_COUNT_SQL),
    (w.yellow_distinct_pickup_locations, w.YELLOW_DISTINCT_PICKUP_LOCATIONS_SQL),
    (w.yellow_vendors_in_dropoff_window, w.YELLOW_VENDORS_IN_DROPOFF_WINDOW_SQL),
    (w.yellow_dropoff_window_count, w.YELLOW_DROPOFF_WINDOW_COUNT_SQL),
    (w.yellow_external_table, w.YELLOW_EXTERNAL_TABLE_SQL),
    (w.yellow_managed_copy, w.YELLOW_MANAGED_COPY_SQL),
    (w.yellow_day_partitioned_copy, w.YELLOW_DAY_PARTITIONED_COPY_SQL),
    (w.yellow_warehouse_relayout, w.YELLOW_WAREHOUSE_RELAYOUT_SQL),
]


@pytest.mark.parametrize("func, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, func, sql):
    assert_matches_sql(func(spark, tables("odd")), tables("odd"), sql)


def test_layout_columns_keep_plain_schema(spark):
    df = w.yellow_day_partitioned_copy(spark, tables("sf0.001"))
    assert df.columns == YELLOW_COLS
    assert w.yellow_external_table(spark, tables("sf0.001")).columns == YELLOW_COLS


def test_window_on_partitioned_table_prunes_days(spark):
    wh = w.build(spark, tables("sf0.01"), "prune_check")
    df = w.window_rows(spark, wh, "partitioned")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "partition_day" in plan and "PartitionFilters: [isnotnull(partition_day" in plan
    files_all = spark.table(wh.partitioned).inputFiles()
    files_window = df.inputFiles()
    assert 0 < len(files_window) < len(files_all)


def test_window_end_date_only_means_midnight(spark):
    wh = w.build(spark, tables("sf0.01"), "midnight_check", layouts=("external", "plain", "partitioned"))
    a = w.window_rows(spark, wh, "partitioned", "2024-03-01", "2024-03-15").count()
    b = w.window_rows(spark, wh, "plain", "2024-03-01 00:00:00", "2024-03-15 00:00:00").count()
    c = w.window_rows(spark, wh, "plain", "2024-03-01 00:00:00", "2024-03-15 23:59:59").count()
    assert a == b < c


def test_external_pattern_selects_files(spark):
    df = w.yellow_external_table(spark, tables("sf0.01"), pattern="yellow_tripdata_2024-03*")
    assert {r.source_file for r in df.select("source_file").distinct().collect()} == {"yellow_tripdata_2024-03.parquet"}
