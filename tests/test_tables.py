import os

import pytest

from meterflow.config import fresh_database
from meterflow.operators import tables as t


def _df(spark, rows):
    """Made-up keyed rows for the test."""
    return spark.createDataFrame(rows, "k bigint, v string, part string")


def test_merge_upsert_updates_inserts_and_keeps(spark):
    target = _df(spark, [(1, "a", "p1"), (2, "b", "p1"), (None, "n", "p1")])
    staged = _df(spark, [(2, "B", "p1"), (3, "c", "p1"), (None, "m", "p1")])
    got = sorted((tuple(r) for r in t.merge_upsert(target, staged, ["k"]).collect()), key=str)
    assert got == sorted([(1, "a", "p1"), (2, "B", "p1"), (None, "n", "p1"), (3, "c", "p1"), (None, "m", "p1")], key=str)


def test_merge_upsert_rejects_repeated_key(spark):
    target = _df(spark, [(1, "a", "p1")])
    staged = _df(spark, [(2, "x", "p1"), (2, "y", "p1")])
    with pytest.raises(ValueError):
        t.merge_upsert(target, staged, ["k"])


def test_upsert_into_touches_only_staged_partitions(spark, scratch):
    db = fresh_database(spark, "t", os.path.join(scratch, "wh"))
    name = f"{db}.keyed"
    _df(spark, [(1, "a", "p1"), (2, "b", "p1"), (3, "c", "p2")]).write.format("parquet").partitionBy("part").saveAsTable(name)
    t.upsert_into(spark, name, _df(spark, [(2, "B", "p1"), (4, "d", "p1")]), ["k"], partition_by="part")
    got = sorted(tuple(r) for r in spark.table(name).select("k", "v", "part").collect())
    assert got == [(1, "a", "p1"), (2, "B", "p1"), (3, "c", "p2"), (4, "d", "p1")]
    t.upsert_into(spark, name, _df(spark, [(3, "C", "p2")]), ["k"])
    assert sorted(tuple(r) for r in spark.table(name).select("k", "v").collect()) == [(1, "a"), (2, "B"), (3, "C"), (4, "d")]


def test_external_table_drop_keeps_files(spark, scratch):
    data = os.path.join(scratch, "files")
    spark.range(10).write.parquet(os.path.join(data, "part_a"))
    spark.range(5).write.parquet(os.path.join(data, "part_b"))
    db = fresh_database(spark, "t", os.path.join(scratch, "wh"))
    assert t.create_external_table(spark, f"{db}.ext", os.path.join(data, "part_*")).count() == 15
    assert t.create_external_table(spark, f"{db}.ext", os.path.join(data, "part_a")).count() == 10
    spark.sql(f"DROP TABLE {db}.ext")
    assert spark.read.parquet(os.path.join(data, "part_b")).count() == 5


def test_insert_by_name_binds_columns_by_name(spark, scratch):
    db = fresh_database(spark, "t", os.path.join(scratch, "wh"))
    from pyspark.sql.types import StructType, StructField, StringType, LongType

    schema = StructType([StructField("a", LongType()), StructField("b", StringType())])
    t.create_table_if_absent(spark, f"{db}.x", schema)
    t.insert_by_name(spark.createDataFrame([("s", 1)], "b string, a bigint"), f"{db}.x")
    t.insert_by_name(spark.createDataFrame([("s", 1)], "b string, a bigint"), f"{db}.x")
    assert [tuple(r) for r in spark.table(f"{db}.x").collect()] == [(1, "s"), (1, "s")]


def test_overwrite_partitions_keeps_others(spark, scratch):
    db = fresh_database(spark, "t", os.path.join(scratch, "wh"))
    name = f"{db}.p"
    _df(spark, [(1, "a", "p1"), (2, "b", "p2")]).write.format("parquet").partitionBy("part").saveAsTable(name)
    t.overwrite_partitions(_df(spark, [(9, "z", "p1")]), name)
    assert sorted(tuple(r) for r in spark.table(name).select("k", "v", "part").collect()) == [(2, "b", "p2"), (9, "z", "p1")]


def test_upsert_reads_only_touched_partitions(spark, scratch):
    db = fresh_database(spark, "t", os.path.join(scratch, "wh"))
    name = f"{db}.wide"
    rows = [(i, "v", f"p{i % 5}") for i in range(50)]
    _df(spark, rows).write.format("parquet").partitionBy("part").saveAsTable(name)
    staged = _df(spark, [(3, "w", "p3")])
    picked = spark.table(name).where(t.in_partitions("part", t.partition_values(staged, "part")))
    assert len(picked.inputFiles()) < len(spark.table(name).inputFiles())
    assert {r.part for r in picked.select("part").distinct().collect()} == {"p3"}


def test_upsert_moves_keys_between_partitions(spark, scratch):
    db = fresh_database(spark, "t", os.path.join(scratch, "wh"))
    rows = [(1, "a", "p1"), (2, "b", "p2"), (4, "d", "p2"), (5, "e", "p3"), (6, "f", None)]
    for number, (key, old) in enumerate([(1, "p1"), (2, "p2")]):  # the first leaves its partition empty
        name = f"{db}.keyed{number}"
        _df(spark, rows).write.format("parquet").partitionBy("part").saveAsTable(name)
        t.upsert_into(spark, name, _df(spark, [(key, "new", "p3"), (7, "g", "p1")]), ["k"], partition_by="part")
        want = [r for r in rows if r[0] != key] + [(key, "new", "p3"), (7, "g", "p1")]
        assert sorted(map(tuple, spark.table(name).select("k", "v", "part").collect()), key=str) == sorted(want, key=str)


def test_a_failed_replacement_keeps_the_old_table(spark, scratch):
    db = fresh_database(spark, "t", os.path.join(scratch, "wh"))
    name = f"{db}.versions"
    rows = lambda: sorted(tuple(r) for r in spark.table(name).collect())
    t.replace_table(_df(spark, [(1, "a", "p")]), name)
    reader = spark.table(name)
    broken = _df(spark, [(2, "b", "p"), (3, "c", "p")]).repartition(2).selectExpr("k", "if(k = 3, raise_error('lost'), v) AS v", "part")
    with pytest.raises(Exception, match="lost"):
        t.replace_table(broken, name)
    assert rows() == [(1, "a", "p")]
    t.replace_table(spark.table(name).unionAll(_df(spark, [(4, "d", "p")])), name)
    assert rows() == [(1, "a", "p"), (4, "d", "p")] and reader.count() == 1
    t.replace_table(spark.table(name).select("k"), name)
    assert rows() == [(1,), (4,)]


def test_upsert_drops_a_partition_that_it_empties(spark, scratch):
    db = fresh_database(spark, "t", os.path.join(scratch, "wh"))
    name = f"{db}.moved"
    _df(spark, [(1, "a", "it's"), (2, "b", "p2"), (3, "c", "p3"), (4, "d", None)]).write.format("parquet").partitionBy("part").saveAsTable(name)
    before = {f for f in spark.table(name).where("part = 'p3'").inputFiles()}
    t.upsert_into(spark, name, _df(spark, [(1, "A", "p2"), (4, "D", "p2")]), ["k"], partition_by="part")
    assert sorted(tuple(r) for r in spark.table(name).select("k", "v", "part").collect()) == [(1, "A", "p2"), (2, "b", "p2"), (3, "c", "p3"), (4, "D", "p2")]
    assert before == {f for f in spark.table(name).where("part = 'p3'").inputFiles()}
