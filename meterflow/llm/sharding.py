"""Assign documents to shards by descending a weighted tree of regions, racks and shards.

At each level every child of the chosen node draws an exponential variate from
a hash of the document's id and the child's path, divided by the child's
weight; the smallest draw wins. A child is so chosen in proportion to its
weight, and a draw depends on nothing but the id, the path and that weight:
when a weight grows, documents move only into the subtree that grew, and when
it shrinks, only out of it. Other subtrees keep their documents.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from meterflow.llm.tables import read_table, stored

SHARDS_PER_RACK = 4
RACKS_PER_REGION = 2
ROW_OVERHEAD_BYTES = 16
ROWS_PER_RUN = 20_000

#: region -> rack -> shard number -> weight
Tree = dict[str, dict[str, dict[int, float]]]


def even_tree(shards: int) -> Tree:
    """Shards 0 to ``shards - 1`` of weight 1, filling racks and then regions in order."""
    tree: Tree = {}
    for shard in range(shards):
        rack, region = shard // SHARDS_PER_RACK, shard // (SHARDS_PER_RACK * RACKS_PER_REGION)
        tree.setdefault(f"region{region}", {}).setdefault(f"rack{rack}", {})[shard] = 1.0
    return tree


def with_new_region(tree: Tree, shard: int, weight: float = 1.0) -> Tree:
    """``tree`` and one more shard in a region of its own, which takes documents only into itself."""
    return tree | {f"region-of-{shard}": {"rack": {shard: weight}}}


def _children(tree: Tree) -> list[dict[str, list[tuple[str, float]]]]:
    """For each level, the children and weights of every parent path. A node weighs what its shards weigh."""
    regions, racks, shards = {"": []}, {}, {}
    for region, its_racks in tree.items():
        regions[""].append((region, sum(sum(rack.values()) for rack in its_racks.values())))
        racks[f"/{region}"] = [(rack, sum(its_shards.values())) for rack, its_shards in its_racks.items()]
        for rack, its_shards in its_racks.items():
            shards[f"/{region}/{rack}"] = [(str(shard), weight) for shard, weight in its_shards.items()]
    return [regions, racks, shards]


def _draw(key: Column, path: Column, weight: Column) -> Column:
    """An exponential variate of rate ``weight`` that ``key`` and ``path`` decide."""
    bits = F.shiftrightunsigned(F.xxhash64(key, path), 11)
    return -F.log((bits + F.lit(0.5)) / F.lit(2.0**53)) / weight


def shard_of(key: Column, tree: Tree) -> Column:
    """The shard number that ``tree`` gives to ``key``. Equal keys, null included, share a shard."""
    path = F.lit("")
    for level in _children(tree):
        options = F.create_map(*[
            part
            for parent, children in level.items()
            for part in (F.lit(parent), F.array(*[F.struct(F.lit(n).alias("name"), F.lit(float(w)).alias("weight")) for n, w in children if w > 0]))
        ])
        here = path
        draws = F.transform(
            F.element_at(options, here),
            lambda child: F.struct(
                _draw(key, F.concat(here, F.lit("/"), child["name"]), child["weight"]).alias("draw"), child["name"].alias("name")
            ),
        )
        path = F.concat(here, F.lit("/"), F.array_min(draws)["name"])
    return F.substring_index(path, "/", -1).cast("int")


def with_slots(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """``rows`` and ``slot``, numbering the rows of each ``group`` from 0 without gaps.

    A group is numbered in runs of about ``ROWS_PER_RUN`` rows, dealt by a hash
    of ``order``; each run starts where the run before it ends. So no task holds
    a whole group, and the number of runs follows the number of rows. ``rows``
    is read three times and should be stored.
    """
    runs = max(1, math.ceil(rows.count() / ROWS_PER_RUN))
    dealt = rows.withColumn("_run", F.pmod(F.xxhash64(*order), F.lit(runs)))
    before = Window.partitionBy(group).orderBy("_run").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        dealt.groupBy(group, "_run").agg(F.count(F.lit(1)).alias("_n"))
        .select(group, "_run", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    )
    own = F.row_number().over(Window.partitionBy(group, "_run").orderBy(*order))
    return dealt.withColumn("_own", own).join(starts, [group, "_run"]).withColumn("slot", F.col("_start") + F.col("_own") - 1).drop("_run", "_own", "_start")


def assign_shards(docs: DataFrame, tree: Tree, grown: Tree) -> DataFrame:
    """Each document's size, checksum, shard in ``tree`` and in ``grown``, and its slot in the shard.

    Needs ``doc_id`` and ``text`` and carries no other column. A null text has
    no bytes. Rows with one id share a shard and get slots of their own.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        "doc_id",
        (F.octet_length(text) + F.lit(ROW_OVERHEAD_BYTES)).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        shard_of(F.col("doc_id"), tree).alias("shard"),
        shard_of(F.col("doc_id"), grown).alias("grown_shard"),
    )
    return with_slots(stored(rows, "shards"), "shard", ["doc_id", "text_crc32", "size"])


def document_shards(spark: SparkSession, tables_dir: str, shards: int = 40) -> DataFrame:
    """Every document's shard among ``shards`` of equal weight, and its shard once one more is added."""
    tree = even_tree(shards)
    placed = assign_shards(read_table(spark, tables_dir, "documents"), tree, with_new_region(tree, shards))
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")
