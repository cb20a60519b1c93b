"""Group documents that share most of their word shingles, and keep one of each group.

Every document's set of shingles is reduced to the minima of ``MINIMA`` hash
functions. Documents with equal minima in a band of them are candidates. Of
each minimum only the lowest two bits are kept for comparison: the share of
equal ones, corrected for those that are equal by chance, estimates the
similarity of two sets. Candidates that pass are confirmed on their full sets.

Equal sets are one node from the start. Within a band, nodes are compared with
the smallest one, not with each other; only nodes that are still in different
groups afterwards are compared among themselves, by their sketches first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.llm.components import components
from meterflow.llm.repeats import chunks
from meterflow.llm.rolling import between, mixed, prefixes, word_hashes
from meterflow.llm.tables import read_table, stored, text_hash

SHINGLE_WORDS = 5
MIN_PERCENT = 80

BAND_ROWS = 6
BANDS = 42
MINIMA = 256
BITS = 2
#: Estimates stray by about 0.03 from a similarity of 0.8; candidates further below than this are no links.
SLACK = 0.12
#: Leaders that each node is compared with at first, those with most common bands.
LEADERS = 3
#: Nodes of one band that a task compares with each other.
BLOCK_NODES = 2_000

LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
SKETCH = "doc_id bigint, text_hash bigint, n_shingles bigint, node bigint, bits array<bigint>, bands array<bigint>"
LINKS = "a bigint, b bigint"
SKETCH_ARROW = pa.schema([(c.split()[0], pa.list_(pa.int64()) if "array" in c else pa.int64()) for c in SKETCH.split(", ")])


def shingle_sets(texts: list[bytes], words: int) -> Iterator[np.ndarray]:
    """The distinct hashed runs of ``words`` words of each text; a shorter text is one run, an empty one has none."""
    hashes, firsts = word_hashes([text.translate(LOWER) for text in texts])
    prefix, size = prefixes(hashes), len(hashes)
    runs = between(prefix, np.arange(max(0, size - words + 1)), np.arange(words, max(words, size + 1)))
    for begin, end in zip(firsts[:-1].tolist(), firsts[1:].tolist()):
        if end - begin >= words:
            yield np.unique(runs[begin : end - words + 1])
        elif end > begin:
            yield between(prefix, np.array([begin]), np.array([end]))
        else:
            yield np.zeros(0, np.uint64)


def _functions() -> tuple[np.ndarray, np.ndarray]:
    random = mixed(np.arange(1, 2 * MINIMA + 1, dtype=np.uint64)).astype(np.uint32)
    return random[:MINIMA] | np.uint32(1), random[MINIMA:]


def minima(shingles: np.ndarray, factors: np.ndarray, shifts: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function over a set that is not empty."""
    low = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(MINIMA, 0xFFFFFFFF, np.uint32)
    for first in range(0, len(low), 512):
        part = low[first : first + 512, None] ^ shifts
        part *= factors
        np.minimum(least, part.min(axis=0), out=least)
    return least


def sketch(docs: DataFrame, words: int) -> DataFrame:
    """For each row of ``docs`` the size of its set, a number for the set, and the minima's bits and bands."""
    rows = docs.select("doc_id", text_hash().alias("text_hash"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        factors, shifts = _functions()
        for batch in chunks(batches):
            sizes, nodes, bits, bands = [], [], [], []
            for shingles in shingle_sets(batch.column("text").to_pylist(), words):
                sizes.append(len(shingles))
                if not len(shingles):
                    nodes.append(None), bits.append(None), bands.append(None)
                    continue
                least = minima(shingles, factors, shifts)
                nodes.append(int(mixed(np.array([mixed(shingles).sum()], np.uint64)).view(np.int64)[0]))
                # A multiplied value is as good as random only in its high bits, so the lowest are taken after mixing.
                fine = mixed(least.astype(np.uint64))
                bits.append(np.concatenate([np.packbits((fine >> np.uint64(b)) & np.uint64(1)) for b in range(BITS)]).view(np.int64))
                rows_ = fine[: BANDS * BAND_ROWS].reshape(BANDS, BAND_ROWS) * (2 * np.arange(BAND_ROWS, dtype=np.uint64) + np.uint64(1))
                bands.append(mixed(rows_.sum(axis=1) + np.arange(BANDS, dtype=np.uint64)).view(np.int64))
            columns = [batch.column("doc_id"), batch.column("text_hash"), *map(pa.array, (sizes, nodes, bits, bands))]
            yield pa.RecordBatch.from_arrays([c.cast(f.type) for c, f in zip(columns, SKETCH_ARROW)], schema=SKETCH_ARROW)

    return stored(rows.mapInArrow(reduce, SKETCH), "shingle_sketches")


def similarity(one: Column, other: Column) -> Column:
    """Estimated from the packed bits of two sketches: differing minima differ in one of their bits but for one in ``2 ** BITS``."""
    longs = MINIMA // 64
    differ = F.lit(0)
    for i in range(longs):
        bits = F.lit(0).cast("long")
        for b in range(BITS):
            bits = bits.bitwiseOR(F.get(one, F.lit(b * longs + i)).bitwiseXOR(F.get(other, F.lit(b * longs + i))))
        differ = differ + F.bit_count(bits)
    return 1 - differ / (MINIMA * (1 - 2.0**-BITS))


def _links(one: np.ndarray, other: np.ndarray, percent: int) -> bool:
    common = len(np.intersect1d(one, other, assume_unique=True))
    return 100 * common >= percent * (len(one) + len(other) - common)


def texts_of(wanted: DataFrame, docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """``node`` and ``text`` for each of the distinct nodes in ``wanted``."""
    places = wanted.select("node").distinct().join(nodes, "node").select("node", "place.*")
    texts = docs.select("doc_id", text_hash().alias("text_hash"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    same = texts["doc_id"].eqNullSafe(places["doc_id"]) & (texts["text_hash"] == places["text_hash"])
    return stored(texts.join(places, same).select("node", "text").dropDuplicates(["node"]), "near_texts")


def confirmed(pairs: DataFrame, docs: DataFrame, nodes: DataFrame, words: int, percent: int) -> DataFrame:
    """Those of ``pairs`` (``a``, ``b``) whose full sets share ``percent`` of their union or more."""
    near = texts_of(pairs.select(F.explode(F.array("a", "b")).alias("node")), docs, nodes)
    both = pairs.join(near.select(F.col("node").alias("a"), F.col("text").alias("text_a")), "a").join(near.select(F.col("node").alias("b"), F.col("text").alias("text_b")), "b")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for first in range(0, batch.num_rows, 500):
                part = batch.slice(first, 500)
                sets = (shingle_sets(part.column(c).to_pylist(), words) for c in ("text_a", "text_b"))
                keep += [_links(one, other, percent) for one, other in zip(*sets)]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return stored(both.select("a", "b", "text_a", "text_b").mapInArrow(compare, LINKS), "confirmed_links")


def in_blocks(nodes: DataFrame, bucket: str) -> DataFrame:
    """``nodes`` with the blocks ``i`` and ``j`` for which a task compares them.

    Each bucket is cut into blocks of about ``BLOCK_NODES``, and each two of them
    meet in one task. Buckets whose nodes have one ``component`` are left out.
    """
    sizes = nodes.groupBy(bucket).agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count(F.lit(1)).alias("n"))
    blocks = sizes.where("low != high").select(bucket, F.ceil(F.col("n") / BLOCK_NODES).cast("int").alias("blocks"))
    dealt = nodes.join(blocks, bucket).withColumn("own", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    placed = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return placed.withColumn("i", F.least("own", "other")).withColumn("j", F.greatest("own", "other")).drop("blocks", "other")


def _similar(table: pa.Table, percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows of block ``i``, rows of block ``j``, and the estimated similarity of each two, -1 if too low or in one component."""
    bits = np.array(table.column("bits").to_pylist(), np.int64).view(np.uint64).reshape(table.num_rows, BITS, -1)
    group, own, i, j = (table.column(c).to_numpy() for c in ("component", "own", "i", "j"))
    left, right = np.flatnonzero(own == i[0]), np.flatnonzero(own == j[0])
    alike = np.full((len(left), len(right)), -1, np.float32)
    for row, x in enumerate(left):
        differ = np.bitwise_count(np.bitwise_or.reduce(bits[right] ^ bits[x], axis=1)).sum(axis=1)
        estimate = 1 - differ / (MINIMA * (1 - 2.0**-BITS))
        alike[row] = np.where((estimate >= percent / 100 - SLACK) & (group[right] != group[x]), estimate, -1)
    return left, right, alike


def across(banded: DataFrame, groups: DataFrame, docs: DataFrame, nodes: DataFrame, words: int, percent: int) -> DataFrame:
    """Links between different ``groups`` of nodes that share a band, as many as it takes to connect what is linked.

    First the sketches of each band are compared, which joins similar nodes
    into neighbourhoods. Then the full sets of each neighbourhood are compared,
    most similar first, leaving out nodes that are connected by then. Neither
    step returns more than one row for each node that a task gets.
    """
    grouped = lambda of: of.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))

    def neighbours(table: pa.Table) -> pa.Table:
        left, right, alike = _similar(table, percent)
        near, node = alike >= 0, table.column("node").to_numpy()
        label, before = np.arange(table.num_rows), None
        while before is None or (label != before).any():
            before = label.copy()
            np.minimum.at(label, left, np.where(near, label[right], len(label)).min(axis=1, initial=len(label)))
            np.minimum.at(label, right, np.where(near.T, label[left], len(label)).min(axis=1, initial=len(label)))
        found = label != np.arange(table.num_rows)
        return pa.table({"a": node[found], "b": node[label[found]]})

    banded = in_blocks(grouped(banded), "band").join(nodes.select("node", "bits"), "node")
    near = components(banded.groupBy("band", "i", "j").applyInArrow(neighbours, LINKS)).withColumnRenamed("component", "near")
    members = stored(near.join(nodes.select("node", "bits"), "node"), "neighbourhoods")

    def connect(table: pa.Table) -> pa.Table:
        left, right, alike = _similar(table, percent)
        node, group = table.column("node").to_numpy(), table.column("component").to_pylist()
        sets = [next(shingle_sets([text], words)) for text in table.column("text").to_pylist()]
        root = {g: g for g in group}

        def find(g: int) -> int:
            while root[g] != g:
                root[g] = g = root[root[g]]
            return g

        a, b = [], []
        rows, columns = np.nonzero(alike >= 0)
        for k in np.argsort(-alike[rows, columns], kind="stable"):
            x, y = left[rows[k]], right[columns[k]]
            one, other = find(group[x]), find(group[y])
            if one != other and _links(sets[x], sets[y], percent):
                root[one] = other
                a.append(node[x]), b.append(node[y])
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    placed = in_blocks(grouped(members), "near").join(texts_of(members, docs, nodes), "node")
    return stored(placed.groupBy("near", "i", "j").applyInArrow(connect, LINKS), "confirmed_links")


def group_documents(docs: DataFrame, words: int = SHINGLE_WORDS, percent: int = MIN_PERCENT) -> DataFrame:
    """``doc_id``, ``text_hash``, ``n_shingles``, ``component_id``, the smallest id in its group, and ``component`` for each row of ``docs``.

    Needs ``doc_id`` and ``text`` and carries no other column. Words stand
    between ASCII blanks and differ if more than the case of A to Z differs.
    Documents without words are alone. Null ids count as larger than all others.
    ``component`` tells groups apart that share their smallest id; it is null for documents without words.
    """
    sketches = sketch(docs, words)
    nodes = stored(
        sketches.where("node is not null").groupBy("node").agg(F.min(F.struct("doc_id", "text_hash")).alias("place"), F.first("bits").alias("bits"), F.first("bands").alias("bands")),
        "shingle_sets",
    )
    banded = nodes.select("node", F.explode("bands").alias("band"))
    leaders = banded.groupBy("band").agg(F.min("node").alias("leader"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    shared = stored(banded.join(leaders, "band"), "shared_bands")
    follows = shared.where("node != leader").groupBy("node", "leader").agg(F.count(F.lit(1)).alias("n"))
    best = follows.groupBy("node").agg(F.slice(F.sort_array(F.collect_list(F.struct("n", "leader")), asc=False), 1, LEADERS).alias("best"))
    pairs = best.select("node", F.explode("best.leader").alias("leader"))
    bits = nodes.select("node", "bits")
    sketched = pairs.join(bits, "node").join(bits.select(F.col("node").alias("leader"), F.col("bits").alias("leader_bits")), "leader")
    likely = sketched.where(similarity(F.col("bits"), F.col("leader_bits")) >= percent / 100 - SLACK)
    links = confirmed(stored(likely.select(F.col("leader").alias("a"), F.col("node").alias("b")), "likely_links"), docs, nodes, words, percent)
    groups = stored(components(links), "groups")
    more = across(shared.select("band", "node"), groups, docs, nodes, words, percent)
    if more.limit(1).count():
        groups = stored(components(links.unionAll(more)), "groups")
    members = sketches.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    first = members.where("node is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return members.join(first, "component", "left").select("doc_id", "text_hash", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"), "component")


def keep_one_of_each_group(docs: DataFrame) -> DataFrame:
    """One row of ``docs``, unchanged, of each group: the one with the smallest id, then text hash, then place in ``docs``.

    Of documents without words, only rows with the same id and text are a group.
    """
    key = ["doc_id", "text_hash"]
    copies = group_documents(docs).groupBy("component", *key).agg(F.count(F.lit(1)).alias("n"))
    alone = F.when(F.col("component").isNull(), F.struct(*key)).alias("alone")
    first = copies.groupBy("component", alone).agg(F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), *key, "n")).alias("first"))
    kept = stored(first.select(F.col("first.doc_id").alias("_id"), F.col("first.text_hash").alias("_hash"), "first.n"), "kept_documents")
    rows = docs.select(F.struct("*").alias("row"), "doc_id", text_hash().alias("text_hash"))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash"))
    found = rows.join(kept.where("n = 1"), same, "left_semi").select("row")
    repeated = kept.where("n > 1")
    if repeated.limit(1).count():
        placed = rows.withColumn("place", F.monotonically_increasing_id()).join(repeated, same, "left_semi")
        found = found.unionAll(placed.groupBy(*key).agg(F.min_by("row", "place").alias("row")).select("row"))
    return found.select("row.*")


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's group of near copies by shingles of four words, and whether it is the one that stays."""
    found = group_documents(read_table(spark, tables_dir, "documents"), words=4)
    return found.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))
