"""Find credentials in text: known forms by pattern, others by how random their characters look.

Two character models, one of random strings and one of ordinary identifiers,
give the probability of each character after the one before it. A long token
that no pattern covers is reported if the random model explains it better. The
models learn from the corpus: the values that the patterns find are labelled
random, and the words of a bounded sample of documents ordinary.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from meterflow.llm.tables import read_table, stored

ASSIGN = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: In the order in which spans with one start are listed.
PATTERNS = {"assign": ASSIGN, "access": r"AKIA[A-Z0-9]{16,}", "hex": r"[0-9a-f]{24,}", "random": r"[A-Za-z0-9+/_=-]{20,}"}
KINDS = list(PATTERNS)
MIN_ASSIGNED = 6

#: Characters that the models know; any other counts as one more.
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-."
TRAINING_DOCUMENTS = 2_000
MIN_WORD = 6
SMOOTHING = 0.5
#: A token is random if its log-likelihood ratio is above this for each pair of characters.
MIN_RATIO = 0.0


def _matches(text: Column, kind: str) -> Column:
    """Each match with its length and that of the text between it and the match before."""
    pattern = PATTERNS[kind]
    found, between = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)
    return F.when(
        text.rlike(pattern),
        F.transform(
            F.arrays_zip(found.alias("value"), F.transform(between, F.length).alias("gap")),
            lambda m, i: F.struct(F.lit(kind).alias("kind"), i.alias("i"), m["gap"].alias("gap"), m["value"].alias("value")),
        ),
    ).otherwise(F.array().cast("array<struct<kind:string,i:int,gap:int,value:string>>"))


def scan(docs: DataFrame) -> DataFrame:
    """``doc_id``, a number for each row, and what the patterns match in ``text``. A null text is empty."""
    text = F.coalesce("text", F.lit(""))
    found = F.concat(*[_matches(F.col("text"), kind) for kind in KINDS])
    rows = docs.select("doc_id", text.alias("text")).select("doc_id", F.monotonically_increasing_id().alias("row"), found.alias("found"))
    return stored(rows, "secret_scan")


def spans(scanned: DataFrame) -> DataFrame:
    """``row``, ``kind``, ``start``, ``end`` and ``value`` of each match, without tokens that overlap a known form."""
    each = scanned.select("row", F.inline("found")).where("value is not null")
    so_far = Window.partitionBy("row", "kind").orderBy("i")
    placed = each.withColumn("end", F.sum(F.col("gap") + F.length("value")).over(so_far)).withColumn("start", F.col("end") - F.length("value"))
    valid = (F.col("kind") != "assign") | (F.length(F.regexp_extract("value", ASSIGN, 2)) >= MIN_ASSIGNED)
    order = Window.partitionBy("row").orderBy("start", "end")
    known = F.col("kind") != "random"
    before = F.max(F.when(known, F.col("end"))).over(order)
    after = F.min(F.when(known, F.col("start"))).over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    free = (F.coalesce(before, F.lit(0)) <= F.col("start")) & (F.coalesce(after, F.col("end")) >= F.col("end"))
    return placed.where(valid).withColumn("free", free).where(known | F.col("free")).select("row", "kind", "start", "end", "value")


def _codes(value: Column) -> Column:
    """The place of each character in ``ALPHABET``, 0 for any other."""
    return F.transform(
        F.sequence(F.lit(1), F.length(value)), lambda i: F.call_function("instr", F.lit(ALPHABET), F.call_function("substr", value, i, F.lit(1)))
    )


def fit(docs: DataFrame, labelled: DataFrame, training_documents: int = TRAINING_DOCUMENTS) -> list[float]:
    """The log-likelihood ratio, random against ordinary, of every pair of characters.

    ``labelled`` holds random strings as ``value``. Ordinary strings are the
    words of the ``training_documents`` documents whose ids have the smallest
    hashes. Only one number for each pair of ``ALPHABET`` comes to the driver.
    """
    sample = docs.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(training_documents).distinct()
    words = docs.join(sample, "doc_id", "left_semi").select(F.explode(F.split("text", r"[^A-Za-z0-9_.-]+")).alias("value"))
    strings = labelled.select(F.lit(1).alias("label"), "value").unionAll(words.where(F.length("value") >= MIN_WORD).select(F.lit(0), "value"))
    pairs = strings.select("label", _codes(F.col("value")).alias("codes")).where("size(codes) > 1").select(
        "label", F.posexplode("codes").alias("i", "a"), F.col("codes")
    )
    counts = pairs.select("label", "a", F.get("codes", F.col("i") + 1).alias("b")).where("b is not null").groupBy("label", "a", "b").count().collect()
    size = len(ALPHABET) + 1
    seen = [[[SMOOTHING] * size for _ in range(size)] for _ in range(2)]
    for row in counts:
        seen[row["label"]][row["a"]][row["b"]] += row["count"]
    chance = [[[n / sum(after) for n in after] for after in model] for model in seen]
    return [math.log(chance[1][a][b] / chance[0][a][b]) for a in range(size) for b in range(size)]


def randomness(value: Column, ratios: list[float]) -> Column:
    """The mean log-likelihood ratio of the pairs of characters in ``value``; null under two characters."""
    table = F.split(F.lit(",".join(f"{x:.4f}" for x in ratios)), ",").cast("array<double>")
    codes = _codes(value)
    steps = F.zip_with(codes, F.slice(codes, 2, F.length(value)), lambda a, b: F.get(table, a * (len(ALPHABET) + 1) + b))
    total = F.aggregate(F.filter(steps, lambda x: x.isNotNull()), F.lit(0.0), lambda sum_, x: sum_ + x)
    return F.when(F.length(value) > 1, total / (F.length(value) - 1))


def find_secrets(docs: DataFrame) -> DataFrame:
    """For each row of ``docs``, its ``doc_id`` and its spans by start: ``kind``, ``start``, ``end`` (in characters, end exclusive).

    Needs ``doc_id`` and ``text`` and carries no other column.
    """
    scanned = scan(docs)
    found = stored(spans(scanned), "secret_spans")
    assigned = F.regexp_extract("value", ASSIGN, 2)
    labelled = found.where("kind != 'random'").select(F.when(F.col("kind") == "assign", assigned).otherwise(F.col("value")).alias("value"))
    ratios = fit(docs, labelled)
    secret = (F.col("kind") != "random") | (randomness(F.col("value"), ratios) > MIN_RATIO)
    order = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    by_row = found.where(secret).groupBy("row").agg(F.array_sort(F.collect_list(F.struct("start", order.alias("order"), "end", "kind"))).alias("spans"))
    none = F.array().cast("array<struct<start:bigint,order:bigint,end:bigint,kind:string>>")
    return scanned.select("doc_id", "row").join(by_row, "row", "left").select("doc_id", F.coalesce("spans", none).alias("spans"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's number of credentials of each known form, and where all credentials lie."""
    found = find_secrets(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    known = F.filter("spans", lambda s: s["kind"] != "random")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *[count(kind) for kind in KINDS], F.sha2(listed(known).cast("binary"), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans")
    ).select("doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans", "n_random")
