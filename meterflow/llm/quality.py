"""Reject documents by rules on their text and by how often their host breaks the rules.

Documents that break a base rule are rejected. Milder rules each have a limit
that moves with the document's host (its ``source``): a host that breaks the rule
habitually is held to the limit itself, any other gets up to twice as much, so a
document that is far beyond the limit is rejected wherever it comes from.

Small hosts say little, so every host's failure rate is shrunk towards the rate
over all hosts, with a beta prior fitted to the spread of the hosts' own rates
beyond what chance alone makes of hosts of their size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.llm.tables import read_table, stored

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

#: The milder rules, as SQL conditions for a failure of ``{times}`` the limit.
MILD_RULES = {
    "symbols": "10 * n_symbols > {times} * n_words",
    "repeated_lines": "10 * n_dup_lines > {times} * 3 * n_lines",
    "repeated_words": "5 * n_repeat_words > {times} * n_words",
    "word_length": "{times} * word_chars < 3 * n_words or word_chars > {times} * 12 * n_words",
}
#: No host gets more than so many times a limit; documents without a host get as much.
MOST_TIMES = 2.0
#: A host breaks a rule habitually at this shrunken rate or more, if that is also so many times the rate over all other hosts.
HABITUAL_RATE = 0.2
HABITUAL_LIFT = 2.0

BLANKS = " \t\n\x0b\x0c\r"
MEASURES = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]


def words_of(text: Column) -> Column:
    """Words between blanks; null and blank texts have none."""
    trimmed = F.btrim(text, F.lit(BLANKS))
    return F.when(F.coalesce(trimmed, F.lit("")) == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+"))


def _window(words: Column, start: Column) -> tuple[Column, Column, Column]:
    return F.get(words, start), F.get(words, start + 1), F.get(words, start + 2)


def measure(docs: DataFrame) -> DataFrame:
    """Each row of ``docs`` as the struct ``row``, with counts on its ``text``.

    ``n_lines`` are the lines that hold a word, ``n_dup_lines`` those of them
    that equal an earlier one. ``n_repeat_words`` are the words inside windows
    of 3 words that the text holds twice or more. A null text counts as empty.

    Windows are compared as numbers: a hash in the high bits and the window's
    start in the low ones, just wide enough for the text. Sorting brings equal
    windows together, and neighbours with one hash are compared word by word.
    """
    rows = docs.select(F.struct("*").alias("row"))
    split = rows.select("row", F.coalesce("row.text", F.lit("")).alias("text"), words_of(F.col("row.text")).alias("words"))
    lines = F.filter(F.split("text", "\n"), lambda line: F.btrim(line, F.lit(BLANKS)) != "")
    counted = split.select(
        "row", "text", "words", lines.alias("lines"), F.size("words").alias("size"), F.length(F.bin(F.size("words"))).alias("bits")
    )
    windows = F.when(
        F.col("size") >= 3,
        F.transform(
            F.sequence(F.lit(0), F.col("size") - 3),
            lambda i: F.call_function("shiftleft", F.xxhash64(*_window(F.col("words"), i)), F.col("bits")).bitwiseOR(i.cast("long")),
        ),
    ).otherwise(F.array().cast("array<bigint>"))
    found = counted.select(
        "row", "words", "bits",
        F.col("size").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace("text", r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.sort_array(windows).alias("windows"),
    )
    key = lambda window: F.call_function("shiftright", window, F.col("bits"))
    start = lambda window: window.bitwiseAND(F.call_function("shiftleft", F.lit(1).cast("long"), F.col("bits")) - 1).cast("int")

    def same(one: Column, other: Column) -> Column:
        pairs = zip(_window(F.col("words"), start(one)), _window(F.col("words"), start(other)))
        equal = key(one) == key(other)
        for a, b in pairs:
            equal = equal & (a == b)
        return F.coalesce(equal, F.lit(False))

    alike = F.filter("windows", lambda w, i: same(w, F.get("windows", i + 1)) | same(w, F.get("windows", i - 1)))
    starts = found.select("row", *MEASURES[:-1], F.array_sort(F.transform(alike, start)).alias("starts"))
    covered = F.transform("starts", lambda s, i: F.least(F.lit(3), F.coalesce(F.get("starts", i + 1) - s, F.lit(3))))
    repeated = F.aggregate(covered, F.lit(0).cast("long"), lambda n, x: n + x).alias("n_repeat_words")
    # As the output of a generator the measures are computed once, however many rules and filters then use them.
    return starts.select("row", F.inline(F.array(F.struct(*MEASURES[:-1], repeated))))


def base_failed() -> Column:
    """Too few words, or too many of them in repeated windows."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))


def host_habits(measured: DataFrame) -> DataFrame:
    """For each ``host``, its documents, and for each milder rule the shrunken failure rate and how many times the limit its documents may reach.

    Documents without a host are left out. A host is compared with the documents
    of all others, so its own size doesn't raise what it is held to. A single host
    has no others, and ``HABITUAL_RATE`` alone decides. The prior's mean is the failure rate
    over all hosts; its weight, in documents, follows from how much further the hosts'
    rates spread around that mean than those of equal hosts would by chance. Only that prior comes to the driver.
    """
    failures = [F.count_if(F.expr(rule.format(times=1))).alias(f"{name}_failed") for name, rule in MILD_RULES.items()]
    hosts = stored(measured.where("host is not null").groupBy("host").agg(F.count(F.lit(1)).alias("n_docs"), *failures), "host_failures")
    rate = {name: F.col(f"{name}_failed") / F.col("n_docs") for name in MILD_RULES}
    totals = hosts.agg(F.count(F.lit(1)).alias("n_hosts"), F.sum("n_docs").alias("n_docs"), *[F.sum(f"{name}_failed").alias(name) for name in MILD_RULES]).first()
    n_docs = totals["n_docs"] or 0
    means = {name: totals[name] / n_docs if n_docs else 0.0 for name in MILD_RULES}
    spreads = hosts.agg(*[
        (F.sum(F.col("n_docs") * (rate[name] - F.lit(means[name])) ** 2) / F.sum("n_docs")).alias(name) for name in MILD_RULES
    ]).first()
    judged = []
    for name in MILD_RULES:
        mean = means[name]
        chance = mean * (1 - mean) * totals["n_hosts"] / max(n_docs, 1)
        spread = (spreads[name] or 0.0) - chance
        weight = max(mean * (1 - mean) / spread - 1, 1.0) if spread > 1e-9 else 1e9
        shrunken = (F.col(f"{name}_failed") + F.lit(mean * weight)) / (F.col("n_docs") + F.lit(weight))
        others = F.coalesce(F.try_divide(F.lit(totals[name]) - F.col(f"{name}_failed"), F.lit(n_docs) - F.col("n_docs")), F.lit(0.0))
        times = F.try_divide(F.greatest(F.lit(HABITUAL_RATE), HABITUAL_LIFT * others), shrunken)
        judged += [shrunken.alias(f"{name}_rate"), F.greatest(F.lit(1.0), F.least(F.lit(MOST_TIMES), times)).alias(f"{name}_times")]
    return stored(hosts.select("host", "n_docs", *judged), "host_habits")


def with_verdicts(measured: DataFrame, habits: DataFrame) -> DataFrame:
    """``measured`` with ``base_failed`` and ``kept``."""
    broken = F.lit(False)
    for name, rule in MILD_RULES.items():
        broken = broken | F.expr(rule.format(times=f"coalesce({name}_times, {MOST_TIMES}D)"))
    judged = measured.join(habits.drop("n_docs"), "host", "left")
    return judged.withColumn("base_failed", base_failed()).withColumn("kept", ~F.col("base_failed") & ~broken)


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, unchanged, that break no base rule and stay within the limits of their host.

    Needs ``text`` and ``source``; any other columns are carried, whatever their
    names. Rows are stored with their counts, since measuring costs more than moving them.
    """
    measured = stored(measure(docs).withColumn("host", F.col("row.source")), "measured_documents")
    return with_verdicts(measured, host_habits(measured)).where("kept").select("row.*")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text measures and whether it is kept."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "source")
    counts = measure(docs).select(F.col("row.doc_id").alias("doc_id"), F.col("row.source").alias("host"), *MEASURES)
    measured = stored(counts, "text_measures")
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return with_verdicts(measured, host_habits(measured)).select("doc_id", *columns, "host", "n_lines")
