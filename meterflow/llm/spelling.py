"""Group spelling variants: words that differ from a much more frequent word by one letter.

Two words one edit apart share their first or their last half, so words meet in
blocks by half. Within a block, products of letter-count matrices (Gram matrices)
give the squared distances between all count vectors. One edit changes a count by one, or two
counts by one each: only pairs of adjacent lengths at a squared distance of two or
less are compared letter by letter. A block of very many words is cut into
stripes, and each pair of stripes is a block of its own.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.llm.tables import read_table, stored

#: Shortest word that counts, in code points.
MIN_LETTERS = 7
#: A word's form is at least so many times as frequent.
FORM_RATIO = 10
#: One run in so many loses a letter.
SLIP_EVERY = 31
#: a to z, then U+00C0 to U+00FF.
N_LETTERS = 26 + 64
#: For UTF-8 text; no byte of another character lies in this range.
LOWER = bytes(c + 32 if ord("A") <= c <= ord("Z") else c for c in range(256))

#: Words that a block may have before it is cut into stripes.
STRIPE_WORDS = 4096
#: Rows of blocks for each group of blocks that a task takes.
GROUP_ROWS = 200_000
#: Words that are multiplied at once.
TILE_WORDS = 256
#: Different words that a task counts before it hands them on.
COUNTED_WORDS = 300_000

COUNTS = pa.schema([("word", pa.string()), ("n", pa.int64())])
NEAR = "word string, n_near bigint, near_n bigint, near_word string"
NEAR_ARROW = pa.schema([("word", pa.string()), ("n_near", pa.int64()), ("near_n", pa.int64()), ("near_word", pa.string())])


def count_words(docs: DataFrame, min_letters: int = MIN_LETTERS, slip_every: int = SLIP_EVERY) -> DataFrame:
    """``word`` and ``n``, its occurrences in all texts, for words of at least ``min_letters`` letters.

    Words are runs of Latin letters with A to Z in lower case. One in ``slip_every``
    (document, run) pairs, chosen by a checksum, loses a letter, as in a slip of the
    pen. A null text has no words; a null id counts as empty.
    """
    run = re.compile(r"[a-zÀ-ÿ]{%d,}" % min_letters)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter[str] = Counter()

        def handed_on() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(total.keys(), pa.string()), pa.array(total.values(), pa.int64())], schema=COUNTS)

        for batch in batches:
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                found = Counter(run.findall((text.as_py() or b"").translate(LOWER).decode()))
                start = zlib.crc32(f"{'' if doc is None else doc}:".encode())
                for word, n in found.items():
                    h = zlib.crc32(word.encode(), start)
                    if h % slip_every == 0:
                        at = h % len(word)
                        word = word[:at] + word[at + 1 :]
                        if len(word) < min_letters:
                            continue
                    total[word] += n
                if len(total) > COUNTED_WORDS:
                    yield handed_on()
                    total.clear()
        yield handed_on()

    return docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def blocks(words: DataFrame) -> DataFrame:
    """Each word of ``words`` once for every block that it belongs to.

    A word of length L and one of L or L + 1 that are one edit apart share their
    first or last L // 2 letters, so a word of even length also joins the blocks
    of the words that are shorter by one.
    """
    length = F.length("word")
    halves = F.array_distinct(F.array(F.floor(length / 2), F.floor((length - 1) / 2)).cast("array<int>"))
    by_size = words.select("word", "n", F.explode(halves).alias("half"))
    first, last = F.expr("left(word, half)"), F.expr("right(word, half)")
    ends = F.array(F.xxhash64(F.lit(0), "half", first), F.xxhash64(F.lit(1), "half", last))
    return by_size.select("word", "n", "half", F.posexplode(ends).alias("side", "block"))


def striped(rows: DataFrame) -> DataFrame:
    """``rows`` with ``cell``, within which words are compared; words of different ``stripe`` if it holds two of them."""
    large = rows.groupBy("block").count().where(F.col("count") > STRIPE_WORDS)
    large = large.select(F.col("block").alias("_block"), F.ceil(F.col("count") / STRIPE_WORDS).alias("stripes"))
    dealt = rows.join(large, F.col("block") == F.col("_block"), "left").withColumn("stripes", F.coalesce("stripes", F.lit(1)))
    dealt = dealt.withColumn("stripe", F.expr("pmod(hash(word), stripes)").cast("int"))
    others = dealt.withColumn("other", F.explode(F.expr("sequence(0L, stripes - 1)")))
    cell = F.xxhash64("block", F.least("stripe", "other"), F.greatest("stripe", "other"))
    return others.select("word", "n", "half", "side", cell.alias("cell"), "stripe", (F.col("stripe") != F.col("other")).alias("mixed"))


def letters(words: np.ndarray) -> np.ndarray:
    """Code points of ``words``, one row each, filled up with zeros."""
    return np.ascontiguousarray(words).view(np.uint32).reshape(len(words), -1)


def letter_counts(codes: np.ndarray) -> np.ndarray:
    row, column = np.nonzero(codes)
    code = codes[row, column].astype(np.int64)
    letter = np.where(code < 0xC0, code - ord("a"), code - 0xC0 + 26)
    counts = np.bincount(row * N_LETTERS + letter, minlength=len(codes) * N_LETTERS).reshape(-1, N_LETTERS)
    # Squares of counts must stay exact.
    return counts.astype(np.float32 if codes.shape[1] < 2048 else np.float64)


def one_edit_apart(codes: np.ndarray, sizes: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether word ``a[i]`` becomes ``b[i]``, which is as long or longer by one, when one letter is replaced or inserted."""
    short, long = codes[a], codes[b]
    differ = short != long
    first = differ.argmax(axis=1)
    shifted = np.pad(short, ((0, 0), (1, 0)))[:, :-1] != long
    after = np.arange(codes.shape[1]) > first[:, None]
    return np.where(sizes[a] == sizes[b], differ.sum(axis=1) == 1, ~(shifted & after).any(axis=1))


def near_pairs(words: np.ndarray, half: int, side: np.ndarray, cell: np.ndarray, stripe: np.ndarray, mixed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of words one edit apart within each ``cell``; rows come sorted by cell, and all have the same ``half``."""
    codes = letters(words)
    sizes = (codes > 0).sum(axis=1)
    counts = letter_counts(codes)
    squares = (counts * counts).sum(axis=1)
    starts = np.flatnonzero(np.concatenate([[True], cell[1:] != cell[:-1]]))
    ends = np.append(starts[1:], len(cell))
    tile = max(1, min(TILE_WORDS, (1 << 22) // codes.shape[1]))
    found = []
    at = 0
    while at < len(starts):
        # Small cells share a tile; a large one takes several, each against itself and those after it.
        last = max(at + 1, int(np.searchsorted(ends, starts[at] + tile, "right")))
        begin, end = int(starts[at]), int(ends[last - 1])
        for i in range(begin, end, tile):
            rows = slice(i, min(i + tile, end))
            for j in range(i, end, tile):
                columns = slice(j, min(j + tile, end))
                close = squares[rows, None] + squares[columns] - 2 * (counts[rows] @ counts[columns].T) <= 2
                close &= cell[rows, None] == cell[columns]
                a, b = np.nonzero(close)
                a, b = a + i, b + j
                found.append(np.stack([a, b])[:, a < b])
        at = last
    a, b = np.concatenate(found, axis=1)
    a, b = np.where(sizes[a] <= sizes[b], a, b), np.where(sizes[a] <= sizes[b], b, a)
    wanted = (sizes[b] - sizes[a] <= 1) & (sizes[a] // 2 == half) & (~mixed[a] | (stripe[a] != stripe[b]))
    a, b = a[wanted], b[wanted]
    kept = []
    step = max(1, (1 << 22) // codes.shape[1])
    for i in range(0, len(a), step):
        x, y = a[i : i + step], b[i : i + step]
        # A pair that shares both halves counts in the block of the first half only.
        same_first = (codes[x, :half] == codes[y, :half]).all(axis=1)
        kept.append(one_edit_apart(codes, sizes, x, y) & (same_first == (side[x] == 0)))
    true = np.concatenate(kept) if kept else np.zeros(0, bool)
    return a[true], b[true]


def compare_blocks(table: pa.Table) -> pa.Table:
    """For each word with near words in a cell: how many, and the most frequent one."""
    table = table.sort_by([("half", "ascending"), ("cell", "ascending")])
    columns = {c: table.column(c).to_numpy() for c in ("n", "half", "side", "cell", "stripe", "mixed")}
    edges = np.flatnonzero(np.diff(columns["half"], prepend=-1, append=-1))
    out = []
    for begin, end in zip(edges[:-1].tolist(), edges[1:].tolist()):
        own = {c: v[begin:end] for c, v in columns.items()}
        words = np.array(table.column("word").slice(begin, end - begin).to_pylist())
        a, b = near_pairs(words, int(own["half"][0]), own["side"], own["cell"], own["stripe"], own["mixed"])
        if not len(a):
            continue
        one, other = np.concatenate([a, b]), np.concatenate([b, a])
        order = np.lexsort((words[other], -own["n"][other], one))
        one, other = one[order], other[order]
        starts = np.flatnonzero(np.diff(one, prepend=-1))
        values = words[one[starts]], np.diff(starts, append=len(one)), own["n"][other[starts]], words[other[starts]]
        out.append(pa.Table.from_arrays([pa.array(v.tolist(), f.type) for v, f in zip(values, NEAR_ARROW)], schema=NEAR_ARROW))
    return pa.concat_tables(out) if out else NEAR_ARROW.empty_table()


def follow(forms: DataFrame, most: int) -> DataFrame:
    """``word`` and ``root``, the last form on its way, for pairs of ``word`` and ``form``.

    Frequencies grow by ``FORM_RATIO`` at each step and end at ``most``, which bounds
    the way. Each join doubles the steps taken.
    """
    steps = max(1, math.floor(math.log(max(most, 1), FORM_RATIO)) + 1)
    roots = forms.select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(steps))):
        further = roots.select(F.col("word").alias("_word"), F.col("root").alias("_root"))
        roots = roots.join(further, F.col("root") == F.col("_word"), "left").select("word", F.coalesce("_root", "root").alias("root"))
    return roots


def spelling_variants(words: DataFrame) -> DataFrame:
    """``word``, ``n``, ``n_near``, ``form``, ``form_n`` and ``root`` for each of ``words`` (``word``, ``n``; no word twice).

    ``n_near`` counts the words one inserted, deleted or replaced letter apart. The
    most frequent of these (of equal ones the first in code-point order) is the
    word's ``form`` if it is ``FORM_RATIO`` times as frequent, else there is none.
    ``root`` is the last form on the way from form to form, or the word itself.
    """
    total, most = words.agg(F.count("*"), F.coalesce(F.max("n"), F.lit(0))).first()
    groups = max(1, math.ceil(3 * total / GROUP_ROWS))
    dealt = striped(blocks(words)).withColumn("group", F.expr(f"pmod(cell, {groups})"))
    near = dealt.groupBy("group").applyInArrow(lambda table: compare_blocks(table), NEAR)
    own = words.select("word", "n", F.lit(0).cast("bigint").alias("n_near"), F.lit(None).cast("struct<less:bigint,word:string>").alias("best"))
    found = near.select("word", F.lit(None).cast("bigint").alias("n"), "n_near", F.struct((-F.col("near_n")).alias("less"), F.col("near_word").alias("word")).alias("best"))
    merged = own.unionAll(found).groupBy("word").agg(F.max("n").alias("n"), F.sum("n_near").alias("n_near"), F.min("best").alias("best"))
    is_form = -F.col("best.less") >= FORM_RATIO * F.col("n")
    known = stored(
        merged.select("word", "n", "n_near", F.when(is_form, F.col("best.word")).alias("form"), F.when(is_form, -F.col("best.less")).alias("form_n")), "near_words"
    )
    roots = follow(known.where("form is not null"), most).withColumnRenamed("word", "_word")
    joined = known.join(roots, F.col("word") == F.col("_word"), "left")
    return joined.select("word", "n", "n_near", "form", "form_n", F.coalesce("root", "word").alias("root"))


def word_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every longer word that the documents hold twice or more, with its near words and the form it is a variant of."""
    words = stored(count_words(read_table(spark, tables_dir, "documents")).where("n >= 2"), "counted_words")
    return spelling_variants(words)
