"""Remove runs of words that occur more than once in the corpus, down to exact boundaries.

Every document is cut into blocks of ``BLOCK_WORDS`` words without overlap, and
these are indexed. Every run of so many words, at any place, probes the index.
A window of ``WINDOW_WORDS`` words holds a whole block wherever it lies, so a
window that occurs twice has a hit inside. The hits are then extended: the
windows around them are compared themselves, and windows that repeat make up
the longest repeated runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterflow.llm.repeats import Places, repeated_places
from meterflow.llm.rolling import between, exact_between, exact_prefixes, prefixes, run_starts, word_edges, word_hashes
from meterflow.llm.tables import attach, read_table, stored, text_hash

WINDOW_WORDS = 35
BLOCK_WORDS = (WINDOW_WORDS + 1) // 2


def probes(batch: pa.RecordBatch) -> Places:
    """All runs of ``BLOCK_WORDS`` words; those that start at a multiple of it are indexed."""
    words, firsts = word_hashes(batch.column("text").to_pylist())
    begin = run_starts(firsts, BLOCK_WORDS)
    own = begin - np.repeat(firsts[:-1], np.diff(np.searchsorted(begin, firsts)))
    return Places(firsts, begin, between(prefixes(words), begin, begin + BLOCK_WORDS), own % BLOCK_WORDS == 0)


def windows(batch: pa.RecordBatch) -> Places:
    """The windows that hold a hit, given as ``places``; their bytes are hashed, with one blank between words."""
    texts = [b" ".join(text.split()) for text in batch.column("text").to_pylist()]
    data = np.frombuffer(b" ".join([*texts, b""]), np.uint8)
    first_byte, end_byte, firsts = word_edges(data, texts)
    near = np.zeros(firsts[-1] + 1, np.int64)
    for first, hits in zip(firsts, batch.column("places").to_pylist()):
        at = np.frombuffer(hits, "<u4").astype(np.int64)
        np.add.at(near, first + np.maximum(at - (WINDOW_WORDS - BLOCK_WORDS), 0), 1)
        np.add.at(near, first + at + 1, -1)
    begin = run_starts(firsts, WINDOW_WORDS)
    begin = begin[np.cumsum(near)[begin] > 0]
    hashes = exact_between(exact_prefixes(data), first_byte[begin], end_byte[begin + WINDOW_WORDS - 1])
    return Places(firsts, begin, hashes, np.ones(len(begin), bool))


def keep(text: bytes, repeated: bytes | None) -> tuple[int, int, str]:
    """The number of words, of removed words, and the others joined by blanks; ``repeated`` are the starts of windows."""
    words = text.split()
    if not repeated:
        return len(words), 0, b" ".join(words).decode()
    change = np.zeros(len(words) + 1, np.int64)
    starts = np.frombuffer(repeated, "<u4").astype(np.int64)
    change[starts] += 1
    change[starts + WINDOW_WORDS] -= 1
    kept = np.flatnonzero(np.cumsum(change)[:-1] == 0).tolist()
    return len(words), len(words) - len(kept), b" ".join([words[i] for i in kept]).decode()


def remove_repeated_runs(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and ``kept``, the remaining words joined by blanks, for each row of ``docs``.

    Needs ``doc_id`` and ``text`` and carries no other column. Words stand
    between ASCII blanks. A null text has none. A repeated row repeats all its windows.
    """
    text = F.coalesce("text", F.lit("")).cast("binary")
    rows = docs.select("doc_id", text_hash().alias("text_hash"), text.alias("text"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    hits = repeated_places(rows, probes, size, width=4)
    joined = stored(attach(rows, hits, "places"), "block_hits")
    near = joined.where("places is not null")
    repeated = repeated_places(near, windows, size // 4)

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = [keep(text.as_py(), places.as_py()) for text, places in zip(batch.column("text"), batch.column("places"))]
            columns = [pa.array(column, kind) for column, kind in zip(zip(*out), [pa.int64(), pa.int64(), pa.string()])]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "n_words", "n_removed", "kept"])

    settled = joined.where("places is null").select("doc_id", "text", "places")
    others = attach(near.drop("places"), repeated, "places").select("doc_id", "text", "places")
    schema = T.StructType([docs.schema["doc_id"], *T.StructType.fromDDL("n_words bigint, n_removed bigint, kept string").fields])
    return settled.unionAll(others).mapInArrow(finish, schema)


def document_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's words, those removed because their passage occurs elsewhere, and a digest of the rest."""
    found = remove_repeated_runs(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
