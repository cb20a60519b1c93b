"""Find, over all documents, the places whose hash also occurs at another place.

Hashes are compared without a row for each place: a task takes documents in
chunks, settles what repeats within a chunk, and packs one place for each
remaining hash into a few binary rows, one for every range of hashes. So a hash
that is very frequent reaches another task at most once from each chunk.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame

CHUNK_BYTES = 4 << 20
#: Text bytes for each range of hashes; about two million words.
RANGE_BYTES = 12 << 20
#: Added to places whose hash very many chunks have.
FREQUENT = 1 << 31


class Places(NamedTuple):
    """Hashed places of the texts of a chunk, numbered through all texts and in order."""

    firsts: np.ndarray  #: number of the first place of each text, and the end of the last text
    numbers: np.ndarray
    hashes: np.ndarray
    indexed: np.ndarray  #: whether others that have the same hash count as repeated because of this place


PACKED = "chunk bigint, part bigint, hashes binary, steps binary, indexed binary, docs array<struct<doc_id:bigint,text_hash:bigint,first:bigint>>"
FOUND = "chunk bigint, places binary, alike binary, docs array<struct<doc_id:bigint,text_hash:bigint,first:bigint>>"
DOCS = pa.list_(pa.struct([("doc_id", pa.int64()), ("text_hash", pa.int64()), ("first", pa.int64())]))
PACKED_ARROW = pa.schema([("chunk", pa.int64()), ("part", pa.int64()), ("hashes", pa.binary()), ("steps", pa.binary()), ("indexed", pa.binary()), ("docs", DOCS)])
FOUND_ARROW = pa.schema([("chunk", pa.int64()), ("places", pa.binary()), ("alike", pa.binary()), ("docs", DOCS)])
RESULT = "doc_id bigint, text_hash bigint, places binary"
RESULT_ARROW = pa.schema([("doc_id", pa.int64()), ("text_hash", pa.int64()), ("places", pa.binary())])


def columns_of_bytes(values: np.ndarray, width: int) -> bytes:
    """The lowest ``width`` bytes of every number, all first bytes before all second ones: small numbers then compress well."""
    return values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()


def numbers_of(data: bytes, width: int) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8).reshape(width, -1)
    out = np.zeros((planes.shape[1], 8), np.uint8)
    out[:, :width] = planes.T
    return out.view("<u8").ravel()


def as_runs(numbers: np.ndarray) -> bytes:
    """Ascending ``numbers`` as the first one and the length of each run of consecutive ones, which is short where they cover passages."""
    starts = np.flatnonzero(np.diff(numbers, prepend=-2) != 1)
    return np.stack([numbers[starts], np.diff(starts, append=len(numbers))], axis=1).astype("<u4").tobytes()


def from_runs(data: bytes) -> np.ndarray:
    first, length = np.frombuffer(data, "<u4").reshape(-1, 2).T.astype(np.int64)
    return np.repeat(first - np.cumsum(length) + length, length) + np.arange(length.sum())


def chunks(batches: Iterator[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of ``batches`` with up to ``chunk_bytes`` of ``text``, or one longer text."""
    for batch in batches:
        sizes = np.cumsum(pc.binary_length(batch.column("text")).to_numpy(zero_copy_only=False), dtype=np.int64)
        begin = 0
        while begin < batch.num_rows:
            before = sizes[begin - 1] if begin else 0
            end = max(begin + 1, int(np.searchsorted(sizes, before + chunk_bytes, "right")))
            yield batch.slice(begin, end - begin)
            begin = end


def directory(batch: pa.RecordBatch, firsts: np.ndarray) -> list[dict]:
    """The documents of a chunk and the number of each one's first place; the last entry ends the last document."""
    keys = zip(batch.column("doc_id").to_pylist(), batch.column("text_hash").to_pylist(), firsts.tolist())
    return [*({"doc_id": doc, "text_hash": text, "first": first} for doc, text, first in keys), {"first": int(firsts[-1])}]


def by_document(found: DataFrame, runs: bool = False) -> DataFrame:
    """Places that are numbered through chunks, dealt to the documents of the chunks; with ``runs`` they come and go ``as_runs``."""
    read = from_runs if runs else lambda data: np.frombuffer(data, "<u4")
    write = as_runs if runs else lambda numbers: numbers.astype("<u4").tobytes()

    def gather(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        docs = next(r["docs"] for r in rows if r["docs"] is not None)
        places = np.unique(np.concatenate([read(r["places"]) for r in rows]))
        frequent = places[places >= FREQUENT] - FREQUENT
        if len(frequent):
            alike = np.concatenate([np.frombuffer(r["alike"], "<u4").reshape(2, -1) for r in rows if r["alike"]] or [np.zeros((2, 0), "<u4")], axis=1)
            frequent = np.union1d(frequent, alike[0][np.isin(alike[1], frequent)])
        usual = np.setdiff1d(places[places < FREQUENT], frequent).astype(np.int64)
        numbers = np.concatenate([usual, frequent.astype(np.int64)])
        marks = np.repeat([0, FREQUENT], [len(usual), len(frequent)])
        order = np.argsort(numbers)
        numbers, marks = numbers[order], marks[order]
        edges = np.searchsorted(numbers, [d["first"] for d in docs])
        out = [
            {"doc_id": d["doc_id"], "text_hash": d["text_hash"], "places": write(numbers[a:b] - d["first"] + marks[a:b])}
            for d, a, b in zip(docs, edges, edges[1:]) if b > a
        ]
        return pa.Table.from_pylist(out, RESULT_ARROW)

    return found.groupBy("chunk").applyInArrow(gather, RESULT).dropDuplicates(["doc_id", "text_hash"])


def _pack(chunk: int, places: Places, parts: int, width: int) -> tuple[list[dict], np.ndarray]:
    """Rows for the places whose hash the chunk has once, or first.

    Also the numbers of the places that repeat in the chunk, above the number of the place that stands for them in the rows.
    """
    if not len(places.hashes):
        return [], np.zeros((2, 0), np.int64)
    order = np.argsort(places.hashes)
    ordered = places.hashes[order]
    starts = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
    counts = np.diff(starts, append=len(ordered))
    again = np.stack([order, np.repeat(order[starts], counts)])[:, np.repeat(counts > 1, counts)]
    one = np.sort(order[starts])
    indexed = places.indexed.copy()
    if not indexed.all():
        indexed[order] = np.repeat(np.logical_or.reduceat(indexed[order], starts), counts)
    part = ((places.hashes[one] >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)
    by_part = np.argsort(part, kind="stable")
    one, edges = one[by_part], np.searchsorted(part[by_part], np.arange(parts + 1))
    rows = []
    for p in range(parts):
        own = one[edges[p] : edges[p + 1]]
        if len(own):
            steps = np.diff(places.numbers[own], prepend=0)
            rows.append({"chunk": chunk, "part": p, "hashes": columns_of_bytes(places.hashes[own], width), "steps": columns_of_bytes(steps, 4), "indexed": np.packbits(indexed[own]).tobytes()})
    return rows, places.numbers[again]


def repeated_places(docs: DataFrame, places: Callable[[pa.RecordBatch], Places], text_bytes: int, width: int = 8, frequent: int = 0, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """``doc_id``, ``text_hash`` and ``places`` of each document with a place whose hash another indexed place has.

    ``places`` come as packed 32-bit numbers, from 0 in each document and in
    order. Needs ``doc_id``, ``text_hash`` and ``text`` (binary, not null); the
    function ``places`` gets these and all other columns of ``docs``. It may number
    up to 2**31 places in a chunk. With a ``width`` under 8 only so many bytes of the
    hashes within a range are compared, which takes less room and reports a few
    places too many. ``text_bytes`` is the size of all texts. Places whose hash occurs
    in more than ``frequent`` chunks, if given, have ``FREQUENT`` added.
    """
    parts = max(1, math.ceil(text_bytes / RANGE_BYTES))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 32
        for number, batch in enumerate(chunks(batches, chunk_bytes)):
            found = places(batch)
            rows, again = _pack(first + number, found, parts, width)
            alike = again.astype("<u4").tobytes() if frequent else None
            rows.append({"chunk": first + number, "part": -1 - first - number, "steps": again[0].astype("<u4").tobytes(), "hashes": alike, "docs": directory(batch, found.firsts)})
            yield pa.RecordBatch.from_pylist(rows, PACKED_ARROW)

    def compare(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        if rows[0]["docs"] is not None:
            return pa.Table.from_pylist([{"chunk": r["chunk"], "places": r["steps"], "alike": r["hashes"], "docs": r["docs"]} for r in rows], FOUND_ARROW)
        numbers = [np.cumsum(numbers_of(r["steps"], 4).astype(np.int64)) for r in rows]
        hashes = np.concatenate([numbers_of(r["hashes"], width) for r in rows])
        indexed = np.concatenate([np.unpackbits(np.frombuffer(r["indexed"], np.uint8), count=len(n)) for r, n in zip(rows, numbers)]).astype(np.int64)
        order = np.argsort(hashes)
        ordered = hashes[order]
        starts = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
        counts = np.diff(starts, append=len(ordered))
        others, often = np.empty(len(hashes), np.int64), np.zeros(len(hashes), np.int64)
        others[order] = np.repeat(np.add.reduceat(indexed[order], starts), counts)
        if frequent:
            often[order] = np.repeat(np.where(counts > frequent, FREQUENT, 0), counts)
        found, out, at = others > indexed, [], 0
        for row, own in zip(rows, numbers):
            if len(hit := (own + often[at : at + len(own)])[found[at : at + len(own)]]):
                out.append({"chunk": row["chunk"], "places": hit.astype("<u4").tobytes()})
            at += len(own)
        return pa.Table.from_pylist(out, FOUND_ARROW)

    return by_document(docs.mapInArrow(pack, PACKED).groupBy("part").applyInArrow(compare, FOUND))
