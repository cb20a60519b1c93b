"""Remove strings of bytes that occur more than once in the corpus, by sorting suffixes.

Sorting every suffix of a corpus is wasteful, since few repeat. Every string of
``LENGTH`` bytes has an anchor: its run of ``ANCHOR`` bytes with the smallest
hash. Equal strings have equal anchors at the same place, so only anchors that
occur twice or more matter. The suffixes from one kind of anchor are merge
sorted; two are compared by a binary search for the end of what they share,
over polynomial hashes of prefixes. Among suffixes with the same bytes before
the anchor, those that also share the bytes after it are neighbours in that
order. Strings found so are compared byte by byte.

An anchor that very many parts of the corpus have would gather too much in one
task. Strings with such anchors are spread over the tasks by hashes of their own,
which are equal for different strings with a chance of one in 10**15.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterflow.llm.repeats import FOUND, FOUND_ARROW, FREQUENT, Places, as_runs, by_document, chunks, directory, repeated_places
from meterflow.llm.rolling import EXACT_BASE, EXACT_INVERSE, PRIME, exact_between, exact_powers, exact_prefixes, mixed, prefixes, run_starts, runs_of, sliding_least
from meterflow.llm.tables import attach, read_table, stored, text_hash

LENGTH = 400
ANCHOR = 50
#: Anchors in more chunks of text than this count as frequent.
MANY_CHUNKS = 100
#: Bytes of text that a task takes at once; it needs about a hundred times as much memory.
CHUNK_BYTES = 1 << 20
#: Bytes of text for each task that sorts suffixes.
SORTED_BYTES = 2 << 20

PIECES = "chunk bigint, part bigint, anchors binary, starts binary, before binary, counts binary, text binary, docs array<struct<doc_id:bigint,text_hash:bigint,first:bigint>>"
PIECES_ARROW = pa.schema([FOUND_ARROW.field("chunk"), ("part", pa.int64()), *((c, pa.binary()) for c in ("anchors", "starts", "before", "counts", "text")), FOUND_ARROW.field("docs")])


def strings(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Where texts begin in the joined bytes, where strings of ``LENGTH`` begin, their anchors' places, and all anchor hashes."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    firsts = np.concatenate([[0], np.cumsum([len(text) for text in texts])])
    begin = run_starts(firsts, LENGTH)
    if not len(begin):
        return firsts, begin, begin, np.zeros(0, np.uint64)
    hashes = runs_of(prefixes(data), ANCHOR)
    place = np.arange(len(hashes))
    low = np.uint64((1 << len(data).bit_length()) - 1)
    # Of equal hashes the leftmost counts, so the place fills the low bits.
    anchors = sliding_least(hashes & ~low | place.astype(np.uint64), LENGTH - ANCHOR + 1)[begin] & low
    return firsts, begin, anchors.astype(np.int64), hashes


def anchors(batch: pa.RecordBatch) -> Places:
    firsts, _, places, hashes = strings(batch.column("text").to_pylist())
    places = places[np.diff(places, prepend=-1) > 0]  # anchors stand in the order of their strings
    # The smallest hashes have alike high bits; mixed again, they deal anchors evenly.
    return Places(firsts, places, mixed(hashes[places]), np.ones(len(places), bool))


def _marked(batch: pa.RecordBatch, firsts: np.ndarray, frequent: bool) -> np.ndarray:
    """Whether each byte begins a repeated anchor of the kind asked for."""
    marks = np.zeros(firsts[-1] + 1, bool)
    for first, places in zip(firsts, batch.column("places").to_pylist()):
        places = np.frombuffer(places, "<u4").astype(np.int64)
        wanted = places[places >= FREQUENT] - FREQUENT if frequent else places[places < FREQUENT]
        marks[first + wanted] = True
    return marks


def frequent_strings(batch: pa.RecordBatch) -> Places:
    """All strings whose anchor is frequent, by hashes of their own."""
    frequent = [(np.frombuffer(places, "<u4") >= FREQUENT).any() for places in batch.column("places").to_pylist()]
    texts = [text if wanted else b"" for text, wanted in zip(batch.column("text").to_pylist(), frequent)]
    firsts, begin, places, _ = strings(texts)
    begin = begin[_marked(batch, firsts, True)[places]] if len(begin) else begin
    if not len(begin):
        return Places(firsts, begin, np.zeros(0, np.uint64), np.zeros(0, bool))
    prefix = exact_prefixes(np.frombuffer(b"".join(texts), np.uint8))
    return Places(firsts, begin, exact_between(prefix, begin, begin + LENGTH), np.ones(len(begin), bool))


def alike(text: bytes, begin: np.ndarray, sizes: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first of each kind of equal pieces of ``text`` with the anchor at one place, and for each piece whether its kind has several."""
    found: dict[tuple[int, bytes], int] = {}
    kinds = [found.setdefault((b, text[a : a + n]), i) for i, (a, n, b) in enumerate(zip(begin.tolist(), sizes.tolist(), before.tolist()))]
    one, which, times = np.unique(kinds, return_inverse=True, return_counts=True)
    return one.astype(np.int64), (times > 1)[which]


class Suffixes:
    """Suffixes of pieces of text, compared by the hashes of their prefixes."""

    def __init__(self, text: bytes, begin: np.ndarray, end: np.ndarray):
        self.text, self.begin, self.end = text, begin.tolist(), end.tolist()
        forward = exact_powers(EXACT_BASE, len(text) + 1)
        self.prefix = exact_prefixes(np.frombuffer(text, np.uint8), forward)
        self.powers = exact_powers(EXACT_INVERSE, len(self.prefix))
        self.hashes, self.forward = memoryview(self.prefix), memoryview(forward)

    def compare(self, i: int, j: int) -> int:
        """Below 0 if suffix ``i`` sorts before ``j``: halve the range in which their common beginning ends."""
        a, b = self.begin[i], self.begin[j]
        if a > b:
            return -self.compare(j, i)
        hashes, before_a, before_b, shift = self.hashes, self.hashes[a], self.hashes[b], self.forward[b - a]
        shared, most = 0, min(self.end[i] - a, self.end[j] - b)
        # Two runs are equal if the first one's hash, moved to the place of the other, is the other's.
        if ((hashes[a + most] - before_a) * shift - hashes[b + most] + before_b) % PRIME == 0:
            return self.end[i] - a - self.end[j] + b
        while most - shared > 1:
            half = (shared + most) // 2
            if ((hashes[a + half] - before_a) * shift - hashes[b + half] + before_b) % PRIME == 0:
                shared = half
            else:
                most = half
        return self.text[a + shared] - self.text[b + shared]


def repeated_strings(kinds: np.ndarray, before: np.ndarray, counts: np.ndarray, text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Strings of ``LENGTH`` bytes that two or more pieces of ``text`` hold, as numbers of the piece and of the string in it.

    Piece i has an anchor of ``kinds[i]`` after ``before[i]`` bytes, and ``counts[i]`` strings, each around the anchor.
    """
    sizes = counts + LENGTH - 1
    begin = np.concatenate([[0], np.cumsum(sizes)])[:-1]
    middle = begin + before
    suffixes = Suffixes(text, middle, begin + sizes)
    order = np.argsort(kinds, kind="stable")
    edges = np.flatnonzero(np.concatenate([[True], kinds[order][1:] != kinds[order][:-1], [True]]))
    rank, group = np.full(len(kinds), -1), np.zeros(len(kinds), np.int64)
    for number, (first, last) in enumerate(zip(edges[:-1].tolist(), edges[1:].tolist())):
        if last - first > 1:  # Python's own sort is a merge sort
            own = sorted(order[first:last].tolist(), key=functools.cmp_to_key(suffixes.compare))
            rank[own] = np.arange(first, last)
            group[own] = number
    pieces, places = [], []
    active = np.flatnonzero(rank >= 0)
    active = active[np.argsort(rank[active])]
    for left in range(int(before[active].max(initial=-1)) + 1):
        # Strings with ``left`` bytes before the anchor.
        own = active[(before[active] >= left) & (before[active] - counts[active] < left)]
        if len(own) < 2:
            continue
        head = exact_between(suffixes.prefix, middle[own] - left, middle[own], suffixes.powers) ^ (group[own].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        own = own[np.argsort(head, kind="stable")]
        whole = exact_between(suffixes.prefix, middle[own] - left, middle[own] - left + LENGTH, suffixes.powers)
        alike = np.flatnonzero((whole[1:] == whole[:-1]) & (group[own[1:]] == group[own[:-1]]))
        if len(alike):
            pieces.append(np.stack([own[alike], own[alike + 1]]))
            places.append(np.full(len(alike), left))
    if not pieces:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    (one, other), left = np.concatenate(pieces, axis=1), np.concatenate(places)
    # Collisions: what each two pieces share, from the first to the last of their strings, must be equal in bytes.
    pairs, which = np.unique(one * len(kinds) + other, return_inverse=True)
    most, least = np.zeros(len(pairs), np.int64), np.full(len(pairs), LENGTH)
    np.maximum.at(most, which, left)
    np.minimum.at(least, which, left)
    equal = np.ones(len(left), bool)
    for n, (pair, a, b) in enumerate(zip(pairs.tolist(), most.tolist(), least.tolist())):
        i, j = (int(middle[x]) for x in divmod(pair, len(kinds)))
        if text[i - a : i - b + LENGTH] != text[j - a : j - b + LENGTH]:
            for x in np.flatnonzero(which == n).tolist():
                equal[x] = text[i - left[x] : i - left[x] + LENGTH] == text[j - left[x] : j - left[x] + LENGTH]
    both, left = np.concatenate([one[equal], other[equal]]), np.concatenate([left[equal]] * 2)
    return both, before[both] - left


def sorted_repeats(near: DataFrame, text_bytes: int) -> DataFrame:
    """Strings that repeat and whose anchor is not frequent, as ``doc_id``, ``text_hash`` and ``places`` (runs of them)."""
    parts = max(1, math.ceil(text_bytes / SORTED_BYTES))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 32
        for number, batch in enumerate(chunks(batches, CHUNK_BYTES)):
            texts, chunk = batch.column("text").to_pylist(), first + number
            firsts, begin, places, hashes = strings(texts)
            wanted = _marked(batch, firsts, False)[places] if len(begin) else np.zeros(0, bool)
            begin, places, data = begin[wanted], places[wanted], b"".join(texts)
            rows = [{"chunk": chunk, "part": -1 - chunk, "docs": directory(batch, firsts)}]
            if len(begin):
                starts = np.flatnonzero(np.concatenate([[True], places[1:] != places[:-1]]))
                counts, at, kinds = np.diff(starts, append=len(begin)), begin[starts], mixed(hashes[places[starts]])
                before, sizes = places[starts] - at, counts + LENGTH - 1
                # Pieces that are equal within the chunk, as in text that repeats itself, all repeat; one stands for them.
                one, again = alike(data, at, sizes, before)
                rows[0]["starts"] = as_runs(begin[np.repeat(again, counts)])
                at, counts, kinds, before = at[one], counts[one], kinds[one], before[one]
                part = (kinds >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)
                for p in np.unique(part):
                    own = np.flatnonzero(part == p)
                    text = b"".join([data[a : a + n + LENGTH - 1] for a, n in zip(at[own].tolist(), counts[own].tolist())])
                    packed = {"anchors": kinds[own], "starts": at[own], "before": before[own], "counts": counts[own]}
                    rows.append({"chunk": chunk, "part": int(p), "text": text} | {k: v.astype("<u8" if k == "anchors" else "<u4").tobytes() for k, v in packed.items()})
            yield pa.RecordBatch.from_pylist(rows, PIECES_ARROW)

    def sort(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        if rows[0]["docs"] is not None:
            return pa.Table.from_pylist([{"chunk": r["chunk"], "places": r["starts"] or b"", "docs": r["docs"]} for r in rows], FOUND_ARROW)
        joined = lambda name, kind="<u4": np.frombuffer(b"".join([r[name] for r in rows]), kind)
        text, starts, before, counts = b"".join([r["text"] for r in rows]), *(joined(name).astype(np.int64) for name in ("starts", "before", "counts"))
        sizes = counts + LENGTH - 1
        begin = np.cumsum(sizes) - sizes
        # All strings of pieces that other chunks have too are repeated; only one piece of each kind is sorted.
        one, again = alike(text, begin, sizes, before)
        kinds = b"".join([text[a : a + n] for a, n in zip(begin[one].tolist(), sizes[one].tolist())])
        pieces, strings_ = repeated_strings(joined("anchors", "<u8")[one], before[one], counts[one], kinds)
        copies = np.repeat(np.flatnonzero(again), counts[again])
        within = np.arange(len(copies)) - np.repeat(np.cumsum(counts[again]) - counts[again], counts[again])
        pieces, strings_ = np.concatenate([one[pieces], copies]), np.concatenate([strings_, within])
        chunk = np.repeat(np.arange(len(rows)), [len(r["starts"]) // 4 for r in rows])[pieces]
        places = starts[pieces] + strings_
        out = [{"chunk": r["chunk"], "places": as_runs(np.unique(places[chunk == n]))} for n, r in enumerate(rows)]
        return pa.Table.from_pylist(out, FOUND_ARROW)

    return by_document(near.mapInArrow(cut, PIECES).groupBy("part").applyInArrow(sort, FOUND), runs=True)


def keep(text: bytes, repeated: list[dict] | None) -> tuple[int, int, int, bytes]:
    """The bytes in ``text``, those removed, the runs in which they lay, and what remains; ``repeated`` holds starts of strings, or runs of them."""
    change = np.zeros(len(text) + 1, np.int64)
    for found in repeated or []:
        starts = np.frombuffer(found["places"], "<u4").astype(np.int64)
        first, length = starts.reshape(-1, 2).T if found["runs"] else (starts, 1)
        change[first] += 1
        np.subtract.at(change, first + length - 1 + LENGTH, 1)
    gone = np.concatenate([[False], np.cumsum(change)[:-1] > 0, [False]])
    edges = np.flatnonzero(gone[1:] != gone[:-1]).tolist()
    kept = [text[a:b] for a, b in zip([0, *edges[1::2]], [*edges[::2], len(text)])]
    return len(text), sum(edges[1::2]) - sum(edges[::2]), len(edges) // 2, b"".join(kept)


def remove_repeated_strings(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept``, the remaining bytes, for each row of ``docs``.

    Needs ``doc_id`` and ``text`` and carries no other column. A null text is
    empty. What remains may begin or end within a character. A repeated row
    repeats all its strings.
    """
    text = F.coalesce("text", F.lit("")).cast("binary")
    rows = docs.select("doc_id", text_hash().alias("text_hash"), text.alias("text"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    joined = stored(attach(rows, repeated_places(rows, anchors, size, frequent=MANY_CHUNKS, chunk_bytes=CHUNK_BYTES), "places"), "repeated_anchors")
    near = joined.where("places is not null")
    marked = lambda found, runs: found.select("doc_id", "text_hash", F.struct(F.lit(runs).alias("runs"), "places").alias("places"))
    frequent = repeated_places(near, frequent_strings, size, chunk_bytes=CHUNK_BYTES)
    found = marked(sorted_repeats(near, size), True).unionAll(marked(frequent, False))
    repeated = stored(found.groupBy("doc_id", "text_hash").agg(F.collect_list("places").alias("repeated")), "repeated_strings")

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = [keep(text.as_py(), places.as_py()) for text, places in zip(batch.column("text"), batch.column("repeated"))]
            columns = [pa.array(column, kind) for column, kind in zip(zip(*out), [pa.int64(), pa.int64(), pa.int64(), pa.binary()])]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    settled = joined.where("places is null").select("doc_id", "text", F.lit(None).cast(repeated.schema["repeated"].dataType).alias("repeated"))
    others = attach(near.drop("places"), repeated, "repeated").select("doc_id", "text", "repeated")
    schema = T.StructType([docs.schema["doc_id"], *T.StructType.fromDDL("n_bytes bigint, n_removed bigint, n_spans bigint, kept binary").fields])
    return settled.unionAll(others).mapInArrow(finish, schema)


def document_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's bytes, those removed because their string occurs elsewhere, and a digest of the rest."""
    found = remove_repeated_strings(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
