"""Find and remove passages of benchmark items in training documents.

The items' words form one suffix automaton, which recognises every run of words
that occurs in any item. A document's words stream through it once; the length
of the longest run that ends at each word tells whether a window of
``WINDOW_WORDS`` item words ends there. Items shorter than a window count where
they occur whole.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterflow.llm.tables import read_table, stored

WINDOW_WORDS = 10
#: A document is dropped if more than this share of its words lies in benchmark passages.
MAX_COVERAGE = 0.5
#: Item words in one automaton; it takes some hundred bytes a word in every Python worker.
BLOCK_WORDS = 250_000

Item = tuple[int | None, list[bytes]]
Span = tuple[int, int]
FOUND = "n_words bigint, spans array<struct<begin:int,end:int>>, items array<bigint>, cleaned string"

#: Letters A to Z to lower case; all ASCII but letters and digits to blanks. Other bytes belong to words.
NORMAL = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def words_of(text: bytes) -> list[bytes]:
    return text.translate(NORMAL).split()


class SuffixAutomaton:
    """All runs of words of several sequences. State 0 is the empty run."""

    def __init__(self, items: Sequence[Item], window: int = WINDOW_WORDS):
        self.window = window
        self.steps: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        owners: list[set[int | None]] = [set()]
        short: list[set[tuple[int, int | None]]] = [set()]
        for item, words in items:
            last = 0
            for word in words:
                last = self._extend(last, word)
                owners += [set() for _ in range(len(self.steps) - len(owners))]
                short += [set() for _ in range(len(self.steps) - len(short))]
                owners[last].add(item)
            if 0 < len(words) < window:
                short[last].add((len(words), item))
        # A run occurs wherever the longer runs occur that it ends: owners pass from each state to its
        # suffix, as far as a window reaches. Short items pass the other way, to the runs that end in them.
        order = sorted(range(1, len(self.steps)), key=self.length.__getitem__)
        for state in reversed(order):
            if self.length[self.link[state]] >= window:
                owners[self.link[state]] |= owners[state]
        self.short: list[tuple[tuple[int, int | None], ...]] = [()] * len(self.steps)
        self.owners: list[frozenset[int | None]] = [frozenset()] * len(self.steps)
        for state in order:
            self.short[state] = (*short[state], *self.short[self.link[state]])
            if self.length[state] >= window:
                above = self.link[state]
                self.owners[state] = self.owners[above] if self.length[above] >= window else frozenset(owners[state])

    def _state(self, length: int, steps: dict[bytes, int], link: int) -> int:
        self.length.append(length)
        self.steps.append(steps)
        self.link.append(link)
        return len(self.steps) - 1

    def _split(self, state: int, word: bytes) -> int:
        """The state of the run ``state`` + ``word`` alone, taken out of the state that also holds longer runs."""
        target = self.steps[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._state(self.length[state] + 1, dict(self.steps[target]), self.link[target])
        self.link[target] = copy
        while state >= 0 and self.steps[state].get(word) == target:
            self.steps[state][word] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, word: bytes) -> int:
        if word in self.steps[last]:
            return self._split(last, word)
        new = self._state(self.length[last] + 1, {}, 0)
        while last >= 0 and word not in self.steps[last]:
            self.steps[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word)
        return new

    def find(self, words: list[bytes]) -> tuple[list[Span], set[int | None]]:
        """The merged spans of ``words`` (end exclusive) that lie in item windows, and the items they come from."""
        steps, link, length, short, window = self.steps, self.link, self.length, self.short, self.window
        spans: list[Span] = []
        items: set[int | None] = set()
        state = run = 0
        for i, word in enumerate(words):
            following = steps[state].get(word)
            while following is None and state:
                state = link[state]
                run = length[state]
                following = steps[state].get(word)
            if following is None:
                continue
            state = following
            run += 1
            if run < window and not short[state]:
                continue
            begin = i + 1
            if run >= window:
                begin = i + 1 - window
                items |= self.owners[state]
            for size, item in short[state]:
                if size <= run:
                    begin = min(begin, i + 1 - size)
                    items.add(item)
            if begin <= i:
                while spans and spans[-1][1] >= begin:
                    begin = min(begin, spans.pop()[0])
                spans.append((begin, i + 1))
        return spans, items


def merged(spans: list[Span]) -> list[Span]:
    out: list[Span] = []
    for begin, end in sorted(spans):
        if out and begin <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((begin, end))
    return out


def remove_words(text: bytes, spans: list[Span]) -> bytes:
    """``text`` without the words in ``spans`` and what stands between them."""
    places = [word.span() for word in re.finditer(rb"[^ ]+", text.translate(NORMAL))]
    kept, at = [], 0
    for begin, end in spans:
        kept.append(text[at : places[begin][0]])
        at = places[end - 1][1]
    return b"".join([*kept, text[at:]])


def item_blocks(items: DataFrame, words: int = BLOCK_WORDS) -> Iterator[list[Item]]:
    """``item_id`` and words of ``items`` in blocks of at most ``words`` words, so that the driver never holds them all.

    Longer items come in parts that share a window less one word, so no window is lost.
    """
    block: list[Item] = []
    size = 0
    for item, text in items.select("item_id", F.coalesce("text", F.lit("")).cast("binary")).toLocalIterator():
        own = words_of(bytes(text))
        for first in range(0, max(1, len(own) - WINDOW_WORDS + 1), words - WINDOW_WORDS + 1):
            part = own[first : first + words]
            if block and size + len(part) > words:
                yield block
                block, size = [], 0
            block.append((item, part))
            size += len(part)
    yield block


def find_passages(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``row`` (each row of ``docs`` as it came) and what of ``items`` its ``text`` holds.

    ``spans`` are the words (end exclusive) inside benchmark passages, of
    ``n_words`` words; ``items`` the ids of the items concerned, each once, and
    ``cleaned`` the text without the spans, null if there are none. Needs
    ``text`` in ``docs``, where other columns may have any name, and ``item_id``
    and ``text`` in ``items``. Null texts have no words. Each block of items is
    one pass over the documents, so usual benchmarks take one.
    """
    empty = {"spans": "array<struct<begin:int,end:int>>", "items": "array<bigint>"}
    rows = docs.select(F.struct("*").alias("row"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    found = rows.select("*", *[F.array().cast(kind).alias(name) for name, kind in empty.items()])
    added = T.StructType.fromDDL(FOUND)
    schema = T.StructType([found.schema["row"], found.schema["text"], *added.fields])
    arrow = pa.schema([("n_words", pa.int64()), ("spans", pa.list_(pa.struct([("begin", pa.int32()), ("end", pa.int32())]))), ("items", pa.list_(pa.int64())), ("cleaned", pa.string())])
    for number, block in enumerate(item_blocks(items)):
        shared = docs.sparkSession.sparkContext.broadcast(block)

        def scan(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            automaton = SuffixAutomaton(shared.value)
            for batch in batches:
                out = []
                earlier = zip(batch.column("spans").to_pylist(), batch.column("items").to_pylist())
                for text, (known, ids) in zip(batch.column("text"), earlier):
                    text = text.as_py()
                    words = words_of(text)
                    spans, items = automaton.find(words)
                    spans = merged([*spans, *((s["begin"], s["end"]) for s in known)]) if known else spans
                    cleaned = remove_words(text, spans).decode() if spans else None
                    out.append((len(words), [{"begin": b, "end": e} for b, e in spans], list({*items, *ids}), cleaned))
                columns = [pa.array(column, field.type) for column, field in zip(zip(*out), arrow)]
                yield pa.RecordBatch.from_arrays([batch.column("row"), batch.column("text"), *columns], ["row", "text", *arrow.names])

        if number:
            found = stored(found, "benchmark_passages")
        found = found.select("row", "text", "spans", "items").mapInArrow(scan, schema)
    return found.drop("text")


def _covered() -> Column:
    return F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["begin"])


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's words, those of them inside benchmark passages, and the items concerned."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = find_passages(docs, read_table(spark, tables_dir, "benchmark"))
    ids = F.array_sort(F.transform("items", lambda item: F.coalesce(item.cast("string"), F.lit(""))))
    return found.select("row.doc_id", "n_words", _covered().alias("n_hit"), ids.alias("ids")).select(
        "doc_id", "n_words", "n_hit", F.size("ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("ids", ",").cast("binary"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def remove_passages(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs`` without benchmark passages in their ``text``.

    A document with more than ``MAX_COVERAGE`` of its words in such passages is dropped.
    """
    found = find_passages(docs, items).where(_covered() <= MAX_COVERAGE * F.col("n_words"))
    return found.select(F.col("row").withField("text", F.coalesce("cleaned", "row.text")).alias("row")).select("row.*")
