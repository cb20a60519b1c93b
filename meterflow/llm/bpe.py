"""Encode text as tokens of a byte-pair vocabulary with word ends, and decode it.

Within a word, the adjacent pair of lowest rank is merged until no pair has a
rank, the leftmost first where ranks tie. A segment tree over the pairs keeps
that pair at its root, and a merge changes three of its leaves.

The vocabulary file is the JSON file of a tokenizer whose text rules are: NFC,
lower case, words by ``WORD``, bytes written as printable characters.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterflow.llm.tables import read_table

WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")
WORD_END = "</w>"
CACHED_WORDS = 400_000
NO_RANK = 1 << 62


def byte_characters() -> list[str]:
    """The character that stands for each byte: itself if it is printable and not blank, else the next from U+0100 on."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = iter(range(0x100, 0x200))
    return [chr(b) if b in shown else chr(next(rest)) for b in range(256)]


class PairTree:
    """The smallest of ``n`` numbers at ``[1]``, with changes in logarithmic time."""

    def __init__(self, values: list[int]):
        self.width = 1 << max(0, len(values) - 1).bit_length()
        self.nodes = [NO_RANK] * self.width + values + [NO_RANK] * (self.width - len(values))
        for i in range(self.width - 1, 0, -1):
            self.nodes[i] = min(self.nodes[2 * i], self.nodes[2 * i + 1])

    def least(self) -> int:
        return self.nodes[1]

    def put(self, i: int, value: int) -> None:
        nodes, i = self.nodes, i + self.width
        nodes[i] = value
        while i > 1:
            i >>= 1
            least = min(nodes[2 * i], nodes[2 * i + 1])
            if nodes[i] == least:
                return
            nodes[i] = least


class Words(dict):
    """The token ids of each word as packed 32-bit numbers, made when first asked for."""

    def __init__(self, merge):
        self.merge = merge

    def __missing__(self, word: str) -> bytes:
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = ids = np.array(self.merge(word), np.int32).tobytes()
        return ids


class Vocabulary:
    def __init__(self, file: str | bytes):
        model = json.loads(file)
        self.ids: dict[str, int] = dict(model["model"]["vocab"])
        self.special = {token["content"]: token["id"] for token in model["added_tokens"]}
        self.tokens = {i: token for token, i in (self.ids | self.special).items()}
        self.merges: dict[tuple[str, str], int] = {}
        for rank, pair in enumerate(model["model"]["merges"]):
            self.merges[tuple(pair.split(" ") if isinstance(pair, str) else pair)] = rank
        self.characters = byte_characters()
        self.split = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.words = Words(self.merge)

    def merge(self, word: str) -> list[int]:
        parts: list[str | None] = [self.characters[b] for b in word.encode()]
        parts[-1] += WORD_END
        last = len(parts) - 1
        before, after = list(range(-1, last)), [*range(1, last + 1), -1]

        def pair(i: int) -> int:
            """Rank and place of the pair that begins at ``i``, as one number."""
            rank = self.merges.get((parts[i], parts[after[i]])) if i >= 0 and after[i] >= 0 else None
            return NO_RANK if rank is None else rank << 32 | i

        tree = PairTree([pair(i) for i in range(last)])
        while (best := tree.least()) != NO_RANK:
            i = best & 0xFFFFFFFF
            gone = after[i]
            parts[i] += parts[gone]
            parts[gone] = None
            after[i] = after[gone]
            if after[i] >= 0:
                before[after[i]] = i
            for changed in (gone, i, before[i]):
                if 0 <= changed < last:
                    tree.put(changed, NO_RANK if parts[changed] is None else pair(changed))
        return [self.ids[part] for part in parts if part is not None]

    def encode(self, text: str) -> np.ndarray:
        """Token ids. Special tokens written out in the text are recognised."""
        pieces = self.split.split(text) if any(token in text for token in self.special) else [text]
        packed = []
        for piece in pieces:
            if piece in self.special:
                packed.append(np.int32(self.special[piece]).tobytes())
            else:
                # Lower case letter by letter: a capital sigma at the end of a word is no exception.
                plain = unicodedata.normalize("NFC", piece).replace("Σ", "σ").lower()
                packed += map(self.words.__getitem__, WORD.findall(plain))
        return np.frombuffer(b"".join(packed), np.int32)

    def decode(self, ids: Iterable[int]) -> str:
        """The tokens as written in the vocabulary, with blanks between."""
        return " ".join(map(self.tokens.__getitem__, ids))


def encode_documents(docs: DataFrame, vocabulary_file: str, decode: bool = True, batch_rows: int = 500) -> DataFrame:
    """``row`` (each row of ``docs`` as it came), its token ``ids`` and, if asked for, what they decode to as ``decoded``.

    Needs ``text``; other columns may have any name. A null text is empty and
    has no ids. The file is read once, by the driver, and sent to the tasks.
    """
    rows = docs.select(F.struct("*").alias("row"), F.coalesce("text", F.lit("")).alias("text"))
    schema = T.StructType([rows.schema["row"], T.StructField("ids", T.ArrayType(T.IntegerType(), False)), T.StructField("decoded", T.StringType())])
    with open(vocabulary_file, "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary(shared.value)
        for whole in batches:
            for first in range(0, whole.num_rows, batch_rows):
                batch = whole.slice(first, batch_rows)
                ids = [vocabulary.encode(text.as_py()) for text in batch.column("text")]
                ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids)))
                decoded = pa.array([vocabulary.decode(x.tolist()) for x in ids] if decode else [None] * len(ids), pa.string())
                yield pa.RecordBatch.from_arrays([batch.column("row"), lists, decoded], ["row", "ids", "decoded"])

    return rows.mapInArrow(encode, schema)


def document_tokens(spark: SparkSession, tables_dir: str, vocabulary_file: str | None = None) -> DataFrame:
    """Every document's number of tokens, and digests of its token ids and of what they decode to.

    ``vocabulary_file`` defaults to the word vocabulary in the folder that ``TOKENIZER_DIR`` names.
    """
    file = vocabulary_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    coded = encode_documents(read_table(spark, tables_dir, "documents").select("doc_id", "text"), file)
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return coded.select(
        "row.doc_id", F.size("ids").cast("long").alias("n_tokens"),
        digest(F.array_join(F.col("ids").cast("array<string>"), " ")).alias("ids_sha256"), digest(F.col("decoded")).alias("decoded_sha256"),
    )
