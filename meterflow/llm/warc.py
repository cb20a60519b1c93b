"""Write web pages to WARC archives with an index, and read selected records back through it.

Every task writes archives of its own and reports, for each record, the
archive, offset, length, URL and digest. That index is stored as a table before
anything is read; it names only archives of tasks that succeeded, so a task
that is repeated leaves an archive that nothing refers to. Readers sort the
index entries they want by place and join neighbouring byte ranges into one read.

Archives are opened with ``pyarrow.fs``, which takes local, HDFS and object
store addresses.
"""

from __future__ import annotations

import gzip
import hashlib
import math
import re
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.config import work_dir
from meterflow.llm.tables import read_table, stored

#: Payloads under this size are always stored, since a reference would save nothing.
MIN_SHARED_BYTES = 100
ARCHIVE_BYTES = 1 << 30
TASK_BYTES = 128 << 20
READ_BYTES = 8 << 20
READ_GAP = 64 << 10

INDEX = "archive string, offset bigint, length bigint, url string, digest string, page_id bigint, record_type string"
RECORDS = "page_id bigint, url string, record_type string, payload_digest string, payload_bytes bigint, refers_to bigint, payload binary"


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One compressed record: a response, or without payload a revisit of ``refers_to``."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha256:{digest}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if url is not None:
        head.append(f"WARC-Target-URI: {quote(url, safe=':/?#[]@!$&()*+,;=%~' + chr(39))}")
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return gzip.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", 5, mtime=0)


def parse(data: bytes) -> dict:
    """The record in ``data``, named as in ``RECORDS``; raises if its payload is not what its digest says."""
    head, _, rest = gzip.decompress(data).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    page = lambda name: int(found[1]) if (found := re.search(r":(-?\d+)>", fields.get(name, ""))) else None
    digest, response = fields["WARC-Payload-Digest"].removeprefix("sha256:"), fields["WARC-Type"] == "response"
    if response and hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError(f"record {fields['WARC-Record-ID']} does not hold the payload that its digest names")
    return {
        "page_id": page("WARC-Record-ID"), "url": fields.get("WARC-Target-URI"), "record_type": fields["WARC-Type"], "payload_digest": digest,
        "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]), "refers_to": page("WARC-Refers-To"), "payload": payload if response else None,
    }


def _schema(ddl: str) -> pa.Schema:
    kinds = {"string": pa.string(), "bigint": pa.int64(), "binary": pa.binary()}
    return pa.schema([(name, kinds[kind]) for name, kind in (column.split() for column in ddl.split(", "))])


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write a record for each row of ``pages`` to archives in ``folder`` and return the stored index.

    Needs ``page_id``, ``url`` and ``html``; a null html is empty. Of equal
    payloads, the one with the smallest ``page_id`` is stored and the others
    refer to it. ``date`` is the capture time, which the pages do not carry.
    """
    html = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", html.alias("payload"), F.sha2(html, 256).alias("digest"))
    equal = rows.where(F.octet_length("payload") >= MIN_SHARED_BYTES).groupBy("digest").agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n"))
    linked = rows.join(stored(equal.where("n > 1").drop("n"), "equal_payloads"), "digest", "left").select(
        "page_id", "url", "payload", "digest", F.when(~F.col("first").eqNullSafe(F.col("page_id")), F.col("first")).alias("refers_to")
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        out, name, offset = None, "", 0
        for batch in batches:
            index = []
            for row in (r for i in range(batch.num_rows) for r in batch.slice(i, 1).to_pylist()):
                if out is None or offset >= ARCHIVE_BYTES:
                    if out is not None:
                        out.close()
                    name, offset = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = store.open_output_stream(f"{root}/{name}", compression=None)
                data = record(**row, date=date)
                out.write(data)
                kind = "response" if row["refers_to"] is None else "revisit"
                index.append((name, offset, len(data), row["url"], row["digest"], row["page_id"], kind))
                offset += len(data)
            yield pa.RecordBatch.from_pylist([dict(zip(_schema(INDEX).names, entry)) for entry in index], _schema(INDEX))
        if out is not None:
            out.close()

    return stored(linked.mapInArrow(write, INDEX), "warc_index")


def ranges(entries: list[tuple[str, int, int]]) -> Iterator[tuple[str, int, int, list[tuple[int, int]]]]:
    """Reads (archive, offset, length) that cover ``entries``, and the place of each entry within its read.

    ``entries`` are sorted. Neighbours share a read if no more than
    ``READ_GAP`` unwanted bytes lie between and it stays under ``READ_BYTES``.
    """
    group: list[tuple[str, int, int]] = []
    end = 0
    for archive, offset, length in [*entries, ("", 0, 0)]:
        if group and (archive != group[0][0] or offset > end + READ_GAP or offset + length > group[0][1] + READ_BYTES):
            begin = group[0][1]
            yield group[0][0], begin, end - begin, [(o - begin, n) for _, o, n in group]
            group = []
        group.append((archive, offset, length))
        end = offset + length


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """The records that the entries of ``index`` (all of them, or a selection) name, with the columns of ``RECORDS``."""
    total = index.agg(F.sum("length")).first()[0] or 0
    tasks = max(index.sparkSession.sparkContext.defaultParallelism, math.ceil(total / TASK_BYTES))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            entries = list(zip(*(batch.column(i).to_pylist() for i in range(3))))
            for archive, offset, length, places in ranges(entries):
                with store.open_input_file(f"{root}/{archive}") as source:
                    data = source.read_at(length, offset)
                yield pa.RecordBatch.from_pylist([parse(data[o : o + n]) for o, n in places], _schema(RECORDS))

    placed = index.select("archive", "offset", "length").repartitionByRange(tasks, "archive", "offset").sortWithinPartitions("archive", "offset")
    return placed.mapInArrow(read, RECORDS)


def page_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page and read all records back: size, digest and kind of each."""
    folder = work_dir(spark, "warc")
    index = write_archives(read_table(spark, tables_dir, "pages"), folder)
    return read_records(index, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")
