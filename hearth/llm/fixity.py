"""Write WARC files of pages, and audit replicas of them with Merkle trees.

A record's leaf is the hash of its stored bytes.  Each inner node hashes an
ordered range of offsets: the leaves, in order, of a fixed number of neighbours
below it.  An audit compares the replicas' roots, and descends only where they
differ, until it reaches the damaged records.
"""

from __future__ import annotations

import datetime as dt
import gzip
import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearth.llm.exchange import stored

FANOUT = 16
RANGE_RECORDS = 4096
INDEX = "file string, ordinal long, offset long, length long"


def _opened(location: str) -> tuple[fs.FileSystem, str]:
    """The file system of a shared folder's address, and the path there."""
    return fs.FileSystem.from_uri(location) if "://" in location or location.startswith("file:") else (fs.LocalFileSystem(), location)


def warc_record(identifier: str, url: str | None, content: bytes, date: str) -> bytes:
    """One resource record, compressed as a gzip member of its own; the same page and date always give the same bytes."""
    head = f"WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <{identifier}>\r\nWARC-Date: {date}\r\nWARC-Target-URI: {url or ''}\r\nContent-Type: text/html\r\nContent-Length: {len(content)}\r\n\r\n"
    return gzip.compress(head.encode() + content + b"\r\n\r\n", compresslevel=3, mtime=0)


def write_warc(pages: DataFrame, location: str, captured_at: dt.datetime | None = None) -> DataFrame:
    """Write pages (page_id, url, html) as .warc.gz files, one per partition, and return where each record lies.

    The index has page_id, file, ordinal (the record's number in its file),
    offset and length.  Records carry the time `captured_at` (UTC; now, if not
    given).  A null html is an empty record.  A repeated task writes
    its file anew under another name until it is complete.
    """
    date = (captured_at or dt.datetime.now(dt.UTC)).strftime("%Y-%m-%dT%H:%M:%SZ")
    id_type = pages.schema["page_id"].dataType.simpleString()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        system, folder = _opened(location)
        system.create_dir(folder, recursive=True)
        context = TaskContext.get()
        name = f"pages-{context.partitionId():06d}.warc.gz"
        draft, offset, ordinal = f"{folder}/.{name}.{context.taskAttemptId()}", 0, 0
        index = []
        with system.open_output_stream(draft, compression=None) as out:
            for batch in batches:
                rows = []
                for page, url, html in zip(*(batch.column(c) for c in ("page_id", "url", "html"))):
                    record = warc_record(f"urn:page:{page.as_py()}", url.as_py(), (html.as_py() or "").encode(), date)
                    out.write(record)
                    rows.append((name, ordinal, offset, len(record)))
                    offset, ordinal = offset + len(record), ordinal + 1
                if rows:
                    columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.string(), pa.int64(), pa.int64(), pa.int64()))]
                    index.append(pa.RecordBatch.from_arrays([batch.column("page_id"), *columns], ["page_id", "file", "ordinal", "offset", "length"]))
        system.move(draft, f"{folder}/{name}")
        yield from index

    return stored(pages.select("page_id", "url", "html").mapInArrow(write, f"page_id {id_type}, {INDEX}"), "warc-index")


def record_hashes(index: DataFrame, location: str) -> DataFrame:
    """Leaves of a replica: the SHA-256 of the bytes that it holds for every indexed record, null where it has none or too few."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, folder = _opened(location)
        name, source = None, None
        for batch in batches:
            found = []
            for file, offset, length in zip(*(batch.column(c).to_pylist() for c in ("file", "offset", "length"))):
                if file != name:
                    if source:
                        source.close()
                    path = f"{folder}/{file}"
                    name, source = file, system.open_input_file(path) if system.get_file_info(path).type == fs.FileType.File else None
                data = b""
                if source and offset < source.size():
                    source.seek(offset)
                    data = source.read(length)
                found.append(hashlib.sha256(data).hexdigest() if len(data) == length else None)
            yield pa.RecordBatch.from_arrays([batch.column("file"), batch.column("ordinal"), pa.array(found, pa.string())], ["file", "node", "hash"])
        if source:
            source.close()

    ranges = index.select("file", "ordinal", "offset", "length").repartition("file", F.floor(F.col("ordinal") / RANGE_RECORDS))
    return ranges.sortWithinPartitions("file", "ordinal").mapInArrow(read, "file string, node long, hash string")


def tree(leaves: DataFrame, height: int) -> list[DataFrame]:
    """Levels of every file's Merkle tree (file, node, hash), leaves first; each node hashes up to `FANOUT` neighbours in order."""
    levels = [leaves]
    for _ in range(height):
        children = F.array_sort(F.collect_list(F.struct("node", F.coalesce("hash", F.lit("")).alias("hash"))))
        level = levels[-1].groupBy("file", F.floor(F.col("node") / FANOUT).alias("node")).agg(F.sha2(F.array_join(F.transform(children, lambda c: c["hash"]), " "), 256).alias("hash"))
        levels.append(level)
    return levels


def audit(index: DataFrame, original: str, replica: str) -> DataFrame:
    """Records whose bytes differ between two replicas of the same WARC files.

    Returns the index row of every damaged record with `state`: `changed`, or
    `missing` where one replica lacks the record or a part of it.  A missing file
    misses all its records; an empty index gives no rows.
    """
    longest = index.agg(F.max("ordinal")).first()[0] or 0
    height = 0
    while FANOUT**height <= longest:
        height += 1
    ours, theirs = (tree(stored(record_hashes(index, place), "leaves"), height) for place in (original, replica))
    suspects = None
    for mine, other in zip(reversed(ours), reversed(theirs)):
        if suspects is not None:
            under = F.floor(F.col("node") / FANOUT)
            mine, other = (level.withColumn("above", under).join(suspects, ["file", "above"], "left_semi").drop("above") for level in (mine, other))
        both = mine.join(other.withColumnRenamed("hash", "other"), ["file", "node"]).where("not (hash <=> other) or hash is null")
        suspects = both.select("file", F.col("node").alias("above"))
    state = F.when(F.col("hash").isNull() | F.col("other").isNull(), "missing").otherwise("changed")
    damaged = both.select("file", F.col("node").alias("ordinal"), state.alias("state"))
    return index.join(damaged, ["file", "ordinal"]).select(*index.columns, "state")


def copy_file(source: str, target: str, name: str, change=lambda data: data, chunk: int = 1 << 20) -> int:
    """Copy one file of a replica in chunks, each through `change`; the number of bytes read."""
    (a, start), (b, end) = _opened(source), _opened(target)
    b.create_dir(end, recursive=True)
    size = 0
    with a.open_input_stream(os.path.join(start, name), compression=None) as data, b.open_output_stream(os.path.join(end, name), compression=None) as out:
        while part := data.read(chunk):
            size += len(part)
            out.write(change(part))
    return size
