"""Spans of text found by kind: how they are ordered, written and cut out."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

Span = tuple[str, int, int]


def joined(spans: Iterable[Span], kinds: tuple[str, ...]) -> str:
    """kind:start:end by start, then by the order of `kinds`; starts and ends count code points, the end is exclusive."""
    return ",".join(f"{k}:{a}:{b}" for k, a, b in sorted(spans, key=lambda s: (s[1], kinds.index(s[0]), s[2])))


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def replaced(text: str, spans: Iterable[Span], by: Callable[[str, str], str]) -> str:
    """`text` with every span exchanged for `by(kind, its text)`; overlapping spans are joined under the first one's kind."""
    out, at = [], 0
    merged: list[list] = []
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if merged and start < merged[-1][2]:
            merged[-1][2] = max(merged[-1][2], end)
        else:
            merged.append([kind, start, end])
    for kind, start, end in merged:
        out += [text[at:start], by(kind, text[start:end])]
        at = end
    return "".join([*out, text[at:]])


def map_texts(docs: DataFrame, of: Callable[[str], tuple], schema: str, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Rows of the `keep` columns followed by what `of` returns for each text (null: empty)."""
    kept = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in keep)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found = [of(text.as_py() or "") for text in batch.column("__text")]
                columns = [pa.array(c, t) for c, t in zip(zip(*found), types)]
                yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), *columns], [*keep, *names])

    fields = StructType.fromDDL(schema)
    names, types = fields.names, [to_arrow_type(f.dataType) for f in fields]
    return docs.select(*keep, docs["text"].alias("__text")).mapInArrow(run, f"{kept}, {schema}")
