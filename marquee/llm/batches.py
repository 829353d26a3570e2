"""Arrow helper shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame


def map_batches(df: DataFrame, schema: str, fn: Callable[[pa.RecordBatch], list]) -> DataFrame:
    """Apply ``fn`` to each Arrow batch; it returns one list or array per column of ``schema``.

    ``schema`` is a DDL string such as ``"doc_id long, score double"``.  Only
    one batch is in a worker's memory at a time.
    """
    names = [part.strip().split(" ")[0] for part in _top_level(schema)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = None
        for batch in batches:
            if types is None:
                types = arrow_types(schema)
            columns = [c if isinstance(c, (pa.Array, pa.ChunkedArray)) else pa.array(c, t)
                       for c, t in zip(fn(batch), types)]
            yield pa.RecordBatch.from_arrays(columns, names=names)

    return df.mapInArrow(run, schema)


def filter_batches(df: DataFrame, keep: Callable[[pa.RecordBatch], list[bool]]) -> DataFrame:
    """The rows of ``df`` for which ``keep`` is true, with all columns, in one pass without a shuffle."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(keep(batch), pa.bool_()))

    return df.mapInArrow(run, df.schema)


def _top_level(schema: str) -> list[str]:
    """Split a DDL string at the commas outside of angle brackets."""
    parts, depth = [""], 0
    for ch in schema:
        depth += (ch == "<") - (ch == ">")
        if ch == "," and not depth:
            parts.append("")
        else:
            parts[-1] += ch
    return parts


_ARROW = {"long": pa.int64(), "int": pa.int32(), "double": pa.float64(), "string": pa.string(),
          "boolean": pa.bool_(), "binary": pa.binary(), "float": pa.float32()}


def arrow_types(schema: str) -> list[pa.DataType]:
    """Arrow types of a DDL string of plain columns, ``array<...>`` and ``struct<...>`` columns."""
    def parse(text: str) -> pa.DataType:
        text = text.strip()
        if text.startswith("array<"):
            return pa.list_(parse(text[6:-1]))
        if text.startswith("struct<"):
            fields = [f.strip().split(":", 1) for f in _top_level(text[7:-1])]
            return pa.struct([(name, parse(kind)) for name, kind in fields])
        return _ARROW[text]

    return [parse(part.strip().split(" ", 1)[1]) for part in _top_level(schema)]


def texts(batch: pa.RecordBatch, name: str) -> list[bytes]:
    """A string column as UTF-8 bytes; null counts as empty."""
    return [t or b"" for t in batch.column(name).cast(pa.binary()).to_pylist()]
