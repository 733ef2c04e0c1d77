"""Helpers for functions that work on Arrow batches inside a task."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Text handled at once in a task; batches with long texts are cut into slices of about this size.
SLICE_BYTES = 4 << 20


def quoted(name: str) -> str:
    """A column name as Spark reads it literally, dots and backticks included."""
    return "`" + name.replace("`", "``") + "`"


def value_bytes(array: pa.Array) -> np.ndarray:
    """The end offset in bytes (or list items) of each value, counted from the array's start.

    A struct is measured by its first field.
    """
    if pa.types.is_struct(array.type):
        array = array.field(0).slice(array.offset, len(array)) if array.field(0).offset != array.offset else array.field(0)
    width = np.int64 if pa.types.is_large_string(array.type) or pa.types.is_large_binary(array.type) else np.int32
    offsets = np.frombuffer(array.buffers()[1], width)[array.offset : array.offset + len(array) + 1]
    return offsets[1:].astype(np.int64) - int(offsets[0])


def slices(batch: pa.RecordBatch, column: int = 0, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch where its text or binary ``column`` passes another ``most`` bytes; no row is split."""
    if not batch.num_rows:
        return
    part = value_bytes(batch.column(column)) // most
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    for start, end in zip(cuts, cuts[1:]):
        yield batch.slice(start, end - start)


def texts_of(array: pa.Array) -> list[str]:
    """The values as Python strings, null as the empty string."""
    return [x or "" for x in array.to_pylist()]


def int_lists(parts: Iterable[bytes]) -> pa.Array:
    """Little-endian 32-bit integers, one bytes object per row, as an array of integer lists."""
    parts = list(parts)
    offsets = np.zeros(len(parts) + 1, np.int32)
    np.cumsum([len(x) // 4 for x in parts], out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(parts), np.int32)))


def list_buffers(array: pa.Array) -> Iterator[memoryview]:
    """The items of each integer list as raw bytes, without copying."""
    items = memoryview(np.ascontiguousarray(array.flatten().to_numpy(zero_copy_only=False), np.int32)).cast("B")
    start = 0
    for end in np.cumsum([0 if n is None else n for n in array.value_lengths().to_pylist()]).tolist():
        yield items[4 * start : 4 * end]
        start = end


def append_columns(
    df: DataFrame, source: str, fields: str, compute: Callable[[pa.Array], list[pa.Array]], drop: bool = False,
    most: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns ``fields`` (a DDL string) that ``compute`` derives from column ``source``.

    ``compute`` gets an array of about ``most`` bytes at a time and returns an array of the same length per field.
    Other columns pass through unchanged; one named like a new column is replaced. With ``drop``
    the source column is left out of the result.
    """
    added = StructType.fromDDL(fields)
    taken = {name.lower() for name in added.names} | ({source.lower()} if drop else set())
    kept = [name for name in df.columns if name.lower() not in taken]
    chosen = df.select(F.col(quoted(source)).alias("_source"), *(F.col(quoted(name)) for name in kept))
    schema = StructType([*chosen.schema.fields[1:], *added.fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, most=most):
                yield pa.RecordBatch.from_arrays([*part.columns[1:], *compute(part.column(0))], names=schema.names)

    return chosen.mapInArrow(run, schema)
