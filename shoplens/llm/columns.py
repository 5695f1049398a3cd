"""Shared by the operators: Arrow-batched column functions and working tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, StructType

ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SLICE_ROWS = 256


def ascii_lower(text: str) -> str:
    """Lower-case A-Z only; every other character stays."""
    return text.translate(_LOWER)


_LOWER = {ord(c): c.lower() for c in ASCII_UPPER}


def task_column(make: Callable[[], Callable[..., pa.Array]], returns: DataType) -> Callable[..., Column]:
    """A column function whose state is built once per task.

    ``make()`` runs in the task and returns a function from Arrow arrays to an
    Arrow array of the same length.  It is given at most ``SLICE_ROWS`` rows at
    a time, so its temporary memory does not depend on Spark's batches.
    """

    def apply_to(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        apply = make()
        for batch in batches:
            rows = len(batch[0])
            parts = [apply(*(a.slice(i, SLICE_ROWS) for a in batch)) for i in range(0, max(rows, 1), SLICE_ROWS)]
            yield pa.concat_arrays(parts)

    def one(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return apply_to((batch,) for batch in batches)

    def several(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        return apply_to(batches)

    def column(*columns: Column | str) -> Column:
        run = one if len(columns) == 1 else several
        return F.arrow_udf(run, returns).asNondeterministic()(*columns)

    return column


def pack(numbers: np.ndarray) -> bytes:
    """Whole numbers, best in rising order, as the compressed bytes of their differences: all lowest bytes first, and so on."""
    steps = np.diff(numbers, prepend=0).astype("<i8")
    return zstandard.ZstdCompressor(1).compress(np.ascontiguousarray(steps.view(np.uint8).reshape(-1, 8).T).tobytes())


def unpack(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(packed), np.uint8).reshape(8, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view("<i8").ravel())


def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """The rows of batches, turned into Python objects few at a time."""
    return (row for batch in batches for i in range(0, batch.num_rows, 64) for row in batch.slice(i, 64).to_pylist())


def made_from(df: DataFrame, make: Callable[[Iterator[pa.RecordBatch]], Iterator[dict]], columns: str, at_once: int) -> DataFrame:
    """The rows that ``make`` gives for each partition of ``df``, handed on ``at_once``; what a row lacks is null."""
    schema = to_arrow_schema(StructType.fromDDL(columns))

    def batched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = make(batches)
        while some := list(islice(rows, at_once)):
            yield pa.RecordBatch.from_pylist(some, schema)

    return df.mapInArrow(batched, columns)
