"""Whole texts through a Python function in Arrow batches of bounded size."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SLICE_BYTES = 4 << 20
_TEXT = "__text"


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _slices(batch: pa.RecordBatch, most: int) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each part holds about ``most`` bytes of text, one row at least."""
    start = size = 0
    for i, n in enumerate(pc.binary_length(batch.column(0)).fill_null(0).to_pylist()):
        if size and size + n > most:
            yield batch.slice(start, i - start)
            start, size = i, 0
        size += n
    if batch.num_rows > start:
        yield batch.slice(start)


def annotate(
    df: DataFrame,
    text_col: str,
    make: Callable[[], Callable[[list[bytes | None]], dict[str, list]]],
    fields: str,
    keep: list[str],
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """The ``keep`` columns of ``df`` and the ``fields`` computed from each text.

    ``make`` runs once in each task and returns the function that turns a list
    of UTF-8 texts (None where the text is null) into one list of values for
    each name in the DDL string ``fields``.  Rows stay where they are: there is
    no shuffle, and no more than a few megabytes of text are in Python at once.
    """
    source = df.select(
        F.col(quoted(text_col)).cast("string").cast("binary").alias(_TEXT), *[F.col(quoted(c)) for c in keep]
    )
    added = StructType.fromDDL(fields)
    schema = StructType([*source.schema.fields[1:], *added.fields])
    names = [f.name for f in added.fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_type

        types = [to_arrow_type(f.dataType) for f in added.fields]
        work = make()
        for batch in batches:
            for part in _slices(batch, slice_bytes):
                out = work(part.column(0).to_pylist())
                columns = [out[n] if isinstance(out[n], pa.Array) else pa.array(out[n], t) for n, t in zip(names, types)]
                yield pa.RecordBatch.from_arrays([*part.columns[1:], *columns], names=[*part.schema.names[1:], *names])

    return source.mapInArrow(run, schema)


def sha256_hex(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()
