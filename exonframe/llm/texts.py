"""Running a function over the whole texts of a table, in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Texts = list[str | None]
BatchFunction = Callable[[Texts], Sequence[pa.Array]]

_PIECE_BYTES = 8 << 20


def map_texts(
    docs: DataFrame,
    keep: Sequence[str],
    text_column: str,
    start: Callable[[], BatchFunction],
    fields: str,
) -> DataFrame:
    """The columns `keep` of every row, followed by `fields` computed from its text.

    `start` runs once per task and returns the function that turns a list of texts into one
    Arrow array per field. The text itself is not returned, so no later exchange carries it.
    A batch is handed over in pieces of about 8 MB of text, which bounds a task's memory
    whatever the length of the texts. Texts are never cut.
    """
    source = docs.select(*keep, F.col(text_column).cast("string").alias("_text"))
    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in source.schema[: len(keep)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        apply = start()
        for batch in batches:
            for piece in pieces(batch, len(keep)):
                made = apply(piece.column(len(keep)).to_pylist())
                columns = [piece.column(i) for i in range(len(keep))] + list(made)
                yield pa.RecordBatch.from_arrays(columns, names=names)

    schema = f"{kept}, {fields}" if keep else fields
    names = [f.name for f in source.sparkSession.createDataFrame([], schema).schema]
    return source.mapInArrow(run, schema)


def pieces(batch: pa.RecordBatch, text_index: int) -> Iterator[pa.RecordBatch]:
    """Slices of the batch with about 8 MB of text each, one row at least."""
    if batch.num_rows == 0:
        return
    rows = max(1, int(batch.num_rows * _PIECE_BYTES / max(1, batch.column(text_index).nbytes)))
    for first in range(0, batch.num_rows, rows):
        yield batch.slice(first, rows)
