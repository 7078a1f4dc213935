"""Run small Python functions over whole texts, one Arrow batch at a time.

Only the columns a function needs reach Python, and every text is handled on
its own, so memory stays at one batch whatever the size of the table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


#: Rows whose measurements a Python worker holds at once.
PART_ROWS = 500


def measure_texts(
    table: DataFrame, id_column: str, text_column: str, measure: Callable[[str], tuple], fields: str
) -> DataFrame:
    """One row per input row: its id and the values ``measure`` returns for its text.

    ``fields`` lists the measured columns as ``name type, ...``. A null text is
    measured as the empty text; other columns of the table are ignored.
    """
    source = table.select(F.col(id_column), F.col(text_column).cast("string").alias(text_column))
    schema = StructType([source.schema[0], *StructType.fromDDL(fields).fields])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(at, PART_ROWS) for b in batches for at in range(0, b.num_rows, PART_ROWS)):
            rows = [measure(value.as_py() or "") for value in batch.column(1)]
            columns = zip(zip(*rows, strict=True), list(arrow)[1:], strict=True)
            arrays = [pa.array(values, type=field.type) for values, field in columns]
            yield pa.RecordBatch.from_arrays([batch.column(0).cast(arrow.field(0).type), *arrays], schema=arrow)

    return source.mapInArrow(run, schema)


def keep_texts(table: DataFrame, text_column: str, keep: Callable[[str], bool]) -> DataFrame:
    """The rows whose text passes ``keep``, with every column as it was."""
    at = table.columns.index(text_column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([keep(v.as_py() or "") for v in batch.column(at)], pa.bool_()))

    return table.mapInArrow(run, table.schema)


def rewrite_texts(table: DataFrame, text_column: str, rewrite: Callable[[str], str]) -> DataFrame:
    """The table with each text replaced by ``rewrite(text)``; null texts stay null."""
    at = table.columns.index(text_column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(at)
            texts = [None if v.as_py() is None else rewrite(v.as_py()) for v in column]
            yield batch.set_column(at, batch.schema.field(at), pa.array(texts, column.type))

    return table.mapInArrow(run, table.schema)


class Remembered(dict):
    """Values of ``compute(key)``, remembered until ``most`` keys are held, then forgotten all at once."""

    def __init__(self, compute: Callable[[str], object], most: int = 300_000) -> None:
        self.compute, self.most = compute, most

    def __missing__(self, key: str) -> object:
        value = self.compute(key)
        if len(self) >= self.most:
            self.clear()
        self[key] = value
        return value
