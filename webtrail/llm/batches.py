"""Adding columns to a DataFrame from a function over Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

ROWS_AT_ONCE = 500


def prepare_workers(df: DataFrame) -> None:
    """Let Python workers import this package from where the driver found it, and send them few rows at a time.

    On other machines they use their own installation. Texts can be long, and
    Spark's usual batches of 10,000 rows would be held by both sides at once. The
    batch size is a setting of the session and stays for its later Arrow work.
    """
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(ROWS_AT_ONCE))
    home = str(Path(__file__).resolve().parents[2])
    df.sparkSession.sparkContext.environment.setdefault("PYTHONPATH", home)


def map_batches(df: DataFrame, run: Callable, schema: StructType | str) -> DataFrame:
    """`mapInArrow` with a function of this package."""
    prepare_workers(df)
    return df.mapInArrow(run, schema)


def slices(batches: Iterator[pa.RecordBatch], rows: int = ROWS_AT_ONCE) -> Iterator[pa.RecordBatch]:
    """Cut batches into smaller ones, so that few texts at a time exist as Python objects."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def without(df: DataFrame, names: list[str]) -> DataFrame:
    """Drop columns named like `names`; column names compare without case, as Spark does."""
    taken = {name.lower() for name in names}
    return df.select(*[f"`{c}`" for c in df.columns if c.lower() not in taken])


def add_columns(
    df: DataFrame, fields: str, compute: Callable[[pa.RecordBatch], list[pa.Array]]
) -> DataFrame:
    """Append the columns declared in `fields` (DDL), computed batch by batch.

    `compute` gets a batch of `df` and returns one array per declared column.
    Existing columns of the same names are replaced.
    """
    added = StructType.fromDDL(fields)
    kept = without(df, added.names)
    schema = StructType([*kept.schema.fields, *added.fields])
    # The batch given to `compute` still holds the replaced columns.
    names = kept.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            columns = [batch.column(batch.schema.get_field_index(n)) for n in names]
            yield pa.RecordBatch.from_arrays(
                [*columns, *compute(batch)], names=[*names, *added.names]
            )

    return map_batches(df, run, schema)


def texts_of(batch: pa.RecordBatch, column: str) -> list[str]:
    """The text column as Python strings, NULL as the empty string."""
    return [text or "" for text in batch.column(column).to_pylist()]
