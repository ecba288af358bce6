"""A new column made of another, in tasks that work on parts of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

from tessera.functions.batches import parts


def with_column(rows: DataFrame, source: str, made: StructField, work: Callable[[pa.Array], pa.Array]) -> DataFrame:
    """``rows`` plus a column that ``work`` makes of parts of column ``source``; one of that name is replaced."""
    kept = [f for f in rows.schema.fields if f.name != made.name]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in parts(batches, source):
            yield pa.RecordBatch.from_arrays([*(b[f.name] for f in kept), work(b[source])],
                                             names=[*(f.name for f in kept), made.name])

    return rows.mapInArrow(run, StructType([*kept, made]))
