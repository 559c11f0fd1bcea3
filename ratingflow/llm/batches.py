"""Moving rows between Spark and Arrow in pieces of bounded size."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

# Bytes of input that Spark puts into one Arrow batch, so that a run of very
# long texts cannot fill a worker's memory.  Spark and the worker each hold copies
# of a batch, for every task that runs.
BATCH_BYTES = 2 << 20


def map_batches(df: DataFrame, function, schema: str) -> DataFrame:
    """``df.mapInArrow`` with batches of at most about ``BATCH_BYTES``.

    The limit is a session setting; it is lowered when it is higher and
    never raised.
    """
    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    spark = df.sparkSession
    limit = spark.conf.get(setting, None)
    if limit is None or not limit.isdigit() or int(limit) > BATCH_BYTES:
        spark.conf.set(setting, str(BATCH_BYTES))
    return df.mapInArrow(function, schema)


def schema_with(df: DataFrame, more: str) -> StructType:
    """The columns of ``df`` followed by those that ``more`` declares."""
    return StructType([*df.schema.fields, *StructType.fromDDL(more).fields])


def slices(batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = 1 << 18) -> Iterator[pa.RecordBatch]:
    """The batches cut so that ``column`` has about ``max_bytes`` in each piece
    (one row at least)."""
    for batch in batches:
        texts = batch.column(batch.schema.get_field_index(column))
        if not len(texts):
            continue
        lengths = pc.binary_length(texts).fill_null(0).to_pylist()
        start = size = 0
        for i, n in enumerate(lengths):
            if size and size + n > max_bytes:
                yield batch.slice(start, i - start)
                start, size = i, 0
            size += n
        yield batch.slice(start)
