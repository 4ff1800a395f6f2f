"""Batch-wise conversion between Arrow record batches and Python tuples within a task."""

from collections import namedtuple
from collections.abc import Callable, Iterable, Iterator, Sequence
from datetime import datetime, timezone
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from weirline.session import shuffle_partitions

_ROWS_PER_BATCH = 10_000
_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def map_rows(
    df: DataFrame,
    transform: Callable[[Iterator[tuple]], Iterable[tuple]],
    schema: StructType,
) -> DataFrame:
    """Apply ``transform`` to each partition, passing its rows as an iterator of named tuples."""
    column_names = df.columns
    arrow_schema = to_arrow_schema(schema.toNullable())

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return _to_batches(transform(_to_tuples(batches, column_names)), arrow_schema)

    return df.mapInArrow(process_partition, schema.toNullable())


def map_sorted_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    transform: Callable[[tuple, Iterator[tuple]], Iterable[tuple]],
    schema: StructType,
) -> DataFrame:
    """Apply ``transform(key, rows)`` per sorted group, returning the keys followed by ``schema``.

    Spark sorts the rows, spilling as needed, and streams them through an iterator. Unlike
    ``applyInPandas``, this never loads a whole group into memory and has minimal per-group overhead.
    """
    get_key = itemgetter(slice(len(keys)))
    reordered_df = df.select(*keys, *(name for name in df.columns if name not in keys))

    def process_groups(records: Iterator[tuple]) -> Iterator[tuple]:
        for key, group in groupby(records, get_key):
            for result in transform(key, group):
                yield *key, *result

    # Fix the partition count, since size-based coalescing would underestimate the cost of Python.
    num_partitions = shuffle_partitions(df.sparkSession)
    return map_rows(
        reordered_df.repartition(num_partitions, *keys).sortWithinPartitions(
            *keys, *order_by
        ),
        process_groups,
        StructType([*reordered_df.schema[: len(keys)], *schema]),
    )


def _to_tuples(
    batches: Iterator[pa.RecordBatch], column_names: Sequence[str]
) -> Iterator[tuple]:
    record_type = namedtuple("Record", column_names, rename=True)
    for batch in batches:
        yield from map(record_type._make, zip(*map(_to_values, batch.columns)))


def _to_values(column: pa.Array) -> list:
    """Convert to a list, using NumPy for common types as it is much faster than ``to_pylist``."""
    is_numeric = pa.types.is_integer(column.type) or pa.types.is_floating(column.type)
    if pa.types.is_string(column.type) or (is_numeric and not column.null_count):
        return column.to_numpy(zero_copy_only=False).tolist()
    if pa.types.is_timestamp(column.type) and column.type.tz and not column.null_count:
        return [
            _EPOCH + delta
            for delta in (column.to_numpy() - np.datetime64(0, "us")).tolist()
        ]
    return column.to_pylist()


def _to_batches(
    records: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    records = iter(records)
    while chunk := list(islice(records, _ROWS_PER_BATCH)):
        columns = zip(zip(*chunk, strict=True), schema.types, strict=True)
        yield pa.record_batch(
            [pa.array(values, dtype) for values, dtype in columns], schema=schema
        )
