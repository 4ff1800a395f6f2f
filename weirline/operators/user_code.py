"""Operators that run user-defined Python functions on rows transferred as Arrow batches.

Use these only for logic that Spark's built-in column functions cannot express.
"""

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import reduce
from typing import Any, TypeVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructType

from weirline.functions.clock import shifted
from weirline.operators.arrow_rows import map_rows, map_sorted_groups
from weirline.operators.windows import TimeWindows, assign_windows
from weirline.plans.blocks import BLOCK, with_blocks

# A task flushes its partial aggregates once it holds this many accumulators.
OPEN_ACCUMULATORS = 200_000

Tool = TypeVar("Tool")


def scalar_function(
    func: Callable[..., Any], return_type: str
) -> Callable[..., Column]:
    """Wrap a per-row function as an Arrow UDF for use in projections, keys or filters."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(*columns: pa.Array) -> pa.Array:
        return pa.array(
            map(func, *(column.to_pylist() for column in columns)), arrow_type
        )

    # Mark the UDF nondeterministic so that a filter on its result does not evaluate it again.
    return F.arrow_udf(apply, spark_type).asNondeterministic()


def flat_map(
    df: DataFrame, func: Callable[[tuple], Iterable[tuple]], schema: str
) -> DataFrame:
    """Apply ``func`` to each row and flatten the results into rows matching ``schema``."""

    def flat_map_partition(records: Iterator[tuple]) -> Iterator[tuple]:
        for record in records:
            yield from func(record)

    return map_rows(df, flat_map_partition, StructType.fromDDL(schema))


def map_with_setup(
    df: DataFrame,
    setup: Callable[[], Tool],
    func: Callable[[Tool, tuple], tuple],
    cleanup: Callable[[Tool], None],
    schema: str,
) -> DataFrame:
    """Map each row using a resource that is set up once per task and cleaned up even on error."""

    def map_partition(records: Iterator[tuple]) -> Iterator[tuple]:
        resource = setup()
        try:
            for record in records:
                yield func(resource, record)
        finally:
            cleanup(resource)

    return map_rows(df, map_partition, StructType.fromDDL(schema))


@dataclass(frozen=True)
class Aggregate:
    """A mergeable aggregate: ``create()``, ``add(acc, row)``, ``merge(a, b)``, ``result(acc)``.

    Accumulators are plain Python values; ``result`` returns a tuple matching ``schema``.
    """

    create: Callable[[], Any]
    add: Callable[[Any, tuple], Any]
    merge: Callable[[Any, Any], Any]
    result: Callable[[Any], tuple]
    schema: str


def aggregate_keyed(
    df: DataFrame, keys: Sequence[str], aggregate: Aggregate
) -> DataFrame:
    """Aggregate by key, shuffling only map-side partial results as built-in aggregates do."""
    keys_first_df = df.select(*keys, *(name for name in df.columns if name not in keys))
    num_keys = len(keys)
    max_accumulators = OPEN_ACCUMULATORS

    def partial_aggregate(records: Iterator[tuple]) -> Iterator[tuple]:
        partials = {}
        for record in records:
            key = record[:num_keys]
            acc = partials[key] if key in partials else aggregate.create()
            partials[key] = aggregate.add(acc, record)
            if len(partials) >= max_accumulators:
                yield from _serialize_partials(partials)
                partials = {}
        yield from _serialize_partials(partials)

    def final_aggregate(_: tuple, records: Iterator[tuple]) -> Iterator[tuple]:
        yield aggregate.result(_merge_partials(records, aggregate.merge))

    partial_schema = StructType(keys_first_df.schema.fields[:num_keys]).add(
        "_partial", "binary"
    )
    partial_df = map_rows(keys_first_df, partial_aggregate, partial_schema)
    return map_sorted_groups(
        partial_df, keys, [], final_aggregate, StructType.fromDDL(aggregate.schema)
    )


def _serialize_partials(partials: dict[tuple, Any]) -> Iterator[tuple]:
    return ((*key, pickle.dumps(partial)) for key, partial in partials.items())


def _merge_partials(records: Iterator[tuple], merge: Callable[[Any, Any], Any]) -> Any:
    return reduce(merge, (pickle.loads(record[-1]) for record in records))


@dataclass(frozen=True)
class WindowFunction:
    """A user-defined function over the ordered rows of one key and window.

    ``scan(key, (start, end), rows)`` returns an intermediate value, which ``result`` converts to a
    tuple matching ``schema``. If ``merge(earlier, later)`` is provided to combine the values of
    consecutive blocks, large windows are scanned in parallel.
    """

    scan: Callable[[tuple, tuple[datetime, datetime], Iterator[tuple]], Any]
    schema: str
    result: Callable[[Any], tuple] = tuple
    merge: Callable[[Any, Any], Any] | None = None


def apply_to_windows(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    windows: TimeWindows,
    order: Sequence[str],
    window_func: WindowFunction,
) -> DataFrame:
    """Return the keys, ``window_start``, ``window_end`` and result for each key and window."""
    group_cols = [*keys, "window_start", "window_end"]
    num_keys = len(keys)
    result_schema = StructType.fromDDL(window_func.schema)
    windowed_df = assign_windows(df, time_col, windows).select(
        *df.columns,
        F.col("window.start").alias("window_start"),
        shifted("window.start", windows.size).alias("window_end"),
    )

    def scan(key: tuple, records: Iterator[tuple]) -> Any:
        return window_func.scan(key[:num_keys], key[num_keys : num_keys + 2], records)

    def scan_window(key: tuple, records: Iterator[tuple]) -> Iterator[tuple]:
        yield window_func.result(scan(key, records))

    if window_func.merge is None:
        return map_sorted_groups(
            windowed_df, group_cols, order, scan_window, result_schema
        )

    def scan_block(key: tuple, records: Iterator[tuple]) -> Iterator[tuple]:
        yield (pickle.dumps(scan(key, records)),)

    def merge_blocks(_: tuple, records: Iterator[tuple]) -> Iterator[tuple]:
        yield window_func.result(_merge_partials(records, window_func.merge))

    block_df = with_blocks(windowed_df, group_cols, order)
    cold_df = block_df.where(F.col(BLOCK) == 0).drop(BLOCK)
    hot_df = block_df.where(F.col(BLOCK) > 0)
    partial_df = map_sorted_groups(
        hot_df,
        [*group_cols, BLOCK],
        order,
        scan_block,
        StructType.fromDDL("_partial binary"),
    )
    return map_sorted_groups(
        cold_df, group_cols, order, scan_window, result_schema
    ).unionByName(
        map_sorted_groups(partial_df, group_cols, [BLOCK], merge_blocks, result_schema)
    )
