"""Join a large, possibly skewed DataFrame to a lookup table with one row per key."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    NumericType,
    StructType,
    TimestampType,
)

from weirline.plans.blocks import hot_key_condition
from weirline.session import shuffle_partitions

BROADCAST_ROWS = 100_000
BROADCAST_BYTES = 32 << 20
_MAX_SALTS = 4096
_FIXED_WIDTH_TYPES = (NumericType, BooleanType, DateType, TimestampType)


def fetch_if_small(table: DataFrame) -> pa.Table | None:
    """Collect the table as Arrow if it is within the broadcast limits, otherwise return None."""
    head_df = table.limit(BROADCAST_ROWS + 1)
    fetched = (
        head_df.toArrow()
        if _has_fixed_width(table.schema)
        else _fetch_within_size_limit(head_df)
    )
    if (
        fetched is None
        or fetched.num_rows > BROADCAST_ROWS
        or fetched.nbytes > BROADCAST_BYTES
    ):
        return None
    return fetched


def broadcast_unless_wide(table: DataFrame) -> DataFrame:
    """Broadcast a table known to have few rows, or hint a sort-merge join if they are too wide."""
    if _has_fixed_width(table.schema):
        return F.broadcast(table)
    if (fetched := fetch_if_small(table)) is None:
        return table.hint("merge")
    if not fetched.num_rows:
        return table.limit(0)
    return F.broadcast(
        table.sparkSession.createDataFrame(fetched, table.schema.toNullable())
    )


def _has_fixed_width(data_type: DataType) -> bool:
    if isinstance(data_type, StructType):
        return all(_has_fixed_width(field.dataType) for field in data_type)
    return isinstance(data_type, _FIXED_WIDTH_TYPES)


def _fetch_within_size_limit(df: DataFrame) -> pa.Table | None:
    """Collect a row-limited DataFrame, or return None if it exceeds ``BROADCAST_BYTES``.

    A single task estimates the size and sends the driver nulls if the rows are too large.
    """
    struct_df = df.coalesce(1).select(
        F.struct("*").alias("row"), F.spark_partition_id().alias("task")
    )
    n_bytes = F.sum(F.octet_length(F.col("row").cast("string"))).over(
        Window.partitionBy("task")
    )
    guarded_df = struct_df.select(
        F.when(n_bytes <= BROADCAST_BYTES, F.col("row")).alias("row")
    )
    fetched = guarded_df.select(F.when(F.isnotnull("row"), True), "row.*").toArrow()
    return None if fetched[0].null_count else fetched.remove_column(0)


def lookup_join(
    df: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Use a broadcast join if ``table`` is small, otherwise a shuffle join with hot keys salted."""
    fetched = fetch_if_small(table)
    if fetched is None:
        return salted_join(df, table, keys, how)
    lookup_df = df.sparkSession.createDataFrame(fetched, table.schema)
    return df.join(F.broadcast(lookup_df), list(keys), how)


def salted_join(
    df: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join with hot keys salted across tasks, replicating only those keys' ``table`` rows."""
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would return the copies of unmatched rows")
    num_salts = min(shuffle_partitions(df.sparkSession), _MAX_SALTS)
    is_hot_key = hot_key_condition(df, keys)
    # Derive the salt from the row's content so that partitioning is deterministic on task retry.
    salt = F.when(is_hot_key, F.pmod(F.hash(*df.columns), F.lit(num_salts))).otherwise(
        0
    )
    all_salts = F.explode(
        F.sequence(F.lit(0), F.when(is_hot_key, num_salts - 1).otherwise(0))
    )
    replicated_df = table.withColumn("_salt", all_salts)
    return (
        df.withColumn("_salt", salt)
        .join(replicated_df, [*keys, "_salt"], how)
        .drop("_salt")
    )
