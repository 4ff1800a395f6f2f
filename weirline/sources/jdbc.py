"""Parallel JDBC reads of relational tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Each task holds a connection, so cap parallelism on large clusters unless `numPartitions` is set.
DEFAULT_CONNECTIONS = 32


def read_jdbc(
    spark: SparkSession, table: str, options: Mapping[str, str], key: str
) -> DataFrame:
    """Read the full table, partitioned by its integer ``key``, using Spark's JDBC ``options``.

    The first and last ranges are unbounded, so every row is read once for any key distribution.
    """
    bounds_query = (
        f"(SELECT MIN({key}) AS low_key, MAX({key}) AS high_key FROM {table}) bounds"
    )
    low, high = (
        spark.read.format("jdbc")
        .options(**options, dbtable=bounds_query)
        .load()
        .first()
    )
    return _read_partitioned(spark, table, options, key, int(low or 0), int(high or 0))


def read_key_range(
    spark: SparkSession,
    table: str,
    options: Mapping[str, str],
    key: str,
    low: int,
    high: int,
) -> DataFrame:
    """Read the rows whose ``key`` is between ``low`` and ``high``, inclusive."""
    return _read_partitioned(spark, table, options, key, low, high).filter(
        F.col(key).between(low, high)
    )


def _read_partitioned(
    spark: SparkSession,
    table: str,
    options: Mapping[str, str],
    key: str,
    low: int,
    high: int,
) -> DataFrame:
    defaults = {
        "numPartitions": min(
            spark.sparkContext.defaultParallelism, DEFAULT_CONNECTIONS
        ),
        "fetchsize": 10_000,
    }
    partitioning = {
        "dbtable": table,
        "partitionColumn": key,
        "lowerBound": low,
        "upperBound": high,
    }
    return (
        spark.read.format("jdbc")
        .options(**{**defaults, **options, **partitioning})
        .load()
    )
