"""Exact medians of groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weirline.operators.running import with_running_totals, sum_of


def median_bounds(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return each key's ``size``, ``lower`` and ``upper`` median, and row count ``above`` lower.

    The two medians are equal when the size is odd. Nulls are ignored. Uses cumulative counts of
    the distinct values in sorted order, so no task has to hold an entire group.
    """
    counts_df = (
        df.filter(F.col(value_col).isNotNull())
        .groupBy(*keys, value_col)
        .agg(F.count("*").alias("_times"))
    )
    cumulative_df = with_running_totals(
        counts_df,
        keys,
        [value_col],
        _upto=sum_of("_times"),
        _size=sum_of("_times").overall(),
    )
    size = F.col("_size")
    running_count = F.col("_upto")
    count_below = F.col("_upto") - F.col("_times")
    return (
        cumulative_df.filter((2 * count_below <= size) & (size <= 2 * running_count))
        .groupBy(*keys)
        .agg(
            F.max(size).alias("size"),
            F.min(value_col).alias("lower"),
            F.max(value_col).alias("upper"),
            F.max(size - running_count).alias("above"),
        )
    )
