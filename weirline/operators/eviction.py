"""Evict rows from each group, typically a key's time window, before aggregating.

Every function returns one row per group with the ``kept`` and ``evicted`` row counts, and the
caller's aggregates over the retained rows.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weirline.functions.clock import shifted
from weirline.operators.ranking import top_per_group
from weirline.operators.running import last_of, max_of, row_count, with_running_totals


def keep_last(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    count: int,
    *aggregates: Column,
) -> DataFrame:
    """Aggregate each group's last ``count`` rows. Tasks apply the limit before the shuffle."""
    group_key = F.struct(*keys).alias("_group")
    sizes_df = (
        df.groupBy(*keys).agg(F.count("*").alias("_size")).select(group_key, "_size")
    )
    retained_df = top_per_group(df, keys, [F.desc(name) for name in order], count)
    totals_df = retained_df.groupBy(*keys).agg(F.count("*").alias("kept"), *aggregates)
    evicted_count = (F.col("_size") - F.col("kept")).alias("evicted")
    joined_df = totals_df.select("*", group_key).join(sizes_df, "_group")
    return joined_df.select(
        *keys, "kept", evicted_count, *totals_df.columns[len(keys) + 1 :]
    )


def keep_recent(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    time_col: str,
    max_age: timedelta,
    *aggregates: Column,
) -> DataFrame:
    """Aggregate rows less than ``max_age`` older than the group's latest timestamp, ``newest``."""
    with_stats_df = with_running_totals(
        df, keys, order, _size=row_count().overall(), newest=max_of(time_col).overall()
    )
    retained_df = with_stats_df.filter(F.col(time_col) > shifted("newest", -max_age))
    return _aggregate_retained(retained_df, [*keys, "newest"], aggregates)


def keep_near_last(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: Column,
    threshold: float,
    *aggregates: Column,
) -> DataFrame:
    """Aggregate rows whose value is less than ``threshold`` from the group's ``last_value``."""
    with_stats_df = with_running_totals(
        df,
        keys,
        order,
        _size=row_count().overall(),
        last_value=last_of(value).overall(),
    )
    retained_df = with_stats_df.filter(F.abs(value - F.col("last_value")) < threshold)
    return _aggregate_retained(retained_df, [*keys, "last_value"], aggregates)


def _aggregate_retained(
    retained_df: DataFrame, keys: Sequence[str], aggregates: Sequence[Column]
) -> DataFrame:
    return retained_df.groupBy(*keys).agg(
        F.count("*").alias("kept"),
        (F.max("_size") - F.count("*")).alias("evicted"),
        *aggregates,
    )
