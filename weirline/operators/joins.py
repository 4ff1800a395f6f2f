"""Temporal joins: window joins and as-of (point-in-time) joins."""

from collections.abc import Sequence
from datetime import timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weirline.functions.nulls import all_not_null
from weirline.operators.running import max_of, with_running_totals
from weirline.operators.windows import TimeWindows, assign_windows
from weirline.plans.lookup import fetch_if_small
from weirline.plans.tiles import tiled_join

# Capped because a broadcast join compares each event with every version of its key.
BROADCAST_VERSIONS_PER_KEY = 128


def join_in_windows(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    time_col: str,
    windows: TimeWindows,
    *,
    max_delay: timedelta | None = None,
    stream_salts: int = 4,
) -> DataFrame:
    """Inner join two tables or two streams on the join keys and time window.

    Returns the keys, ``window_start`` and both sides' other columns, whose names must differ. A
    stream's skewed keys are not known in advance, so every key is salted into ``stream_salts``
    buckets, at the cost of replicating ``right`` that many times.
    """
    value_cols = [
        name
        for name in (*left.columns, *right.columns)
        if name not in (*keys, time_col)
    ]

    def with_window(df: DataFrame) -> DataFrame:
        return assign_windows(df, time_col, windows, max_delay).drop(time_col)

    if left.isStreaming or right.isStreaming:
        left, right = with_window(left), with_window(right)
        salted_df = left.withColumn(
            "_salt", F.pmod(F.hash(*left.columns), F.lit(stream_salts))
        )
        replicated_df = right.withColumn(
            "_salt", F.explode(F.lit(list(range(stream_salts))))
        )
        joined_df = salted_df.join(replicated_df, [*keys, "window", "_salt"])
    elif windows.per_row > 1:
        joined_df = _join_in_overlapping_windows(left, right, keys, time_col, windows)
    else:
        joined_df = tiled_join(with_window(left), with_window(right), [*keys, "window"])
    return joined_df.select(
        *keys, F.col("window.start").alias("window_start"), *value_cols
    )


def _join_in_overlapping_windows(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    time_col: str,
    windows: TimeWindows,
) -> DataFrame:
    """Join before assigning windows, so only matched pairs are replicated per shared ``window``.

    Time is split into buckets as long as the combined span of one row's windows. A left row is
    assigned to its own bucket, and a right row to the one or two buckets its windows overlap.
    """
    buckets = TimeWindows(
        (2 * windows.per_row - 1) * windows.step, offset=windows.offset
    )
    bucket_starts = F.array_distinct(
        F.array(*map(buckets.start_of, windows.reach_of(time_col)))
    )
    left_df = left.filter(all_not_null(time_col)).withColumn(
        "_stretch", buckets.start_of(time_col)
    )
    right_df = right.filter(all_not_null(time_col)).withColumn(
        "_stretch", F.explode(bucket_starts)
    )
    candidates_df = tiled_join(
        left_df,
        right_df.withColumnRenamed(time_col, "_right_time"),
        [*keys, "_stretch"],
    )
    right_time = F.col("_right_time")
    pairs_df = candidates_df.filter(right_time.between(*windows.reach_of(time_col)))
    in_same_window = (F.col("window.start") <= right_time) & (
        right_time < F.col("window.end")
    )
    return assign_windows(pairs_df, time_col, windows).filter(in_same_window)


def as_of_join(
    events: DataFrame,
    versions: DataFrame,
    keys: Sequence[str],
    time_col: str,
    valid_from_col: str,
    ties: Sequence[str] = (),
) -> DataFrame:
    """Join each event to its key's latest version with ``valid_from_col <= time_col``.

    Among versions with the same start time, the one with the highest ``ties`` values is used.
    Unmatched events get nulls. Both sides are unioned into one timeline per key, so neither needs
    to be small.
    """
    version_cols = [name for name in versions.columns if name not in keys]
    precedence_cols = dict.fromkeys([valid_from_col, *ties, *version_cols])
    changes_df = versions.filter(all_not_null(*keys, valid_from_col)).select(
        *keys,
        F.col(valid_from_col).alias("_at"),
        F.struct(*precedence_cols).alias("_version"),
    )
    # Versions have a null `_rank`, so they sort before events with the same timestamp.
    ranked_df = events.withColumns(
        {"_at": F.col(time_col), "_rank": F.xxhash64(*events.columns)}
    )
    timeline_df = ranked_df.unionByName(changes_df, allowMissingColumns=True)
    return (
        with_running_totals(
            timeline_df, keys, ["_at", "_rank"], _version=max_of("_version")
        )
        .filter(F.col("_rank").isNotNull())
        .select(*events.columns, *(f"_version.{name}" for name in version_cols))
    )


def broadcast_as_of_join(
    events: DataFrame,
    versions: DataFrame,
    keys: Sequence[str],
    time_col: str,
    valid_from_col: str,
    ties: Sequence[str] = (),
) -> DataFrame:
    """Run an as-of join that broadcasts the versions to avoid shuffling the events.

    Falls back to ``as_of_join`` if there are too many versions, overall or for any one key.
    """
    table = fetch_if_small(versions)
    if table is None or _max_rows_per_key(table, keys) > BROADCAST_VERSIONS_PER_KEY:
        return as_of_join(events, versions, keys, time_col, valid_from_col, ties)
    version_cols = [name for name in versions.columns if name not in keys]
    valid_to = F.lead(valid_from_col).over(
        Window.partitionBy(*keys).orderBy(valid_from_col, *ties)
    )
    ranges_df = events.sparkSession.createDataFrame(table, versions.schema).select(
        *(F.col(name).alias(f"_of_{name}") for name in keys),
        *version_cols,
        valid_to.alias("_valid_to"),
    )
    join_condition = [
        *(F.col(name) == F.col(f"_of_{name}") for name in keys),
        F.col(time_col) >= F.col(valid_from_col),
        F.col("_valid_to").isNull() | (F.col(time_col) < F.col("_valid_to")),
    ]
    return events.join(F.broadcast(ranges_df), join_condition, "left").select(
        *events.columns, *version_cols
    )


def _max_rows_per_key(table: pa.Table, keys: Sequence[str]) -> int:
    counts = table.group_by(list(keys)).aggregate([([], "count_all")])["count_all"]
    return max(counts.to_pylist(), default=0)
