"""Classify each row's lateness against the watermark at the time it arrived.

Spark advances its own watermark once per micro-batch, so which rows it drops depends on batch
boundaries. The watermark here advances with every row, which makes the results deterministic.

Throughout, ``arrival_col`` names a unique integer column that increases in arrival order, and
``newest_before`` is the maximum event time among rows that arrived before the input.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weirline.functions.clock import floor_time, micros, shifted
from weirline.functions.nulls import all_not_null
from weirline.operators.running import max_of, with_running_totals
from weirline.operators.windows import TimeWindows
from weirline.plans.lineage import materialize
from weirline.plans.lookup import fetch_if_small

ON_TIME = "on_time"
CORRECTION = "correction"
TOO_LATE = "too_late"

_NEVER = np.iinfo(np.int64).max


@dataclass(frozen=True)
class LatenessPolicy:
    """Watermark delay and allowed lateness for tumbling windows of ``size``.

    The watermark lags the maximum event time by ``delay`` and closes a window on reaching its end.
    A closed window accepts corrections until the watermark is ``allowed`` past its end.
    """

    size: timedelta
    delay: timedelta
    allowed: timedelta = timedelta(0)

    def __post_init__(self):
        if min(self.delay, self.allowed) < timedelta(0):
            raise ValueError(
                "watermark delay and allowed lateness must not be negative"
            )


def classify_lateness(
    df: DataFrame,
    arrival_col: str,
    time_col: str,
    policy: LatenessPolicy,
    newest_before: Column | None = None,
) -> DataFrame:
    """Add ``window_start``, ``window_end`` and ``verdict``, dropping rows with no event time."""
    lags = {"_closed": policy.delay, "_expired": policy.delay + policy.allowed}
    verdict = F.when(F.col("_expired"), TOO_LATE).when(F.col("_closed"), CORRECTION)
    flagged_df = mark_overdue(
        df, arrival_col, time_col, policy.size, lags, newest_before
    )
    return flagged_df.withColumn("verdict", verdict.otherwise(ON_TIME)).drop(*lags)


def classify_with_watermarks(
    df: DataFrame,
    arrival_col: str,
    time_col: str,
    policy: LatenessPolicy,
    newest_before: Column | None = None,
) -> DataFrame:
    """Like ``classify_lateness``, but also add each row's ``watermark_ts``. Requires a sort."""
    max_time = (
        F.col("_newest")
        if newest_before is None
        else F.greatest("_newest", newest_before)
    )
    windows = TimeWindows(policy.size)
    watermark = F.col("watermark_ts")
    verdict = (
        F.when(watermark >= shifted("window_end", policy.allowed), TOO_LATE)
        .when(watermark >= F.col("window_end"), CORRECTION)
        .otherwise(ON_TIME)
    )
    return (
        _with_max_event_time(df.filter(all_not_null(time_col)), arrival_col, time_col)
        .withColumns(
            {
                "window_start": windows.start_of(time_col),
                "window_end": windows.end_of(time_col),
            }
        )
        .withColumn("watermark_ts", shifted(max_time, -policy.delay))
        .withColumn("verdict", verdict)
        .drop("_newest")
    )


def mark_overdue(
    df: DataFrame,
    arrival_col: str,
    time_col: str,
    size: timedelta,
    lags: Mapping[str, timedelta],
    newest_before: Column | None = None,
) -> DataFrame:
    """Add window bounds and, per lag, whether an earlier row's time reached ``window_end + lag``.

    This only needs the first arrival that crossed each deadline. If there are few enough windows
    to broadcast those crossings, the rows are neither shuffled nor sorted.
    """
    windows = TimeWindows(size)
    bounds = {
        "window_start": windows.start_of(time_col),
        "window_end": windows.end_of(time_col),
    }
    windowed_df = df.filter(all_not_null(time_col)).withColumns(bounds)
    deadlines = {name: shifted("window_end", lag) for name, lag in lags.items()}
    crossings_df = _find_watermark_crossings(
        windowed_df, arrival_col, time_col, size, lags
    )
    if crossings_df is None:
        enriched_df = _with_max_event_time(windowed_df, arrival_col, time_col)
        overdue = {name: F.col("_newest") >= deadlines[name] for name in lags}
    else:
        enriched_df = windowed_df.join(
            F.broadcast(crossings_df), F.unix_micros("window_end") == F.col("_end")
        )
        overdue = {name: F.col(arrival_col) > F.col(name) for name in lags}
    if newest_before is not None:
        overdue = {
            name: overdue[name] | (newest_before >= deadlines[name]) for name in lags
        }
    flags = (
        F.coalesce(condition, F.lit(False)).alias(name)
        for name, condition in overdue.items()
    )
    return enriched_df.select(*windowed_df.columns, *flags)


def window_closings_by_min_watermark(
    df: DataFrame,
    source_col: str,
    arrival_col: str,
    time_col: str,
    size: timedelta,
    delay: timedelta,
) -> DataFrame:
    """Find when each non-empty window closes under the minimum watermark across all sources.

    Returns ``window_start``, the arrival ``closed_at`` and the source ``closed_by``. For a window
    that never closes, the arrival is null and the source is one that it is still waiting for. The
    arrival column can be of any orderable type.
    """
    windows = TimeWindows(size)
    # A row advances its source's watermark past all windows that start before `_frontier`.
    frontier = windows.start_of(shifted(time_col, -delay)).alias("_frontier")
    first_arrivals_df = materialize(
        df.filter(all_not_null(time_col))
        .groupBy(source_col, frontier, windows.start_of(time_col).alias("window_start"))
        .agg(F.lit(False).alias("_never"), F.min(arrival_col).alias("_arrival")),
        "frontiers",
    )
    sentinels_df = first_arrivals_df.select(
        source_col, F.lit(True).alias("_never")
    ).distinct()
    progress_df = first_arrivals_df.unionByName(sentinels_df, allowMissingColumns=True)
    # Windows at or after a source's frontier stay open at least until that source's next update.
    waits_df = (
        with_running_totals(
            progress_df,
            [source_col],
            ["_never", "_arrival"],
            window_start=max_of("_frontier").before(),
        )
        .select(
            "window_start", F.struct("_never", "_arrival", source_col).alias("_wait")
        )
        .unionByName(first_arrivals_df.select("window_start"), allowMissingColumns=True)
        .groupBy("window_start")
        .agg(
            F.max("_wait").alias("_wait"),
            F.bool_or(F.isnull("_wait")).alias("_occupied"),
        )
    )
    max_waits_df = with_running_totals(
        materialize(waits_df, "waits"), [], ["window_start"], _wait=max_of("_wait")
    )
    return max_waits_df.filter("_occupied").select(
        "window_start",
        F.col("_wait._arrival").alias("closed_at"),
        F.col(f"_wait.{source_col}").alias("closed_by"),
    )


def _with_max_event_time(df: DataFrame, arrival_col: str, time_col: str) -> DataFrame:
    return with_running_totals(df, [], [arrival_col], _newest=max_of(time_col).before())


def _find_watermark_crossings(
    df: DataFrame,
    arrival_col: str,
    time_col: str,
    size: timedelta,
    lags: Mapping[str, timedelta],
) -> DataFrame | None:
    """Find the first arrival whose event time reaches ``_end + lag``, per window and lag.

    Returns None if there are too many time buckets to collect on the driver.
    """
    size_us = micros(size)
    bucket = floor_time(
        time_col, timedelta(microseconds=math.gcd(size_us, *map(micros, lags.values())))
    )
    first_arrivals = fetch_if_small(
        df.groupBy(F.unix_micros(bucket).alias("slot")).agg(
            F.min(arrival_col).cast("long")
        )
    )
    if first_arrivals is None:
        return None
    buckets, arrivals = (
        column.to_numpy() for column in first_arrivals.sort_by("slot").columns
    )
    suffix_min = np.minimum.accumulate(np.append(arrivals, _NEVER)[::-1])[::-1]
    window_ends = np.unique(buckets - buckets % size_us + size_us)
    crossings = {
        name: suffix_min[np.searchsorted(buckets, window_ends + micros(lag))]
        for name, lag in lags.items()
    }
    return df.sparkSession.createDataFrame(pa.table({"_end": window_ends, **crossings}))
