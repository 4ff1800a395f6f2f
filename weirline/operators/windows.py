"""Tumbling, sliding and cumulative time windows for batch and streaming DataFrames."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weirline.functions.clock import floor_time, interval_text, micros, shifted

# Below this many windows per row, replicating rows is cheaper than the extra shuffle for panes.
_PANE_OVERLAP_THRESHOLD = 4


@dataclass(frozen=True)
class TimeWindows:
    """End-exclusive time windows of length ``size``.

    A window starts every ``slide`` (default: ``size``), aligned to the Unix epoch plus ``offset``.
    """

    size: timedelta
    slide: timedelta | None = None
    offset: timedelta = timedelta(0)

    def __post_init__(self):
        if min(self.size, self.step) <= timedelta(0):
            raise ValueError("window size and slide must be positive")
        if abs(self.offset) >= self.step:
            raise ValueError(
                f"an offset of {self.offset} is not within one step of {self.step}"
            )

    @property
    def step(self) -> timedelta:
        return self.size if self.slide is None else self.slide

    @property
    def per_row(self) -> int:
        """The maximum number of windows a row can belong to; more than one if they overlap."""
        return -(-self.size // self.step)

    def start_of(self, time_col: Column | str) -> Column:
        """Return the start of the latest window that begins at or before ``time_col``."""
        return floor_time(time_col, self.step, self.offset)

    def end_of(self, time_col: Column | str) -> Column:
        return shifted(self.start_of(time_col), self.size)

    def reach_of(self, time_col: Column | str) -> tuple[Column, Column]:
        """Return inclusive bounds on the timestamps that can share a window with ``time_col``."""
        lower_bound = shifted(self.start_of(time_col), (1 - self.per_row) * self.step)
        return lower_bound, shifted(self.end_of(time_col), -timedelta(microseconds=1))


def assign_windows(
    df: DataFrame,
    time_col: str,
    windows: TimeWindows,
    max_delay: timedelta | None = None,
) -> DataFrame:
    """Add a ``window`` column, replicating each row for every window that contains it.

    On a stream, ``max_delay`` sets a watermark: windows behind it are closed and their state is
    evicted. Without a watermark, no rows are dropped as late.
    """
    if max_delay is not None:
        df = df.withWatermark(time_col, interval_text(max_delay))
    if windows.step > windows.size:
        df = df.filter(F.col(time_col) < windows.end_of(time_col))
    durations = (max(windows.size, windows.step), windows.step, windows.offset)
    return df.withColumn("window", F.window(time_col, *map(interval_text, durations)))


def aggregate_windows(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    windows: TimeWindows,
    *aggregates: Column,
    max_delay: timedelta | None = None,
) -> DataFrame:
    """Aggregate to one row per key and non-empty window.

    The output has the keys, ``window_start``, ``window_end`` and the aggregates. Rows with a null
    timestamp are dropped. Spark partially aggregates before the shuffle, so neither a hot key nor
    an empty key list bottlenecks on a single task.
    """
    windowed_df = assign_windows(df, time_col, windows, max_delay)
    aggregated_df = windowed_df.groupBy(*keys, "window").agg(*aggregates)
    return aggregated_df.select(
        *keys,
        F.col("window.start").alias("window_start"),
        shifted("window.start", windows.size).alias("window_end"),
        *aggregated_df.columns[len(keys) + 1 :],
    )


def sum_windows(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    windows: TimeWindows,
    measures: Mapping[str, Column],
    max_delay: timedelta | None = None,
) -> DataFrame:
    """Sum each measure per key and window using ``aggregate_windows``.

    When many windows overlap, batch input is pre-aggregated into panes (non-overlapping slices
    aligned to window boundaries), so only the pane sums are replicated for each window
    (Li et al., "No pane, no gain", 2005).
    """
    if windows.size >= _PANE_OVERLAP_THRESHOLD * windows.step:
        pane = timedelta(
            microseconds=math.gcd(micros(windows.size), micros(windows.step))
        )
        df = _sum_per_pane(
            df, keys, time_col, floor_time(time_col, pane, windows.offset), measures
        )
        measures = {name: F.col(name) for name in measures}
    sums = (F.sum(expr).alias(name) for name, expr in measures.items())
    return aggregate_windows(df, keys, time_col, windows, *sums, max_delay=max_delay)


def cumulative_sums(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    size: timedelta,
    step: timedelta,
    measures: Mapping[str, Column],
) -> DataFrame:
    """Sum each measure from the start of a tumbling window to each ``step_end`` within it.

    Batch input is pre-aggregated per step, so only the step sums are replicated for later steps.
    """
    full_windows = TimeWindows(size)
    step_windows = TimeWindows(step)
    if size % step:
        raise ValueError(f"a window of {size} does not divide into steps of {step}")
    pane_df = _sum_per_pane(
        df, keys, time_col, step_windows.start_of(time_col), measures
    )
    first, last = (
        F.unix_micros(spec.end_of(time_col)) for spec in (step_windows, full_windows)
    )
    return (
        pane_df.withColumn(
            "step_end", F.explode(F.sequence(first, last, F.lit(micros(step))))
        )
        .groupBy(
            *keys,
            full_windows.start_of(time_col).alias("window_start"),
            F.timestamp_micros("step_end").alias("step_end"),
        )
        .agg(*(F.sum(name).alias(name) for name in measures))
    )


def _sum_per_pane(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    pane: Column,
    measures: Mapping[str, Column],
) -> DataFrame:
    """Sum measures per key and pane. A stream can be aggregated only once, so just project it."""
    if df.isStreaming:
        return df.select(
            *keys, time_col, *(expr.alias(name) for name, expr in measures.items())
        )
    sums = (F.sum(expr).alias(name) for name, expr in measures.items())
    return df.groupBy(*keys, pane.alias(time_col)).agg(*sums)
