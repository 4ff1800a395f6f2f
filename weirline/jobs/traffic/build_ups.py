"""Python window function that finds the longest run of rising counts per sensor and hour.

A run is ``(length, first seq, first vehicles, last vehicles)``. A segment of readings is summarized
as ``(reading count, first run, longest run, last run)``, which is enough to merge adjacent segments.
"""

from collections.abc import Iterator
from datetime import datetime, timedelta
from operator import itemgetter

from pyspark.sql import DataFrame, SparkSession

from weirline.datasets import TRAFFIC_COUNTS
from weirline.functions.clock import HOUR
from weirline.functions.nulls import all_not_null
from weirline.operators.user_code import WindowFunction, apply_to_windows
from weirline.operators.windows import TimeWindows

RisingRun = tuple[int, int, int, int]
SegmentSummary = tuple[int, RisingRun, RisingRun, RisingRun]

_run_length = itemgetter(0)


def _find_rising_runs(readings: Iterator[tuple]) -> Iterator[RisingRun]:
    length = start_seq = low = high = 0
    for reading in readings:
        if length and reading.vehicles <= high:
            yield length, start_seq, low, high
            length = 0
        if not length:
            start_seq, low = reading.seq, reading.vehicles
        length, high = length + 1, reading.vehicles
    yield length, start_seq, low, high


def _summarize_segment(
    key: tuple, bounds: tuple[datetime, datetime], readings: Iterator[tuple]
) -> SegmentSummary:
    runs = _find_rising_runs(readings)
    first = longest = last = next(runs)
    count = _run_length(first)
    for last in runs:
        count += _run_length(last)
        longest = max(longest, last, key=_run_length)
    return count, first, longest, last


def _merge_summaries(earlier: SegmentSummary, later: SegmentSummary) -> SegmentSummary:
    earlier_count, first, earlier_longest, (left_length, start_seq, low, left_high) = (
        earlier
    )
    later_count, (right_length, _, right_low, high), later_longest, last = later
    candidates = [earlier_longest, later_longest]
    if left_high < right_low:
        merged_run = (left_length + right_length, start_seq, low, high)
        candidates.insert(1, merged_run)
        first = merged_run if left_length == earlier_count else first
        last = merged_run if right_length == later_count else last
    return earlier_count + later_count, first, max(candidates, key=_run_length), last


def _finalize_summary(stretch: SegmentSummary) -> tuple[int, int, int, int]:
    count, _, (length, start_seq, low, high), _ = stretch
    return count, length, start_seq, high - low


LONGEST_RISING_RUN = WindowFunction(
    _summarize_segment,
    "readings bigint, run_length bigint, run_start_seq bigint, rise bigint",
    _finalize_summary,
    _merge_summaries,
)


def find_build_ups(readings: DataFrame, *, size: timedelta = HOUR) -> DataFrame:
    """Find the longest run of strictly increasing readings per sensor and event-time window."""
    required_cols = ("sensor_id", "ts", "vehicles")
    valid_readings = readings.filter(all_not_null(*required_cols)).select(
        "seq", *required_cols
    )
    return apply_to_windows(
        valid_readings,
        ["sensor_id"],
        "ts",
        TimeWindows(size),
        ["ts", "seq"],
        LONGEST_RISING_RUN,
    ).drop("window_end")


def custom_window_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the longest strictly increasing run per sensor and hour; ties go to the earliest."""
    return find_build_ups(TRAFFIC_COUNTS.load(spark, data_dir))
