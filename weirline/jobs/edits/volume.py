"""Batch aggregations of edit volume over time and count windows."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirline.datasets import PAGE_EDITS
from weirline.functions.clock import HOUR, MINUTE, SECOND, millis_between
from weirline.jobs.edits.measures import byte_change, edit_count, net_bytes
from weirline.operators.count_windows import CountWindows, aggregate_count_windows
from weirline.operators.windows import TimeWindows, aggregate_windows, cumulative_sums


def total_feed_by_time(edits: DataFrame, *, size: timedelta = 10 * SECOND) -> DataFrame:
    """Compute the edit count, bot edit count and net bytes per ingestion-time window."""
    aggregations = edit_count(), F.count_if("is_bot").alias("bot_edits"), net_bytes()
    return aggregate_windows(edits, [], "received_at", TimeWindows(size), *aggregations)


def time_window_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return global totals per ten-second ingestion-time window."""
    return total_feed_by_time(PAGE_EDITS.load(spark, data_dir))


def total_feed_by_count(edits: DataFrame, *, size: int = 100) -> DataFrame:
    """Compute net bytes per count window of ``size`` edits, dropping a trailing partial window."""
    aggregations = (
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
        net_bytes(),
    )
    return aggregate_count_windows(
        edits, [], ["seq"], CountWindows(size), *aggregations
    )


def count_window_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return global totals for each complete window of 100 edits, in arrival order."""
    return total_feed_by_count(PAGE_EDITS.load(spark, data_dir))


def total_channels(
    edits: DataFrame, *, size: timedelta = HOUR, offset: timedelta = timedelta(0)
) -> DataFrame:
    """Aggregate by channel and event-time window, shifted by ``offset`` (e.g. for a time zone)."""
    windows = TimeWindows(size, offset=offset)
    return aggregate_windows(
        edits, ["channel"], "ts", windows, edit_count(), net_bytes()
    )


def tumbling_window_offset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each channel's totals for hourly windows that start 15 minutes before the hour."""
    return total_channels(PAGE_EDITS.load(spark, data_dir), offset=-15 * MINUTE)


def total_channels_to_date(
    edits: DataFrame, *, size: timedelta = HOUR, step: timedelta = 10 * MINUTE
) -> DataFrame:
    """Compute each channel's cumulative totals at every ``step`` within an event-time window."""
    measures = {"edits": F.lit(1), "net_bytes": byte_change()}
    return cumulative_sums(edits, ["channel"], "ts", size, step, measures)


def cumulative_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each channel's hour-to-date totals at ten-minute event-time steps."""
    return total_channels_to_date(PAGE_EDITS.load(spark, data_dir))


def measure_channel_pace(edits: DataFrame, *, size: timedelta = MINUTE) -> DataFrame:
    """Compute net bytes per second and idle time after the last edit, per channel and window."""
    aggregations = net_bytes(), F.max("ts").alias("last_ts")
    windowed_df = aggregate_windows(
        edits, ["channel"], "ts", TimeWindows(size), *aggregations
    )
    derived_cols = {
        "bytes_per_second": F.col("net_bytes") / size.total_seconds(),
        "quiet_ms": millis_between("last_ts", "window_end"),
    }
    return windowed_df.withColumns(derived_cols).drop("last_ts")


def window_reduce_then_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the byte rate and trailing idle time per channel and minute."""
    return measure_channel_pace(PAGE_EDITS.load(spark, data_dir))
