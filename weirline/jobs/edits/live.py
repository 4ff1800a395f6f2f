"""Streaming jobs that maintain aggregate tables of page edits."""

from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from weirline.datasets import PAGE_EDITS
from weirline.functions.clock import DAY, HOUR, SECOND, utc_date
from weirline.jobs.edits.measures import byte_change, edit_count, net_bytes
from weirline.operators.sessions import aggregate_sessions
from weirline.operators.windows import TimeWindows, aggregate_windows
from weirline.sinks.console import optional_console_sinks
from weirline.sinks.table import Table, read_table
from weirline.storage import get_temp_dir
from weirline.streaming.history import write_sessions, write_window_sums
from weirline.streaming.replay import replay, stream_table
from weirline.streaming.run import Run
from weirline.streaming.stateful import aggregate_by_processing_time

_TICK = timedelta(milliseconds=100)
_SESSION_AGGREGATIONS = {"edits": F.sum, "net_bytes": F.sum}

# A theta sketch of 2^14 hashes is exact up to that many editors, with about 0.8% error above that.
_EDITOR_SKETCH_BITS = 14


def total_bytes_per_editor(
    edits: DataFrame,
    target: str,
    run: Run,
    *,
    size: timedelta = SECOND,
    max_delay: timedelta | None = None,
    echo: bool = False,
) -> StreamingQuery:
    """Maintain a table of net bytes changed per editor and ingestion-time window."""
    return write_window_sums(
        edits.select("editor", "received_at", "byte_diff"),
        target,
        run,
        ["editor"],
        "received_at",
        TimeWindows(size),
        {"net_bytes": byte_change()},
        max_delay=max_delay,
        also=optional_console_sinks(echo),
    )


def edit_bytes_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the net bytes changed by each editor per second."""
    totals_df = read_table(
        spark, replay(spark, data_dir, PAGE_EDITS, total_bytes_per_editor)
    )
    return totals_df.select("window_start", "window_end", "editor", "net_bytes")


def _to_session_events(edits: DataFrame) -> DataFrame:
    valid_df = edits.filter(F.col("editor").isNotNull())
    return valid_df.select(
        "editor", "ts", F.lit(1).alias("edits"), byte_change().alias("net_bytes")
    )


def list_sessions(edits: DataFrame, *, gap: timedelta = 5 * SECOND) -> DataFrame:
    """Sessionize a batch of edits per editor, using ``gap`` as the inactivity timeout."""
    return aggregate_sessions(
        _to_session_events(edits), ["editor"], "ts", gap, _SESSION_AGGREGATIONS
    )


def track_sessions(
    edits: DataFrame, target: str, run: Run, *, gap: timedelta = 5 * SECOND
) -> StreamingQuery:
    """Maintain a table of each editor's sessions, which late edits may extend or merge."""
    events_df = _to_session_events(edits)
    return write_sessions(
        events_df, target, run, ["editor"], "ts", gap, _SESSION_AGGREGATIONS
    )


def session_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each editor's sessions, using a five-second inactivity gap."""
    return read_table(spark, replay(spark, data_dir, PAGE_EDITS, track_sessions))


def estimate_active_editors(
    edits: DataFrame,
    target: str,
    run: Run,
    *,
    size: timedelta = HOUR,
    max_delay: timedelta | None = None,
) -> StreamingQuery:
    """Maintain a table of approximate distinct editor counts per channel and window.

    The state is a bounded-size sketch that depends only on the set of editors, not on input order.
    """
    # Hash the editor names because the sketch ignores empty strings.
    sketch = F.theta_sketch_agg(F.xxhash64("editor"), _EDITOR_SKETCH_BITS)
    totals_df = aggregate_windows(
        edits.filter(F.col("editor").isNotNull()),
        ["channel"],
        "ts",
        TimeWindows(size),
        edit_count(),
        F.theta_sketch_estimate(sketch).alias("editors_estimate"),
        max_delay=max_delay,
    )
    keys = ["channel", "window_start"]
    bucket = run.by_time("window_start")
    return run.upsert(totals_df.drop("window_end"), target, keys, bucket=bucket)


def approx_editors_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate distinct editor count per channel and hour."""
    return read_table(
        spark, replay(spark, data_dir, PAGE_EDITS, estimate_active_editors)
    )


def publish_daily_totals(
    edits: DataFrame, target: str, run: Run, *, echo: bool = False
) -> StreamingQuery:
    """On each trigger, append the updated running totals per channel and UTC day to a changelog."""
    totals_df = aggregate_windows(
        edits, ["channel"], "received_at", TimeWindows(DAY), edit_count(), net_bytes()
    ).select(
        "channel", utc_date("window_start").alias("edit_date"), "edits", "net_bytes"
    )
    changelog_table = Table.create(edits.sparkSession, target, totals_df.schema)
    return run.into(
        totals_df, changelog_table, *optional_console_sinks(echo), mode="update"
    )


def get_latest_daily_totals(changelog: DataFrame) -> DataFrame:
    """Return the latest totals per channel and day, with the number of updates as ``reports``."""
    return changelog.groupBy("channel", "edit_date").agg(
        F.max("edits").alias("edits"),
        F.max_by("net_bytes", "edits").alias("net_bytes"),
        F.count("*").alias("reports"),
    )


def periodic_partial_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the edits in several micro-batches and return each channel's latest daily totals."""
    dataset = replace(
        PAGE_EDITS, schema="channel string, received_at timestamp, byte_diff int"
    )
    target = replay(
        spark, data_dir, dataset, publish_daily_totals, min_batches=2, interval=_TICK
    )
    return get_latest_daily_totals(read_table(spark, target))


def count_by_wall_clock(
    edits: DataFrame,
    target: str,
    run: Run,
    *,
    size: timedelta = SECOND,
    echo: bool = False,
) -> StreamingQuery:
    """Append per-channel edit counts as processing-time windows close, even if input is idle."""
    if run.interval is None:
        raise ValueError("windows on the wall clock need a run with an interval")
    counts_df = aggregate_by_processing_time(
        edits, ["channel"], TimeWindows(size), edit_count()
    )
    return run.append(counts_df, target, *optional_console_sinks(echo))


def wait_for_idle_windows(query: StreamingQuery, size: timedelta) -> None:
    """Wait until only heartbeats arrive and the watermark has passed the last non-empty window."""
    last_window_end = None
    while not query.awaitTermination(_TICK.total_seconds()):
        recent_progress = query.recentProgress
        for progress in recent_progress:
            if progress.numInputRows > 1:
                # Rows are timestamped after the trigger starts, so may fall in the next window.
                max_ts = datetime.fromisoformat(progress.eventTime["max"]).timestamp()
                last_window_end = (
                    max_ts - max_ts % size.total_seconds() + size.total_seconds()
                )
        if recent_progress and recent_progress[-1].numInputRows <= 1:
            watermark = datetime.fromisoformat(
                recent_progress[-1].eventTime["watermark"]
            ).timestamp()
            if last_window_end is None or watermark >= last_window_end:
                return


def wall_clock_window_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count edits per channel and one-second processing-time window; windows vary between runs."""
    temp_dir = get_temp_dir(spark, "wall-clock")
    edits = stream_table(spark, data_dir, PAGE_EDITS)
    query = count_by_wall_clock(
        edits, f"{temp_dir}/counts", Run(f"{temp_dir}/checkpoint", _TICK)
    )
    try:
        wait_for_idle_windows(query, SECOND)
    finally:
        query.stop()
    return read_table(spark, f"{temp_dir}/counts")
