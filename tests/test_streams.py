"""Batch-by-batch tests for streaming operators: watermarks, state, timers and crash recovery."""

import time
from dataclasses import replace
from datetime import timedelta
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.comparing import assert_rows, collect_sorted_rows
from tests.feeds import RecordingSink, timestamp_at
from weirline.datasets import TRAFFIC_COUNTS
from weirline.functions.clock import SECOND
from weirline.jobs.traffic.late_data import emit_closed_windows, final_window_results
from weirline.operators.keyed_process import KeyedProcess
from weirline.operators.running import first_of, last_of, max_of, sum_of
from weirline.operators.windows import (
    TimeWindows,
    aggregate_windows,
    cumulative_sums,
    sum_windows,
)
from weirline.streaming.history import (
    write_sessions,
    write_window_join,
    write_window_sums,
)
from weirline.streaming.incremental import update_running_totals
from weirline.streaming.replay import MIN_BATCHES, replay
from weirline.streaming.run import Run
from weirline.streaming.stateful import (
    Timer,
    aggregate_by_processing_time,
    process_stream,
    read_state,
)

SCHEMA = "key string, ts timestamp, v bigint"
WINDOWS = TimeWindows(4 * SECOND)


@pytest.fixture
def feed(feed_of):
    return feed_of(SCHEMA)


def make_events(*seconds: float, key: str | None = "k", v: int = 1) -> list[tuple]:
    return [(key, timestamp_at(second), v) for second in seconds]


@pytest.mark.parametrize(("max_delay", "first_sum"), [(None, 3), (SECOND, 2)])
def test_window_sums_drop_late_rows_only_with_watermark(feed, max_delay, first_sum):
    change_sink = RecordingSink()

    def job(*args):
        return write_window_sums(
            *args,
            ["key"],
            "ts",
            WINDOWS,
            {"v": F.col("v")},
            max_delay=max_delay,
            also=[change_sink],
        )

    feed.play(
        job,
        make_events(1) + make_events(1, key="once"),
        make_events(2, 20),
        make_events(21),
        make_events(3),
    )
    expected = [
        ("once", timestamp_at(0), 1),
        ("k", timestamp_at(0), first_sum),
        ("k", timestamp_at(20), 2),
    ]
    assert_rows(feed.table().drop("window_end"), expected)
    assert_rows(
        change_sink.writes[1].drop("window_end"),
        [("k", timestamp_at(0), 2), ("k", timestamp_at(20), 1)],
    )


def test_window_sums_reject_new_checkpoint_to_avoid_double_counting(feed):
    def job(*args):
        return write_window_sums(*args, ["key"], "ts", WINDOWS, {"v": F.col("v")})

    feed.play(job, make_events(1))
    feed.run = Run(f"{feed.run.checkpoint}-new")
    with pytest.raises(StreamingQueryException, match="a second time"):
        feed.resume(job)
    assert_rows(feed.table().select("v"), [(1,)])


@pytest.mark.parametrize(("max_delay", "partners"), [(None, [-1, -2]), (SECOND, [-1])])
def test_window_join_matches_across_batches_and_restarts(feed, max_delay, partners):
    def job(stream, *args):
        left = stream.filter("v > 0")
        right = stream.filter("v < 0").withColumnRenamed("v", "w")
        return write_window_join(
            left, right, *args, ["key"], "ts", WINDOWS, max_delay=max_delay
        )

    watermark_events = make_events(20, key="left") + make_events(20, key="right", v=-1)
    feed.play(
        job,
        make_events(1),
        make_events(2, 4, v=-1),
        watermark_events,
        watermark_events,
        make_events(3, v=-2),
    )
    assert_rows(
        feed.table(),
        [("k", timestamp_at(0), 1, right_value) for right_value in partners],
    )


def extremes_and_members(rows):
    aggregates = F.min("v").alias("low"), F.max_by("ts", "v").alias("peak_ts")
    members = F.sort_array(F.collect_list("v")).alias("members")
    return aggregate_windows(rows, [], "ts", WINDOWS, *aggregates, members)


def overlapping_sums(rows):
    return sum_windows(
        rows, [], "ts", TimeWindows(5 * SECOND, SECOND), {"v": F.col("v")}
    )


def sums_to_date(rows):
    return cumulative_sums(rows, [], "ts", 6 * SECOND, 2 * SECOND, {"v": F.col("v")})


@pytest.mark.parametrize(
    "operator", [extremes_and_members, overlapping_sums, sums_to_date]
)
def test_window_operator_streaming_result_matches_batch(spark, feed, operator):
    def job(stream, target, run):
        aggregated_df = operator(stream)
        return run.upsert(aggregated_df, target, aggregated_df.columns[:2])

    first_batch = make_events(1, v=5) + make_events(7, v=2)
    second_batch = make_events(3, v=9) + [("k", None, 1)]
    feed.play(job, first_batch, second_batch)
    assert_rows(
        feed.table(),
        collect_sorted_rows(
            operator(spark.createDataFrame(first_batch + second_batch, SCHEMA))
        ),
    )


def test_closed_windows_are_written_once_and_evicted_from_state(spark, feed_of):
    feed = feed_of("seq bigint, gateway_id bigint, ts timestamp")
    seq_counter = count()

    def run_batches(*batches: list[float]):
        readings = (
            [(next(seq_counter), 0, timestamp_at(second)) for second in batch]
            for batch in batches
        )
        feed.play(emit_closed_windows, *readings, delay=SECOND)
        return feed.table().select("window_start", "readings")

    assert_rows(run_batches([1, 3, 2, 4.9]), [])
    assert_rows(run_batches([3, 5, 3]), [(timestamp_at(0), 4)])
    assert_rows(
        run_batches([6, 9], [0, 10]), [(timestamp_at(0), 4), (timestamp_at(4), 3)]
    )
    assert spark.read.parquet(f"{feed.run.checkpoint}/carried/3").count() == 1


def test_closed_windows_are_independent_of_batch_boundaries(spark, small_tables):
    def run_in_batches(min_batches: int) -> list[tuple]:
        session = spark.newSession()
        session.conf.set(MIN_BATCHES, min_batches)
        return collect_sorted_rows(final_window_results(session, small_tables))

    assert run_in_batches(1) == run_in_batches(3) == run_in_batches(6)


def test_processing_time_windows_close_while_stream_is_idle(feed):
    row_count = F.count("*").alias("v")
    counts_df = aggregate_by_processing_time(
        feed.stream, ["key"], TimeWindows(SECOND), row_count
    )
    feed.deliver(make_events(1, 2) + make_events(3, key=None))
    query = replace(feed.run, interval=timedelta(milliseconds=100)).append(
        counts_df, feed.target
    )
    try:
        deadline = time.monotonic() + 120
        while feed.table().isEmpty() and time.monotonic() < deadline:
            query.awaitTermination(0.3)
    finally:
        query.stop()
    assert_rows(feed.table().select("key", "v"), [("k", 2), (None, 1)])


def test_running_totals_persist_across_restarts(feed):
    sink = RecordingSink()
    aggregates = {
        "total": sum_of("v"),
        "peak": max_of("v"),
        "first": first_of("v"),
        "previous": last_of("v").before(),
    }

    def job(stream, _, run):
        def process_batch(rows, batch):
            totals_df = update_running_totals(
                rows, batch, ["key"], ["ts"], **aggregates
            )
            batch.emit(totals_df.select(*aggregates), sink)

        return run.each_batch(stream, process_batch)

    feed.play(
        job,
        make_events(5, v=3) + make_events(6, v=9),
        make_events(0, key="other"),
        make_events(1, v=4),
    )
    assert_rows(sink.writes[2], [(16, 9, 3, 9)])


def test_process_stream_persists_state_and_fires_timers(feed):
    def step(state, row):
        total = (state or (0, 0))[0] + row.v
        return (total, row.ms), [(total, False)]

    def job(stream, target, run):
        process = KeyedProcess(
            step, "total bigint, last_ms bigint", "total bigint, idle boolean"
        )
        idle_timer = Timer(
            lambda state: state[1] + 5000, lambda state: (None, [(state[0], True)])
        )
        watermarked_df = stream.withColumn("ms", F.unix_millis("ts")).withWatermark(
            "ts", "0 seconds"
        )
        return run.append(
            process_stream(watermarked_df, ["key"], ["ms"], process, idle_timer), target
        )

    feed.play(
        job,
        make_events(2, v=10) + make_events(1),
        make_events(3),
        make_events(9, key="other"),
        make_events(10),
    )
    expected_totals = [("k", total, False) for total in (1, 11, 12, 1)]
    assert_rows(feed.table(), [*expected_totals, ("k", 12, True), ("other", 1, False)])
    assert read_state(feed.spark, feed.run.checkpoint).count() == 2


def test_late_rows_merge_sessions_across_many_buckets(feed):
    def job(*args):
        return write_sessions(*args, ["key"], "ts", 5 * SECOND, {"v": F.sum})

    feed.run = replace(feed.run, time_bucket=4 * SECOND)
    initial_events = make_events(
        *range(0, 100, 5), *range(105, 200, 5), 300
    ) + make_events(99, key="other")
    feed.play(job, initial_events, make_events(100), make_events(42))
    unchanged = [
        ("k", timestamp_at(300), timestamp_at(305), 1),
        ("other", timestamp_at(99), timestamp_at(104), 1),
    ]
    assert_rows(
        feed.table(), [("k", timestamp_at(0), timestamp_at(200), 41), *unchanged]
    )


def test_table_is_replayed_in_ordered_batches(spark, small_tables):
    sink = RecordingSink()

    def job(stream, _, run):
        return run.into(stream.select("seq"), sink)

    replay(spark, small_tables, TRAFFIC_COUNTS, job, order=["seq"], min_batches=3)
    replayed = [
        seq for batch in sink.writes for seq in sorted(batch["seq"].to_pylist())
    ]
    assert len(sink.writes) == 3
    assert replayed == sorted(
        TRAFFIC_COUNTS.load(spark, small_tables).toArrow()["seq"].to_pylist()
    )
