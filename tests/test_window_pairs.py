"""Tests for joining in overlapping windows without duplicating rows per window. Data is synthetic."""

from dataclasses import replace
from random import Random

import pytest

from tests.comparing import assert_rows, collect_sorted_rows
from tests.feeds import timestamp_at
from weirline.functions.clock import SECOND
from weirline.operators import joins
from weirline.operators.windows import TimeWindows, assign_windows
from weirline.plans.tiles import tiled_join
from weirline.sinks.table import read_table
from weirline.streaming.history import write_window_join

SCHEMA = "key string, ts timestamp, v bigint, on_left boolean"
SLIDING_WINDOWS = TimeWindows(5 * SECOND, SECOND)
UNEVEN_WINDOWS = TimeWindows(5 * SECOND, 2 * SECOND, -SECOND / 2)
GAPPED_WINDOWS = TimeWindows(2 * SECOND, 3 * SECOND, SECOND)
EPOCH_OFFSET_SECONDS = -int(timestamp_at(0).timestamp())


def make_edge_case_rows() -> list[tuple]:
    """Build rows with nulls, empty keys and duplicates, at and near window boundaries and the Unix epoch."""
    choose = Random(1).choice
    seconds = [
        half_seconds / 2 + delta
        for half_seconds in range(-24, 24)
        for delta in (-1e-6, 0, 1e-6)
    ]
    timestamps = [
        timestamp_at(origin) + second * SECOND
        for origin in (0, EPOCH_OFFSET_SECONDS)
        for second in seconds
    ]
    keys = ["k", "k", "k", "", None]
    values = [None, *range(50)]
    sides = [True, False]
    rows = [
        (choose(keys), ts, choose(values), choose(sides))
        for ts in [*timestamps, *[None] * 9]
    ]
    return Random(2).sample(rows * 2, 400)


def split_join_sides(df):
    left, right = (
        df.filter(predicate).drop("on_left") for predicate in ("on_left", "not on_left")
    )
    return left, right.withColumnRenamed("v", "w")


def reference_window_join(df, windows: TimeWindows) -> list[tuple]:
    left, right = (assign_windows(side, "ts", windows) for side in split_join_sides(df))
    return collect_sorted_rows(
        left.join(right, ["key", "window"]).select("key", "window.start", "v", "w")
    )


def keep_pairs(stream, *where, windows: TimeWindows = SLIDING_WINDOWS):
    return write_window_join(*split_join_sides(stream), *where, ["key"], "ts", windows)


def test_rows_are_not_duplicated_per_window_before_join(spark, monkeypatch):
    row_counts = []

    def spy_tiled_join(left, right, keys):
        row_counts.extend([left.count(), right.count()])
        return tiled_join(left, right, keys)

    monkeypatch.setattr(joins, "tiled_join", spy_tiled_join)
    rows = [
        ("k", timestamp_at(second), second, side)
        for second in range(20)
        for side in (True, False)
    ]
    joins.join_in_windows(
        *split_join_sides(spark.createDataFrame(rows, SCHEMA)),
        ["key"],
        "ts",
        SLIDING_WINDOWS,
    )
    assert row_counts[0] == 20 and row_counts[1] <= 40


def test_each_row_is_logged_once(spark, feed_of):
    feed = feed_of(SCHEMA)
    feed.play(
        keep_pairs, [("k", timestamp_at(1), 1, True), ("k", timestamp_at(2), 2, False)]
    )
    assert read_table(spark, f"{feed.run.checkpoint}/rows").count() == 2


@pytest.mark.usefixtures("either_plan")
@pytest.mark.parametrize(
    "windows", [SLIDING_WINDOWS, UNEVEN_WINDOWS], ids=["sliding", "uneven"]
)
def test_batch_window_join_matches_reference_on_edge_cases(spark, windows):
    df = spark.createDataFrame(make_edge_case_rows(), SCHEMA)
    joined_df = joins.join_in_windows(*split_join_sides(df), ["key"], "ts", windows)
    assert_rows(joined_df, reference_window_join(df, windows))


@pytest.mark.parametrize(
    "windows", [UNEVEN_WINDOWS, GAPPED_WINDOWS], ids=["uneven", "gaps"]
)
def test_streaming_window_join_matches_reference_on_edge_cases(spark, feed_of, windows):
    feed = feed_of(SCHEMA)
    rows = make_edge_case_rows()
    feed.play(keep_pairs, [], rows[:390], rows[390:], windows=windows)
    assert_rows(
        feed.table(),
        reference_window_join(spark.createDataFrame(rows, SCHEMA), windows),
    )


@pytest.mark.parametrize(
    "origin", [0, EPOCH_OFFSET_SECONDS - 20], ids=["recent", "before-1970"]
)
def test_late_row_reads_only_buckets_overlapping_its_windows(
    spark, feed_of, tmp_path, origin
):
    feed = feed_of(SCHEMA)
    feed.run = replace(feed.run, time_bucket=2 * SECOND)
    logged_rows = [
        ("k", timestamp_at(origin + half_seconds / 2), half_seconds, False)
        for half_seconds in range(40)
    ]
    late_rows = [("k", timestamp_at(origin + 11.5), 0, True)]
    feed.play(keep_pairs, logged_rows)
    # Corrupt two buckets outside the late row's windows so the test fails if either is read.
    for second in (4, 18):
        (file,) = tmp_path.glob(
            f"checkpoint/rows/bucket={(origin + second - EPOCH_OFFSET_SECONDS) // 2}/*/part-*"
        )
        file.write_bytes(b"not Parquet")
    feed.play(keep_pairs, late_rows)
    assert_rows(
        feed.table(),
        reference_window_join(
            spark.createDataFrame(logged_rows + late_rows, SCHEMA), SLIDING_WINDOWS
        ),
    )
