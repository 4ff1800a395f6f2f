"""Example-based tests for time, count and session windows."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_rows
from tests.feeds import timestamp_at
from weirline.functions.clock import HOUR, MINUTE, SECOND
from weirline.operators.count_windows import (
    CountWindows,
    aggregate_count_windows,
    report_every,
)
from weirline.operators.eviction import keep_last, keep_near_last, keep_recent
from weirline.operators.running import sum_of
from weirline.operators.sessions import aggregate_sessions
from weirline.operators.windows import TimeWindows, cumulative_sums, sum_windows

SCHEMA = "key string, seq bigint, ts timestamp, v bigint"
SERIES = [
    ("k", seq, timestamp_at(60 + 30 * seq), v)
    for seq, v in enumerate([3, 4, 6, 6, 4, 3, 8, 11])
]


@pytest.fixture
def series(spark):
    return spark.createDataFrame(SERIES[::-1], SCHEMA)


def collect_ordered_values(df, order_col: str) -> list:
    return [row.v for row in df.orderBy(order_col).collect()]


@pytest.mark.parametrize(
    ("windows", "sums"),
    [
        (TimeWindows(MINUTE), [7, 12, 7, 19]),
        (TimeWindows(MINUTE, 30 * SECOND), [3, 7, 10, 12, 10, 7, 11, 19, 11]),
        (TimeWindows(MINUTE, offset=-30 * SECOND), [3, 10, 10, 11, 11]),
        (TimeWindows(30 * SECOND, MINUTE), [3, 6, 4, 8]),
    ],
    ids=["tumbling", "sliding", "shifted", "with gaps"],
)
def test_time_window_sums(series, windows, sums):
    totals_df = sum_windows(series, ["key"], "ts", windows, {"v": F.col("v")})
    assert collect_ordered_values(totals_df, "window_start") == sums


def test_pane_aggregation_handles_slide_that_does_not_divide_window_size(series):
    windows = TimeWindows(100 * SECOND, 24 * SECOND, 7 * SECOND)
    sums_by_start = {
        start: sum(
            v
            for *_, ts, v in SERIES
            if timestamp_at(start) <= ts < timestamp_at(start + 100)
        )
        for start in range(7 - 240, 300, 24)
    }
    expected = [
        (timestamp_at(start), timestamp_at(start + 100), total)
        for start, total in sums_by_start.items()
        if total
    ]
    assert_rows(sum_windows(series, [], "ts", windows, {"v": F.col("v")}), expected)


@pytest.mark.parametrize(
    ("windows", "sums"),
    [
        (CountWindows(3), [13, 13]),
        (CountWindows(4, 3), [13, 19]),
        (CountWindows(2, 3), [10, 7]),
        (CountWindows(9), []),
    ],
)
def test_count_windows_exclude_incomplete_trailing_window(series, windows, sums):
    totals_df = aggregate_count_windows(
        series, ["key"], ["seq"], windows, F.sum("v").alias("v")
    )
    assert collect_ordered_values(totals_df, "window_no") == sums


def test_global_window_emits_cumulative_results(series):
    assert collect_ordered_values(
        report_every(series, ["key"], ["seq"], 3, v=sum_of("v")), "seq"
    ) == [13, 26]


def test_cumulative_sums_continue_to_window_end(series):
    totals_df = cumulative_sums(series, [], "ts", 3 * MINUTE, MINUTE, {"v": F.col("v")})
    assert collect_ordered_values(totals_df, "step_end") == [7, 19, 7, 26, 26]


def test_eviction_runs_before_aggregation(series):
    total, value_col = F.sum("v"), F.col("v")
    assert_rows(keep_last(series, [], ["seq"], 3, total), [(3, 5, 22)])
    assert_rows(
        keep_recent(series, [], ["seq"], "ts", MINUTE, total),
        [(timestamp_at(270), 2, 6, 19)],
    )
    assert_rows(
        keep_near_last(series, [], ["seq"], value_col, 5, total), [(11, 2, 6, 19)]
    )


@pytest.mark.usefixtures("either_plan")
def test_sessions_match_spark_session_window(spark):
    seconds = [0, 5, 11, 11, 15.5, 20.5, 25.500001, *range(40, 200, 4), 300]
    rows = [
        (key, 0, timestamp_at(second), 1) for second in seconds for key in ("k", None)
    ]
    events_df = spark.createDataFrame([*rows, ("k", 0, None, 1)], SCHEMA)
    reference_df = events_df.groupBy(
        "key", F.session_window("ts", "5 seconds").alias("s")
    ).agg(F.sum("v"))
    expected = reference_df.select("key", "s.*", "sum(v)").toArrow().to_pylist()
    sessions_df = aggregate_sessions(events_df, ["key"], "ts", 5 * SECOND, {"v": F.sum})
    assert_rows(sessions_df, [tuple(session.values()) for session in expected])


@pytest.mark.parametrize(
    "build",
    [
        lambda: TimeWindows(timedelta(0)),
        lambda: TimeWindows(MINUTE, -SECOND),
        lambda: TimeWindows(HOUR, offset=HOUR),
        lambda: TimeWindows(HOUR, offset=-HOUR),
        lambda: CountWindows(0),
        lambda: CountWindows(3, 0),
    ],
)
def test_invalid_window_parameters_are_rejected(build):
    with pytest.raises(ValueError):
        build()
