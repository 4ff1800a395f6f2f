"""Test lateness classification on a short out-of-order stream with four-second windows."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_rows, collect_sorted_rows
from tests.feeds import timestamp_at
from weirline.functions.clock import SECOND
from weirline.operators.lateness import (
    CORRECTION,
    ON_TIME,
    TOO_LATE,
    LatenessPolicy,
    window_closings_by_min_watermark,
    classify_lateness,
    classify_with_watermarks,
)

SECONDS = [1, 3, 2, 7, 3, 5, 6, 9, 0]


@pytest.fixture
def arrivals(spark, either_plan):
    records = [(seq, timestamp_at(second)) for seq, second in enumerate(SECONDS, 1)]
    return spark.createDataFrame(
        [(0, None), *records[::-1]], "seq bigint, ts timestamp"
    )


def make_policy(delay: float, allowed: float = 0) -> LatenessPolicy:
    return LatenessPolicy(4 * SECOND, delay * SECOND, allowed * SECOND)


def select_late_records(classified_df):
    return classified_df.filter(F.col("verdict") != ON_TIME).select("seq", "verdict")


@pytest.mark.parametrize(
    ("rules", "expected"),
    [
        (make_policy(0), {5: TOO_LATE, 9: TOO_LATE}),
        (make_policy(3), {5: TOO_LATE, 9: TOO_LATE}),
        (make_policy(3.000001), {9: TOO_LATE}),
        (make_policy(0, allowed=5), {5: CORRECTION, 9: TOO_LATE}),
        (make_policy(1, allowed=4.5), {5: CORRECTION, 9: CORRECTION}),
    ],
)
def test_window_closes_when_watermark_reaches_window_end(arrivals, rules, expected):
    assert_rows(
        select_late_records(classify_lateness(arrivals, "seq", "ts", rules)),
        expected.items(),
    )


def test_earlier_batches_advance_watermark(arrivals):
    classified_df = classify_lateness(
        arrivals, "seq", "ts", make_policy(0), newest_before=F.lit(timestamp_at(4))
    )
    assert_rows(
        select_late_records(classified_df), [(seq, TOO_LATE) for seq in (1, 2, 3, 5, 9)]
    )


def test_too_late_rows_include_watermark_at_arrival(arrivals):
    expected = [
        (5, timestamp_at(3), timestamp_at(4), timestamp_at(6)),
        (9, timestamp_at(0), timestamp_at(4), timestamp_at(8)),
    ]
    classified_df = classify_with_watermarks(arrivals, "seq", "ts", make_policy(1))
    too_late_df = classified_df.filter(classified_df.verdict == TOO_LATE)
    assert_rows(too_late_df.select("seq", "ts", "window_end", "watermark_ts"), expected)
    without_watermarks_df = classify_lateness(arrivals, "seq", "ts", make_policy(1))
    assert_rows(
        classified_df.drop("watermark_ts"), collect_sorted_rows(without_watermarks_df)
    )


def test_slowest_source_watermark_keeps_windows_open(arrivals):
    multi_source_df = arrivals.withColumn("source", F.col("seq") % 2)
    closings_df = window_closings_by_min_watermark(
        multi_source_df, "source", "seq", "ts", 4 * SECOND, timedelta(0)
    )
    assert_rows(
        closings_df,
        [
            (timestamp_at(0), 7, 1),
            (timestamp_at(4), None, 1),
            (timestamp_at(8), None, 1),
        ],
    )


@pytest.mark.parametrize(("delay", "allowed"), [(-1, 0), (0, -1)])
def test_policy_rejects_negative_durations(delay, allowed):
    with pytest.raises(ValueError, match="negative"):
        make_policy(delay, allowed)
