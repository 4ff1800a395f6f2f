"""Test how often rolling aggregates scan their input and how they handle synthetic edge cases."""

from unittest.mock import patch

import pytest

from tests.comparing import assert_rows
from tests.feeds import timestamp_at
from weirline.jobs.traffic import rolling
from weirline.jobs.traffic.rolling import follow_sensors
from weirline.operators.ranking import last_per_key
from weirline.plans import blocks

READING_SCHEMA = "seq bigint, sensor_id bigint, ts timestamp, vehicles int"


def readings(seqs: range) -> list[tuple]:
    return [(seq, 7, timestamp_at(seq), seq % 5) for seq in seqs]


@pytest.mark.usefixtures("tiny_blocks")
def test_history_is_read_once(spark, feed_of):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    history_df = spark.createDataFrame(readings(range(20)), READING_SCHEMA).mapInArrow(
        count_rows, READING_SCHEMA
    )
    feed_of(READING_SCHEMA).play(
        follow_sensors, readings(range(20, 22)), history=history_df
    )
    assert rows_read.value == 20


@pytest.mark.usefixtures("tiny_blocks")
def test_history_and_batch_are_each_sampled_once(spark, feed_of):
    history_df = spark.createDataFrame(readings(range(10)), READING_SCHEMA)
    with patch.object(blocks, "sample_of", wraps=blocks.sample_of) as sample_spy:
        feed_of(READING_SCHEMA).play(
            follow_sensors, readings(range(10, 20)), history=history_df
        )
    assert sample_spy.call_count == 2


@pytest.mark.usefixtures("tiny_blocks")
def test_state_update_sorts_only_last_row_per_sensor(spark, feed_of, monkeypatch):
    captured_seqs = []

    def last_per_key_spy(df, keys, order):
        captured_seqs.extend(df.toArrow()["seq"].to_pylist())
        return last_per_key(df, keys, order)

    monkeypatch.setattr(rolling, "last_per_key", last_per_key_spy)
    history_df = spark.createDataFrame(
        [(1, 8, timestamp_at(1), 3), *readings(range(50, 60))], READING_SCHEMA
    )
    feed_of(READING_SCHEMA).play(
        follow_sensors, readings(range(10, 20)), history=history_df
    )
    assert sorted(captured_seqs) == [1, 19]


def test_handles_nulls_duplicates_and_empty_batches(spark, feed_of):
    history_records = [
        (1, 7, None, 4),
        (1, 7, None, 4),
        (2, None, timestamp_at(2), 5),
        (3, 7, timestamp_at(3), None),
    ]
    batch_with_nulls = [
        (None, 7, timestamp_at(0), 8),
        (5, 7, timestamp_at(5), 2),
        (6, None, timestamp_at(6), 1),
    ]
    null_seq_batch = [(None, 7, timestamp_at(0), 99)]
    duplicates = [(7, 7, timestamp_at(7), 10)] * 2
    feed = feed_of(READING_SCHEMA)
    history_df = spark.createDataFrame(history_records, READING_SCHEMA)
    feed.play(
        follow_sensors,
        [],
        batch_with_nulls,
        null_seq_batch,
        duplicates,
        history=history_df,
    )
    # Rows with the same seq are indistinguishable, so each running sum is paired with each smoothed value.
    expected_for_duplicates = [
        (7, 7, total, 2, 5, timestamp_at(5), 10, 7, timestamp_at(7), smoothed)
        for total in (28, 38)
        for smoothed in (7, 8)
    ]
    assert_rows(
        feed.table(),
        [
            (5, 7, 18, 2, 5, timestamp_at(5), 8, None, timestamp_at(0), 4),
            *expected_for_duplicates,
        ],
    )


@pytest.mark.usefixtures("either_plan")
def test_duplicates_at_end_of_batch_produce_one_state_row(spark, feed_of):
    feed = feed_of(READING_SCHEMA)
    history_df = spark.createDataFrame(readings(range(1, 2)), READING_SCHEMA)
    first_batch = readings(range(2, 11)) + [(11, 7, timestamp_at(11), 40)] * 2
    feed.play(follow_sensors, first_batch, readings(range(12, 13)), history=history_df)
    # The duplicates tie for last row. The saved state includes both in its sum but one in its smoothed value.
    assert_rows(
        feed.table().filter("seq = 12"),
        [(12, 7, 102, 0, 5, timestamp_at(5), 40, 11, timestamp_at(11), 11)],
    )


def test_handles_empty_history(spark, feed_of):
    feed = feed_of(READING_SCHEMA)
    feed.play(
        follow_sensors,
        readings(range(3, 4)),
        history=spark.createDataFrame([], READING_SCHEMA),
    )
    assert_rows(
        feed.table(), [(3, 7, 3, 3, 3, timestamp_at(3), 3, 3, timestamp_at(3), 3)]
    )
