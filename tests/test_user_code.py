"""Tests for user-defined function hooks and the chunk summaries used to split skewed keys."""

import uuid
from collections import namedtuple
from functools import reduce
from itertools import chain

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from tests.comparing import assert_rows
from tests.feeds import timestamp_at
from weirline.functions.clock import SECOND
from weirline.jobs.metrics.alarms import AlarmRule
from weirline.jobs.payroll.blending import SALARY_BLENDING
from weirline.jobs.traffic.build_ups import LONGEST_RISING_RUN
from weirline.jobs.traffic.changes import make_change_detector
from weirline.operators import user_code
from weirline.operators.keyed_process import KeyedProcess, fold_keyed, process_keyed
from weirline.operators.windows import TimeWindows

Record = namedtuple(
    "Record",
    "seq employee_id msg_ts partition_no msg_offset salary vehicles used_percent",
)

deterministic_settings = settings(deadline=None, derandomize=True, database=None)

CONCAT_PROCESS = KeyedProcess(
    lambda state, row: ((text := (state or ("",))[0] + row.letter,), [(text,)]),
    state_schema="text string",
    output_schema="so_far string",
)


@pytest.fixture
def letters(spark):
    rows = [
        ("k", 3, timestamp_at(5), "c"),
        ("k", 1, timestamp_at(1), "a"),
        (None, 9, timestamp_at(0), "z"),
        ("k", 2, timestamp_at(0), "b"),
    ]
    return spark.createDataFrame(
        rows, "key string, seq int, ts timestamp, letter string"
    )


def test_keyed_process_receives_rows_in_order_per_key(letters):
    expected = [("k", "a"), ("k", "ab"), ("k", "abc"), (None, "z")]
    assert_rows(process_keyed(letters, ["key"], ["seq"], CONCAT_PROCESS), expected)
    assert_rows(fold_keyed(letters, ["key"], ["seq"], CONCAT_PROCESS), expected[2:])


def test_window_function_receives_key_bounds_and_ordered_rows(letters):
    describe_window = user_code.WindowFunction(
        lambda key, bounds, rows: (
            key[0],
            bounds[1],
            "".join(row.letter for row in rows),
        ),
        "seen_key string, seen_end timestamp, letters string",
    )
    windows = TimeWindows(5 * SECOND)
    result_df = user_code.apply_to_windows(
        letters, ["key"], "ts", windows, ["ts"], describe_window
    )
    expected = [
        ("k", timestamp_at(5), "ba"),
        ("k", timestamp_at(10), "c"),
        (None, timestamp_at(5), "z"),
    ]
    assert_rows(result_df.drop("key", "window_start", "window_end"), expected)


def test_scalar_function_and_flat_map(letters):
    repeat_udf = user_code.scalar_function(lambda key, seq: key and key * seq, "string")
    assert_rows(
        letters.select(repeat_udf("key", "seq")), [("k",), ("kk",), ("kkk",), (None,)]
    )
    result_df = user_code.flat_map(
        letters, lambda row: [(row.letter,)] * (row.seq % 3), "x string"
    )
    assert_rows(result_df, [("a",), ("b",), ("b",)])


def test_aggregate_is_correct_when_partial_results_are_flushed_early(
    spark, monkeypatch
):
    monkeypatch.setattr(user_code, "OPEN_ACCUMULATORS", 2)
    count_distinct = user_code.Aggregate(
        set,
        lambda acc, row: acc | {row.id % 7},
        set.union,
        lambda acc: (len(acc),),
        "n int",
    )
    df = spark.range(100).withColumn("key", F.nullif(F.col("id") % 3, F.lit(0)))
    assert_rows(
        user_code.aggregate_keyed(df, ["key"], count_distinct),
        [(None, 7), (1, 7), (2, 7)],
    )


def test_resources_are_set_up_once_per_task_and_cleaned_up_on_error(spark, tmp_path):
    def collect_inverses(df, marker_dir):
        marker_dir.mkdir()
        return user_code.map_with_setup(
            df,
            lambda: uuid.uuid4().hex,
            lambda resource, row: (resource, 1 / row.id),
            lambda resource: (marker_dir / resource).touch(),
            "tool string, inverse double",
        ).collect()

    resources = {
        row.tool
        for row in collect_inverses(
            spark.range(1, 30_000, numPartitions=2), tmp_path / "a"
        )
    }
    assert len(resources) == 2 and resources == {
        path.name for path in (tmp_path / "a").iterdir()
    }
    with pytest.raises(PythonException, match="ZeroDivisionError"):
        collect_inverses(spark.range(0, 5, numPartitions=1), tmp_path / "b")
    assert len(list((tmp_path / "b").iterdir())) == 1


def chunks_of(value_strategy):
    """Return a strategy that generates consecutive chunks of records, including long chunks."""

    def to_records(chunks):
        seqs = iter(range(10**6))
        return [
            [Record(*[next(seqs)] * 5, *[value] * 3) for value in chunk]
            for chunk in chunks
        ]

    chunk_strategy = st.builds(
        list.__mul__, st.lists(value_strategy, min_size=1), st.sampled_from([1, 1, 32])
    )
    return st.lists(chunk_strategy, min_size=1, max_size=5).map(to_records)


@pytest.mark.parametrize(
    ("process", "values"),
    [
        (SALARY_BLENDING, st.integers(-3, 3) | st.integers(-(2**31), 2**31 - 1)),
        (make_change_detector(10), st.integers(0, 40)),
        (
            AlarmRule(90, 80).process(),
            st.sampled_from([10.0, 79.9, 80.0, 85.0, 90.0, 99.0]),
        ),
    ],
    ids=["blending", "changes", "alarms"],
)
@deterministic_settings
@given(data=st.data())
def test_shortcut_state_matches_sequential_processing(process, values, data):
    sequential_state = shortcut_state = None
    for chunk in data.draw(chunks_of(values)):
        for record in chunk:
            sequential_state, _ = process.step(sequential_state, record)
        shortcut_state = process.shortcut.resume(
            shortcut_state, process.shortcut.summarize(iter(chunk))
        )
        assert tuple(shortcut_state) == tuple(sequential_state)


@deterministic_settings
@given(chunks_of(st.integers(0, 5)))
def test_longest_rising_run_from_merged_chunks_matches_full_scan(chunks):
    def scan(records):
        return LONGEST_RISING_RUN.scan(
            (), (timestamp_at(0), timestamp_at(1)), iter(records)
        )

    assert reduce(LONGEST_RISING_RUN.merge, map(scan, chunks)) == scan(chain(*chunks))
