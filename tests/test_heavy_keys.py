"""Test that splitting skewed keys balances the workload without changing results."""

from itertools import accumulate
from random import Random
from statistics import median_high, median_low

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.awkward_tables import EDGE_CASE_TEXTS
from tests.comparing import assert_rows, collect_sorted_rows
from tests.feeds import timestamp_at
from weirline.functions.clock import SECOND
from weirline.operators.components import connected_components
from weirline.operators.count_windows import with_trailing_window_columns
from weirline.operators.folds import floored_balance
from weirline.operators.joins import broadcast_as_of_join, join_in_windows
from weirline.operators.median import median_bounds
from weirline.operators.running import (
    first_of,
    last_of,
    max_of,
    min_of,
    row_count,
    with_running_totals,
    sum_of,
)
from weirline.operators.windows import TimeWindows
from weirline.plans import lookup
from weirline.plans.blocks import BLOCK, with_blocks
from weirline.plans.tiles import tiled_join


def skewed(spark, num_rows: int, partitions: int | None = None):
    """Build a DataFrame where key 0 has a third of the rows and ``seq`` grows quadratically."""
    df = spark.range(num_rows, numPartitions=partitions)
    return df.selectExpr("if(id % 3 = 0, 0, id % 9000) as key", "id * id as seq")


def max_group_size(df, *keys) -> int:
    return df.groupBy(*keys).count().agg(F.max("count")).first()[0]


@pytest.mark.parametrize("partitions", [2, 4, 8])
@pytest.mark.parametrize("keys", [["key"], []], ids=["keyed", "unkeyed"])
def test_block_size_is_bounded_on_skewed_data(spark, keys, partitions):
    blocked_df = with_blocks(skewed(spark, 1_500_000, partitions), keys, ["seq"])
    assert max_group_size(blocked_df, *keys, BLOCK) < 75_000


@pytest.mark.parametrize("partitions", [2, 4, 8])
def test_ties_in_first_sort_column_are_split_by_next_column(spark, partitions):
    blocked_df = with_blocks(skewed(spark, 1_500_000, partitions), [], ["key", "seq"])
    assert max_group_size(blocked_df, BLOCK) < 75_000


def test_block_boundaries_are_independent_of_partitioning(spark):
    def get_block_boundaries(partitions: int) -> list[tuple]:
        blocked_df = with_blocks(skewed(spark, 1_500_000, partitions), [], ["seq"])
        return collect_sorted_rows(blocked_df.groupBy(BLOCK).agg(F.min("seq")))

    assert get_block_boundaries(2) == get_block_boundaries(7)


def test_tiled_join_spreads_skewed_key_across_partitions(spark):
    left_df, right_df = (
        spark.range(9000).selectExpr("0 as key", f"id as {name}") for name in "ab"
    )
    joined_df = tiled_join(left_df, right_df, ["key"]).filter(
        "a = b % 9000 or a + b < 5"
    )
    assert max_group_size(joined_df, F.spark_partition_id()) < 4500


@pytest.mark.usefixtures("tiny_blocks")
@pytest.mark.parametrize(
    ("data_type", "ranks"),
    [
        ("string", EDGE_CASE_TEXTS),
        ("binary", [text.encode() + b"\xff" for text in EDGE_CASE_TEXTS]),
        ("double", [float("-inf"), -1e-300, 0.1, 1e300, float("inf"), float("nan")]),
        (
            "timestamp",
            [
                timestamp_at(-2e9),
                timestamp_at(0),
                timestamp_at(0.000001),
                timestamp_at(0.000002),
                timestamp_at(1e10),
            ],
        ),
    ],
)
def test_running_totals_match_native_window_functions(spark, data_type, ranks):
    choice = Random(1).choice
    records = [
        (
            choice(["a", "a", "b", None]),
            choice([None, *ranks]),
            seq,
            choice([None, None, *range(-5, 5)]),
        )
        for seq in range(300)
    ]
    df = spark.createDataFrame(records, f"key string, rank {data_type}, seq int, v int")
    running_window = Window.partitionBy("key").orderBy("rank", "seq")
    preceding_window = running_window.rowsBetween(Window.unboundedPreceding, -1)
    cases = {
        "count": (row_count(), F.count("*").over(running_window)),
        "sum": (sum_of("v"), F.sum("v").over(running_window)),
        "low": (min_of("v").before(), F.min("v").over(preceding_window)),
        "high": (max_of("v").overall(), F.max("v").over(Window.partitionBy("key"))),
        "first": (first_of("v"), F.first("v", True).over(running_window)),
        "last": (last_of("v").before(), F.last("v", True).over(preceding_window)),
    }
    totals_df = with_running_totals(
        df, ["key"], ["rank", "seq"], **{name: cases[name][0] for name in cases}
    )
    expected_df = df.select("seq", *(column for _, column in cases.values()))
    assert_rows(totals_df.select("seq", *cases), collect_sorted_rows(expected_df))


@pytest.mark.usefixtures("tiny_blocks")
def test_folds_medians_and_lags_span_block_boundaries(spark):
    values = Random(2).choices(range(-9, 9), k=200)
    df = spark.createDataFrame(list(enumerate(values)), "seq int, v int")
    balances = list(
        accumulate(values, lambda balance, delta: max(balance + delta, 0), initial=0)
    )
    assert_rows(
        floored_balance(df, [], ["seq"], "v"), [(200, balances[-1], max(balances))]
    )

    lower = median_low(values)
    upper = median_high(values)
    assert_rows(
        median_bounds(df, [], "v"),
        [(200, lower, upper, sum(v > lower for v in values))],
    )

    lagged_df = with_trailing_window_columns(
        df, [], ["seq"], 25, lambda w: {"lag": F.lag("v", 25).over(w)}
    )
    assert_rows(lagged_df, zip(range(200), values, [None] * 25 + values))


@pytest.mark.usefixtures("either_plan")
def test_tiled_join_matches_native_join(spark):
    def make_join_input(value_col: str, rows_per_key: dict):
        records = [
            (key, index // 2)
            for key, size in rows_per_key.items()
            for index in range(size)
        ]
        return spark.createDataFrame(records, f"key string, {value_col} int")

    left_df = make_join_input(
        "a", {"both": 30, "left": 80, "right": 1, "alone": 9, "few": 1, None: 9}
    )
    right_df = make_join_input(
        "b", {"both": 40, "left": 2, "right": 50, "few": 2, None: 9}
    )
    assert_rows(
        tiled_join(left_df, right_df, ["key"]),
        collect_sorted_rows(left_df.join(right_df, "key")),
    )


@pytest.mark.usefixtures("either_plan")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_native_join(spark, how):
    df = skewed(spark, 90)
    lookup_df = spark.range(0, 40, 2).selectExpr("id as key", "-id as found")
    joined_df = lookup.lookup_join(df, lookup_df, ["key"], how)
    assert_rows(joined_df, collect_sorted_rows(df.join(lookup_df, "key", how)))


def test_tables_over_broadcast_row_or_byte_limit_are_not_collected(spark, monkeypatch):
    assert lookup.fetch_if_small(spark.range(lookup.BROADCAST_ROWS + 1)) is None
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", 1000)
    assert lookup.fetch_if_small(spark.range(3).selectExpr("repeat('x', 500)")) is None
    assert lookup.fetch_if_small(spark.range(3)).num_rows == 3


@pytest.mark.usefixtures("either_plan")
def test_as_of_join_selects_version_effective_at_event_time(spark):
    events = [
        ("k", 0),
        ("k", 5),
        ("k", 7),
        ("k", 9),
        ("k", None),
        (None, 7),
        ("other", 7),
    ]
    versions = [("k", 5, 2, "wins"), ("k", 5, 1, "loses"), ("k", 9, 0, None)]
    joined_df = broadcast_as_of_join(
        spark.createDataFrame(events * 5, "key string, time int"),
        spark.createDataFrame(
            versions, "key string, since int, id int, setting string"
        ),
        ["key"],
        "time",
        "since",
        ties=["id"],
    )
    expected_matches = {
        ("k", 5): (5, 2, "wins"),
        ("k", 7): (5, 2, "wins"),
        ("k", 9): (9, 0, None),
    }
    assert_rows(
        joined_df,
        [(*event, *expected_matches.get(event, [None] * 3)) for event in events * 5],
    )


def test_window_join_emits_one_pair_per_shared_sliding_window(spark):
    left_df = spark.createDataFrame(
        [("k", timestamp_at(3), "x")], "key string, ts timestamp, a string"
    )
    right_records = [("k", timestamp_at(second), second) for second in (2, 5, 6)]
    right_df = spark.createDataFrame(right_records, "key string, ts timestamp, b int")
    joined_df = join_in_windows(
        left_df, right_df, ["key"], "ts", TimeWindows(4 * SECOND, 2 * SECOND)
    )
    assert_rows(
        joined_df,
        [
            ("k", timestamp_at(0), "x", 2),
            ("k", timestamp_at(2), "x", 2),
            ("k", timestamp_at(2), "x", 5),
        ],
    )


@pytest.mark.parametrize("task_edges", [1000, 40], ids=["small", "contracted"])
def test_connected_components_of_chain_star_and_isolated_node(spark, task_edges):
    chain, star = range(200), range(1000, 1100)
    edges = [*zip(chain, chain[1:]), *((star[0], leaf) for leaf in star), (5000, 5000)]
    Random(3).shuffle(edges)
    labels_df = connected_components(
        spark.createDataFrame(edges, "a int, b int"), task_edges
    )
    components_df = (
        labels_df.groupBy("component")
        .agg(F.min("node"), F.count("*"))
        .drop("component")
    )
    assert_rows(components_df, [(0, 200), (1000, 100), (5000, 1)])


def test_wide_rows_over_byte_limit_are_not_collected_to_driver(spark, monkeypatch):
    wide_df = spark.range(3).withColumn("note", F.repeat(F.lit("x"), 500))
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", 1000)
    original_to_arrow = type(wide_df).toArrow

    def checked_to_arrow(df):
        arrow_table = original_to_arrow(df)
        assert "x" * 500 not in str(arrow_table.to_pylist())
        return arrow_table

    monkeypatch.setattr(type(wide_df), "toArrow", checked_to_arrow)
    assert lookup.fetch_if_small(wide_df) is None


@pytest.mark.usefixtures("tiny_blocks")
@pytest.mark.parametrize(("width", "is_broadcast"), [(1, True), (5000, False)])
def test_block_totals_are_broadcast_only_if_small(
    spark, monkeypatch, capsys, width, is_broadcast
):
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", 10_000)
    notes = [letter * width for letter in Random(4).choices("abcdefghijklmnop", k=80)]
    df = spark.createDataFrame(list(enumerate(notes)), "seq int, note string")
    totals_df = with_running_totals(df, [], ["seq"], greatest=max_of("note"))
    totals_df.explain()
    assert ("Broadcast" in capsys.readouterr().out) == is_broadcast
    assert_rows(totals_df, zip(range(80), notes, accumulate(notes, max)))
