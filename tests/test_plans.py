"""Test physical plan properties that determine query performance on a large cluster."""

import re

import pytest

from weirline.jobs import all_queries

QUERIES = all_queries()


@pytest.fixture
def plan_of(spark, awkward_tables, capsys):
    """Return a function that explains a query on skewed tables, where one key has a third of the rows."""

    def explain(query_name: str) -> str:
        QUERIES[query_name](spark, awkward_tables).explain("formatted")
        return capsys.readouterr().out

    return explain


def parse_plan_operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize(
    ("name", "pushed", "unread"),
    [
        ("scan_cells_by_prefix", "EqualTo(qualifier,bar)", None),
        ("raise_and_filter_salaries", "GreaterThanOrEqual(salary,35000)", "shop_id"),
        ("sliding_window", "IsNotNull(vehicles)", "received_at"),
        ("trending_pages", "IsNotNull(title)", "summary"),
    ],
)
def test_scan_uses_predicate_pushdown_and_column_pruning(plan_of, name, pushed, unread):
    plan = plan_of(name)
    assert pushed in re.search("PushedFilters: .*", plan)[0]
    assert unread not in re.findall(r"\w+", re.search("ReadSchema: .*", plan)[0])


@pytest.mark.parametrize("name", ["drop_late", "time_window_all", "sliding_window"])
def test_only_partial_aggregates_are_shuffled(plan_of, name):
    operators = parse_plan_operators(plan_of(name))
    assert (
        operators.count("Exchange") == 1
        and operators[operators.index("Exchange") - 1] == "HashAggregate"
    )
    assert "Sort" not in operators


@pytest.mark.parametrize("name", ["group_first_n", "group_top_n"])
def test_window_group_limit_is_applied_before_shuffle(plan_of, name):
    operators = parse_plan_operators(plan_of(name))
    assert operators.index("WindowGroupLimit") < operators.index("Exchange")


@pytest.mark.usefixtures("tiny_blocks")
@pytest.mark.parametrize(
    "name",
    [
        "running_word_count",
        "count_window_all",
        "late_after_marker",
        "limits_as_of_readings",
    ],
)
def test_windows_are_partitioned_by_block_without_python_udfs_or_cross_joins(
    plan_of, name
):
    plan = plan_of(name)
    window_spec = re.search(r"windowspecdefinition\((.*?) ASC", plan)[1]
    assert "_block#" in window_spec.rpartition(",")[0]
    assert not re.search("Python|MapInArrow|Cartesian|NestedLoop", plan)


@pytest.mark.parametrize("name", ["flatten_metric_fields", "composite_key_totals"])
def test_messages_are_parsed_once(plan_of, name):
    assert plan_of(name).count("from_json(") == 1
