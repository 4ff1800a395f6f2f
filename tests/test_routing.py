"""Test tag filters, unions, partition assignment and first/last row selection per key."""

import pytest
from pyspark.errors import SparkRuntimeException

from tests.comparing import assert_rows
from weirline.operators.ranking import first_per_key, last_per_key
from weirline.operators.routing import (
    checked_partition,
    has_any_tag,
    matching_tags,
    union_all,
)


@pytest.fixture
def numbers(spark):
    return spark.range(1, 7).toDF("number")


def test_row_matching_multiple_tags_is_selected_once(numbers):
    tags = matching_tags(two=numbers.number % 2 == 0, three=numbers.number % 3 == 0)
    filtered_df = numbers.withColumn("tags", tags).filter(
        has_any_tag("tags", ["two", "three"])
    )
    assert_rows(
        filtered_df, [(2, ["two"]), (3, ["three"]), (4, ["two"]), (6, ["three", "two"])]
    )


@pytest.mark.parametrize("names", [[], ["even", None]])
def test_has_any_tag_rejects_empty_list_or_null_name(spark, names):
    with pytest.raises(ValueError):
        has_any_tag("tags", names)


def test_union_all_keeps_duplicates_and_rejects_schema_mismatch(numbers):
    assert union_all(numbers, numbers).count() == 12
    for mismatched_df in (
        numbers.selectExpr("int(number) as number"),
        numbers.toDF("other"),
    ):
        with pytest.raises(ValueError, match="cannot unite"):
            union_all(numbers, mismatched_df)


def test_partition_id_must_be_in_range(numbers):
    assigned_df = numbers.select("*", checked_partition(numbers.number % 3, 3))
    assert_rows(assigned_df, [(number, number % 3) for number in range(1, 7)])
    with pytest.raises(SparkRuntimeException, match="not between 0 and 5"):
        numbers.select(checked_partition(numbers.number, 6)).collect()


def test_first_and_last_per_key_preserve_nulls(spark):
    df = spark.createDataFrame([(1, None), (2, "x"), (3, None)], "seq int, note string")
    assert_rows(first_per_key(df, [], ["seq"]), [(1, None)])
    assert_rows(last_per_key(df, [], ["seq"]), [(3, None)])
