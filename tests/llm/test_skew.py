"""Test that tasks stay balanced when one key or duplicated row makes up a third of the input."""

import pytest
from pyspark.sql import functions as F

from tests.llm.samples import get_executed_plan
from weirline.llm.corpus import document_sort_key, select_one_per_key
from weirline.llm.skew import salted_join_to_groups


@pytest.fixture
def rows(spark):
    """Return rows, a third with key 0. AQE and auto-broadcast are off to mimic large joins."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "24")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    df = session.range(24_000, numPartitions=48)
    return df.withColumn("key", F.expr("if(id % 3 = 0, 0, id)"))


@pytest.mark.parametrize(
    "spread_by", ["id", "key"], ids=["distinct rows", "repeated rows"]
)
def test_salted_join_distributes_hot_key_across_partitions(rows, spread_by):
    groups_df = rows.groupBy("key").agg(F.count("*").alias("n_rows"))
    joined_df = salted_join_to_groups(rows, groups_df, "key", F.col(spread_by))
    partition_sizes = [
        size for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 24_000 and max(partition_sizes) < 2_400


def test_deduplicates_map_side_before_single_shuffle(rows):
    docs = rows.selectExpr("key as doc_id", "string(key) as text")
    deduped_df = select_one_per_key(
        docs, document_sort_key(), docs.filter("doc_id < 3").select(document_sort_key())
    )
    assert sorted(row.doc_id for row in deduped_df.collect()) == [0, 1, 2]
    _, docs_map_side_plan, _ = get_executed_plan(deduped_df).split("Exchange")
    assert "partial_first" in docs_map_side_plan
