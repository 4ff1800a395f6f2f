"""Event-time progress and ordering within the partitions of a topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirline.datasets import MESSAGE_ID, METRIC_MESSAGES
from weirline.functions.clock import millis_between
from weirline.operators.running import max_of, with_distinct_running_totals


def flag_order_violations(messages: DataFrame) -> DataFrame:
    """Flag messages timestamped earlier than a message at a lower offset in the same partition."""
    timestamps = messages.select(*MESSAGE_ID, "msg_ts")
    with_prior_max = with_distinct_running_totals(
        timestamps,
        ["partition_no"],
        ["msg_offset"],
        prior_max_ts=max_of("msg_ts").before(),
    )
    return with_prior_max.withColumns(
        {
            "is_violation": F.coalesce(
                F.col("msg_ts") < F.col("prior_max_ts"), F.lit(False)
            ),
            "behind_ms": F.greatest(millis_between("msg_ts", "prior_max_ts"), F.lit(0)),
        }
    )


def order_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each metric message with an out-of-order flag and its lag within its partition."""
    return flag_order_violations(METRIC_MESSAGES.load(spark, data_dir))


def measure_progress(messages: DataFrame) -> DataFrame:
    """Compute each partition's maximum event time and lag, plus the topic's low watermark."""
    progress = F.max("msg_ts").alias("progress_ts")
    bounds = F.struct(
        F.min("progress_ts").alias("slowest"), F.max("progress_ts").alias("fastest")
    )
    by_partition = messages.groupBy("partition_no")
    return (
        by_partition.agg(
            F.count_distinct("msg_offset").alias("messages"),
            F.max("msg_offset").alias("last_offset"),
            progress,
        )
        .withColumn("span", by_partition.agg(progress).agg(bounds).scalar())
        .withColumns(
            {
                "lag_ms": millis_between("progress_ts", "span.fastest"),
                "complete_until": F.col("span.slowest"),
                "holds_back": F.col("progress_ts") == F.col("span.slowest"),
            }
        )
        .drop("span")
    )


def partition_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return progress per metric topic partition, flagging those that hold back the watermark."""
    return measure_progress(METRIC_MESSAGES.load(spark, data_dir))
