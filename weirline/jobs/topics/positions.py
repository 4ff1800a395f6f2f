"""Read a topic from a timestamp or from committed offsets, and measure consumer group lag."""

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weirline.datasets import (
    MESSAGE_ID,
    MESSAGE_SCHEMA,
    METRIC_MESSAGES,
    OFFSET_COMMITS,
    PRODUCT_MESSAGES,
    USER_MESSAGES,
)
from weirline.functions.nulls import all_not_null
from weirline.operators.joins import broadcast_as_of_join
from weirline.operators.routing import union_all
from weirline.plans.lineage import materialize
from weirline.sinks import Sink, write_to_all
from weirline.sinks.table import Buckets, Table, read_table
from weirline.sources.topics import (
    PARTITION_KEYS,
    StartPosition,
    end_offset,
    latest_commits,
    filter_by_start_offsets,
    start_offsets,
)
from weirline.storage import get_temp_dir

REPLAY_FROM = datetime(2024, 5, 18, tzinfo=timezone.utc)

_HOURLY_BUCKETS = Buckets("unix_seconds(msg_ts) div 3600")


def _select_delivery_metadata(delivered: DataFrame) -> DataFrame:
    value_bytes = F.length("msg_value").alias("value_bytes")
    return delivered.select(*MESSAGE_ID, "start_offset", "msg_ts", value_bytes)


def list_messages_from(
    messages: DataFrame, *, start: StartPosition = "earliest"
) -> DataFrame:
    """List the messages read when starting from the earliest or latest offsets, or a timestamp."""
    return _select_delivery_metadata(
        filter_by_start_offsets(messages, start_offsets(messages, start))
    ).distinct()


def topic_from_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return metric messages from each partition's first offset at or after ``REPLAY_FROM``."""
    return list_messages_from(METRIC_MESSAGES.load(spark, data_dir), start=REPLAY_FROM)


def resume_group(
    messages: DataFrame,
    commits: DataFrame,
    target: str,
    *,
    group: str,
    also: Sequence[Sink] = (),
) -> None:
    """Deliver a consumer group's unread messages, then save its new offsets.

    Messages go to the ``delivered`` table and offsets to ``positions``. The next run resumes from
    the saved offsets unless the group has a newer commit. A partition with neither a saved nor a
    committed offset starts at its end offset.
    """
    spark = messages.sparkSession
    schema = f"{MESSAGE_SCHEMA}, start_offset bigint"
    delivered_table = Table.create(
        spark,
        f"{target}/delivered",
        schema,
        keys=["topic", *MESSAGE_ID],
        bucket=_HOURLY_BUCKETS,
    )
    offsets_table = Table.create(
        spark,
        f"{target}/positions",
        OFFSET_COMMITS.schema,
        keys=["reader_group", *PARTITION_KEYS],
    )
    group_commits = commits.unionByName(offsets_table.read()).filter(
        F.col("reader_group") == group
    )
    resume_offsets = latest_commits(group_commits).select(
        *PARTITION_KEYS, "commit_seq", F.col("next_offset").alias("start_offset")
    )
    unread = materialize(
        filter_by_start_offsets(messages, resume_offsets).distinct(), "unread"
    ).drop("commit_seq")
    write_to_all(unread, [delivered_table, *also])

    next_offset = end_offset().alias("next_offset")
    advanced = (
        unread.groupBy(*PARTITION_KEYS)
        .agg(next_offset)
        .join(resume_offsets, list(PARTITION_KEYS))
    )
    uncommitted = (
        messages.groupBy(*PARTITION_KEYS)
        .agg(next_offset)
        .join(resume_offsets, list(PARTITION_KEYS), "left_anti")
    )
    commit_metadata = {
        "reader_group": F.lit(group),
        "committed_at": F.current_timestamp(),
    }
    offsets_table.write(
        advanced.unionByName(uncommitted, allowMissingColumns=True).withColumns(
            commit_metadata
        )
    )


def topic_from_group_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The metric messages that ``metric-group`` has yet to read."""
    target = get_temp_dir(spark, "resumed-topic")
    messages = METRIC_MESSAGES.load(spark, data_dir)
    commits = OFFSET_COMMITS.load(spark, data_dir)
    resume_group(messages, commits, target, group="metric-group")
    return _select_delivery_metadata(read_table(spark, f"{target}/delivered"))


def measure_lag(commits: DataFrame, messages: DataFrame) -> DataFrame:
    """Return the unread message count and oldest unread timestamp per group and partition."""
    return _compute_consumer_lag(commits, [messages])


def _compute_consumer_lag(commits: DataFrame, logs: Sequence[DataFrame]) -> DataFrame:
    """Compute lag by splitting each partition into ranges at the committed offsets.

    Each message is counted in only one range. A group's lag is the sum of the range counts from its
    committed offset onward, so the work does not grow with the number of groups.
    """
    committed_offsets = latest_commits(commits).drop("commit_seq")
    range_keys = [*PARTITION_KEYS, "next_offset"]
    messages = union_all(
        *(
            log.select(
                F.lit(log_no).alias("log_no"), *PARTITION_KEYS, "msg_offset", "msg_ts"
            )
            for log_no, log in enumerate(logs)
        )
    )
    range_starts = committed_offsets.select(*range_keys).distinct()
    range_stats = (
        broadcast_as_of_join(
            messages, range_starts, PARTITION_KEYS, "msg_offset", "next_offset"
        )
        .filter(all_not_null("next_offset"))
        .distinct()
        .groupBy(*range_keys)
        .agg(F.count("*").alias("messages"), F.min("msg_ts").alias("oldest"))
    )
    unread_window = Window.partitionBy(*PARTITION_KEYS).orderBy(F.desc("next_offset"))
    return (
        committed_offsets.unionByName(range_stats, allowMissingColumns=True)
        .select(
            *committed_offsets.columns,
            F.coalesce(F.sum("messages").over(unread_window), F.lit(0)).alias("unread"),
            F.min("oldest").over(unread_window).alias("oldest_unread_ts"),
        )
        .filter(all_not_null("reader_group"))
    )


def reader_group_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each consumer group's lag for every partition where it has committed an offset."""
    logs = [
        log.load(spark, data_dir)
        for log in (METRIC_MESSAGES, PRODUCT_MESSAGES, USER_MESSAGES)
    ]
    return _compute_consumer_lag(OFFSET_COMMITS.load(spark, data_dir), logs)
