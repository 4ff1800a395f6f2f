"""Read Kafka topics and resolve starting offsets for file-backed topics."""

import json
from collections.abc import Mapping
from datetime import datetime, timedelta, timezone
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weirline.operators.ranking import last_per_key
from weirline.plans.lookup import lookup_join

PARTITION_KEYS = ("topic", "partition_no")

StartPosition = Literal["earliest", "latest"] | datetime

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def kafka_options(
    topic: str, start: StartPosition | Mapping[int, int] = "earliest"
) -> dict[str, str]:
    """Build Spark options for reading ``topic`` from a start position or per-partition offsets.

    A stream with an existing checkpoint resumes from the checkpoint instead.
    """
    if isinstance(start, datetime):
        start_options = {
            "startingTimestamp": str(
                (_ensure_timezone(start) - _EPOCH) // timedelta(milliseconds=1)
            ),
            "startingOffsetsByTimestampStrategy": "latest",
        }
    elif isinstance(start, Mapping):
        start_options = {"startingOffsets": json.dumps({topic: dict(start)})}
    else:
        start_options = {"startingOffsets": _validate_start_position(start)}
    return {"subscribe": topic, **start_options}


def read_kafka(
    spark: SparkSession,
    topic: str,
    connection_options: Mapping[str, str],
    *,
    start: StartPosition | Mapping[int, int] = "earliest",
    watch: bool = True,
) -> DataFrame:
    """Read the topic as a stream or, without ``watch``, as a batch up to the latest offsets."""
    reader = spark.readStream if watch else spark.read
    options = {**kafka_options(topic, start), **connection_options}
    return as_messages(reader.format("kafka").options(**options).load())


def as_messages(records: DataFrame) -> DataFrame:
    """Map the columns of Spark's Kafka source to the message schema shared by all jobs."""
    return records.select(
        F.col("offset").alias("msg_offset"),
        F.col("partition").cast("long").alias("partition_no"),
        "topic",
        F.col("timestamp").alias("msg_ts"),
        F.col("key").alias("msg_key"),
        F.col("value").alias("msg_value"),
    )


def end_offset() -> Column:
    """Return an aggregate for a group's exclusive end offset, capped at the 64-bit maximum."""
    max_offset = F.max("msg_offset")
    return F.coalesce(F.try_add(max_offset, F.lit(1)), max_offset)


def start_offsets(messages: DataFrame, start: StartPosition) -> DataFrame:
    """Return the ``start_offset`` of each partition of a single topic.

    If ``start`` is a timestamp, partitions with only earlier messages are omitted.
    """
    if isinstance(start, datetime):
        messages = messages.filter(F.col("msg_ts") >= _ensure_timezone(start))
        start = "earliest"
    offset = (
        F.min("msg_offset")
        if _validate_start_position(start) == "earliest"
        else end_offset()
    )
    return messages.groupBy("partition_no").agg(offset.alias("start_offset"))


def skipped_offsets(
    messages: DataFrame, start: StartPosition | Mapping[int, int]
) -> DataFrame:
    """Return each partition's ``last_skipped`` offset for an unbounded read that starts now.

    A partition starts at its end offset if it has no messages at or after the start timestamp, or
    is missing from the offset mapping.
    """
    if isinstance(start, datetime):
        first = F.min(
            F.when(F.col("msg_ts") >= _ensure_timezone(start), F.col("msg_offset"))
        )
    elif isinstance(start, Mapping):
        offsets = F.from_json(F.lit(json.dumps(dict(start))), "map<string, bigint>")
        first = F.try_element_at(offsets, F.col("partition_no").cast("string"))
    else:
        first = F.when(
            F.lit(_validate_start_position(start) == "earliest"), F.min("msg_offset")
        )
    last = F.when(first.isNull(), F.max("msg_offset")).otherwise(
        F.try_subtract(first, F.lit(1))
    )
    return messages.groupBy("partition_no").agg(last.alias("last_skipped"))


def messages_after(messages: DataFrame, offsets: DataFrame) -> DataFrame:
    """Keep messages after their partition's ``last_skipped`` offset, and new partitions in full."""
    in_range = F.coalesce(F.col("msg_offset") > F.col("last_skipped"), F.lit(True))
    return (
        messages.join(offsets, "partition_no", "left")
        .filter(in_range)
        .select(*messages.columns)
    )


def group_offsets(commits: DataFrame, group_id: str, topic: str) -> dict[int, int]:
    """Return a consumer group's next offset for each partition where it has a commit."""
    group_commits = commits.filter(
        (F.col("reader_group") == group_id) & (F.col("topic") == topic)
    )
    return dict(
        latest_commits(group_commits).select("partition_no", "next_offset").collect()
    )


def latest_commits(commits: DataFrame) -> DataFrame:
    """Return the latest commit per consumer group and partition, even if it rewinds the offset."""
    return last_per_key(
        commits, ["reader_group", *PARTITION_KEYS], ["commit_seq", "next_offset"]
    )


def filter_by_start_offsets(messages: DataFrame, offsets: DataFrame) -> DataFrame:
    """Keep messages at or after their partition's ``start_offset``; drop partitions without one."""
    joined = lookup_join(
        messages, offsets, [key for key in PARTITION_KEYS if key in offsets.columns]
    )
    return joined.filter(F.col("msg_offset") >= F.col("start_offset"))


def _validate_start_position(start: str) -> str:
    if start not in ("earliest", "latest"):
        raise ValueError(f"a start is 'earliest', 'latest' or a time, not {start!r}")
    return start


def _ensure_timezone(timestamp: datetime) -> datetime:
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)
