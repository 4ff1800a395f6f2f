"""Consume a topic as text or JSON, deduplicating redelivered messages."""

from collections.abc import Callable
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from weirline.datasets import (
    MESSAGE_ID,
    MESSAGE_ORDER,
    METRIC_MESSAGES,
    OFFSET_COMMITS,
    PRODUCT_MESSAGES,
    USER_MESSAGES,
)
from weirline.functions.binary import lenient_text
from weirline.functions.json_values import json_kind, json_field_names
from weirline.operators.routing import union_all
from weirline.sinks import Sink
from weirline.sinks.console import optional_console_sinks
from weirline.sinks.table import Table, read_table
from weirline.sources.locate import Source
from weirline.sources.topics import group_offsets
from weirline.streaming.history import filter_new_keys
from weirline.streaming.replay import replay
from weirline.streaming.run import Batch, Run

_INVALID = "invalid"


def _start_deduplicated_stream(
    messages: DataFrame,
    decode: Callable[[DataFrame], DataFrame],
    target: str,
    run: Run,
    *extra_sinks: Sink,
) -> StreamingQuery:
    """Deduplicate, then decode and write messages. Only IDs are read back from the output."""
    schema = decode(messages).schema
    table = Table.create(
        messages.sparkSession, target, schema, bucket=run.by_time("msg_ts")
    )

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        new_messages = filter_new_keys(
            table, batch, batch_df.dropDuplicates(list(MESSAGE_ID)), MESSAGE_ID
        )
        batch.emit(decode(new_messages), table, *extra_sinks)

    return run.each_batch(messages, process_batch)


def follow_topic(
    spark: SparkSession,
    target: str,
    run: Run,
    *,
    topic: Source,
    group: str | None = None,
    commits: Source | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Write a topic's raw messages to a table, from the source's configured start position.

    If ``group`` is set, start from its latest offsets in ``commits`` instead. These are looked up by
    topic ``name``, which defaults to the source's location. A restarted job always resumes from its
    checkpoint, regardless of the start position.
    """
    if (group is None) != (commits is None):
        raise ValueError("a reader group and its commits must be given together")
    if commits:
        commits_df = commits.read(spark, OFFSET_COMMITS)
        topic = replace(
            topic, start=group_offsets(commits_df, group, name or topic.location)
        )
    messages = topic.stream(spark, METRIC_MESSAGES, run.checkpoint)
    return _start_deduplicated_stream(messages, lambda df: df, target, run)


def _decode_text_values(messages: DataFrame) -> DataFrame:
    return messages.select(
        *MESSAGE_ORDER, lenient_text(F.col("msg_value")).alias("value_text")
    )


def deliver_text(
    messages: DataFrame, target: str, run: Run, *, echo: bool = False
) -> StreamingQuery:
    """Write each message value as text, replacing invalid byte sequences with U+FFFD."""
    return _start_deduplicated_stream(
        messages,
        _decode_text_values,
        target,
        run,
        *optional_console_sinks(echo, F.col("value_text")),
    )


def topic_to_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the value of each metric message as text."""
    return read_table(
        spark, replay(spark, data_dir, METRIC_MESSAGES, deliver_text)
    ).drop("msg_ts")


def json_envelopes(messages: DataFrame, metadata: bool = True) -> DataFrame:
    """Classify each key and value by JSON type, and wrap them in an envelope if neither is invalid."""

    def classify_json(data: Column, field_names: Column | None = None) -> Column:
        return F.coalesce(
            F.when(data.isNull(), "absent"),
            json_kind(data, field_names),
            F.lit(_INVALID),
        )

    # Valid JSON can be embedded verbatim, which also preserves numeric precision.
    fields = {
        "key": F.col("msg_key").cast("string"),
        "value": F.col("msg_value").cast("string"),
    }
    if metadata:
        id_columns = F.col("partition_no").alias("partition"), F.col(
            "msg_offset"
        ).alias("offset")
        fields["metadata"] = F.to_json(F.struct("topic", *id_columns))
    body = F.concat_ws(
        ",", *(F.concat(F.lit(f'"{name}":'), fields[name]) for name in fields)
    )
    is_valid = (F.col("key_kind") != _INVALID) & (F.col("value_kind") != _INVALID)
    value = F.col("msg_value")
    field_names = F.col("_names")
    kinds = {
        "key_kind": classify_json(F.col("msg_key")),
        "value_kind": classify_json(value, field_names),
    }
    parsed = messages.withColumn("_names", json_field_names(value))
    return parsed.withColumns(kinds).select(
        "topic",
        *MESSAGE_ORDER,
        *kinds,
        F.array_join(field_names, ",").alias("value_members"),
        F.when(is_valid, F.concat(F.lit("{"), body, F.lit("}"))).alias("envelope"),
    )


def deliver_json(
    messages: DataFrame,
    target: str,
    run: Run,
    *,
    metadata: bool = True,
    echo: bool = False,
) -> StreamingQuery:
    """Write each message as a JSON envelope, flagging malformed keys and values."""
    build_envelopes = partial(json_envelopes, metadata=metadata)
    return _start_deduplicated_stream(
        messages,
        build_envelopes,
        target,
        run,
        *optional_console_sinks(echo, F.col("envelope")),
    )


def topic_to_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each metric message as a JSON envelope with its topic, partition and offset."""
    return read_table(
        spark, replay(spark, data_dir, METRIC_MESSAGES, deliver_json)
    ).drop("msg_ts")


def measure_partitions(messages: DataFrame, target: str, run: Run) -> StreamingQuery:
    """Maintain a table of row count, total value bytes and maximum offset per topic partition."""
    totals = messages.groupBy("topic", "partition_no").agg(
        F.count("*").alias("row_count"),
        F.coalesce(F.sum(F.length("msg_value")), F.lit(0)).alias("value_bytes"),
        F.max("msg_offset").alias("max_offset"),
    )
    return run.upsert(totals, target, ["topic", "partition_no"])


def union_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return partition totals for the union of all three topics, including the user topic twice."""

    def job(
        metrics: DataFrame, products: DataFrame, users: DataFrame, *args
    ) -> StreamingQuery:
        return measure_partitions(union_all(metrics, products, users, users), *args)

    topics = [METRIC_MESSAGES, PRODUCT_MESSAGES, USER_MESSAGES]
    return read_table(spark, replay(spark, data_dir, topics, job))
