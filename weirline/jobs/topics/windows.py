"""Windowed message counts over a streaming topic, using per-partition watermarks.

A partition's watermark (its progress) is its maximum event time so far. The topic watermark is the
minimum across partitions, so a lagging partition delays window closing instead of having its
messages marked late. Arrival order is defined by each message's partition progress.
"""

from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from weirline.datasets import MESSAGE_ID, MESSAGE_ORDER, METRIC_MESSAGES
from weirline.functions.clock import MINUTE, shifted
from weirline.operators.lateness import window_closings_by_min_watermark
from weirline.operators.running import (
    max_of,
    with_running_totals,
    with_distinct_running_totals,
)
from weirline.operators.windows import TimeWindows
from weirline.plans.lineage import materialize
from weirline.plans.lookup import lookup_join
from weirline.sinks.table import Table, read_table
from weirline.streaming.incremental import evaluate_time_aggregate
from weirline.streaming.replay import replay
from weirline.streaming.run import IS_NEW, Batch, Run

_ARRIVAL_ORDER = ("progress", *MESSAGE_ID)
_ON_TIME_SCHEMA = "window_start timestamp, on_time bigint"
_LATE_SCHEMA = "window_start timestamp, late bigint"


def count_topic_windows(
    messages: DataFrame,
    target: str,
    run: Run,
    *,
    partitions: int,
    size: timedelta = MINUTE,
) -> StreamingQuery:
    """Count messages per window, closing a window once every partition watermark reaches its end.

    Counts for open windows are stored in the ``open`` table. A final count is appended to ``closed``
    once and never updated; later arrivals are counted in ``late``. Messages are deduplicated.
    """
    spark = messages.sparkSession
    closed_table = Table.create(spark, f"{target}/closed", _ON_TIME_SCHEMA)
    open_table = Table.create(
        spark, f"{target}/open", _ON_TIME_SCHEMA, keys=["window_start"]
    )
    late_table = Table.create(spark, f"{target}/late", _LATE_SCHEMA)

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        arrivals = batch.keep(
            _with_partition_progress(batch_df, batch.carried(batch_df.schema))
        )
        max_exprs = (F.max(name).alias(name) for name in ("msg_offset", "msg_ts"))
        partition_state = batch.keep(arrivals.groupBy("partition_no").agg(*max_exprs))
        batch.carry(partition_state)
        all_partitions_seen = F.lit(partition_state.count() >= partitions)
        watermark = evaluate_time_aggregate(partition_state, F.min("msg_ts"))
        counts = batch.keep(
            _flag_late_arrivals(arrivals, size, all_partitions_seen)
            .unionByName(open_table.read(before=batch.token), allowMissingColumns=True)
            .groupBy("window_start")
            .agg(F.sum("on_time").alias("on_time"), F.sum("late").alias("late"))
        )
        is_closed = all_partitions_seen & (shifted("window_start", size) <= watermark)
        open_table.replace(counts.filter(~is_closed), batch.token)
        batch.emit(counts.filter(is_closed & (F.col("on_time") > 0)), closed_table)
        batch.emit(counts.filter(F.col("late") > 0), late_table)

    return run.each_batch(messages.select(*MESSAGE_ORDER), process_batch)


def read_topic_windows(spark: SparkSession, target: str) -> DataFrame:
    """Read each window's current ``on_time`` and ``late`` counts and its ``closed`` flag."""
    table_names = ("closed", "open", "late")
    closed_df, open_df, late_df = (
        read_table(spark, f"{target}/{name}") for name in table_names
    )
    counts = (
        closed_df.selectExpr("window_start", "on_time", "0L AS late", "true AS closed")
        .union(open_df.selectExpr("window_start", "on_time", "0L", "false"))
        .union(late_df.selectExpr("window_start", "0L", "late", "true"))
    )
    sum_exprs = (F.sum(name).alias(name) for name in ("on_time", "late"))
    return counts.groupBy("window_start").agg(
        *sum_exprs, F.bool_and("closed").alias("closed")
    )


def _with_partition_progress(
    batch_df: DataFrame, partition_state: DataFrame
) -> DataFrame:
    """Return new messages with their progress, preceded by each partition's prior state row."""
    last_offsets = partition_state.select(
        "partition_no", F.col("msg_offset").alias("read_up_to")
    )
    is_new = F.isnull("read_up_to") | (F.col("msg_offset") > F.col("read_up_to"))
    new_messages = lookup_join(batch_df, last_offsets, ["partition_no"], "left").filter(
        is_new
    )
    timeline = new_messages.select(
        *MESSAGE_ORDER, F.lit(True).alias(IS_NEW)
    ).unionByName(partition_state, allowMissingColumns=True)
    progress = max_of(F.unix_micros("msg_ts"))
    with_progress = with_distinct_running_totals(
        timeline, ["partition_no"], ["msg_offset"], progress=progress
    )
    return with_progress.withColumn("arrival", F.struct(*_ARRIVAL_ORDER))


def _flag_late_arrivals(
    arrivals: DataFrame, size: timedelta, all_partitions_seen: Column
) -> DataFrame:
    closings = window_closings_by_min_watermark(
        arrivals, "partition_no", "arrival", "msg_ts", size, delay=timedelta(0)
    )
    window_start = TimeWindows(size).start_of("msg_ts").alias("window_start")
    is_late = (
        (all_partitions_seen & (F.col("arrival") > F.col("closed_at")))
        .eqNullSafe(True)
        .cast("long")
    )
    new_messages = arrivals.filter(IS_NEW).select(window_start, "arrival")
    return lookup_join(
        new_messages, materialize(closings, "closings"), ["window_start"]
    ).select("window_start", (1 - is_late).alias("on_time"), is_late.alias("late"))


def partition_watermark_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count on-time and late metric messages per minute, using the minimum partition watermark."""

    def with_progress(df: DataFrame) -> DataFrame:
        return with_running_totals(
            df, ["partition_no"], ["msg_offset"], progress=max_of("msg_ts")
        )

    num_partitions = (
        METRIC_MESSAGES.load(spark, data_dir).select("partition_no").distinct().count()
    )
    job = partial(count_topic_windows, partitions=num_partitions)
    target = replay(
        spark,
        data_dir,
        METRIC_MESSAGES,
        job,
        order=_ARRIVAL_ORDER,
        derive=with_progress,
    )
    return read_topic_windows(spark, target)
