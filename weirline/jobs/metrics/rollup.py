"""A serving table of usage per cluster, metric and minute."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from weirline.datasets import MESSAGE_ID, METRIC_MESSAGES
from weirline.functions.clock import MINUTE, floor_time, from_epoch_millis
from weirline.functions.nulls import all_not_null
from weirline.jobs.metrics.decode import decode_metrics
from weirline.sinks.table import Table, read_table
from weirline.streaming.history import recall
from weirline.streaming.replay import replay
from weirline.streaming.run import IS_NEW, Batch, Run

_ROLLUP_KEY = ("cluster_name", "metric_name", "minute_start")
_SAMPLE_COLUMNS = (*_ROLLUP_KEY, *MESSAGE_ID, "host_ip", "used_percent")


def _extract_minute_samples(messages: DataFrame) -> DataFrame:
    minute_start = floor_time(from_epoch_millis(F.col("event_ms")), MINUTE)
    return (
        decode_metrics(messages)
        .withColumn("minute_start", minute_start)
        .filter(all_not_null("metric_name", "minute_start", "used_percent"))
        .select(*_SAMPLE_COLUMNS)
    )


def _recompute_changed_minutes(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Recompute aggregates for minutes with new samples, ignoring duplicates of existing ones."""
    return (
        incoming.withColumn(IS_NEW, F.lit(True))
        .unionByName(existing.withColumn(IS_NEW, F.lit(False)))
        .groupBy(*_SAMPLE_COLUMNS)
        .agg(F.bool_and(IS_NEW).alias(IS_NEW))
        .groupBy(*_ROLLUP_KEY)
        .agg(
            F.count("*").alias("samples"),
            F.count_distinct("host_ip").alias("hosts"),
            F.avg("used_percent").alias("mean_percent"),
            F.max("used_percent").alias("max_percent"),
            F.bool_or(IS_NEW).alias(IS_NEW),
        )
        .filter(IS_NEW)
        .drop(IS_NEW)
    )


def roll_up_usage(messages: DataFrame, target: str, run: Run) -> StreamingQuery:
    """Maintain usage aggregates per cluster, metric and minute, upserting the minutes that change.

    Deduplication and distinct host counts need more than the aggregates, so decoded samples are
    logged in the checkpoint directory and a minute is recomputed whenever it gets a new sample.
    """
    spark = messages.sparkSession
    samples = _extract_minute_samples(messages)
    schema = _recompute_changed_minutes(samples, samples).schema
    bucket = run.by_time("minute_start")
    sample_log = Table.create(
        spark, f"{run.checkpoint}/samples", samples.schema, bucket=bucket
    )
    table = Table.create(spark, target, schema, keys=_ROLLUP_KEY, bucket=bucket)

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        incoming = batch.keep(batch_df)
        batch.emit(
            _recompute_changed_minutes(incoming, recall(sample_log, batch, incoming)),
            table,
        )
        batch.emit(incoming, sample_log)

    return run.each_batch(samples, process_batch)


def metric_minute_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sample count, host count, mean and peak usage per cluster, metric and minute."""
    return read_table(
        spark, replay(spark, data_dir, METRIC_MESSAGES, roll_up_usage, spread=True)
    )
