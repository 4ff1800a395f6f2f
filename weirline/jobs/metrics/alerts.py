"""Evaluate metric fields against a small, changing set of threshold rules."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from weirline.datasets import ALERT_RULES, MESSAGE_ID, METRIC_MESSAGES
from weirline.functions.clock import LAST_CALENDAR_MS, floor_div
from weirline.functions.evaluation import once
from weirline.functions.json_values import variant_number
from weirline.functions.nulls import all_not_null
from weirline.jobs.metrics.decode import explode_metric_fields
from weirline.operators.joins import broadcast_as_of_join
from weirline.sinks.console import optional_console_sinks
from weirline.sinks.table import Table, read_table
from weirline.sources.locate import Source
from weirline.streaming.history import filter_new_keys
from weirline.streaming.replay import replay
from weirline.streaming.run import Batch, Run

_ALERT_SCHEMA = (
    "partition_no bigint, msg_offset bigint, field_name string, metric_name string, "
    "event_ms bigint, host_ip string, field_value double, rule_id bigint, threshold double, "
    "severity string"
)


def _filter_above_threshold(numeric_fields: DataFrame, rules: DataFrame) -> DataFrame:
    # Compare epoch milliseconds because event times may be outside the valid timestamp range.
    valid_from_ms = floor_div(F.unix_micros("valid_from") + 999, 1000)
    joined_df = broadcast_as_of_join(
        numeric_fields,
        rules.withColumn("first_ms", valid_from_ms),
        ["metric_name", "field_name"],
        "event_ms",
        "first_ms",
        ties=["valid_from", "rule_id"],
    )
    # Spark orders NaN above every number, so a NaN threshold never fires, just like a null one.
    return joined_df.filter(F.col("field_value") > F.col("threshold")).drop(
        "first_ms", "valid_from"
    )


def raise_alerts(
    messages: DataFrame, target: str, run: Run, *, rules: Source, echo: bool = False
) -> StreamingQuery:
    """Write an alert for each numeric field that exceeds the threshold in effect at its event time.

    Rules are reloaded for every micro-batch, so new versions apply without a restart.
    """
    spark = messages.sparkSession
    # pmod wraps out-of-range event times into the valid timestamp range.
    bucket = run.by_time(f"timestamp_millis(pmod(event_ms, {LAST_CALENDAR_MS}))")
    alerts_table = Table.create(spark, target, _ALERT_SCHEMA, bucket=bucket)
    numeric_fields_df = (
        explode_metric_fields(messages)
        .withColumn("field_value", once(variant_number(F.col("value"))))
        .filter(all_not_null("metric_name", "event_ms", "field_value"))
        .drop("value")
    )

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        alerts_df = _filter_above_threshold(
            batch_df, rules.read(batch_df.sparkSession, ALERT_RULES)
        )
        new_alerts_df = filter_new_keys(
            alerts_table, batch, alerts_df.distinct(), [*MESSAGE_ID, "field_name"]
        )
        batch.emit(new_alerts_df, alerts_table, *optional_console_sinks(echo))

    return run.each_batch(numeric_fields_df, process_batch)


def broadcast_metric_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the metric topic against the stored rules and return all alerts."""
    job = partial(raise_alerts, rules=Source(ALERT_RULES.path(data_dir)))
    return read_table(spark, replay(spark, data_dir, METRIC_MESSAGES, job, spread=True))
