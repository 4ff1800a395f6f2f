"""Check readings against per-sensor limits that change over time."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from weirline.datasets import SENSOR_LIMITS, TRAFFIC_COUNTS
from weirline.functions.clock import shifted
from weirline.functions.text import prefix_with_label
from weirline.jobs.traffic.readings import filter_valid_readings
from weirline.operators.joins import as_of_join
from weirline.operators.ranking import last_per_key
from weirline.operators.routing import union_all
from weirline.operators.running import last_of, with_running_totals, sum_of
from weirline.sinks.table import Table, read_table
from weirline.streaming.incremental import evaluate_time_aggregate
from weirline.streaming.replay import replay
from weirline.streaming.run import Batch, Run

# Rules come first on timestamp ties, because "limit" sorts before "reading".
TIMELINE_ORDER = ("event_time", "side", "source_seq")

_BREACH_SCHEMA = (
    "seq bigint, sensor_id bigint, vehicles int, rule_seq bigint, max_vehicles int, "
    "breach_no bigint"
)


def build_sensor_timeline(
    readings: DataFrame, limits: DataFrame, time_col: str = "ts"
) -> DataFrame:
    """Union readings (timed by ``time_col``) and limit changes in one schema; batch or streaming."""
    columns = ("side", "source_seq", "sensor_id", "event_time", "amount")
    sources = (
        readings.select(F.lit("reading"), "seq", "sensor_id", time_col, "vehicles"),
        limits.select(
            F.lit("limit"), "rule_seq", "sensor_id", "effective_at", "max_vehicles"
        ),
    )
    return union_all(*(source.toDF(*columns) for source in sources))


def label_timeline(readings: DataFrame, limits: DataFrame) -> DataFrame:
    """Combine readings and limit changes into one event timeline with human-readable labels."""
    null_label = F.when(F.col("side") == "limit", "lifted").otherwise("unknown")
    label = prefix_with_label(
        "side", F.coalesce(F.col("amount").cast("string"), null_label)
    )
    return build_sensor_timeline(readings, limits).withColumn("label", label)


def connect_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all readings and limit changes as a single labeled timeline."""
    return label_timeline(
        TRAFFIC_COUNTS.load(spark, data_dir), SENSOR_LIMITS.load(spark, data_dir)
    )


def apply_limits(readings: DataFrame, limits: DataFrame) -> DataFrame:
    """As-of join readings to the limit in effect at their event time, and flag those over it."""
    events = readings.select("seq", "sensor_id", "ts", "vehicles")
    joined = as_of_join(
        events, limits, ["sensor_id"], "ts", "effective_at", ["rule_seq"]
    )
    over_limit = F.coalesce(F.col("vehicles") > F.col("max_vehicles"), F.lit(False))
    return joined.drop("effective_at").withColumn("over_limit", over_limit)


def limits_as_of_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each historical reading with the limit in effect at its event time."""
    return apply_limits(
        TRAFFIC_COUNTS.load(spark, data_dir), SENSOR_LIMITS.load(spark, data_dir)
    )


def report_breaches(
    readings: DataFrame,
    limits: DataFrame,
    target: str,
    run: Run,
    *,
    max_rule_delay: timedelta | None = None,
) -> StreamingQuery:
    """Report readings above their sensor's current limit, numbered sequentially per rule.

    Each stream must be ordered by its own timestamp, but either may run ahead of the other. Events
    are buffered until both watermarks pass them, and their breaches are then appended to ``settled``.
    Until then, ``provisional`` holds their breaches under the rules received so far. When rule
    updates are infrequent, ``max_rule_delay`` bounds how long a reading waits for a delayed rule.
    """
    spark = readings.sparkSession
    settled_table = Table.create(spark, f"{target}/settled", _BREACH_SCHEMA)
    provisional_table = Table.create(
        spark, f"{target}/provisional", _BREACH_SCHEMA, keys=["seq"]
    )

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        events = batch_df.withColumn("breaches", (~_is_rule()).cast("long"))
        timeline = batch.keep(events.unionByName(batch.carried(events.schema)))
        is_settled = _is_before_combined_watermark(timeline, max_rule_delay)
        rules_and_breaches = batch.keep(_select_rules_and_breaches(timeline))
        batch.carry(
            timeline.filter(~is_settled).unionByName(
                _get_latest_rules(rules_and_breaches.filter(is_settled))
            )
        )
        numbered = with_running_totals(
            rules_and_breaches,
            ["rule_seq"],
            TIMELINE_ORDER,
            breach_no=sum_of("breaches"),
        )
        renames = {"source_seq": "seq", "amount": "vehicles"}
        breaches = batch.keep(numbered.filter(~_is_rule()).withColumnsRenamed(renames))
        provisional_table.replace(breaches.filter(~is_settled), batch.token)
        batch.emit(breaches.filter(is_settled), settled_table)

    return run.each_batch(
        build_sensor_timeline(filter_valid_readings(readings), limits, "received_at"),
        process_batch,
    )


def read_breaches(spark: SparkSession, target: str) -> DataFrame:
    """Read both the settled and provisional breaches written by ``report_breaches``."""
    return read_table(spark, f"{target}/settled").union(
        read_table(spark, f"{target}/provisional")
    )


def _is_rule() -> Column:
    return F.col("side") == "limit"


def _is_before_combined_watermark(
    timeline: DataFrame, max_rule_delay: timedelta | None
) -> Column:
    """Return a predicate for events strictly before both streams' watermarks.

    The strict comparison keeps each stream's latest event buffered, which preserves its watermark.
    """
    event_time = F.col("event_time")
    rule_watermark, reading_watermark = (
        F.max(F.when(condition, event_time)) for condition in (_is_rule(), ~_is_rule())
    )
    if max_rule_delay is not None:
        rule_watermark = F.greatest(
            rule_watermark, shifted(reading_watermark, -max_rule_delay)
        )
    watermark = F.when(
        rule_watermark.isNotNull() & reading_watermark.isNotNull(),
        F.least(rule_watermark, reading_watermark),
    )
    return F.coalesce(
        event_time < evaluate_time_aggregate(timeline, watermark), event_time.isNull()
    )


def _select_rules_and_breaches(timeline: DataFrame) -> DataFrame:
    rule = F.struct(
        "event_time", F.col("source_seq").alias("seq"), F.col("amount").alias("limit")
    )
    with_active_rule = with_running_totals(
        timeline, ["sensor_id"], TIMELINE_ORDER, rule=last_of(F.when(_is_rule(), rule))
    )
    return with_active_rule.filter(
        _is_rule() | (F.col("amount") > F.col("rule.limit"))
    ).select(
        *timeline.columns,
        F.col("rule.event_time").alias("rule_time"),
        F.col("rule.seq").alias("rule_seq"),
        F.col("rule.limit").alias("max_vehicles"),
    )


def _get_latest_rules(rules_and_breaches: DataFrame) -> DataFrame:
    """Return each sensor's latest rule and its breach count, with a null time so it sorts first."""
    per_rule = rules_and_breaches.groupBy(
        "sensor_id", "rule_time", "rule_seq", "max_vehicles"
    ).agg(F.sum("breaches").alias("breaches"))
    return last_per_key(per_rule, ["sensor_id"], ["rule_time", "rule_seq"]).select(
        F.lit("limit").alias("side"),
        F.col("rule_seq").alias("source_seq"),
        "sensor_id",
        F.lit(None).cast("timestamp").alias("event_time"),
        F.col("max_vehicles").alias("amount"),
        "breaches",
    )


def limit_breach_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay readings and limits as separate streams and return the detected breaches."""
    datasets = [TRAFFIC_COUNTS, SENSOR_LIMITS]
    order = ["received_at", "seq", "effective_at", "rule_seq"]
    return read_breaches(
        spark, replay(spark, data_dir, datasets, report_breaches, order=order)
    )
