"""Tagging, running aggregates and count windows over sensor readings in arrival order."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from weirline.datasets import TRAFFIC_COUNTS
from weirline.functions.nulls import all_not_null
from weirline.operators.count_windows import CountWindows
from weirline.operators.routing import has_any_tag, matching_tags
from weirline.operators.running import (
    first_of,
    max_of,
    min_of,
    with_running_totals,
    sum_of,
)
from weirline.sinks.table import Table, read_table
from weirline.streaming.incremental import update_count_windows
from weirline.streaming.replay import replay
from weirline.streaming.run import Batch, Run

TAG_SELECTIONS = {"even": ["even"], "odd_or_busy": ["odd", "busy"]}


def filter_valid_readings(readings: DataFrame) -> DataFrame:
    """Return readings with a non-null sensor ID and vehicle count."""
    return readings.filter(all_not_null("sensor_id", "vehicles"))


def select_tagged_readings(readings: DataFrame, *, busy_from: int = 20) -> DataFrame:
    """Tag the readings and evaluate all ``TAG_SELECTIONS`` in a single pass."""
    vehicles = F.col("vehicles")
    tags = matching_tags(
        even=vehicles % 2 == 0, odd=vehicles % 2 != 0, busy=vehicles >= busy_from
    )
    selections = matching_tags(
        **{name: has_any_tag("tags", TAG_SELECTIONS[name]) for name in TAG_SELECTIONS}
    )
    return readings.withColumn("tags", tags).select(
        F.explode(selections).alias("selection"),
        "seq",
        "vehicles",
        F.array_join("tags", ",").alias("tags"),
    )


def split_and_select_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings tagged even, odd or busy, with one row per matching tag selection."""
    return select_tagged_readings(TRAFFIC_COUNTS.load(spark, data_dir))


def follow_sensor_totals(readings: DataFrame) -> DataFrame:
    """Compute per-sensor running aggregates in arrival order, including the current reading."""
    aggregates = {
        "first_gateway_id": first_of("gateway_id"),
        "running_sum": sum_of("vehicles"),
        "running_min": min_of("vehicles"),
        "running_max": max_of("vehicles"),
    }
    running_totals = with_running_totals(
        filter_valid_readings(readings), ["sensor_id"], ["seq"], **aggregates
    )
    return running_totals.select("seq", "sensor_id", *aggregates)


def rolling_sum_min_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sensor's running sum, minimum, maximum and first gateway for each reading."""
    return follow_sensor_totals(TRAFFIC_COUNTS.load(spark, data_dir))


def sum_last_readings(
    readings: DataFrame,
    target: str,
    run: Run,
    *,
    size: int = 3,
    slide: int | None = None,
) -> StreamingQuery:
    """Append the sum of each sensor's last ``size`` readings to a table every ``slide`` readings."""
    windows = CountWindows(size, slide)
    agg_exprs = {
        "first_seq": F.min("seq"),
        "last_seq": F.max("seq"),
        "readings": F.count("*"),
        "vehicle_sum": F.sum("vehicles"),
    }
    aggregates = [expr.alias(name) for name, expr in agg_exprs.items()]
    schema = ", ".join(
        f"{name} bigint" for name in ("sensor_id", "window_no", *agg_exprs)
    )
    table = Table.create(readings.sparkSession, target, schema)

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        closed = update_count_windows(
            batch_df, batch, ["sensor_id"], ["seq"], windows, *aggregates
        )
        batch.emit(closed, table)

    return run.each_batch(
        filter_valid_readings(readings).select("seq", "sensor_id", "vehicles"),
        process_batch,
    )


def count_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-sensor sums over tumbling count windows of three readings."""
    target = replay(spark, data_dir, TRAFFIC_COUNTS, sum_last_readings, order=["seq"])
    return read_table(spark, target).drop("readings")


def sliding_count_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-sensor sums over count windows of four readings, sliding by three."""
    job = partial(sum_last_readings, size=4, slide=3)
    return read_table(
        spark, replay(spark, data_dir, TRAFFIC_COUNTS, job, order=["seq"])
    ).select(
        "sensor_id",
        F.col("window_no").alias("report_no"),
        F.col("last_seq").alias("seq"),
        F.col("readings").cast("int"),
        "vehicle_sum",
    )
