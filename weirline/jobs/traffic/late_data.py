"""Late data handling: dropping late readings, allowed lateness, side outputs and delay metrics."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from weirline.datasets import TRAFFIC_COUNTS
from weirline.functions.clock import MINUTE, SECOND, millis_between, shifted
from weirline.functions.nulls import all_not_null
from weirline.operators.lateness import (
    CORRECTION,
    ON_TIME,
    LatenessPolicy,
    window_closings_by_min_watermark,
    classify_lateness,
)
from weirline.operators.running import max_of, with_running_totals
from weirline.operators.windows import TimeWindows
from weirline.plans.lookup import lookup_join
from weirline.sinks.table import Table, read_table
from weirline.streaming.incremental import update_windows_with_lateness
from weirline.streaming.replay import replay
from weirline.streaming.run import Batch, Run

_READING_COLUMNS = ("seq", "sensor_id", "gateway_id", "ts", "vehicles")
_GATEWAY_WINDOW_KEY = ("gateway_id", "window_start")
_TOTALS_SCHEMA = (
    "gateway_id bigint, window_start timestamp, on_time bigint, corrections bigint, "
    "vehicle_sum bigint"
)
_TOO_LATE_SCHEMA = (
    "seq bigint, sensor_id bigint, gateway_id bigint, ts timestamp, vehicles int, "
    "window_end timestamp, watermark_ts timestamp"
)

# Approximate quantiles have a relative rank error of at most 1/2000.
_QUANTILE_ACCURACY = 2000
_PERCENTILES = (50, 90, 99)


def emit_closed_windows(
    readings: DataFrame,
    target: str,
    run: Run,
    *,
    size: timedelta = 4 * SECOND,
    delay: timedelta = 10 * SECOND,
) -> StreamingQuery:
    """Append each gateway's reading count once, when the watermark reaches the window's end.

    The watermark advances per reading, so lateness does not depend on micro-batch boundaries.
    """
    schema = "gateway_id bigint, window_start timestamp, window_end timestamp, readings bigint"
    table = Table.create(readings.sparkSession, target, schema)
    policy = LatenessPolicy(size, delay)
    measures = {"readings": F.lit(1)}

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        windows = update_windows_with_lateness(
            batch_df, batch, ["gateway_id"], "seq", "ts", policy, measures
        )
        closed = windows.filter("final").withColumn(
            "window_end", shifted("window_start", size)
        )
        batch.emit(closed, table)

    return run.each_batch(readings.select("seq", "gateway_id", "ts"), process_batch)


def final_window_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four-second windows finalized under a ten-second watermark delay."""
    target = replay(spark, data_dir, TRAFFIC_COUNTS, emit_closed_windows, order=["seq"])
    return read_table(spark, target)


def total_timely_readings(
    readings: DataFrame, *, size: timedelta = MINUTE, delay: timedelta = 10 * SECOND
) -> DataFrame:
    """Aggregate historical readings as a streaming job would, counting those dropped as late."""
    is_on_time = F.col("verdict") == ON_TIME
    return (
        classify_lateness(readings, "seq", "ts", LatenessPolicy(size, delay))
        .groupBy(*_GATEWAY_WINDOW_KEY)
        .agg(
            F.count_if(is_on_time).alias("readings"),
            F.coalesce(F.sum(F.when(is_on_time, F.col("vehicles"))), F.lit(0)).alias(
                "vehicle_sum"
            ),
            F.count_if(~is_on_time).alias("dropped"),
        )
        .filter(F.col("readings") > 0)
    )


def drop_late(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-minute gateway totals, excluding readings that arrived after the window closed."""
    return total_timely_readings(TRAFFIC_COUNTS.load(spark, data_dir))


def total_with_corrections(
    readings: DataFrame,
    target: str,
    run: Run,
    *,
    size: timedelta = MINUTE,
    delay: timedelta = 10 * SECOND,
    lateness: timedelta = 2 * MINUTE,
    side_output: bool = True,
) -> StreamingQuery:
    """Maintain window totals per gateway, applying corrections within the allowed lateness.

    Totals are upserted into ``totals``. Readings beyond the allowed lateness go to the ``too_late``
    side output, or are dropped if it is disabled.
    """
    policy = LatenessPolicy(size, delay, lateness)
    spark = readings.sparkSession
    totals_table = Table.create(
        spark, f"{target}/totals", _TOTALS_SCHEMA, keys=_GATEWAY_WINDOW_KEY
    )
    too_late_table = (
        Table.create(spark, f"{target}/too_late", _TOO_LATE_SCHEMA)
        if side_output
        else None
    )
    measures = {
        "on_time": (F.col("verdict") == ON_TIME).cast("int"),
        "corrections": (F.col("verdict") == CORRECTION).cast("int"),
        "vehicle_sum": F.coalesce("vehicles", F.lit(0)),
    }

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        windows = update_windows_with_lateness(
            batch_df,
            batch,
            ["gateway_id"],
            "seq",
            "ts",
            policy,
            measures,
            too_late_table,
        )
        batch.emit(windows.filter("changed"), totals_table)

    return run.each_batch(readings.select(*_READING_COLUMNS), process_batch)


def allowed_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-minute gateway totals with two minutes of allowed lateness."""
    job = partial(total_with_corrections, side_output=False)
    target = replay(spark, data_dir, TRAFFIC_COUNTS, job, order=["seq"])
    return read_table(spark, f"{target}/totals")


def late_side_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings that exceeded the allowed lateness."""
    target = replay(
        spark, data_dir, TRAFFIC_COUNTS, total_with_corrections, order=["seq"]
    )
    return read_table(spark, f"{target}/too_late")


def wait_for_all_gateways(
    readings: DataFrame, *, size: timedelta = MINUTE, delay: timedelta = 10 * SECOND
) -> DataFrame:
    """Compute when each window closes under per-gateway watermarks, and count its late readings.

    Windows close on the minimum watermark, so faster gateways cannot make another's backlog late.
    The trade-off is higher latency; each window reports its slowest gateway.
    """
    closings = window_closings_by_min_watermark(
        readings, "gateway_id", "seq", "ts", size, delay
    ).toDF("window_start", "closing_seq", "slowest_gateway_id")
    window_start = TimeWindows(size).start_of("ts").alias("window_start")
    return (
        lookup_join(readings.select("seq", window_start), closings, ["window_start"])
        .groupBy(*closings.columns)
        .agg(
            F.count("*").alias("readings"),
            F.count_if(F.col("seq") > F.col("closing_seq")).alias("late_readings"),
        )
    )


def slowest_gateway_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one-minute windows, each closed once every gateway is ten seconds past its end."""
    return wait_for_all_gateways(TRAFFIC_COUNTS.load(spark, data_dir))


def repair_clocks(readings: DataFrame, *, delay: timedelta = 5 * SECOND) -> DataFrame:
    """Make each gateway's timestamps monotonic by taking their running maximum."""
    timestamps = readings.select("seq", "gateway_id", "ts")
    repaired = with_running_totals(
        timestamps, ["gateway_id"], ["seq"], repaired_ts=max_of("ts")
    )
    return repaired.withColumn("watermark_ts", shifted("repaired_ts", -delay))


def monotone_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings with a monotonic per-gateway timestamp and a watermark five seconds behind."""
    return repair_clocks(TRAFFIC_COUNTS.load(spark, data_dir))


def estimate_delays(readings: DataFrame) -> DataFrame:
    """Estimate quantiles of each gateway's delivery delay using a bounded-size sketch."""
    delay = millis_between("ts", "received_at")
    quantiles = F.percentile_approx(
        delay, [p / 100 for p in _PERCENTILES], _QUANTILE_ACCURACY
    )
    return (
        readings.filter(all_not_null("ts"))
        .groupBy("gateway_id")
        .agg(
            F.count("*").alias("readings"),
            *(
                quantiles[index].alias(f"p{p}_ms")
                for index, p in enumerate(_PERCENTILES)
            ),
            F.max(delay).alias("max_delay_ms"),
        )
    )


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate delivery delay quantiles per gateway, to help tune the watermark delay."""
    return estimate_delays(TRAFFIC_COUNTS.load(spark, data_dir))
