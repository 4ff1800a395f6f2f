"""Health monitoring for sensors and gateways."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from weirline.datasets import TRAFFIC_COUNTS
from weirline.functions.clock import (
    HOUR,
    MINUTE,
    floor_div,
    floor_time,
    micros,
    shifted,
)
from weirline.functions.nulls import all_not_null
from weirline.operators.keyed_process import KeyedProcess, State
from weirline.sinks.table import Table, read_table
from weirline.sources.files import read_files
from weirline.streaming.incremental import advance_timers
from weirline.streaming.replay import replay
from weirline.streaming.run import Batch, Run
from weirline.streaming.stateful import Timer, process_stream


def chart_gateway_minutes(readings: DataFrame) -> DataFrame:
    """Count arrivals per gateway and minute, zero-filling missing minutes to expose gaps."""
    minute_no = F.pmod(
        floor_div(F.unix_micros("received_at"), micros(MINUTE)), F.lit(60)
    )
    counts_by_hour = (
        readings.groupBy(
            "gateway_id",
            floor_time("received_at", HOUR).alias("hour_start"),
            minute_no.cast("int").alias("minute_no"),
        )
        .count()
        .groupBy("gateway_id", "hour_start")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("minute_no", "count"))).alias(
                "minutes"
            )
        )
    )
    arrival_count = F.coalesce(F.try_element_at("minutes", "minute_no"), F.lit(0))
    return counts_by_hour.withColumn(
        "minute_no", F.explode(F.sequence(F.lit(0), F.lit(59)))
    ).select("gateway_id", "hour_start", "minute_no", arrival_count.alias("readings"))


def gateway_minute_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return arrival counts for every minute of a gateway's active hours; outages show as 0."""
    return chart_gateway_minutes(TRAFFIC_COUNTS.load(spark, data_dir))


def alert_on_silence(
    readings: DataFrame,
    target: str,
    run: Run,
    *,
    timeout: timedelta = MINUTE,
    small_batches: bool = False,
) -> StreamingQuery:
    """Append an alert as soon as new arrivals advance time past a sensor's inactivity timeout.

    For frequent small batches, set ``small_batches`` to keep timers in Spark's state store. Each
    sensor is then processed by a single task, and alerts are delayed by up to one second.
    """
    schema = "sensor_id bigint, last_seen timestamp, alert_at timestamp"
    table = Table.create(readings.sparkSession, target, schema)
    if small_batches:
        return run.into(_detect_sensor_timeouts(readings, timeout), table)

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        fired_timers = advance_timers(
            batch_df, batch, ["sensor_id"], "received_at", timeout
        )
        alerts = fired_timers.filter(all_not_null("sensor_id")).withColumnRenamed(
            "deadline", "alert_at"
        )
        batch.emit(alerts, table)

    return run.each_batch(readings.select("sensor_id", "received_at"), process_batch)


def _detect_sensor_timeouts(readings: DataFrame, timeout: timedelta) -> DataFrame:
    timeout_us = micros(timeout)

    def update_state(state: State, reading: tuple) -> tuple[tuple, list]:
        return (reading.seen_us,), (
            [state] if state and reading.seen_us - state[0] > timeout_us else []
        )

    process = KeyedProcess(
        update_state, state_schema="seen_us bigint", output_schema="seen_us bigint"
    )
    timer = Timer(
        due=lambda state: (state[0] + timeout_us) // 1000,
        fire=lambda state: (None, [state]),
    )
    watermarked = readings.select("sensor_id", "received_at").withWatermark(
        "received_at", "1 second"
    )
    arrivals = watermarked.withColumn("seen_us", F.unix_micros("received_at"))
    return (
        process_stream(arrivals, ["sensor_id"], ["seen_us"], process, timer)
        .filter(all_not_null("sensor_id"))
        .withColumn("last_seen", F.timestamp_micros("seen_us"))
        .withColumn("alert_at", shifted("last_seen", timeout))
    )


def keyed_timeouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert for each period of sensor inactivity longer than a minute."""
    target = replay(
        spark, data_dir, TRAFFIC_COUNTS, alert_on_silence, order=["received_at", "seq"]
    )
    return read_table(spark, target)


@dataclass(frozen=True)
class _GlobalTempViewSink:
    """A sink that refreshes ``global_temp.<name>`` from a table; must run after the table sink."""

    name: str
    path: str

    def write(self, df: DataFrame, token: str | None = None) -> None:
        read_table(df.sparkSession, self.path).createOrReplaceGlobalTempView(self.name)


def track_sensor_state(
    readings: DataFrame, target: str, run: Run, *, name: str = "sensor_state"
) -> StreamingQuery:
    """Maintain a continuously queryable table of each sensor's latest reading and running totals.

    Query the ``global_temp.<name>`` view within the application; elsewhere use ``read_table``.
    """
    state = (
        readings.filter(all_not_null("sensor_id"))
        .groupBy("sensor_id")
        .agg(
            F.max("seq").alias("last_seq"),
            F.max_by("ts", "seq").alias("last_ts"),
            F.max_by("vehicles", "seq").alias("last_vehicles"),
            F.count("*").alias("readings"),
            F.coalesce(F.sum("vehicles"), F.lit(0)).alias("vehicle_sum"),
            F.max("vehicles").alias("peak_vehicles"),
        )
    )
    view_sink = _GlobalTempViewSink(name, target)
    return run.upsert(
        state, target, ["sensor_id"], view_sink, bucket=run.by_key("sensor_id")
    )


def latest_state_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's latest reading and running totals."""
    return read_table(
        spark, replay(spark, data_dir, TRAFFIC_COUNTS, track_sensor_state)
    )


def total_watched_readings(
    spark: SparkSession, target: str, run: Run, *, folder: str, pattern: str = "*.json"
) -> StreamingQuery:
    """Ingest each new JSON file of readings once, and upsert per-gateway totals into a table.

    The folder is polled at the run's trigger interval; files not matching ``pattern`` are ignored.
    """
    readings = read_files(
        spark, folder, "json", TRAFFIC_COUNTS.schema, pattern=pattern, watch=True
    )
    totals = readings.groupBy("gateway_id").agg(
        F.count("*").alias("readings"),
        F.sum("vehicles").alias("vehicle_sum"),
        F.max("seq").alias("last_seq"),
    )
    return run.upsert(totals, target, ["gateway_id"])
