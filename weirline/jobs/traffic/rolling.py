"""Running aggregates per sensor, backfilled from history and then updated from the live stream.

Each sensor's history is aggregated into a single state row, which is added to the next micro-batch
as a reading that sorts before all others.
"""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from weirline.datasets import TRAFFIC_COUNTS
from weirline.jobs.traffic.readings import filter_valid_readings
from weirline.operators.blending import blending
from weirline.operators.keyed_process import fold_keyed, process_keyed
from weirline.operators.ranking import last_per_key
from weirline.operators.running import (
    last_of,
    max_of,
    min_of,
    with_running_totals,
    sum_of,
)
from weirline.plans.blocks import BLOCK, with_blocks
from weirline.plans.lineage import cached_on_disk
from weirline.sinks.table import Table, read_table
from weirline.streaming.replay import replay
from weirline.streaming.run import Batch, Run

LIVE_START_TIME = datetime(2024, 5, 17, 23, tzinfo=timezone.utc)

_SENSOR_KEY = ["sensor_id"]
_ORDER_COLUMNS = ["is_live", "seq"]
_RUNNING_AGGREGATES = {"vehicle_sum": sum_of, "low": min_of, "high": max_of}
_SMOOTHING_PROCESS = blending("amount")
_SCHEMA = (
    "seq bigint, sensor_id bigint, vehicle_sum bigint, min_vehicles int, min_seq bigint, "
    "min_ts timestamp, max_vehicles int, max_seq bigint, max_ts timestamp, blended bigint"
)


def follow_sensors(
    readings: DataFrame, target: str, run: Run, *, history: DataFrame
) -> StreamingQuery:
    """For each reading, append its sensor's running sum, min and max readings and smoothed value.

    State is initialized from ``history``, which is read once, in the first batch. Ties for the
    min or max go to the earlier reading.
    """
    table = Table.create(readings.sparkSession, target, _SCHEMA)

    def update_aggregates(
        batch_df: DataFrame, batch: Batch, state_df: DataFrame
    ) -> None:
        combined = batch.keep(
            batch_df.unionByName(state_df.withColumn("is_live", F.lit(False)))
        )
        blocked = with_blocks(combined, _SENSOR_KEY, _ORDER_COLUMNS)
        aggs = {name: agg_fn(name) for name, agg_fn in _RUNNING_AGGREGATES.items()}
        smoothed = process_keyed(
            blocked.drop(*aggs), _SENSOR_KEY, _ORDER_COLUMNS, _SMOOTHING_PROCESS
        )
        running_totals = with_running_totals(
            blocked,
            _SENSOR_KEY,
            _ORDER_COLUMNS,
            **aggs,
            last_seq=last_of("seq").overall(),
        )
        metrics = batch.keep(
            running_totals.join(smoothed, ["seq", *_SENSOR_KEY]).drop(
                BLOCK, "amount", "first_seq"
            )
        )
        # Several rows may share a sensor's last seq, so deduplicate to one state row per sensor.
        latest = metrics.filter(F.col("seq") == F.col("last_seq"))
        next_state = last_per_key(latest, _SENSOR_KEY, _ORDER_COLUMNS).withColumn(
            "amount", F.col("blended")
        )
        batch.carry(next_state.select(*batch_df.columns))
        min_max_columns = {
            f"{prefix}_{field}": F.col(struct_name)[field]
            for prefix, struct_name in (("min", "low"), ("max", "high"))
            for field in ("vehicles", "seq", "ts")
        }
        batch.emit(metrics.filter("is_live").withColumns(min_max_columns), table)

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        if batch.number:
            return update_aggregates(batch_df, batch, batch.carried(batch_df.schema))
        # Aggregating the history takes several passes, so cache the columns they need.
        with cached_on_disk(
            filter_valid_readings(history).select(*_SENSOR_KEY, "seq", "ts", "vehicles")
        ) as history_df:
            update_aggregates(
                batch_df, batch, _aggregate_increments(_to_increments(history_df))
            )

    return run.each_batch(_to_increments(readings), process_batch)


def _to_increments(readings: DataFrame) -> DataFrame:
    vehicles = F.col("vehicles").cast("long")
    return filter_valid_readings(readings).select(
        "sensor_id",
        "seq",
        F.lit(True).alias("is_live"),
        vehicles.alias("amount"),
        vehicles.alias("vehicle_sum"),
        F.struct("vehicles", "seq", "ts").alias("low"),
        F.struct(
            "vehicles", F.bitwise_not("seq").alias("earliness"), "seq", "ts"
        ).alias("high"),
    )


def _aggregate_increments(steps: DataFrame) -> DataFrame:
    aggs = (
        agg_fn(name).grouped(_ORDER_COLUMNS).alias(name)
        for name, agg_fn in _RUNNING_AGGREGATES.items()
    )
    smoothed = fold_keyed(
        steps.drop(*_RUNNING_AGGREGATES), _SENSOR_KEY, ["seq"], _SMOOTHING_PROCESS
    )
    aggregated = steps.groupBy(*_SENSOR_KEY).agg(*aggs)
    return aggregated.join(smoothed.toDF(*_SENSOR_KEY, "seq", "amount"), _SENSOR_KEY)


def rolling_stream_after_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return running aggregates for readings from 23:00 on, backfilled from all earlier ones."""
    readings = filter_valid_readings(TRAFFIC_COUNTS.load(spark, data_dir))
    (first_live_seq,) = (
        readings.filter(F.col("received_at") >= LIVE_START_TIME)
        .agg(F.min("seq"))
        .first()
    )
    is_live = F.lit(False) if first_live_seq is None else F.col("seq") >= first_live_seq

    def start_job(stream: DataFrame, target: str, run: Run) -> StreamingQuery:
        return follow_sensors(
            stream.filter(is_live), target, run, history=readings.filter(~is_live)
        )

    return read_table(
        spark, replay(spark, data_dir, TRAFFIC_COUNTS, start_job, order=["seq"])
    )
