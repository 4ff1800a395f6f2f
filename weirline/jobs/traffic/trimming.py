"""Early results from time windows with a count trigger and count-based eviction."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from weirline.datasets import TRAFFIC_COUNTS
from weirline.functions.clock import MINUTE
from weirline.jobs.traffic.volumes import SENSOR_WINDOW_KEYS, with_window_start
from weirline.operators.count_windows import ROW_NO, CountWindows, close_windows
from weirline.operators.running import first_of, sum_of
from weirline.sinks.table import Table, read_table
from weirline.streaming.incremental import assign_row_numbers, get_rows_to_retain
from weirline.streaming.replay import replay
from weirline.streaming.run import IS_NEW, Batch, Run

_WINDOWED_SCHEMA = "seq bigint, sensor_id bigint, window_start timestamp"
_REPORT_SCHEMA = f"{_WINDOWED_SCHEMA}, report_no bigint, readings bigint, vehicle_sum bigint, sum_so_far bigint"
_RETAINED_SCHEMA = (
    f"{_WINDOWED_SCHEMA}, vehicles int, {ROW_NO} bigint, sum_so_far bigint"
)


def report_from_open_windows(
    readings: DataFrame,
    target: str,
    run: Run,
    *,
    size: timedelta = 10 * MINUTE,
    every: int = 3,
    keep: int = 4,
    trim_first: bool = False,
) -> StreamingQuery:
    """Append a report each time a sensor's window receives another ``every`` readings.

    Each trigger evicts all but the last ``keep`` readings to arrive. Eviction runs after the sum,
    or before it if ``trim_first`` is set. Windows never close, so late readings are included.
    """
    if keep < 1:
        raise ValueError("a window must keep at least one reading")
    spark = readings.sparkSession
    bucket = run.by_time("window_start")
    report_table = Table.create(spark, target, _REPORT_SCHEMA)
    state_table = Table.create(
        spark, f"{run.checkpoint}/held", _RETAINED_SCHEMA, keys=["seq"], bucket=bucket
    )
    # When eviction runs after the sum, a report covers the retained rows plus all new arrivals.
    count_windows = CountWindows(keep if trim_first else keep + every, every)
    evicted_sum = first_of(F.col("sum_so_far") - F.col("vehicles"))
    aggs = {"evicted": evicted_sum, "since": sum_of("vehicles")}

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        state_df = state_table.read(state_table.touched_by(batch_df), batch.token)
        running_sum = F.coalesce("evicted", F.lit(0)) + F.col("since")
        numbered = assign_row_numbers(
            batch_df, state_df, SENSOR_WINDOW_KEYS, ["seq"], **aggs
        )
        numbered = batch.keep(numbered.withColumn("sum_so_far", running_sum))
        state_table.replace(
            get_rows_to_retain(numbered, SENSOR_WINDOW_KEYS, count_windows),
            batch.token,
            buckets=(),
        )
        reports = close_windows(
            numbered,
            SENSOR_WINDOW_KEYS,
            count_windows,
            *(F.max_by(name, ROW_NO).alias(name) for name in ("seq", "sum_so_far")),
            F.count("*").alias("readings"),
            F.sum("vehicles").alias("vehicle_sum"),
            closed_by=F.col(IS_NEW),
        )
        batch.emit(reports.withColumnRenamed("window_no", "report_no"), report_table)

    return run.each_batch(with_window_start(readings, size).drop("ts"), process_batch)


def report_then_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each ten-minute window at every third reading, then evict all but its last four."""
    target = replay(
        spark, data_dir, TRAFFIC_COUNTS, report_from_open_windows, order=["seq"]
    )
    return read_table(spark, target)
