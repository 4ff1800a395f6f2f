"""Vehicle count aggregations over event-time windows."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from weirline.datasets import TRAFFIC_COUNTS
from weirline.functions.clock import MINUTE, SECOND
from weirline.functions.nulls import all_not_null
from weirline.operators.count_windows import ROW_NO, CountWindows, close_windows
from weirline.operators.eviction import keep_last, keep_near_last, keep_recent
from weirline.operators.median import median_bounds
from weirline.operators.running import row_count, with_running_totals, sum_of
from weirline.operators.windows import TimeWindows, aggregate_windows, sum_windows
from weirline.sinks.table import read_table
from weirline.streaming.history import write_window_sums
from weirline.streaming.replay import replay
from weirline.streaming.run import Run

SENSOR_WINDOW_KEYS = ("sensor_id", "window_start")


def _vehicle_sum() -> Column:
    return F.sum("vehicles").alias("vehicle_sum")


def _drop_incomplete_readings(readings: DataFrame) -> DataFrame:
    required_columns = ("sensor_id", "ts", "vehicles")
    return readings.filter(all_not_null(*required_columns)).select(
        "seq", *required_columns
    )


def with_window_start(readings: DataFrame, size: timedelta) -> DataFrame:
    return _drop_incomplete_readings(readings).withColumn(
        "window_start", TimeWindows(size).start_of("ts")
    )


def _volume_measures() -> dict[str, Column]:
    return {"readings": F.lit(1), "vehicle_sum": F.col("vehicles")}


def count_vehicles(
    readings: DataFrame,
    target: str,
    run: Run,
    *,
    size: timedelta = MINUTE,
    slide: timedelta | None = None,
    max_delay: timedelta | None = None,
) -> StreamingQuery:
    """Maintain a table of vehicle counts per sensor and event-time window."""
    valid_readings = _drop_incomplete_readings(readings).drop("seq")
    windows = TimeWindows(size, slide)
    return write_window_sums(
        valid_readings,
        target,
        run,
        ["sensor_id"],
        "ts",
        windows,
        _volume_measures(),
        max_delay=max_delay,
    )


def tumbling_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return vehicle counts per sensor over one-minute tumbling windows."""
    return read_table(spark, replay(spark, data_dir, TRAFFIC_COUNTS, count_vehicles))


def total_vehicles(
    readings: DataFrame, *, size: timedelta = MINUTE, slide: timedelta | None = None
) -> DataFrame:
    """Sum stored readings per sensor and event-time window."""
    windows = TimeWindows(size, slide)
    return sum_windows(
        _drop_incomplete_readings(readings),
        ["sensor_id"],
        "ts",
        windows,
        _volume_measures(),
    )


def sliding_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return vehicle counts per sensor over one-minute windows that slide every 30 seconds."""
    return total_vehicles(TRAFFIC_COUNTS.load(spark, data_dir), slide=30 * SECOND)


def find_extreme_readings(
    readings: DataFrame, *, size: timedelta = MINUTE
) -> DataFrame:
    """Return the vehicle sum and the min and max readings per gateway and window."""
    fields = ("vehicles", "seq", "sensor_id")
    sort_keys = {"min": F.col("vehicles"), "max": -F.col("vehicles").cast("long")}
    min_max_aggs = (
        F.min_by(F.struct(*fields), F.struct(sort_keys[stat], "seq")).alias(stat)
        for stat in sort_keys
    )
    valid_readings = readings.filter(all_not_null("vehicles"))
    aggregated = aggregate_windows(
        valid_readings,
        ["gateway_id"],
        "ts",
        TimeWindows(size),
        _vehicle_sum(),
        *min_max_aggs,
    )
    min_max_columns = (
        F.col(stat)[field].alias(f"{stat}_{field}")
        for stat in sort_keys
        for field in fields
    )
    return aggregated.select(
        "gateway_id", "window_start", "vehicle_sum", *min_max_columns
    )


def window_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sum and the earliest min and max readings per gateway and minute."""
    return find_extreme_readings(TRAFFIC_COUNTS.load(spark, data_dir))


def find_median_readings(
    readings: DataFrame, *, size: timedelta = 10 * MINUTE
) -> DataFrame:
    """Return the exact median per gateway and window, which is robust to faulty readings."""
    timestamped = readings.filter(all_not_null("ts"))
    windowed = timestamped.withColumn("window_start", TimeWindows(size).start_of("ts"))
    return median_bounds(windowed, ["gateway_id", "window_start"], "vehicles").select(
        "gateway_id",
        "window_start",
        F.col("size").alias("readings"),
        ((F.col("lower").cast("long") + F.col("upper")) / 2).alias("median_vehicles"),
        F.col("above").alias("above_median"),
    )


def window_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact median and count of readings above it per gateway and ten-minute window."""
    return find_median_readings(TRAFFIC_COUNTS.load(spark, data_dir))


def report_early_sums(
    readings: DataFrame, *, size: timedelta = 10 * MINUTE, every: int = 3
) -> DataFrame:
    """Emit partial sums each time a sensor's time window receives another ``every`` readings."""
    aggs = {ROW_NO: row_count(), "so_far": sum_of("vehicles")}
    return close_windows(
        with_running_totals(
            with_window_start(readings, size), SENSOR_WINDOW_KEYS, ["seq"], **aggs
        ),
        SENSOR_WINDOW_KEYS,
        CountWindows(every),
        F.max("seq").alias("seq"),
        F.max_by("so_far", "seq").alias("sum_so_far"),
        F.sum("vehicles").alias("sum_since_last"),
    ).withColumnRenamed("window_no", "report_no")


def report_every_n_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cumulative and incremental sums at every third reading of a ten-minute window."""
    return report_early_sums(TRAFFIC_COUNTS.load(spark, data_dir))


def sum_last_arrivals(
    readings: DataFrame, *, size: timedelta = 5 * MINUTE, count: int = 4
) -> DataFrame:
    """Sum the last ``count`` readings to arrive in each sensor's window."""
    return keep_last(
        with_window_start(readings, size),
        SENSOR_WINDOW_KEYS,
        ["seq"],
        count,
        _vehicle_sum(),
    )


def window_keep_last_n(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the last four readings to arrive per sensor and five-minute window."""
    return sum_last_arrivals(TRAFFIC_COUNTS.load(spark, data_dir))


def sum_newest_readings(
    readings: DataFrame, *, size: timedelta = 5 * MINUTE, within: timedelta = MINUTE
) -> DataFrame:
    """Sum the readings in the ``within`` interval up to each sensor window's latest event time."""
    windowed = with_window_start(readings, size)
    sums = keep_recent(
        windowed, SENSOR_WINDOW_KEYS, ["seq"], "ts", within, _vehicle_sum()
    )
    return sums.withColumnRenamed("newest", "newest_ts")


def window_keep_recent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum readings within a minute of the latest event time per sensor and five-minute window."""
    return sum_newest_readings(TRAFFIC_COUNTS.load(spark, data_dir))


def sum_readings_near_last(
    readings: DataFrame, *, size: timedelta = 5 * MINUTE, distance: int = 5
) -> DataFrame:
    """Sum readings that differ by less than ``distance`` from the last in each sensor's window."""
    windowed = with_window_start(readings, size)
    vehicles = F.col("vehicles").cast("long")
    sums = keep_near_last(
        windowed, SENSOR_WINDOW_KEYS, ["seq"], vehicles, distance, _vehicle_sum()
    )
    last_vehicles = F.col("last_value").cast("int").alias("last_vehicles")
    return sums.select(
        *SENSOR_WINDOW_KEYS, last_vehicles, "kept", "evicted", "vehicle_sum"
    )


def window_keep_near_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum readings less than 5 away from the last to arrive, per sensor and five-minute window."""
    return sum_readings_near_last(TRAFFIC_COUNTS.load(spark, data_dir))
