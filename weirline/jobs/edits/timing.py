"""Analysis of late and out-of-order events in the page edit stream."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weirline.datasets import PAGE_EDITS
from weirline.functions.clock import MINUTE, SECOND, floor_time, millis_between
from weirline.functions.nulls import all_not_null
from weirline.operators.lateness import mark_overdue
from weirline.operators.running import max_of, with_running_totals

CANDIDATE_DELAYS = (0, 5, 10, 60, 300, 1800)


def compare_clocks(edits: DataFrame) -> DataFrame:
    """Compare per-minute edit counts by event time and by ingestion time."""
    minutes = F.array(floor_time("ts", MINUTE), floor_time("received_at", MINUTE))
    pair_counts_df = edits.groupBy(minutes.alias("minutes")).count()
    is_event_time = F.col("clock") == 0

    def count_edits_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    return (
        pair_counts_df.select(
            "*", F.posexplode("minutes").alias("clock", "minute_start")
        )
        .filter(all_not_null("minute_start"))
        .groupBy("minute_start")
        .agg(
            count_edits_where(is_event_time).alias("by_event_time"),
            count_edits_where(~is_event_time).alias("by_ingestion_time"),
            count_edits_where(
                is_event_time & (F.col("minutes")[0] == F.col("minutes")[1])
            ).alias("by_both"),
        )
    )


def event_vs_ingestion_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the edits that fall in each minute by event time, by ingestion time and by both."""
    return compare_clocks(PAGE_EDITS.load(spark, data_dir))


def find_edits_behind_markers(edits: DataFrame, *, marker: str) -> DataFrame:
    """Find late edits when only rows matching SQL predicate ``marker`` advance the watermark."""
    watermark = max_of(F.when(F.expr(marker), F.col("ts"))).before()
    return (
        with_running_totals(
            edits.filter(all_not_null("ts")), [], ["seq"], marker_ts=watermark
        )
        .filter(F.col("ts") < F.col("marker_ts"))
        .select(
            "seq",
            "ts",
            "marker_ts",
            millis_between("ts", "marker_ts").alias("behind_ms"),
        )
    )


def late_after_marker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return late edits, using edits with epoch millis divisible by 3 as watermark markers."""
    edits = PAGE_EDITS.load(spark, data_dir)
    return find_edits_behind_markers(edits, marker="unix_millis(ts) % 3 = 0")


def compare_watermark_delays(
    edits: DataFrame,
    *,
    seconds: Sequence[int] = CANDIDATE_DELAYS,
    size: timedelta = MINUTE,
) -> DataFrame:
    """Count the late rows each candidate watermark delay would drop, and the windows affected."""
    if min(seconds) < 0:
        raise ValueError("a watermark delay must not be negative")
    delay_seconds = {f"late_at_{delay}": delay for delay in sorted(seconds)}
    delay_intervals = {name: delay * SECOND for name, delay in delay_seconds.items()}

    def build_delay_stats(name: str) -> Column:
        late_count = F.coalesce(F.sum(name), F.lit(0))
        return F.struct(
            F.lit(delay_seconds[name]).alias("delay_seconds"),
            late_count.alias("late_rows"),
            F.coalesce(late_count / F.sum("rows"), F.lit(0.0)).alias("late_share"),
            F.count_if(F.col(name) > 0).alias("windows_hit"),
        )

    return (
        mark_overdue(edits, "seq", "ts", size, delay_intervals)
        .groupBy("window_end")
        .agg(
            F.count("*").alias("rows"),
            *(F.count_if(name).alias(name) for name in delay_seconds),
        )
        .agg(F.array(*map(build_delay_stats, delay_seconds)).alias("outcomes"))
        .select(F.inline("outcomes"))
    )


def watermark_delay_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare data loss in one-minute windows for six watermark delays from 0 to 30 minutes."""
    return compare_watermark_delays(PAGE_EDITS.load(spark, data_dir))
