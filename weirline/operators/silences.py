"""Detect per-key inactivity timeouts."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weirline.functions.clock import floor_div, micros, shifted


def find_expired_timers(
    df: DataFrame, keys: Sequence[str], time_col: str, timeout: timedelta
) -> DataFrame:
    """Return each key's event times (``last_seen``) with no later event by their ``deadline``.

    No timeout can occur between events in the same timeout-sized bucket, so only a bucket's last
    event and the next bucket's first are compared. This takes two aggregations and no sort.
    """
    if timeout <= timedelta(0):
        raise ValueError("the timeout must be positive")
    buckets_df = (
        df.filter(F.col(time_col).isNotNull())
        .groupBy(
            *keys, floor_div(F.unix_micros(time_col), micros(timeout)).alias("_slot")
        )
        .agg(F.min(time_col).alias("_first"), F.max(time_col).alias("_last"))
    )
    is_next_bucket = F.col("_back") == 1
    return (
        buckets_df.withColumn("_back", F.explode(F.lit([0, 1])))
        .groupBy(*keys, F.col("_slot") - F.col("_back"))
        .agg(
            F.max(F.when(~is_next_bucket, F.col("_last"))).alias("last_seen"),
            F.max(F.when(is_next_bucket, F.col("_first"))).alias("_answer"),
        )
        .withColumn("deadline", shifted("last_seen", timeout))
        .filter(F.col("last_seen").isNotNull())
        .filter(F.col("_answer").isNull() | (F.col("_answer") > F.col("deadline")))
        .select(*keys, "last_seen", "deadline")
    )
