"""Sessionization: group each key's events into sessions separated by an inactivity gap.

Spark's ``session_window`` sorts all rows of a key in one task. Here events are pre-aggregated into
one span per gap-sized time bucket, and the spans are merged using running totals.
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weirline.functions.clock import floor_time, shifted
from weirline.operators.running import max_of, with_running_totals
from weirline.plans.blocks import BLOCK, with_blocks

# Maps column names to aggregates that can be reapplied to partial results, such as sum or max.
Measures = Mapping[str, Callable[[str], Column]]


def aggregate_sessions(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    gap: timedelta,
    measures: Measures,
) -> DataFrame:
    """Return one row per session: the keys, ``session_start``, ``session_end`` and the measures.

    A session ends one ``gap`` after its last event; an event exactly at the end still extends it.
    """
    spans_df = label_spans(session_spans(df, keys, time_col, gap, measures), keys)
    return combine_spans(spans_df, keys, measures)


def session_spans(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    gap: timedelta,
    measures: Measures,
) -> DataFrame:
    """Build one partial session per gap-sized time bucket, whose events always share a session."""
    if gap <= timedelta(0):
        raise ValueError("the session gap must be positive")
    return (
        df.filter(F.col(time_col).isNotNull())
        .groupBy(*keys, floor_time(time_col, gap).alias("_slot"))
        .agg(
            F.min(time_col).alias("session_start"),
            shifted(F.max(time_col), gap).alias("session_end"),
            *(aggregate(name).alias(name) for name, aggregate in measures.items()),
        )
        .drop("_slot")
    )


def label_spans(spans_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``opened_at``, the start time of the session that each span belongs to."""
    order = ["session_start", "session_end"]
    blocked_df = with_blocks(spans_df, keys, order)
    with_max_end_df = with_running_totals(
        blocked_df, keys, order, _reach=max_of("session_end").before()
    )
    overlaps_previous = F.col("session_start") <= F.col("_reach")
    new_session_start = F.when(overlaps_previous, None).otherwise(
        F.col("session_start")
    )
    # Break ties between identical spans with `_reach`, the latest end among preceding spans.
    labelled_df = with_running_totals(
        with_max_end_df, keys, [*order, "_reach"], opened_at=max_of(new_session_start)
    )
    return labelled_df.drop("_reach", BLOCK)


def combine_spans(
    labelled_df: DataFrame, keys: Sequence[str], measures: Measures
) -> DataFrame:
    """Merge labelled spans into one row per session."""
    return labelled_df.groupBy(*keys, F.col("opened_at").alias("session_start")).agg(
        F.max("session_end").alias("session_end"),
        *(aggregate(name).alias(name) for name, aggregate in measures.items()),
    )
