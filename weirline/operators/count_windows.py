"""Count-based windows and periodic reports, sized by row count instead of time."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from weirline.functions.clock import floor_div
from weirline.operators.running import Total, row_count, with_running_totals

ROW_NO = "_row_no"

CHUNK_ROWS = 8192


@dataclass(frozen=True)
class CountWindows:
    """Windows over the last ``size`` rows; one closes every ``slide`` (or ``size``) rows."""

    size: int
    slide: int | None = None

    def __post_init__(self):
        if min(self.size, self.step) < 1:
            raise ValueError("window size and slide must be positive")

    @property
    def step(self) -> int:
        return self.size if self.slide is None else self.slide


def aggregate_count_windows(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    windows: CountWindows,
    *aggregates: Column,
) -> DataFrame:
    """Return one row per closed window: the keys, a 1-based ``window_no`` and the aggregates.

    Rows after a key's last closed window are excluded. ``keys`` may be empty.
    """
    numbered_df = with_running_totals(df, keys, order, **{ROW_NO: row_count()})
    return close_windows(numbered_df, keys, windows, *aggregates)


def close_windows(
    numbered_df: DataFrame,
    keys: Sequence[str],
    windows: CountWindows,
    *aggregates: Column,
    closed_by: Column | bool = True,
) -> DataFrame:
    """Aggregate windows by ``ROW_NO``, keeping those whose closing row satisfies ``closed_by``."""
    row_no = F.col(ROW_NO)
    first = floor_div(row_no + (windows.step - 1), windows.step)
    last = floor_div(row_no + (windows.size - 1), windows.step)
    if windows.size == windows.step:
        window_no = first
    else:
        window_no = F.explode(F.when(first <= last, F.sequence(first, last)))
    is_closing_row = (row_no == F.col("window_no") * windows.step) & closed_by
    return (
        numbered_df.withColumn("window_no", window_no)
        .groupBy(*keys, "window_no")
        .agg(F.bool_or(is_closing_row).alias("_closed"), *aggregates)
        .filter("_closed")
        .drop("_closed")
    )


def with_trailing_window_columns(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    reach: int,
    columns: Callable[[WindowSpec], dict[str, Column]],
) -> DataFrame:
    """Add window columns, such as lags or moving averages, that look at most ``reach`` rows back.

    Each key is evaluated in overlapping chunks that also include the preceding ``reach`` rows.
    """
    numbered_df = with_running_totals(df, keys, order, **{ROW_NO: row_count()})
    primary_chunk = floor_div(F.col(ROW_NO), CHUNK_ROWS)
    chunks = F.sequence(primary_chunk, floor_div(F.col(ROW_NO) + reach, CHUNK_ROWS))
    return (
        numbered_df.withColumn("_chunk", F.explode(chunks))
        .withColumns(columns(Window.partitionBy(*keys, "_chunk").orderBy(ROW_NO)))
        .filter(F.col("_chunk") == primary_chunk)
        .drop("_chunk", ROW_NO)
    )


def report_every(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    interval: int,
    /,
    **totals: Total,
) -> DataFrame:
    """Return every ``interval``-th row per key, with a 1-based ``report_no`` and running totals."""
    if interval < 1:
        raise ValueError("the number of rows between reports must be positive")
    return (
        with_running_totals(df, keys, order, **totals, **{ROW_NO: row_count()})
        .filter(F.col(ROW_NO) % interval == 0)
        .withColumn("report_no", floor_div(F.col(ROW_NO), interval))
        .drop(ROW_NO)
    )
