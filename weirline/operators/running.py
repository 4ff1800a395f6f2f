"""Per-key running totals that stay parallel with skewed keys or a single global key.

Skewed keys are split into consecutive blocks. Each block is aggregated with a regular window
function, and the result is merged with the totals of the key's other blocks.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weirline.plans.blocks import BLOCK, sample_of, with_blocks
from weirline.plans.lookup import broadcast_unless_wide

_PREVIOUS_ROW = -1


@dataclass(frozen=True, eq=False)
class Total:
    """An aggregate of ``value`` that ignores nulls and supports partial aggregation.

    ``aggregate`` must return the same result over partial totals as over the underlying rows, and
    ``merge`` combines an earlier total with a later one. By default the window frame covers the
    key's rows up to and including the current row.
    """

    value: Column
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]
    by_position: Callable[[Column, Column], Column] | None = None
    reach: int = Window.currentRow

    def before(self) -> "Total":
        """Exclude the current row from the frame; the total is null for a key's first row."""
        return replace(self, reach=_PREVIOUS_ROW)

    def overall(self) -> "Total":
        """Extend the frame to all of the key's rows, including following ones."""
        return replace(self, reach=Window.unboundedFollowing)

    def grouped(self, order: Sequence[str]) -> Column:
        """Return the total as a ``groupBy`` aggregate that does not rely on input row order."""
        if self.by_position is None:
            return self.aggregate(self.value)
        return self.by_position(
            self.value, F.when(self.value.isNotNull(), F.struct(*order))
        )


def _column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def row_count() -> Total:
    return sum_of(F.lit(1))


def sum_of(value: Column | str) -> Total:
    return Total(
        _column(value), F.sum, lambda old, new: F.coalesce(old + new, old, new)
    )


def min_of(value: Column | str) -> Total:
    return Total(_column(value), F.min, F.least)


def max_of(value: Column | str) -> Total:
    return Total(_column(value), F.max, F.greatest)


def first_of(value: Column | str) -> Total:
    return Total(
        _column(value), lambda values: F.first(values, True), F.coalesce, F.min_by
    )


def last_of(value: Column | str) -> Total:
    def merge_last(old: Column, new: Column) -> Column:
        return F.coalesce(new, old)

    return Total(
        _column(value), lambda values: F.last(values, True), merge_last, F.max_by
    )


def with_running_totals(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], /, **totals: Total
) -> DataFrame:
    """Add one column per total. ``order`` must be unique within a key; null keys form one group.

    Existing block assignments for these keys and this order are reused, so consecutive calls
    share one shuffle.
    """
    if BLOCK not in df.columns:
        return with_running_totals(
            with_blocks(df, keys, order), keys, order, **totals
        ).drop(BLOCK)
    block_window = Window.partitionBy(*keys, BLOCK).orderBy(*order)
    partial_df = df.withColumns(
        {
            name: total.aggregate(total.value).over(
                block_window.rowsBetween(Window.unboundedPreceding, total.reach)
            )
            for name, total in totals.items()
        }
    )
    # One row per block of a skewed key: at most 2 * MAX_BOUNDARIES, regardless of input size.
    cross_block_df = broadcast_unless_wide(
        _totals_across_blocks(df, keys, order, totals)
    )
    join_condition = [
        F.col(name).eqNullSafe(F.col(f"_across_{name}")) for name in (*keys, BLOCK)
    ]

    def merge_total(name: str) -> Column:
        total = totals[name]
        combine = (
            F.coalesce if total.reach == Window.unboundedFollowing else total.merge
        )
        return combine(F.col(f"_across_{name}"), F.col(name)).alias(name)

    return partial_df.join(cross_block_df, join_condition, "left").select(
        *(merge_total(name) if name in totals else name for name in partial_df.columns)
    )


def with_distinct_running_totals(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], /, **totals: Total
) -> DataFrame:
    """Deduplicate rows and add running totals, without an extra shuffle to detect skewed keys."""
    blocked_df = with_blocks(
        df.distinct(), keys, order, sample_of(df, [*keys, *order]).distinct()
    )
    return with_running_totals(blocked_df, keys, order, **totals).drop(BLOCK)


def _totals_across_blocks(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], totals: dict[str, Total]
) -> DataFrame:
    """For each block of a skewed key, aggregate its preceding blocks (all for overall totals)."""
    key_window = Window.partitionBy(*keys).orderBy(BLOCK)

    def aggregate_blocks(name: str, total: Total) -> Column:
        frame_end = (
            total.reach if total.reach == Window.unboundedFollowing else _PREVIOUS_ROW
        )
        frame = key_window.rowsBetween(Window.unboundedPreceding, frame_end)
        return total.aggregate(F.col(name)).over(frame).alias(f"_across_{name}")

    return (
        df.filter(F.col(BLOCK) > 0)
        .groupBy(*keys, BLOCK)
        .agg(*(total.grouped(order).alias(name) for name, total in totals.items()))
        .select(
            *(F.col(name).alias(f"_across_{name}") for name in (*keys, BLOCK)),
            *(aggregate_blocks(name, total) for name, total in totals.items()),
        )
    )
