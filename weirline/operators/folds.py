"""Order-dependent folds that have a closed form and so need no Python UDFs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weirline.operators.running import last_of, row_count, with_running_totals
from weirline.plans.blocks import BLOCK, with_blocks


def floored_balance(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], change_col: str
) -> DataFrame:
    """Accumulate changes into a balance that starts at zero and never goes negative.

    Returns, per key, the number of ``changes``, the ``final`` balance and its ``peak``. The balance
    is the running sum minus that sum's running minimum (including zero), so each block can be
    summarized by four values without knowing its starting balance.
    """
    block_window = Window.partitionBy(*keys, BLOCK).orderBy(*order)
    running_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    block_stats_df = (
        with_blocks(df, keys, order)
        .withColumn("_level", F.sum(change_col).over(running_window))
        .withColumn("_climb", F.col("_level") - F.min("_level").over(running_window))
        .groupBy(*keys, BLOCK)
        .agg(
            F.count(change_col).alias("_changes"),
            F.sum(change_col).alias("_net"),
            F.min("_level").alias("_low"),
            F.max("_level").alias("_high"),
            F.max("_climb").alias("_climb"),
        )
    )
    preceding = (
        Window.partitionBy(*keys)
        .orderBy(BLOCK)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    base, zero = F.col("_base"), F.lit(0)
    low = base + F.col("_low")
    high = base + F.col("_high")
    return (
        block_stats_df.withColumn(
            "_base", F.coalesce(F.sum("_net").over(preceding), zero)
        )
        .withColumn("_floor", F.least(F.min(low).over(preceding), zero))
        .groupBy(*keys)
        .agg(
            F.sum("_changes").alias("changes"),
            (F.sum("_net") - F.least(F.min(low), zero)).alias("final"),
            F.max(F.greatest(high - F.col("_floor"), "_climb")).alias("peak"),
        )
    )


def value_periods(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    time_col: str,
    value_col: str,
) -> DataFrame:
    """Collapse each run of consecutive equal values into one validity period.

    Returns the keys, a 1-based ``period_no``, the value, the ``previous`` period's value,
    ``valid_from``, ``valid_to`` (null for a key's last period) and the run's ``length`` in rows.
    """
    blocked_df = with_blocks(df, keys, order)
    numbered_df = with_running_totals(
        blocked_df,
        keys,
        order,
        _row_no=row_count(),
        _size=row_count().overall(),
        _before=last_of(F.struct(value_col)).before(),
    )
    is_start = ~F.struct(value_col).eqNullSafe(F.col("_before"))
    is_last = F.col("_row_no") == F.col("_size")
    start_row = F.struct(
        "_row_no",
        value_col,
        F.col("_before")[value_col].alias("previous"),
        F.col(time_col).alias("valid_from"),
    )
    boundaries_df = with_running_totals(
        numbered_df.filter(is_start | is_last).withColumn(
            "_opening", F.when(is_start, start_row)
        ),
        keys,
        order,
        _border_no=row_count(),
        _earlier=last_of("_opening").before(),
    )

    def build_period(
        period_no: Column, start: Column, valid_to: Column, next_row_no: Column
    ) -> Column:
        return F.struct(
            period_no.alias("period_no"),
            *(
                start[name].alias(name)
                for name in (value_col, "previous", "valid_from")
            ),
            valid_to.alias("valid_to"),
            (next_row_no - start["_row_no"]).alias("length"),
        )

    # A row that starts a period emits the previous period; a key's last row emits the open one.
    boundary_no = F.col("_border_no")
    previous_start = F.col("_earlier")
    closed_period = build_period(
        boundary_no - 1, previous_start, F.col(time_col), F.col("_row_no")
    )
    open_period = build_period(
        F.when(is_start, boundary_no).otherwise(boundary_no - 1),
        F.coalesce("_opening", previous_start),
        F.lit(None).cast(df.schema[time_col].dataType),
        F.col("_size") + 1,
    )
    periods = F.array(
        F.when(is_start & previous_start.isNotNull(), closed_period),
        F.when(is_last, open_period),
    )
    return boundaries_df.select(*keys, F.inline(periods)).filter(
        F.col("period_no").isNotNull()
    )
