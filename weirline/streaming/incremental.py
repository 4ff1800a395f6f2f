"""Order-dependent operators that maintain state across micro-batches.

Spark's built-in keyed state sends all of a key's rows to one task, in no particular order. These
functions run the batch operator on each micro-batch instead, so skewed keys are still split across
tasks, and persist a small state table in the checkpoint. Call one of them inside
``Run.each_batch``. Batches are processed in arrival order, and rows within a batch in the
given sort order.
"""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weirline.functions.clock import shifted
from weirline.operators.count_windows import ROW_NO, CountWindows, close_windows
from weirline.operators.keyed_process import (
    KeyedProcess,
    emitted_rows,
    final_states,
    trace_process,
)
from weirline.operators.lateness import (
    TOO_LATE,
    LatenessPolicy,
    classify_lateness,
    classify_with_watermarks,
)
from weirline.operators.ranking import top_per_group
from weirline.operators.running import Total, min_of, row_count, with_running_totals
from weirline.operators.silences import find_expired_timers
from weirline.sinks import Sink
from weirline.sources.files import number_lines
from weirline.streaming.run import IS_NEW, Batch


def update_running_totals(
    df: DataFrame,
    batch: Batch,
    keys: Sequence[str],
    order: Sequence[str],
    /,
    **totals: Total,
) -> DataFrame:
    """Add stream-wide running totals to this batch's rows. State holds one row per key."""
    new_df = df.withColumns(
        {IS_NEW: F.lit(True), **{name: total.value for name, total in totals.items()}}
    )
    totals = {name: replace(total, value=F.col(name)) for name, total in totals.items()}
    # State rows have nulls in the ordering columns, so they sort before the batch's rows.
    order = [*order, IS_NEW]
    agg_exprs = [total.grouped(order).alias(name) for name, total in totals.items()]
    state_df = batch.carried(new_df.groupBy(*keys).agg(*agg_exprs).schema)
    combined_df = new_df.unionByName(state_df, allowMissingColumns=True)
    batch.carry(combined_df.groupBy(*keys).agg(*agg_exprs))
    return (
        with_running_totals(combined_df, keys, order, **totals)
        .filter(IS_NEW)
        .drop(IS_NEW)
    )


def update_count_windows(
    df: DataFrame,
    batch: Batch,
    keys: Sequence[str],
    order: Sequence[str],
    windows: CountWindows,
    *aggregates: Column,
) -> DataFrame:
    """Return the count windows that close in this batch. State holds each key's latest rows."""
    state_df = batch.carried(df.withColumn(ROW_NO, F.lit(0).cast("long")).schema)
    numbered_df = batch.keep(assign_row_numbers(df, state_df, keys, order))
    batch.carry(
        get_rows_to_retain(numbered_df, keys, windows).select(*state_df.columns)
    )
    return close_windows(
        numbered_df, keys, windows, *aggregates, closed_by=F.col(IS_NEW)
    )


def assign_row_numbers(
    df: DataFrame,
    state: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    /,
    **totals: Total,
) -> DataFrame:
    """Union ``state`` with the new rows, flagged ``IS_NEW``, continuing each key's ``ROW_NO``."""
    sort_cols = {f"_place_{name}": F.col(name) for name in order}
    new_df = df.withColumns({**sort_cols, IS_NEW: F.lit(True)})
    combined_df = new_df.unionByName(state, allowMissingColumns=True)
    counts = {"_seen": row_count(), "_from": min_of(ROW_NO)}
    counted_df = with_running_totals(
        combined_df, keys, [*sort_cols, IS_NEW, ROW_NO], **counts, **totals
    )
    row_no = F.coalesce("_from", F.lit(1)) + F.col("_seen") - 1
    return counted_df.withColumn(ROW_NO, row_no).drop(*sort_cols, *counts)


def get_rows_to_retain(
    df: DataFrame, keys: Sequence[str], windows: CountWindows
) -> DataFrame:
    """Return the latest rows per key that a window still to be closed may need."""
    return top_per_group(df, keys, [F.desc(ROW_NO)], max(windows.size - 1, 1))


def assign_line_numbers(lines_df: DataFrame, batch: Batch) -> DataFrame:
    """Add a stream-wide ``line_no`` to plain text lines, unless the column already exists."""
    if "line_no" in lines_df.columns:
        return lines_df
    numbered_df = batch.keep(number_lines(lines_df))
    (offset,) = batch.carried(
        numbered_df.select("line_no").schema, "lines-"
    ).first() or (0,)
    renumbered_df = numbered_df.withColumn("line_no", F.col("line_no") + offset)
    last_line_no = F.coalesce(F.max("line_no"), F.lit(offset))
    batch.carry(renumbered_df.agg(last_line_no.alias("line_no")), "lines-")
    return renumbered_df


def process_stateful_batch(
    df: DataFrame,
    batch: Batch,
    keys: Sequence[str],
    order: Sequence[str],
    process: KeyedProcess,
) -> DataFrame:
    """Run the state machine on this batch, save its per-key state and return the emitted rows."""
    template_df = df.select(
        *keys, F.from_json(F.lit("{}"), process.state_schema).alias("_state")
    )
    trace = batch.keep(
        trace_process(df, keys, order, process, batch.carried(template_df.schema))
    )
    batch.carry(final_states(trace, keys))
    return emitted_rows(trace, keys)


def advance_timers(
    df: DataFrame, batch: Batch, keys: Sequence[str], time_col: str, timeout: timedelta
) -> DataFrame:
    """Return the timers that expired before the latest event time. State holds pending timers."""
    events_df = df.select(*keys, time_col)
    timers_df = batch.keep(
        find_expired_timers(
            events_df.unionByName(batch.carried(events_df.schema)),
            keys,
            time_col,
            timeout,
        )
    )
    # No later event cancels the latest row's timer, so it stays pending and preserves the maximum
    # event time across batches.
    max_event_time = evaluate_time_aggregate(timers_df, F.max("last_seen"))
    pending_df = timers_df.filter(F.col("deadline") >= max_event_time)
    batch.carry(pending_df.select(*keys, F.col("last_seen").alias(time_col)))
    return timers_df.filter(F.col("deadline") < max_event_time)


def update_windows_with_lateness(
    df: DataFrame,
    batch: Batch,
    keys: Sequence[str],
    arrival_col: str,
    time_col: str,
    policy: LatenessPolicy,
    amounts: Mapping[str, Column],
    late_sink: Sink | None = None,
) -> DataFrame:
    """Sum ``amounts``, which may reference ``verdict``, per key and window under a lateness policy.

    Return totals for the windows that were open during the batch, flagging whether each has
    ``changed`` or become ``final``. Rows too late for their window are written to ``late_sink``.
    State holds the non-final totals, along with the latest event time.
    """
    group_cols = [*keys, "window_start"]
    input_cols = [
        *group_cols,
        *(amount.alias(name) for name, amount in amounts.items()),
        time_col,
    ]
    agg_exprs = [
        *(F.sum(name).alias(name) for name in amounts),
        F.max(time_col).alias(time_col),
    ]
    template_df = df.withColumns(
        {"window_start": F.col(time_col), "verdict": F.lit(TOO_LATE)}
    )
    state_df = batch.carried(
        template_df.select(*input_cols).groupBy(*group_cols).agg(*agg_exprs).schema
    )
    prev_max_time = (
        evaluate_time_aggregate(state_df, F.max(time_col)) if batch.number else None
    )

    if late_sink:
        classified_df = batch.keep(
            classify_with_watermarks(df, arrival_col, time_col, policy, prev_max_time)
        )
        batch.emit(classified_df.filter(F.col("verdict") == TOO_LATE), late_sink)
    else:
        classified_df = classify_lateness(
            df, arrival_col, time_col, policy, prev_max_time
        )
    totals_df = batch.keep(
        classified_df.filter(F.col("verdict") != TOO_LATE)
        .select(*input_cols, F.lit(True).alias(IS_NEW))
        .unionByName(state_df, allowMissingColumns=True)
        .groupBy(*group_cols)
        .agg(*agg_exprs, F.max(IS_NEW).alias(IS_NEW))
    )
    expires_at = shifted("window_start", policy.size + policy.allowed + policy.delay)
    is_final = expires_at <= evaluate_time_aggregate(totals_df, F.max(time_col))
    batch.carry(totals_df.filter(~is_final).drop(IS_NEW))
    return totals_df.withColumns(
        {"changed": F.isnotnull(IS_NEW), "final": is_final}
    ).drop(IS_NEW, time_col)


def evaluate_time_aggregate(df: DataFrame, time_aggregate: Column) -> Column:
    """Eagerly evaluate a timestamp aggregate to a literal, so filters on it can be pushed down."""
    (epoch_micros,) = df.agg(F.unix_micros(time_aggregate)).first()
    return F.timestamp_micros(F.lit(epoch_micros).cast("long"))
