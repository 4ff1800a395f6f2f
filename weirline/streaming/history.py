"""Streaming operators that accept arbitrarily late data.

Without a watermark, Spark's state store would have to retain every window and key indefinitely.
Instead, each micro-batch reads and merges with only the affected partitions of the output table.
"""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from weirline.functions.clock import micros
from weirline.functions.nulls import all_not_null
from weirline.operators.joins import join_in_windows
from weirline.operators.ranking import first_per_key, last_per_key
from weirline.operators.sessions import (
    Measures,
    combine_spans,
    label_spans,
    session_spans,
)
from weirline.operators.windows import TimeWindows, assign_windows, sum_windows
from weirline.plans.tiles import tiled_join
from weirline.sinks import Sink
from weirline.sinks.table import Buckets, Table
from weirline.streaming.run import IS_NEW, Batch, Run


def recall(table: Table, batch: Batch, df: DataFrame) -> DataFrame:
    """Read the table buckets that ``df`` maps to, as they were before this batch."""
    return table.read(table.touched_by(df), before=batch.token)


def filter_new_keys(
    table: Table, batch: Batch, df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Drop rows whose keys earlier batches wrote to the table. Equal keys must share a bucket."""
    if not table.buckets():
        return df
    cached_df = batch.keep(df)
    return cached_df.join(recall(table, batch, cached_df), list(keys), "left_anti")


def upsert_latest(
    table: Table,
    batch: Batch,
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
) -> None:
    """Rewrite the affected buckets, keeping the latest row per key by ``order_cols``."""
    combined_df = df.select(*table.schema.names).union(recall(table, batch, df))
    table.replace(last_per_key(combined_df, keys, order_cols), batch.token, buckets=())


def _validate_same_checkpoint(table: Table, batch: Batch) -> None:
    """Raise if the table holds totals from another checkpoint, to prevent double counting."""
    if (
        batch.number == 0
        and table.buckets()
        and not table.read(before=batch.token).isEmpty()
    ):
        raise ValueError(
            f"a new checkpoint would count the rows in {table.path} a second time"
        )


def write_window_sums(
    stream: DataFrame,
    target: str,
    run: Run,
    keys: Sequence[str],
    time_col: str,
    windows: TimeWindows,
    amounts: Mapping[str, Column],
    *,
    max_delay: timedelta | None = None,
    also: Sequence[Sink] = (),
) -> StreamingQuery:
    """Upsert ``sum_windows`` results into a table and emit the updated sums to the ``also`` sinks.

    With ``max_delay``, rows behind the watermark are dropped and open windows are kept in Spark's
    state store, which suits frequent small batches.
    """
    window_keys = [*keys, "window_start"]
    bucket = run.by_time("window_start")
    sums = sum_windows(stream, keys, time_col, windows, amounts, max_delay)
    if max_delay is not None:
        return run.upsert(sums, target, window_keys, *also, bucket=bucket)
    table = Table.create(
        stream.sparkSession, target, sums.schema, keys=window_keys, bucket=bucket
    )

    def merge_with_existing(new_totals: DataFrame, batch: Batch) -> DataFrame:
        return (
            new_totals.unionByName(
                recall(table, batch, new_totals), allowMissingColumns=True
            )
            .groupBy(*window_keys, "window_end")
            .agg(
                *(F.sum(name).alias(name) for name in amounts),
                F.max(IS_NEW).alias(IS_NEW),
            )
        )

    def process_batch(df: DataFrame, batch: Batch) -> None:
        _validate_same_checkpoint(table, batch)
        totals = sum_windows(df, keys, time_col, windows, amounts).withColumn(
            IS_NEW, F.lit(True)
        )
        if table.buckets():
            totals = merge_with_existing(batch.keep(totals), batch)
        table.replace(batch.keep(totals) if also else totals, batch.token, buckets=())
        batch.emit(totals.filter(IS_NEW).drop(IS_NEW), *also)

    return run.each_batch(stream, process_batch)


def write_window_join(
    left: DataFrame,
    right: DataFrame,
    target: str,
    run: Run,
    keys: Sequence[str],
    time_col: str,
    windows: TimeWindows,
    *,
    max_delay: timedelta | None = None,
) -> StreamingQuery:
    """Append each ``join_in_windows`` match to a table as soon as both of its rows have arrived.

    Each input row is logged once for later batches, even if it belongs to several windows. With
    ``max_delay``, rows behind the watermark are dropped and the rest are buffered in Spark's state
    store instead.
    """
    joined = join_in_windows(left, right, keys, time_col, windows, max_delay=max_delay)
    if max_delay is not None:
        return run.append(joined, target)
    spark = left.sparkSession
    overlapping = windows.per_row > 1
    if not overlapping:
        # Each row has at most one window, so the window start can replace its event time.
        left, right = (
            assign_windows(side, time_col, windows)
            .withColumn("window_start", F.col("window.start"))
            .drop(time_col, "window")
            for side in (left, right)
        )
        time_col = "window_start"
    tagged = left.withColumn("is_left", F.lit(True)).unionByName(
        right.withColumn("is_left", F.lit(False)), allowMissingColumns=True
    )
    log = Table.create(
        spark, f"{run.checkpoint}/rows", tagged.schema, bucket=run.by_time(time_col)
    )
    table = Table.create(spark, target, joined.schema)

    def join_sides(left_source: DataFrame, right_source: DataFrame) -> DataFrame:
        left_df = left_source.filter(F.col("is_left")).select(*left.columns)
        right_df = right_source.filter(~F.col("is_left")).select(*right.columns)
        if overlapping:
            return join_in_windows(left_df, right_df, keys, time_col, windows)
        return tiled_join(left_df, right_df, [*keys, time_col])

    def process_batch(df: DataFrame, batch: Batch) -> None:
        new_df = batch.keep(df)
        matches = join_sides(new_df, new_df)
        if log.buckets():
            lookup_df = (
                _get_window_bucket_times(new_df, time_col, windows, run.time_bucket)
                if overlapping
                else new_df
            )
            old_df = recall(log, batch, lookup_df)
            matches = matches.union(join_sides(new_df, old_df)).union(
                join_sides(old_df, new_df)
            )
        batch.emit(matches, table)
        batch.emit(new_df, log)

    return run.each_batch(tagged.filter(all_not_null(*keys, time_col)), process_batch)


def _get_window_bucket_times(
    df: DataFrame, time_col: str, windows: TimeWindows, bucket_size: timedelta
) -> DataFrame:
    """Return at least one ``time_col`` value in each time bucket that the rows' windows overlap."""
    start_micros, end_micros = map(F.unix_micros, windows.reach_of(time_col))
    times = F.array_append(
        F.sequence(start_micros, end_micros, F.lit(micros(bucket_size))), end_micros
    )
    starts = df.select(windows.start_of(time_col).alias(time_col)).distinct()
    return starts.select(F.explode(times).alias(time_col)).select(
        F.timestamp_micros(time_col).alias(time_col)
    )


def write_deduplicated(
    stream: DataFrame, target: str, run: Run, key: str, order_cols: Sequence[str]
) -> StreamingQuery:
    """Append the first row for each integer ``key`` to a table. All rows with a null key are kept.

    ``dropDuplicates`` would keep an arbitrary row within a batch and shuffle every duplicate. This
    keeps the first by ``order_cols`` and drops most duplicates before the shuffle.
    """
    table = Table.create(
        stream.sparkSession, target, stream.schema, bucket=run.by_id(key)
    )

    def process_batch(df: DataFrame, batch: Batch) -> None:
        deduplicated_df = first_per_key(df.filter(all_not_null(key)), [key], order_cols)
        new_df = filter_new_keys(table, batch, deduplicated_df, [key])
        batch.emit(new_df.unionByName(df.filter(F.isnull(key))), table)

    return run.each_batch(stream, process_batch)


def write_sessions(
    stream: DataFrame,
    target: str,
    run: Run,
    keys: Sequence[str],
    time_col: str,
    gap: timedelta,
    measures: Measures,
) -> StreamingQuery:
    """Maintain a table of ``aggregate_sessions`` results. Late rows may extend or merge sessions.

    Each session is stored under the smallest aligned power-of-two range of time buckets containing
    it, so a batch reads only its own buckets and the sessions that cross the few boundaries around
    them. Rows with a null key are skipped.
    """
    # Add an offset larger than any calendar date's bucket ID so that all IDs are positive.
    bound_cols = ("session_start", "session_end")
    start_id, end_id = (
        f"({run.by_time(name).rule} + {1 << 60})" for name in bound_cols
    )
    level = f"length(trim(LEADING '0' FROM bin({start_id} ^ {end_id})))"
    table = Table.create(
        stream.sparkSession,
        target,
        session_spans(stream, keys, time_col, gap, measures).schema,
        keys=[*keys, "session_start"],
        bucket=Buckets(
            f"concat_ws('_', {level}, shiftright({start_id}, {level}))", scattered=True
        ),
    )

    def get_overlapping_buckets(spans: DataFrame) -> set[str]:
        ids = (
            spans.selectExpr(f"explode(sequence({start_id}, {end_id}))")
            .distinct()
            .collect()
        )
        return {
            f"{shift}_{bucket_id >> shift}"
            for (bucket_id,) in ids
            for shift in range(63)
        }

    def sessionize(spans: DataFrame) -> DataFrame:
        return combine_spans(label_spans(spans, keys), keys, measures)

    def process_batch(df: DataFrame, batch: Batch) -> None:
        _validate_same_checkpoint(table, batch)
        new_spans = batch.keep(session_spans(df, keys, time_col, gap, measures))
        if not (existing_buckets := table.buckets()):
            return batch.emit(sessionize(new_spans), table)
        affected = existing_buckets & get_overlapping_buckets(new_spans)
        old_df = table.read(affected, batch.token)
        batch_keys = new_spans.select(*keys).distinct()
        spans = batch.keep(
            new_spans.unionByName(old_df.join(batch_keys, list(keys), "left_semi"))
        )
        unchanged_df = old_df.join(batch_keys, list(keys), "left_anti")
        table.replace(
            sessionize(spans).unionByName(unchanged_df), batch.token, affected
        )

    return run.each_batch(stream.filter(all_not_null(time_col, *keys)), process_batch)
