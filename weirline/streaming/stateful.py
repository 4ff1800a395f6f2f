"""Stream-to-stream operators backed by Spark's built-in state store."""

from collections import namedtuple
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from datetime import timedelta

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

from weirline.operators.keyed_process import KeyedProcess, State
from weirline.operators.windows import TimeWindows, aggregate_windows


def aggregate_by_processing_time(
    stream: DataFrame, keys: Sequence[str], windows: TimeWindows, *aggregates: Column
) -> DataFrame:
    """Aggregate rows in processing-time windows. Requires append mode and a trigger interval.

    The watermark advances only when rows arrive, so heartbeat rows are added to close windows on an
    idle stream.
    """
    heartbeat_df = (
        stream.sparkSession.readStream.format("rate-micro-batch")
        .options(rowsPerBatch=1, numPartitions=1)
        .load()
        .select(F.lit(False).alias("_real"))
    )
    timestamped_df = (
        stream.withColumn("_real", F.lit(True))
        .unionByName(heartbeat_df, allowMissingColumns=True)
        .withColumn("_now", F.current_timestamp())
    )
    # A filter on the grouping column itself would be pushed down and remove the heartbeat.
    has_rows = F.bool_or("_real").alias("_has_rows")
    totals_df = aggregate_windows(
        timestamped_df,
        [*keys, "_real"],
        "_now",
        windows,
        has_rows,
        *aggregates,
        max_delay=timedelta(0),
    )
    return totals_df.where("_has_rows").drop("_real", "_has_rows")


@dataclass(frozen=True)
class Timer:
    """Event-time timer that calls ``fire(state)`` once the watermark passes ``due(state)``.

    Like ``KeyedProcess.step``, ``fire`` returns the next state and the rows to emit. ``due``
    returns a timestamp in epoch milliseconds, or None for no timer.
    """

    due: Callable[[tuple], int | None]
    fire: Callable[[tuple], tuple[State, Iterable[tuple]]]


def process_stream(
    stream: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    process: KeyedProcess,
    timer: Timer | None = None,
) -> DataFrame:
    """Run the caller's state machine with per-key state and, on a watermarked stream, timers.

    A batch accesses state only for its own keys, which suits frequent small batches. Each key's
    rows in a batch are sorted in memory, so limit the batch size at the source; for large batches
    or skewed keys, use ``incremental.process_stateful_batch``.
    """
    output_schema = StructType(
        [*stream.select(*keys).schema, *StructType.fromDDL(process.output_schema)]
    )
    columns, step = stream.columns, process.step

    def iter_sorted_records(pdf_iter: Iterator[pd.DataFrame]) -> Iterator[tuple]:
        pdf = pd.concat(pdf_iter).sort_values(list(order), na_position="first")
        values = pdf.astype(object).where(pdf.notna(), None)[columns].to_numpy()
        return map(namedtuple("Record", columns, rename=True)._make, values)

    def update_state(
        key: tuple, pdf_iter: Iterator[pd.DataFrame], group_state: GroupState
    ) -> Iterator[pd.DataFrame]:
        state, emitted = group_state.getOption, []
        if group_state.hasTimedOut:
            state, emitted = timer.fire(state)
        else:
            for record in iter_sorted_records(pdf_iter):
                state, outputs = step(state, record)
                emitted.extend(outputs)
        if state is None:
            group_state.remove()
        else:
            group_state.update(tuple(state))
            if timer and (due_ms := timer.due(state)) is not None:
                group_state.setTimeoutTimestamp(
                    max(due_ms, group_state.getCurrentWatermarkMs(), 1)
                )
        if rows := [(*key, *row) for row in emitted]:
            yield pd.DataFrame(rows, columns=output_schema.names, dtype=object)

    timeout_conf = (
        GroupStateTimeout.EventTimeTimeout if timer else GroupStateTimeout.NoTimeout
    )
    return stream.groupBy(*keys).applyInPandasWithState(
        update_state,
        output_schema.toNullable(),
        process.state_schema,
        "append",
        timeout_conf,
    )


def read_state(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Read the ``key`` and ``value`` of every state store entry as of the stream's last batch."""
    return spark.read.format("statestore").load(checkpoint).select("key", "value")
