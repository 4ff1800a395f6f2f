"""Run a user-defined state machine over each key's rows in order."""

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from weirline.operators.arrow_rows import map_sorted_groups
from weirline.plans.blocks import BLOCK, with_blocks

State = tuple | None


@dataclass(frozen=True)
class BlockSummarizer:
    """Callbacks that advance the state over a block of rows without calling ``step`` on each.

    ``summarize(rows)`` reduces the block to plain Python values, independent of the prior state.
    ``resume(state, summary)`` must return the same state as processing the block row by row.
    """

    summarize: Callable[[Iterator[tuple]], Any]
    resume: Callable[[State, Any], State]


@dataclass(frozen=True)
class KeyedProcess:
    """A per-key state machine: ``step(state, row)`` returns the next state and the rows to emit.

    State and output rows are tuples matching their schemas. The state is None at a key's first
    row, and returning None clears it. With a ``shortcut``, the blocks of a skewed key are
    processed in parallel; without one, a key's rows stream through a single task.
    """

    step: Callable[[State, tuple], tuple[State, Iterable[tuple]]]
    state_schema: str
    output_schema: str
    shortcut: BlockSummarizer | None = None


def process_keyed(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], process: KeyedProcess
) -> DataFrame:
    """Run the process and return every emitted row with its keys."""
    return emitted_rows(trace_process(df, keys, order, process), keys)


def fold_keyed(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], process: KeyedProcess
) -> DataFrame:
    """Run the process and return the final state of each key that has one."""
    return final_states(trace_process(df, keys, order, process), keys).select(
        *keys, "_state.*"
    )


def trace_process(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    process: KeyedProcess,
    initial_states: DataFrame | None = None,
) -> DataFrame:
    """Run the process, optionally resuming from the ``final_states`` of a previous run.

    Read the result with ``emitted_rows`` and ``final_states``. Existing block assignments for
    these keys and this order are reused, unless ``initial_states`` must also be assigned to blocks.
    """
    state_type = StructType.fromDDL(process.state_schema)
    # An initial state is passed as an extra row that sorts first, with the state in the last column.
    seeded_df = df.withColumn("_state", F.lit(None).cast(state_type))
    if initial_states is not None:
        seeded_df = seeded_df.unionByName(initial_states, allowMissingColumns=True)
    sort_cols = [F.col("_state").isNull(), *order]
    if process.shortcut is None:
        blocked_df = seeded_df.withColumn(BLOCK, F.lit(0))
    else:
        reuse_blocks = BLOCK in df.columns and initial_states is None
        blocked_df = (
            seeded_df
            if reuse_blocks
            else with_blocks(seeded_df.drop(BLOCK), keys, order)
        )
        start_states_df = _compute_block_start_states(
            blocked_df.filter(F.col(BLOCK) > 0), keys, sort_cols, process
        )
        blocked_df = blocked_df.unionByName(start_states_df, allowMissingColumns=True)
    step = process.step

    def process_block(_: tuple, records: Iterator[tuple]) -> Iterator[tuple]:
        state, records = _take_initial_state(records)
        for record in records:
            state, outputs = step(state, record)
            for output in outputs:
                yield output, None
        yield None, state

    output_type = StructType.fromDDL(process.output_schema)
    trace_schema = StructType().add("_output", output_type).add("_state", state_type)
    return map_sorted_groups(
        blocked_df, [*keys, BLOCK], sort_cols, process_block, trace_schema
    )


def emitted_rows(trace_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return trace_df.filter(F.col("_output").isNotNull()).select(*keys, "_output.*")


def final_states(trace_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each key's final state as the ``_state`` struct, omitting keys with no state."""
    return (
        trace_df.filter(F.col("_output").isNull())
        .groupBy(*keys)
        .agg(F.max_by("_state", BLOCK).alias("_state"))
        .filter(F.col("_state").isNotNull())
    )


def _compute_block_start_states(
    skewed_df: DataFrame,
    keys: Sequence[str],
    sort_cols: Sequence,
    process: KeyedProcess,
) -> DataFrame:
    """Compute the start state of each block after a key's first by applying summaries in order."""
    step, summarizer = process.step, process.shortcut

    def summarize_block(_: tuple, records: Iterator[tuple]) -> Iterator[tuple]:
        state, records = _take_initial_state(records)
        if state is None:
            yield False, pickle.dumps(summarizer.summarize(records))
            return
        for record in records:
            state, _ = step(state, record)
        yield True, pickle.dumps(state and tuple(state))

    def propagate_state(_: tuple, summaries: Iterator[tuple]) -> Iterator[tuple]:
        state = None
        for *_, block, is_state, serialized in summaries:
            if state is not None:
                yield block, state
            payload = pickle.loads(serialized)
            state = payload if is_state else summarizer.resume(state, payload)

    summary_schema = StructType.fromDDL("is_state boolean, packed binary")
    summaries_df = map_sorted_groups(
        skewed_df, [*keys, BLOCK], sort_cols, summarize_block, summary_schema
    )
    start_state_schema = (
        StructType().add(BLOCK, "integer").add(skewed_df.schema["_state"])
    )
    return map_sorted_groups(
        summaries_df, keys, [BLOCK], propagate_state, start_state_schema
    )


def _take_initial_state(records: Iterator[tuple]) -> tuple[State, Iterator[tuple]]:
    first = next(records)
    if first[-1] is None:
        return None, chain([first], records)
    return tuple(first[-1].values()), records
