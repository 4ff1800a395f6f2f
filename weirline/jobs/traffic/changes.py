"""Deadband filter: emit a reading only when it differs enough from the last one emitted.

The state for each sensor is its baseline, ``(vehicles, seq)``.
"""

from collections.abc import Iterator
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from weirline.datasets import TRAFFIC_COUNTS
from weirline.jobs.traffic.readings import filter_valid_readings
from weirline.operators.keyed_process import KeyedProcess, BlockSummarizer
from weirline.sinks.table import Table, read_table
from weirline.streaming.incremental import process_stateful_batch
from weirline.streaming.replay import replay
from weirline.streaming.run import Batch, Run
from weirline.streaming.stateful import process_stream

Baseline = tuple[int, int]
BaselineTransitions = list[tuple[int, Baseline]]


def _update_baseline(
    distance: int, baseline: Baseline | None, reading: tuple
) -> tuple[Baseline, list]:
    if baseline is None:
        return (reading.vehicles, reading.seq), []
    if abs(reading.vehicles - baseline[0]) > distance:
        return (reading.vehicles, reading.seq), [
            (reading.seq, reading.vehicles, *baseline)
        ]
    return baseline, []


def _summarize_transitions(
    distance: int, readings: Iterator[tuple]
) -> BaselineTransitions:
    """Pair each new minimum or maximum with the block's final baseline if that reading is emitted.

    For any incoming baseline, the first reading emitted from the block is one of these extremes.
    """
    extremes: list[int] = []
    indices_by_baseline: dict[Baseline, list[int]] = {}
    low, high = float("inf"), float("-inf")
    for reading in readings:
        vehicles = reading.vehicles
        replaced = [
            baseline
            for baseline in indices_by_baseline
            if abs(vehicles - baseline[0]) > distance
        ]
        index_groups = [indices_by_baseline.pop(baseline) for baseline in replaced]
        if not low <= vehicles <= high:
            low = min(low, vehicles)
            high = max(high, vehicles)
            index_groups.append([len(extremes)])
            extremes.append(vehicles)
        if index_groups:
            *smaller_groups, largest_group = sorted(index_groups, key=len)
            for group in smaller_groups:
                largest_group += group
            indices_by_baseline[vehicles, reading.seq] = largest_group
    final_baselines = {
        index: baseline
        for baseline, group in indices_by_baseline.items()
        for index in group
    }
    return [
        (vehicles, final_baselines[index]) for index, vehicles in enumerate(extremes)
    ]


def _apply_transitions(
    distance: int, baseline: Baseline | None, outcomes: BaselineTransitions
) -> Baseline | None:
    for vehicles, final_baseline in outcomes:
        if baseline is None or abs(vehicles - baseline[0]) > distance:
            return final_baseline
    return baseline


def make_change_detector(distance: int) -> KeyedProcess:
    """Build a keyed process that emits changes greater than ``distance`` and resets the baseline."""
    return KeyedProcess(
        partial(_update_baseline, distance),
        state_schema="vehicles int, seq bigint",
        output_schema="seq bigint, vehicles int, baseline int, baseline_seq bigint",
        shortcut=BlockSummarizer(
            partial(_summarize_transitions, distance),
            partial(_apply_transitions, distance),
        ),
    )


def report_changes(
    readings: DataFrame,
    target: str,
    run: Run,
    *,
    distance: int = 10,
    small_batches: bool = False
) -> StreamingQuery:
    """Append readings that differ by more than ``distance`` from the sensor's last emitted reading.

    For frequent small batches, set ``small_batches`` to keep baselines in Spark's state store. Each
    batch then touches only the sensors it contains, but each sensor is processed by a single task.
    """
    schema = (
        "seq bigint, sensor_id bigint, vehicles int, baseline int, baseline_seq bigint"
    )
    table = Table.create(readings.sparkSession, target, schema)
    counts = filter_valid_readings(readings).select("seq", "sensor_id", "vehicles")
    detector = make_change_detector(distance)
    if small_batches:
        return run.into(process_stream(counts, ["sensor_id"], ["seq"], detector), table)

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        batch.emit(
            process_stateful_batch(batch_df, batch, ["sensor_id"], ["seq"], detector),
            table,
        )

    return run.each_batch(counts, process_batch)


def report_on_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings that differ by more than 10 from the sensor's last emitted reading."""
    return read_table(
        spark, replay(spark, data_dir, TRAFFIC_COUNTS, report_changes, order=["seq"])
    )
