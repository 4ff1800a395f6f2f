"""Python state machine for alarms that open on high usage and close on recovery.

The state for each series is ``(alarm_count, opened_us, sample_count, peak)``. The last three fields
describe the open alarm and are None when no alarm is open.
"""

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from weirline.datasets import MESSAGE_ID, MESSAGE_ORDER, METRIC_MESSAGES
from weirline.jobs.metrics.decode import SERIES_KEY, usage_samples
from weirline.operators.keyed_process import KeyedProcess, BlockSummarizer, State
from weirline.sinks.table import Table, read_table
from weirline.streaming.history import filter_new_keys
from weirline.streaming.incremental import process_stateful_batch
from weirline.streaming.replay import replay
from weirline.streaming.run import Batch, Run

_NO_OPEN_ALARM = (None, None, None)
_INITIAL_STATE = (0, *_NO_OPEN_ALARM)
_ALARM_SCHEMA = (
    "host_ip string, metric_name string, alarm_no bigint, opened_at timestamp, "
    "closed_at timestamp, samples bigint, peak_percent double"
)


@dataclass(frozen=True)
class AlarmRule:
    """Hysteresis rule: open at or above ``open_at`` percent and close below ``close_below``."""

    open_at: float
    close_below: float

    def __post_init__(self):
        if self.close_below > self.open_at:
            raise ValueError("an alarm cannot close above the level that opens it")

    def step(self, state: State, sample: tuple) -> tuple[tuple, list]:
        """Apply one sample to the state and emit the alarm if it changed."""
        alarm_count, opened_us, sample_count, peak = state = state or _INITIAL_STATE
        percent = sample.used_percent
        if opened_us is None:
            if percent < self.open_at:
                return state, []
            alarm = (alarm_count + 1, sample.msg_ts, 1, percent)
        elif percent < self.close_below:
            return (alarm_count, *_NO_OPEN_ALARM), [(*state, sample.msg_ts)]
        else:
            alarm = (alarm_count, opened_us, sample_count + 1, max(peak, percent))
        return alarm, [(*alarm, None)]

    def summarize(self, samples: Iterator[tuple]) -> tuple:
        """Summarize a block of samples independently of the incoming state.

        Return the final state assuming no alarm was open, whether usage recovered, and the sample
        count and peak before the first recovery, which would extend an alarm that was already open.
        """
        state = None
        recovered = False
        prefix_count = 0
        prefix_peak = float("-inf")
        for sample in samples:
            state, _ = self.step(state, sample)
            recovered = recovered or sample.used_percent < self.close_below
            if not recovered:
                prefix_count = prefix_count + 1
                prefix_peak = max(prefix_peak, sample.used_percent)
        return state, recovered, prefix_count, prefix_peak

    def resume(self, state: State, summary: tuple) -> tuple:
        alarm_count, opened_us, sample_count, peak = state or _INITIAL_STATE
        (added_count, *alarm), recovered, prefix_count, prefix_peak = summary
        if opened_us is not None:
            # A breach before the first recovery extends the open alarm, so don't count it as new.
            added_count -= prefix_peak >= self.open_at
            if not recovered:
                alarm = opened_us, sample_count + prefix_count, max(peak, prefix_peak)
        return alarm_count + added_count, *alarm

    def process(self) -> KeyedProcess:
        state_schema = (
            "alarm_no bigint, opened_us bigint, samples bigint, peak_percent double"
        )
        return KeyedProcess(
            self.step,
            state_schema=state_schema,
            output_schema=f"{state_schema}, closed_us bigint",
            shortcut=BlockSummarizer(self.summarize, self.resume),
        )


def track_alarms(
    messages: DataFrame,
    target: str,
    run: Run,
    *,
    open_at: float = 90.0,
    close_below: float = 80.0,
) -> StreamingQuery:
    """Maintain a table of open and closed usage alarms per host and metric.

    Processed samples are stored in the checkpoint directory to deduplicate redelivered messages.
    """
    spark = messages.sparkSession
    process = AlarmRule(open_at, close_below).process()
    samples_df = usage_samples(messages).withColumn("msg_ts", F.unix_micros("msg_ts"))
    sample_bucket = run.by_time("timestamp_micros(msg_ts)")
    alarm_bucket = run.by_time("opened_at")
    samples_table = Table.create(
        spark, f"{run.checkpoint}/samples", samples_df.schema, bucket=sample_bucket
    )
    keys = [*SERIES_KEY, "alarm_no", "opened_at"]
    alarms_table = Table.create(
        spark, target, _ALARM_SCHEMA, keys=keys, bucket=alarm_bucket
    )

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        new_samples_df = batch.keep(
            filter_new_keys(samples_table, batch, batch_df.distinct(), MESSAGE_ID)
        )
        batch.emit(new_samples_df, samples_table)
        updates_df = process_stateful_batch(
            new_samples_df, batch, SERIES_KEY, MESSAGE_ORDER, process
        )
        # An alarm's fields never decrease, so the max of each gives its latest state.
        latest_df = updates_df.groupBy(*SERIES_KEY, "alarm_no").agg(
            F.timestamp_micros(F.max("opened_us")).alias("opened_at"),
            F.timestamp_micros(F.max("closed_us")).alias("closed_at"),
            F.max("samples").alias("samples"),
            F.max("peak_percent").alias("peak_percent"),
        )
        batch.emit(latest_df, alarms_table)

    return run.each_batch(samples_df, process_batch)


def custom_stateful_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alarms that open at 90% usage and close below 80%."""
    target = replay(
        spark, data_dir, METRIC_MESSAGES, track_alarms, order=MESSAGE_ORDER, spread=True
    )
    return read_table(spark, target)
