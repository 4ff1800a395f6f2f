"""Start streaming queries that can be stopped and resumed without losing or duplicating output."""

import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from weirline.functions.clock import HOUR, interval_text, micros
from weirline.plans.lineage import cached
from weirline.session import shuffle_partitions
from weirline.sinks import Sink, write_to_all
from weirline.sinks.table import (
    SINGLE_BUCKET,
    Buckets,
    Table,
    new_write_token,
    empty_dataframe,
)
from weirline.storage import Location, OwnFolder

# Flag column: true for rows in the current batch, null for state rows from earlier batches.
IS_NEW = "_fresh"

_STREAMING = "org.apache.spark.sql.execution.streaming"
_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class Run:
    """Runtime configuration for a streaming job.

    ``checkpoint`` is the shared directory that stores progress and state; restarting with the same
    directory resumes the job. With an ``interval``, the job polls for new input at that interval
    until stopped. Without one, it processes all available input and terminates.

    Tables that a job reads back are bucketed, either into time ranges of ``time_bucket`` or into
    ``key_buckets`` hash buckets. A batch reads and rewrites only the buckets it touches, so prefer
    small buckets for high-volume streams. Both settings are fixed once the job has started.
    """

    checkpoint: str
    interval: timedelta | None = None
    time_bucket: timedelta = HOUR
    key_buckets: int = 8

    def __post_init__(self):
        if self.time_bucket <= timedelta(0) or self.key_buckets < 1:
            raise ValueError("the span and the number of buckets must be positive")

    def by_time(self, time_expr: str) -> Buckets:
        """Bucket by time ranges of a SQL timestamp expression."""
        return Buckets(f"unix_micros({time_expr}) div {micros(self.time_bucket)}")

    def by_key(self, key_expr: str) -> Buckets:
        """Bucket by the hash of a SQL expression."""
        return Buckets(
            f"pmod(xxhash64({key_expr}), {self.key_buckets})", scattered=True
        )

    def by_id(self, id_expr: str) -> Buckets:
        """Like ``by_key``, but co-locate consecutive integer IDs so new IDs touch few buckets."""
        return self.by_key(f"shiftright({id_expr}, 16)")

    def upsert(
        self,
        agg_df: DataFrame,
        target: str,
        keys: Sequence[str],
        *extra_sinks: Sink,
        bucket: Buckets = SINGLE_BUCKET,
    ) -> StreamingQuery:
        """Sync the table at ``target`` with a streaming aggregate by upserting changed keys."""
        table = Table.create(
            agg_df.sparkSession, target, agg_df.schema, keys=keys, bucket=bucket
        )
        return self.into(agg_df, table, *extra_sinks, mode="update")

    def append(self, df: DataFrame, target: str, *extra_sinks: Sink) -> StreamingQuery:
        """Append each row of the stream to the table at ``target`` exactly once."""
        return self.into(
            df, Table.create(df.sparkSession, target, df.schema), *extra_sinks
        )

    def into(
        self, stream: DataFrame, *sinks: Sink, mode: str = "append"
    ) -> StreamingQuery:
        """Write every micro-batch to all sinks."""
        return self.each_batch(stream, lambda df, batch: batch.emit(df, *sinks), mode)

    def into_files(
        self,
        stream: DataFrame,
        folder: str,
        *partition_cols: str,
        file_format: str = "parquet",
    ) -> StreamingQuery:
        """Write the stream with Spark's file sink, partitioned by ``partition_cols``."""
        writer = (
            stream.writeStream.format(file_format)
            .option("path", folder)
            .partitionBy(*partition_cols)
        )
        return self._start(stream.sparkSession, writer, "append")

    def each_batch(
        self,
        stream: DataFrame,
        handler: Callable[[DataFrame, "Batch"], None],
        mode: str = "append",
    ) -> StreamingQuery:
        """Call ``handler(df, batch)`` for every micro-batch. Incomplete batches are rerun."""
        spark = stream.sparkSession
        checkpoint_id = self._identity(spark)
        state_store = _BatchStateStore(spark, f"{self.checkpoint}/carried")

        def process_batch(df: DataFrame, batch_id: int) -> None:
            with ExitStack() as stack:
                handler(
                    df,
                    Batch(
                        batch_id, f"{checkpoint_id}-{batch_id:012d}", state_store, stack
                    ),
                )

        return self._start(spark, stream.writeStream.foreachBatch(process_batch), mode)

    def drain(self, query: StreamingQuery) -> None:
        """Wait for the query to process all available input, then stop it."""
        try:
            if self.interval is None:
                query.awaitTermination()
            else:
                query.processAllAvailable()
        finally:
            query.stop()

    def has_begun(self, spark: SparkSession) -> bool:
        """Return whether a job has been started with this checkpoint before."""
        return Location(spark, f"{self.checkpoint}/metadata").exists()

    def _identity(self, spark: SparkSession) -> str:
        """Get or create a stable checkpoint ID, since batch IDs restart with each checkpoint."""
        id_file = Location(spark, f"{self.checkpoint}/identity")
        if not id_file.exists():
            id_file.publish_text(new_write_token())
        return id_file.read_text()

    def _start(
        self, spark: SparkSession, writer: DataStreamWriter, mode: str
    ) -> StreamingQuery:
        if self.interval is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(processingTime=interval_text(self.interval))
        with _START_LOCK, _apply_default_conf(spark, self._settings(spark, mode)):
            return (
                writer.outputMode(mode)
                .option("checkpointLocation", self.checkpoint)
                .start()
            )

    def _settings(self, spark: SparkSession, mode: str) -> dict[str, str]:
        prefix = "spark.sql.streaming"
        settings = {
            # Keep state on disk and checkpoint only each batch's changes.
            f"{prefix}.stateStore.providerClass": f"{_STREAMING}.state.RocksDBStateStoreProvider",
            f"{prefix}.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
            # Counting state rows for the progress report costs a lookup per write.
            f"{prefix}.stateStore.rocksdb.trackTotalNumberOfRows": "false",
            # Only append mode emits output when the watermark advances without new rows.
            f"{prefix}.noDataMicroBatches.enabled": str(mode == "append").lower(),
            # Unlike the default, this type has statistics that enable data skipping on reads.
            "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
            # Rows are cached for only one batch, so compression is not worth the overhead.
            "spark.sql.inMemoryColumnarStorage.compressed": "false",
            "spark.sql.shuffle.partitions": str(shuffle_partitions(spark)),
        }
        if Location(spark, self.checkpoint).uri().startswith("file:"):
            # On a mounted file system, the default manager spawns several processes per file.
            manager = f"{_STREAMING}.checkpointing.FileSystemBasedCheckpointFileManager"
            settings[f"{prefix}.checkpointFileManagerClass"] = manager
        return settings


@contextmanager
def _apply_default_conf(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply settings not already set in the session. A started query retains them."""
    missing_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in missing_keys:
            spark.conf.unset(key)


class _BatchStateStore:
    """Stores state between micro-batches as Parquet directories in the checkpoint."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self._written: dict[str, OwnFolder] = {}

    def load(self, batch_id: int, name: str, schema: StructType) -> DataFrame:
        if batch_id < 0:
            return empty_dataframe(self._spark, schema)
        return self._spark.read.schema(schema).parquet(
            f"{self._folder}/{name}{batch_id}"
        )

    def save(self, batch_id: int, name: str, state_df: DataFrame) -> None:
        state_dir = Location(self._spark, f"{self._folder}/{name}{batch_id}")
        if not state_dir.exists():
            self._written[f"{name}{batch_id}"] = state_dir.publish_parquet(
                state_df.write
            )
        # A restart reruns at most this batch, which needs only the previous batch's state.
        if stale_dir := self._written.pop(f"{name}{batch_id - 2}", None):
            stale_dir.remove()


class Batch:
    """Micro-batch context that lets a ``Run.each_batch`` handler be idempotent.

    ``token`` identifies the batch's writes and is stable across retries.
    """

    def __init__(
        self, batch_id: int, token: str, state_store: _BatchStateStore, stack: ExitStack
    ):
        self.number = batch_id
        self.token = token
        self._states = state_store
        self._held = stack

    def emit(self, df: DataFrame, *sinks: Sink) -> None:
        """Write this batch's output. Each table accepts one write per batch."""
        write_to_all(df, sinks, self.token)

    def keep(self, df: DataFrame) -> DataFrame:
        """Cache a DataFrame for reuse until the batch ends."""
        return self._held.enter_context(cached(df))

    def carried(self, schema: StructType, name: str = "") -> DataFrame:
        """Load the previous batch's state, or an empty DataFrame for the first batch."""
        return self._states.load(self.number - 1, name, schema)

    def carry(self, state_df: DataFrame, name: str = "") -> None:
        """Save state for the next batch. Stateful jobs must call this in every batch."""
        self._states.save(self.number, name, state_df)
