"""Read and write salary records in stores without a Spark connector, using Arrow's file API."""

import uuid
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import csv, fs, parquet
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from weirline.datasets import EMPLOYEE_UPDATES
from weirline.sinks.clients import BulkWriter
from weirline.sources.sharded import ShardReader
from weirline.streaming.run import Run

_BULK_SIZE = 100_000


def _connect(uri: str) -> fs.FileSystem:
    filesystem, path = fs.FileSystem.from_uri(uri)
    return fs.SubTreeFileSystem(path, filesystem)


def _disconnect(store: fs.FileSystem) -> None:
    """No-op: Arrow file systems release their connections automatically."""


def segment_reader(uri: str) -> ShardReader:
    """Create a reader for segments appended as CSV files under ``<segment number>/<shard>/``.

    A shard's offset is the number of the next segment to read.
    """
    schema = to_arrow_schema(StructType.fromDDL(EMPLOYEE_UPDATES.schema))

    def get_end_offsets() -> dict[str, int]:
        end_offsets = Counter()
        for entry in _connect(uri).get_file_info(fs.FileSelector("", recursive=True)):
            if entry.extension == "csv":
                segment, shard, _ = entry.path.split("/")
                end_offsets[shard] = max(end_offsets[shard], int(segment) + 1)
        return dict(end_offsets)

    def read(
        handle: tuple[fs.FileSystem, str], start: int, end: int
    ) -> Iterator[pa.RecordBatch]:
        store, shard = handle
        read_options = csv.ReadOptions(column_names=schema.names)
        convert_options = csv.ConvertOptions(column_types=schema)
        for segment in range(start, end):
            selector = fs.FileSelector(f"{segment}/{shard}", allow_not_found=True)
            for entry in store.get_file_info(selector):
                if entry.extension == "csv":
                    with store.open_input_stream(entry.path) as stream:
                        yield from csv.open_csv(
                            stream, read_options, convert_options=convert_options
                        )

    return ShardReader(
        EMPLOYEE_UPDATES.schema,
        get_end_offsets,
        open=lambda shard: (_connect(uri), shard),
        read=read,
        close=lambda handle: _disconnect(handle[0]),
        span=1,
    )


def aggregate_shop_totals(updates: DataFrame) -> DataFrame:
    """Compute record count, salary sum and max ``seq`` per shop for batch or streaming input."""
    return updates.groupBy("shop_id").agg(
        F.count("*").alias("updates"),
        F.sum("salary").alias("salary_sum"),
        F.max("seq").alias("last_seq"),
    )


def track_shop_totals(updates: DataFrame, target: str, run: Run) -> StreamingQuery:
    """Upsert each shop's record count, salary sum and max ``seq`` into the target table."""
    return run.upsert(
        aggregate_shop_totals(updates),
        target,
        ["shop_id"],
        bucket=run.by_key("shop_id"),
    )


def record_writer(uri: str, writers: int, bulk_size: int = _BULK_SIZE) -> BulkWriter:
    """Create a writer that commits each batch atomically to a record store keyed by ``seq``.

    Each batch file is named after its first record's ``seq``, so a retry overwrites it. Retries
    are idempotent only with the same number of writers and the same ``bulk_size``.
    """

    def write_batch(store: fs.FileSystem, batch: pa.Table) -> None:
        staging_path = f"_{uuid.uuid4().hex}"
        parquet.write_table(batch, staging_path, filesystem=store)
        store.move(staging_path, f"from-{batch['seq'][0]}.parquet")

    return BulkWriter(
        lambda: _connect(uri), write_batch, _disconnect, bulk_size, writers, key=["seq"]
    )


def store_records(
    updates: DataFrame, run: Run, *, uri: str, writers: int, bulk_size: int = _BULK_SIZE
) -> StreamingQuery:
    """Write a stream to the record store with exactly-once semantics."""
    return run.into(updates, record_writer(uri, writers, bulk_size))


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read the record store's Parquet files without deduplication or filtering."""
    return spark.read.schema(EMPLOYEE_UPDATES.schema).parquet(path)
