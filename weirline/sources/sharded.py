"""Expose a custom reader for a sharded, append-only store as a Spark data source."""

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceStreamReader,
    InputPartition,
)


@dataclass(frozen=True)
class ShardReader:
    """User-supplied callbacks for reading shards. Offsets are integers starting at 0 per shard.

    ``ends()`` returns each shard's current end offset. A task calls ``open(shard)``, consumes Arrow
    batches or tuples matching ``schema`` from ``read(handle, start, end)``, and finally calls
    ``close(handle)``. Large shards are split across tasks, each reading at most ``span`` offsets.
    """

    schema: str
    ends: Callable[[], Mapping[str, int]]
    open: Callable[[str], Any]
    read: Callable[[Any, int, int], Iterator[pa.RecordBatch] | Iterator[tuple]]
    close: Callable[[Any], None]
    span: int = 1_000_000


@dataclass
class _ShardRange(InputPartition):
    shard: str
    start: int
    end: int


def _plan_shard_ranges(
    reader: ShardReader,
    start_offsets: Mapping[str, int],
    end_offsets: Mapping[str, int],
) -> list[_ShardRange]:
    return [
        _ShardRange(shard, start, min(start + reader.span, end))
        for shard, end in sorted(end_offsets.items())
        for start in range(start_offsets.get(shard, 0), end, reader.span)
    ]


def _read_shard_range(reader: ShardReader, shard_range: _ShardRange | None) -> Iterator:
    # Spark plans one task without a partition when there is nothing to read.
    if shard_range is None:
        return
    handle = reader.open(shard_range.shard)
    try:
        yield from reader.read(handle, shard_range.start, shard_range.end)
    finally:
        reader.close(handle)


@dataclass
class _ShardBatchReader(DataSourceReader):
    reader: ShardReader

    def partitions(self) -> list[_ShardRange]:
        return _plan_shard_ranges(self.reader, {}, self.reader.ends())

    def read(self, partition: _ShardRange) -> Iterator:
        return _read_shard_range(self.reader, partition)


@dataclass
class _ShardStreamReader(DataSourceStreamReader):
    reader: ShardReader

    def initialOffset(self) -> dict[str, int]:
        return {}

    def latestOffset(self) -> dict[str, int]:
        return dict(sorted(self.reader.ends().items()))

    def partitions(
        self, start: dict[str, int], end: dict[str, int]
    ) -> list[_ShardRange]:
        return _plan_shard_ranges(self.reader, start, end)

    def read(self, partition: _ShardRange) -> Iterator:
        return _read_shard_range(self.reader, partition)


def register_shard_source(
    spark: SparkSession, format_name: str, shard_reader: ShardReader
) -> None:
    """Register the store as format ``format_name`` for ``spark.read`` and ``spark.readStream``.

    A stream checkpoints the offset of every shard and resumes from those offsets on restart.
    """

    class ShardedSource(DataSource):
        @classmethod
        def name(cls) -> str:
            return format_name

        def schema(self) -> str:
            return shard_reader.schema

        def reader(self, schema) -> DataSourceReader:
            return _ShardBatchReader(shard_reader)

        def streamReader(self, schema) -> DataSourceStreamReader:
            return _ShardStreamReader(shard_reader)

    spark.dataSource.register(ShardedSource)


def read_shards(
    spark: SparkSession,
    format_name: str,
    shard_reader: ShardReader,
    *,
    watch: bool = False,
) -> DataFrame:
    """Register the store and read it as a batch or, with ``watch``, as a stream."""
    register_shard_source(spark, format_name, shard_reader)
    return (spark.readStream if watch else spark.read).format(format_name).load()
