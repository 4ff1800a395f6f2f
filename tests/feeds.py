"""Harness for running a streaming job on hand-written rows, restarting it for each micro-batch."""

from collections.abc import Callable, Sequence
from datetime import datetime, timedelta
from pathlib import Path

from pyarrow import parquet
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tests.awkward_tables import MIDNIGHT, build_arrow_table
from weirline.sinks.table import read_table
from weirline.streaming.run import Run

Job = Callable[..., StreamingQuery]


def timestamp_at(seconds: float) -> datetime:
    """Return the UTC timestamp ``seconds`` after ``MIDNIGHT``."""
    return MIDNIGHT + timedelta(seconds=seconds)


class StreamHarness:
    def __init__(self, spark: SparkSession, folder: Path, schema: str):
        self.spark, self.schema = spark, schema
        self.inbox = folder / "inbox"
        self.target = str(folder / "target")
        self.inbox.mkdir()
        self.run = Run(str(folder / "checkpoint"))
        self.stream = spark.readStream.schema(schema).parquet(str(self.inbox))

    def deliver(self, rows: Sequence[tuple]) -> None:
        staging_path = self.inbox.with_name("staged")
        parquet.write_table(build_arrow_table(self.schema, rows), staging_path)
        staging_path.rename(self.inbox / f"{len(list(self.inbox.iterdir()))}.parquet")

    def play(self, job: Job, *batches: Sequence[tuple], **options) -> None:
        """For each batch, write its rows and run ``job(stream, target, run)`` to completion."""
        for rows in batches:
            self.deliver(rows)
            self.resume(job, **options)

    def resume(self, job: Job, **options) -> None:
        self.run.drain(job(self.stream, self.target, self.run, **options))

    def table(self, name: str = "") -> DataFrame:
        return read_table(self.spark, f"{self.target}/{name}")


class RecordingSink:
    """A test sink that records the rows of each write."""

    def __init__(self):
        self.writes = []

    def write(self, df: DataFrame, token: str | None = None) -> None:
        self.writes.append(df.toArrow())
