"""Resolve a job's source configuration to a batch or streaming DataFrame."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from weirline.datasets import MESSAGE_SCHEMA, Dataset
from weirline.sinks.table import read_table
from weirline.sources.files import FILE_OPTIONS, number_lines, read_files, with_origins
from weirline.sources.jdbc import read_jdbc
from weirline.sources.literals import lines_from_texts
from weirline.sources.topics import (
    StartPosition,
    messages_after,
    read_kafka,
    skipped_offsets,
)
from weirline.storage import Location

FORMATS = (
    "parquet",
    "json",
    "csv",
    "text",
    "inline",
    "socket",
    "kafka",
    "jdbc",
    "table",
)

_LINE_SCHEMA = "line_text string"

# Source types that can be safely upcast to each declared type.
_NARROWER_TYPES = {
    "bigint": ("int", "smallint", "tinyint"),
    "int": ("smallint", "tinyint"),
}


@dataclass(frozen=True)
class Source:
    """Configuration for an input source.

    ``location`` is a path, or the topic for ``kafka``, the table for ``jdbc``, ``host:port`` for
    ``socket`` and the text itself for ``inline``. ``options`` are passed to Spark's reader and hold
    any connection settings. ``columns`` maps declared column names to source column names where
    they differ. A topic, in Kafka or backed by files, is read from ``start``: its earliest or
    latest offsets, a timestamp, or an offset per partition.
    """

    location: str
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    columns: Mapping[str, str] = field(default_factory=dict)
    start: StartPosition | Mapping[int, int] = "earliest"

    def __post_init__(self):
        if not self.location:
            raise ValueError("a source needs a location")
        if self.format not in FORMATS:
            raise ValueError(f"the format must be one of {', '.join(FORMATS)}")

    def read(self, spark: SparkSession, dataset: Dataset) -> DataFrame:
        """Read the source as a batch, validating any schema it has against the dataset's."""
        match self.format:
            case "kafka":
                raw_df = self._topic(spark, dataset, watch=False)
            case "text":
                lines = with_origins(self._files(spark, _LINE_SCHEMA, watch=False))
                raw_df = _with_received_at(number_lines(lines))
            case "inline":
                raw_df = lines_from_texts(spark, self.location.split("\n"))
            case "json" | "csv":
                raw_df = self._files(spark, self._stored_schema(dataset), watch=False)
            case "jdbc":
                partition_col = self.columns.get(
                    dataset.arrival[-1], dataset.arrival[-1]
                )
                raw_df = read_jdbc(spark, self.location, self.options, partition_col)
            case "table":
                raw_df = read_table(spark, self.location)
            case "parquet":
                raw_df = spark.read.options(**self.options).parquet(self.location)
            case _:
                raise ValueError(f"a {self.format} source can only be read as a stream")
        df = conform_to_schema(raw_df, dataset.schema, self.columns)
        if self._skips_messages(dataset):
            return messages_after(df, skipped_offsets(df, self.start))
        return df

    def stream(
        self, spark: SparkSession, dataset: Dataset, checkpoint: str | None = None
    ) -> DataFrame:
        """Read existing and newly arriving data as a stream.

        Plain text includes the columns required by ``incremental.assign_line_numbers``.
        ``start`` applies only to the first run with this ``checkpoint``.
        """
        if self._skips_messages(dataset):
            return self._stream_from_start(spark, dataset, checkpoint)
        match self.format:
            case "kafka":
                raw_df = self._topic(spark, dataset, watch=True)
            case "parquet" | "json" | "csv":
                raw_df = self._files(spark, self._stored_schema(dataset), watch=True)
            case "text":
                return _with_received_at(
                    with_origins(self._files(spark, _LINE_SCHEMA, watch=True))
                )
            case "socket":
                host, _, port = self.location.rpartition(":")
                # Lines are distributed round-robin, so use one partition to preserve their order.
                reader = spark.readStream.format("socket")
                lines = reader.options(host=host, port=port, numPartitions=1).load()
                return _with_received_at(
                    lines.toDF("line_text").withColumn("_origin", F.lit(0))
                )
            case _:
                raise ValueError(f"a {self.format} source cannot be read as a stream")
        return conform_to_schema(raw_df, dataset.schema, self.columns)

    def _skips_messages(self, dataset: Dataset) -> bool:
        """Return whether ``start`` must be applied as a filter. Kafka handles it natively."""
        if self.start == "earliest" or self.format == "kafka":
            return False
        if dataset.schema != MESSAGE_SCHEMA:
            raise ValueError("only a topic can be read from a start position")
        return True

    def _stream_from_start(
        self, spark: SparkSession, dataset: Dataset, checkpoint: str | None
    ) -> DataFrame:
        if not checkpoint:
            raise ValueError("a stream needs a checkpoint to remember where it started")
        source = replace(self, start="earliest")
        offsets = Location(spark, f"{checkpoint}/skipped")
        if not offsets.exists():
            backlog = self._files(spark, self._stored_schema(dataset), watch=False)
            backlog = conform_to_schema(backlog, dataset.schema, self.columns)
            offsets.publish_parquet(skipped_offsets(backlog, self.start).write)
        return messages_after(
            source.stream(spark, dataset), spark.read.parquet(offsets.path)
        )

    def _stored_schema(self, dataset: Dataset) -> StructType:
        source_schema = StructType()
        for column in StructType.fromDDL(dataset.schema):
            source_schema.add(
                self.columns.get(column.name, column.name), column.dataType
            )
        return source_schema

    def _files(
        self, spark: SparkSession, schema: StructType | str, watch: bool
    ) -> DataFrame:
        return read_files(
            spark, self.location, self.format, schema, watch=watch, options=self.options
        )

    def _topic(self, spark: SparkSession, dataset: Dataset, watch: bool) -> DataFrame:
        """Read from Kafka, parsing values as JSON unless the dataset uses ``MESSAGE_SCHEMA``."""
        messages = read_kafka(
            spark, self.location, self.options, start=self.start, watch=watch
        )
        if dataset.schema == MESSAGE_SCHEMA:
            return messages
        options = {**FILE_OPTIONS["json"], "mode": "FAILFAST"}
        payload = F.col("msg_value").cast("string")
        record = F.from_json(payload, self._stored_schema(dataset), options).alias(
            "record"
        )
        return messages.filter(payload.isNotNull()).select(record).select("record.*")


def _with_received_at(lines: DataFrame) -> DataFrame:
    return lines.withColumn("received_at", F.current_timestamp())


def conform_to_schema(
    df: DataFrame, schema: str, column_map: Mapping[str, str] | None = None
) -> DataFrame:
    """Select and cast the schema's columns. Raise if any is missing or has an incompatible type."""
    source_types = {name.lower(): data_type for name, data_type in df.dtypes}
    select_cols, errors = [], []
    for column in StructType.fromDDL(schema):
        name = (column_map or {}).get(column.name, column.name)
        expected = column.dataType.simpleString()
        actual = source_types.get(name.lower(), "missing")
        if actual != expected and actual not in _NARROWER_TYPES.get(expected, ()):
            errors.append(f"{name} should be {expected} but is {actual}")
        select_cols.append(F.col(name).cast(column.dataType).alias(column.name))
    if errors:
        raise ValueError("the table does not fit its schema: " + "; ".join(errors))
    return df.select(*select_cols)
