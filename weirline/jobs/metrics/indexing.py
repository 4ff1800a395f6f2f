"""Index metrics into a search store, with one index per metric name."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from weirline.datasets import MESSAGE_ID, MESSAGE_ORDER, METRIC_MESSAGES
from weirline.functions.json_values import IS_OBJECT
from weirline.jobs.metrics.decode import decode_metrics
from weirline.sinks import Sink
from weirline.sinks.quarantine import NOT_AN_OBJECT, Quarantine, filter_accepted
from weirline.sinks.table import Buckets, Table, read_table
from weirline.streaming.history import filter_new_keys
from weirline.streaming.replay import replay
from weirline.streaming.run import Batch, Run


def _safe_folder_name(index_name: Column) -> Column:
    """Return a readable, filesystem-safe name with a hash suffix to avoid collisions."""
    sanitized = F.substring(F.regexp_replace(index_name, r"\W+", "_"), 1, 40)
    return F.concat_ws("-", sanitized, F.hex(F.xxhash64(index_name)))


def validate_metrics(messages: DataFrame) -> DataFrame:
    """Add each message's ``metric_name``, and a rejection ``reason`` if it cannot be indexed."""
    reason = F.when(~F.col(IS_OBJECT), NOT_AN_OBJECT).when(
        F.coalesce("metric_name", F.lit("")) == "", "name is not a non-empty string"
    )
    return (
        decode_metrics(messages, "metric_name")
        .withColumn("reason", reason)
        .drop(IS_OBJECT)
    )


def _build_index_documents(validated: DataFrame) -> DataFrame:
    """Build documents with IDs from topic, partition and offset, so reindexing is idempotent."""
    return filter_accepted(validated).select(
        *MESSAGE_ORDER,
        F.col("metric_name").alias("index_name"),
        F.concat_ws(":", "topic", *MESSAGE_ID).alias("doc_id"),
        F.col("msg_value").cast("string").alias("body"),
        _safe_folder_name(F.col("metric_name")).alias("index"),
    )


def index_metrics(
    messages: DataFrame, target: str, run: Run, *, also: Sequence[Sink] = ()
) -> StreamingQuery:
    """Index each metric as a document under its metric name, and quarantine invalid messages.

    The ``documents`` table is partitioned by index. To also write to a search cluster, in bulk
    requests of at most 3,000 documents, pass ``sinks.clients.search_writer`` in ``also``.
    """
    spark = messages.sparkSession
    bucket = run.by_time("msg_ts")
    schema = _build_index_documents(validate_metrics(messages)).schema
    index_buckets = Buckets(bucket.rule, scattered=True)
    table = Table.create(
        spark, f"{target}/documents", schema, bucket=index_buckets, folders=["index"]
    )
    quarantine = Quarantine(spark, target, bucket)

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        validated = batch.keep(
            validate_metrics(batch_df.dropDuplicates(list(MESSAGE_ID)))
        )
        batch.emit(
            filter_new_keys(
                table, batch, _build_index_documents(validated), MESSAGE_ID
            ),
            table,
            *also,
        )
        batch.emit(validated, quarantine)

    return run.each_batch(messages.drop("msg_key"), process_batch)


def metrics_to_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the entire metric topic and return the stored documents."""
    target = replay(spark, data_dir, METRIC_MESSAGES, index_metrics)
    return read_table(spark, f"{target}/documents").drop("msg_ts", "index")
