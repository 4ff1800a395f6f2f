"""Maintain a product catalog from a stream of change events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from weirline.datasets import MESSAGE_ID, PRODUCT_MESSAGES
from weirline.functions.nulls import all_not_null
from weirline.jobs.products.events import (
    DELISTED,
    FROZEN,
    LISTED,
    REMOVED,
    decode_products,
)
from weirline.sinks.table import Table, read_table
from weirline.streaming.history import upsert_latest
from weirline.streaming.replay import replay
from weirline.streaming.run import Batch, Run

_VERSION_ORDER = ("updated_at", *MESSAGE_ID)


def maintain_catalog(messages: DataFrame, target: str, run: Run) -> StreamingQuery:
    """Upsert product events into a catalog, replacing the whole row with the latest message.

    Deleted products remain as tombstones (``deleted``), so an older message cannot restore them.
    """
    status = F.col("status")
    status_name = (
        F.when(status == LISTED, "listed")
        .when(status == DELISTED, "delisted")
        .when(status == FROZEN, "frozen")
        .otherwise("unknown")
    )
    events = decode_products(
        messages, "product_id", "name", "shop_id", "price", "status"
    )
    changes = events.filter(all_not_null("product_id")).select(
        "product_id",
        "name",
        "shop_id",
        "price",
        F.col("msg_ts").alias("updated_at"),
        status_name.alias("status_name"),
        *MESSAGE_ID,
        status.eqNullSafe(REMOVED).alias("deleted"),
    )
    keys = ["product_id"]
    bucket = run.by_key("product_id")
    catalog = Table.create(
        messages.sparkSession, target, changes.schema, keys=keys, bucket=bucket
    )

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        upsert_latest(catalog, batch, batch.keep(batch_df), keys, _VERSION_ORDER)

    return run.each_batch(changes, process_batch)


def product_catalog_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the entire product topic and return the catalog, excluding deleted products."""
    target = replay(spark, data_dir, PRODUCT_MESSAGES, maintain_catalog, spread=True)
    return (
        read_table(spark, target).filter(~F.col("deleted")).drop("deleted", *MESSAGE_ID)
    )
