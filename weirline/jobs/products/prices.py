"""Track each product's latest price and price history."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from weirline.datasets import MESSAGE_ORDER, PRODUCT_MESSAGES
from weirline.functions.text import prefix_with_label
from weirline.jobs.products.events import decode_products
from weirline.operators.folds import value_periods
from weirline.plans.lineage import materialize
from weirline.sinks import Sink
from weirline.sinks.console import optional_console_sinks
from weirline.sinks.quarantine import Quarantine, filter_accepted
from weirline.sinks.table import Table, read_table
from weirline.streaming.history import upsert_latest
from weirline.streaming.replay import replay
from weirline.streaming.run import Batch, Run

PRICE_HASH_KEY = "redis-sink"

_HASH_ENTRY_KEY = ("field", "hash_key")
_HASH_SCHEMA = (
    "hash_key string, field string, field_value string, "
    "msg_ts timestamp, partition_no bigint, msg_offset bigint"
)


def validate_prices(messages: DataFrame) -> DataFrame:
    """Add ``product_id`` and ``price``, and a rejection ``reason`` if either is missing or invalid."""
    reason = F.coalesce(
        "reason",
        F.when(F.isnull("product_id"), "id is not a 64-bit integer"),
        F.when(F.isnull("price"), "price is not a 64-bit integer"),
    )
    return decode_products(messages, "product_id", "price").withColumn("reason", reason)


def keep_latest_prices(
    messages: DataFrame,
    target: str,
    run: Run,
    *,
    hash_key: str = PRICE_HASH_KEY,
    echo: bool = False,
    also: Sequence[Sink] = (),
) -> StreamingQuery:
    """Maintain a hash of product ID to latest price, and quarantine messages that lack either.

    Each ``hash`` table entry stores its message's timestamp, partition and offset, so an older
    price never overwrites a newer one. Sinks in ``also``, such as ``sinks.clients.hash_writer``,
    receive the latest entry for each product in the batch.
    """
    spark = messages.sparkSession
    bucket = run.by_key("field")
    table = Table.create(
        spark, f"{target}/hash", _HASH_SCHEMA, keys=_HASH_ENTRY_KEY, bucket=bucket
    )
    quarantine = Quarantine(spark, target, run.by_time("msg_ts"))
    extra_sinks = [
        *also,
        *optional_console_sinks(echo, prefix_with_label("field", "field_value")),
    ]
    entries = validate_prices(messages).select(
        F.lit(hash_key).alias("hash_key"),
        F.col("product_id").cast("string").alias("field"),
        F.col("price").cast("string").alias("field_value"),
        *MESSAGE_ORDER,
        "topic",
        F.when(F.isnotnull("reason"), F.col("msg_value")).alias("msg_value"),
        "reason",
    )

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        validated = batch.keep(batch_df)
        upsert_latest(
            table, batch, filter_accepted(validated), _HASH_ENTRY_KEY, MESSAGE_ORDER
        )
        batch.emit(validated, quarantine)
        if extra_sinks:
            batch_keys = filter_accepted(validated).select(*_HASH_ENTRY_KEY).distinct()
            latest = table.read(table.touched_by(batch_keys)).join(
                batch_keys, list(_HASH_ENTRY_KEY), "left_semi"
            )
            batch.emit(latest.select("hash_key", "field", "field_value"), *extra_sinks)

    return run.each_batch(entries, process_batch)


def product_prices_to_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the entire product topic and return the hash of latest prices."""
    target = replay(spark, data_dir, PRODUCT_MESSAGES, keep_latest_prices, spread=True)
    return read_table(spark, f"{target}/hash").drop(*MESSAGE_ORDER)


def list_price_periods(messages: DataFrame) -> DataFrame:
    """Build each product's price history, with one row per period of constant price (SCD Type 2)."""
    valid_prices = filter_accepted(validate_prices(messages)).select(
        "product_id", "price", *MESSAGE_ORDER
    )
    prices = materialize(valid_prices.distinct(), "prices")
    periods = value_periods(prices, ["product_id"], MESSAGE_ORDER, "msg_ts", "price")
    return periods.withColumnsRenamed(
        {"previous": "previous_price", "length": "messages"}
    )


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's price periods, with their start, end and previous price."""
    return list_price_periods(PRODUCT_MESSAGES.load(spark, data_dir, spread=True))
