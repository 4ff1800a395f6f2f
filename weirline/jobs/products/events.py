"""Decode product events into a typed table and aggregate them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirline.datasets import MESSAGE_ID, PAGE_EDITS, PRODUCT_MESSAGES
from weirline.functions.json_values import IS_OBJECT, JsonField, decode_json_fields
from weirline.functions.text import ascii_words
from weirline.operators.routing import union_all
from weirline.plans.lineage import cached
from weirline.sinks.quarantine import (
    NOT_AN_OBJECT,
    Quarantine,
    filter_accepted,
    fail_if_rejected,
)
from weirline.sinks.table import Table, read_table
from weirline.storage import get_temp_dir

# Product `status` codes.
LISTED, DELISTED, FROZEN, REMOVED = 1, -1, -2, -3

PRODUCT_SCHEMA = {
    "product_id": JsonField("id", "bigint"),
    "category_id": JsonField("categoryId", "bigint"),
    "code": JsonField("code", "string"),
    "shop_id": JsonField("shopId", "bigint"),
    "shop_name": JsonField("shopName", "string"),
    "brand_id": JsonField("brandId", "bigint"),
    "brand_name": JsonField("brandName", "string"),
    "name": JsonField("name", "string"),
    "image_url": JsonField("imageUrl", "string"),
    "status": JsonField("status", "int"),
    "product_type": JsonField("type", "int"),
    "tags": JsonField("tags", "array<string>"),
    "price": JsonField("price", "bigint"),
}
_ZERO_DEFAULT_COLUMNS = ("status", "product_type")


def decode_products(messages: DataFrame, *columns: str) -> DataFrame:
    """Decode the given product columns (default: all) and add a ``reason`` to malformed messages.

    Missing or wrongly typed fields become null, or 0 for status and type.
    """
    fields = {name: PRODUCT_SCHEMA[name] for name in columns or PRODUCT_SCHEMA}
    zero_filled = {
        name: F.coalesce(name, F.lit(0))
        for name in _ZERO_DEFAULT_COLUMNS
        if name in fields
    }
    return (
        decode_json_fields(messages, "msg_value", fields)
        .withColumns(
            {**zero_filled, "reason": F.when(~F.col(IS_OBJECT), NOT_AN_OBJECT)}
        )
        .drop(IS_OBJECT)
    )


def store_product_events(
    messages: DataFrame, target: str, *, strict: bool = False
) -> None:
    """Decode a product topic into the ``events`` table, and quarantine malformed messages.

    In strict mode a malformed message fails the job before anything is written.
    """
    spark = messages.sparkSession
    with cached(decode_products(messages)) as decoded:
        if strict:
            fail_if_rejected(decoded)
        events = (
            filter_accepted(decoded).select(*MESSAGE_ID, *PRODUCT_SCHEMA).distinct()
        )
        Table.create(spark, f"{target}/events", events.schema, keys=MESSAGE_ID).write(
            events
        )
        Quarantine(spark, target).write(decoded)


def decode_product_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every valid product message, decoded with the full product schema."""
    target = get_temp_dir(spark, "product-events")
    store_product_events(PRODUCT_MESSAGES.load(spark, data_dir, spread=True), target)
    return read_table(spark, f"{target}/events")


def total_by_shop_and_tag(messages: DataFrame) -> DataFrame:
    """Aggregate product events by shop, first tag and whether the product is listed."""
    events = filter_accepted(
        decode_products(messages, "shop_id", "tags", "status", "product_id", "price")
    )
    group_keys = {
        "shop_id": F.col("shop_id"),
        "first_tag": F.get("tags", 0),
        "listed": F.col("status") == LISTED,
    }
    return (
        events.withColumns(group_keys)
        .select(*MESSAGE_ID, *group_keys, "product_id", "price")
        .distinct()
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("messages"),
            F.count_distinct("product_id").alias("products"),
            F.max("price").alias("max_price"),
        )
    )


def composite_key_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return message count, product count and maximum price by shop, first tag and listed flag."""
    return total_by_shop_and_tag(PRODUCT_MESSAGES.load(spark, data_dir, spread=True))


def count_shared_terms(messages: DataFrame, edits: DataFrame) -> DataFrame:
    """Count each term's occurrences in edit summaries and in product tags."""
    product_tags = (
        decode_products(messages, "tags").select(*MESSAGE_ID, "tags").distinct()
    )
    terms = union_all(
        edits.select(
            F.explode(ascii_words("summary")).alias("term"),
            F.lit(False).alias("is_tag"),
        ),
        product_tags.select(
            F.explode("tags").alias("term"), F.lit(True).alias("is_tag")
        ),
    )
    is_tag = F.col("is_tag")
    return (
        terms.filter(F.col("term") != "")
        .groupBy("term")
        .agg(
            F.count_if(~is_tag).alias("from_edits"),
            F.count_if(is_tag).alias("from_products"),
        )
    )


def connect_flat_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return term counts from edit summaries and product tags, with one column per source."""
    messages = PRODUCT_MESSAGES.load(spark, data_dir, spread=True)
    return count_shared_terms(messages, PAGE_EDITS.load(spark, data_dir, spread=True))
