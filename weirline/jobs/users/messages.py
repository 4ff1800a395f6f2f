"""Serialize and parse JSON user messages, with ``createDate`` encoded as epoch milliseconds."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirline.datasets import USER_ACCOUNTS
from weirline.functions.clock import from_epoch_millis, date_to_epoch_millis, utc_date
from weirline.functions.json_values import (
    IS_OBJECT,
    JsonField,
    decode_json_fields,
    json_field_names,
    variant_integer,
    variant_json_type,
)
from weirline.sinks import Sink, write_to_all
from weirline.sinks.quarantine import NOT_AN_OBJECT
from weirline.sinks.table import Table, read_table
from weirline.sinks.topics import to_json_messages
from weirline.storage import get_temp_dir

MAX_NAME_LENGTH = 100

# The date is optional, so it is read as a variant to distinguish invalid values from missing ones.
USER_SCHEMA = {
    "user_id": JsonField("id", "bigint"),
    "username": JsonField("username", "string"),
    "age": JsonField("age", "int"),
    "created": JsonField("createDate", "variant"),
}


def decode_users(messages: DataFrame) -> DataFrame:
    """Parse messages into users, setting ``reason`` to the first violated table constraint."""
    created = F.col("created")
    is_date_missing = F.coalesce(variant_json_type(created), F.lit("null")) == "null"
    constraints = {
        NOT_AN_OBJECT: F.col(IS_OBJECT),
        "id is not a non-negative 64-bit integer": F.col("user_id") >= 0,
        f"username is not a string of up to {MAX_NAME_LENGTH} characters": (
            F.length("username") <= MAX_NAME_LENGTH
        ),
        "age is not a 32-bit integer": F.isnotnull("age"),
        "createDate is not a time in epoch milliseconds": F.isnotnull("create_date")
        | is_date_missing,
    }
    reason = F.coalesce(
        *(
            F.when(is_valid, None).otherwise(error)
            for error, is_valid in constraints.items()
        )
    )
    return (
        decode_json_fields(messages, "msg_value", USER_SCHEMA)
        .withColumn("create_ms", variant_integer(created))
        .withColumn("create_date", utc_date(from_epoch_millis(F.col("create_ms"))))
        .withColumn("reason", reason)
        .drop(IS_OBJECT, "created", "create_ms", "msg_key")
    )


def publish_users(
    accounts: DataFrame, target: str, *, topic: str = "user", also: Sequence[Sink] = ()
) -> None:
    """Write one keyless JSON message per account to an outbox table.

    To send them to a broker as well, pass ``sinks.topics.KafkaProducer`` in ``also``.
    """
    user_id = F.col("user_id").alias("id")
    created_ms = date_to_epoch_millis("create_date").alias("createDate")
    messages = to_json_messages(accounts, topic, user_id, "username", "age", created_ms)
    write_to_all(
        messages, [Table.create(accounts.sparkSession, target, messages.schema), *also]
    )


def publish_json_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all accounts and return each message alongside its parsed fields."""
    outbox_path = get_temp_dir(spark, "user-outbox")
    publish_users(USER_ACCOUNTS.load(spark, data_dir, spread=True), outbox_path)
    return decode_json_fields(
        read_table(spark, outbox_path), "value", USER_SCHEMA
    ).select(
        "user_id",
        "topic",
        F.isnotnull("key").alias("has_key"),
        F.col("value").cast("string").alias("value_text"),
        "username",
        "age",
        variant_integer(F.col("created")).alias("create_ms"),
        F.size(json_field_names(F.col("value"))).alias("member_count"),
    )
