"""Decode JSON metrics: ``name``, ``timestamp``, string ``tags`` and mixed-type ``fields``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirline.datasets import MESSAGE_ID, MESSAGE_ORDER, METRIC_MESSAGES
from weirline.functions.json_values import (
    JsonField,
    decode_json_fields,
    variant_json_type,
)
from weirline.functions.nulls import all_not_null

SERIES_KEY = ("host_ip", "metric_name")

METRIC_SCHEMA = {
    "metric_name": JsonField("name", "string"),
    "event_ms": JsonField("timestamp", "bigint"),
    "cluster_name": JsonField("tags.cluster", "string"),
    "host_ip": JsonField("tags.host_ip", "string"),
    "used_percent": JsonField("fields.used_percent", "double"),
}


def decode_metrics(messages: DataFrame, *columns: str) -> DataFrame:
    """Add the given metric columns (all by default); missing or mistyped values become null."""
    json_fields = {name: METRIC_SCHEMA[name] for name in columns or METRIC_SCHEMA}
    return decode_json_fields(messages, "msg_value", json_fields)


def usage_samples(messages: DataFrame) -> DataFrame:
    """Extract usage samples with a non-null host, metric name and ``used_percent``."""
    required_cols = (*SERIES_KEY, "used_percent")
    decoded_df = decode_metrics(messages, *required_cols)
    return decoded_df.filter(all_not_null(*required_cols)).select(
        *MESSAGE_ORDER, *required_cols
    )


def explode_metric_fields(messages: DataFrame) -> DataFrame:
    """Explode each message into one row per field, with ``field_name`` and a variant ``value``."""
    header_fields = {
        name: METRIC_SCHEMA[name] for name in ("metric_name", "event_ms", "host_ip")
    }
    json_fields = {
        **header_fields,
        "fields": JsonField("fields", "map<string, variant>"),
    }
    return decode_json_fields(messages, "msg_value", json_fields).select(
        *MESSAGE_ID, *header_fields, F.explode("fields").alias("field_name", "value")
    )


def flatten_fields(messages: DataFrame) -> DataFrame:
    """Flatten metric fields into distinct rows with their JSON type and numeric or text value."""
    json_type = F.col("value_kind")
    value = F.col("value")
    return (
        explode_metric_fields(messages)
        .withColumn("value_kind", variant_json_type(value))
        .select(
            *MESSAGE_ID,
            "field_name",
            "metric_name",
            "host_ip",
            "value_kind",
            F.when(json_type == "number", value.cast("double")).alias("number_value"),
            F.when(json_type.isin("string", "boolean"), value.cast("string")).alias(
                "text_value"
            ),
        )
        .distinct()
    )


def flatten_metric_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed row per field of each metric message."""
    return flatten_fields(METRIC_MESSAGES.load(spark, data_dir, spread=True))
