"""Publishing messages to Kafka."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def to_json_messages(df: DataFrame, topic: str, *cols: Column | str) -> DataFrame:
    """Serialize each row as a keyless JSON message, omitting null fields. Supports streams."""
    return df.select(
        F.lit(topic).alias("topic"),
        F.lit(None).cast("binary").alias("key"),
        F.to_json(F.struct(*cols), {"ignoreNullFields": "true"})
        .cast("binary")
        .alias("value"),
    )


@dataclass(frozen=True)
class KafkaProducer:
    """Sends ``topic, key, value`` rows at least once. ``options`` are Spark's Kafka options."""

    options: Mapping[str, str]

    def write(self, df: DataFrame, token: str | None = None) -> None:
        df.select("topic", "key", "value").write.format("kafka").options(
            **self.options
        ).save()
