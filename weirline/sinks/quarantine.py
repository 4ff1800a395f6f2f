"""Quarantine rejected messages so that they can be fixed and replayed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirline.datasets import MESSAGE_ID
from weirline.sinks.table import SINGLE_BUCKET, Buckets, Table

NOT_AN_OBJECT = "value is not a UTF-8 JSON object"

_SCHEMA = (
    "topic string, partition_no bigint, msg_offset bigint, msg_ts timestamp, msg_value binary, "
    "reason string"
)


class Quarantine:
    """A sink that stores each rejected message once in ``<target>/rejected``.

    Each row includes the raw value and the rejection reason.
    """

    def __init__(
        self, spark: SparkSession, target: str, bucket: Buckets = SINGLE_BUCKET
    ):
        keys = ["topic", *MESSAGE_ID]
        self.table = Table.create(
            spark, f"{target}/rejected", _SCHEMA, keys=keys, bucket=bucket
        )

    def write(self, df: DataFrame, token: str | None = None) -> None:
        """Write the decoded messages that have a rejection ``reason``."""
        rejected_df = df.filter(F.col("reason").isNotNull()).select(
            *self.table.schema.names
        )
        self.table.write(rejected_df.distinct(), token)


def filter_accepted(decoded_df: DataFrame) -> DataFrame:
    """Return the decoded messages that have no rejection ``reason``, dropping that column."""
    return decoded_df.filter(F.col("reason").isNull()).drop("reason")


def fail_if_rejected(decoded_df: DataFrame) -> None:
    """Raise a ``ValueError`` identifying one rejected message, if there are any."""
    rejected = (
        decoded_df.filter(F.col("reason").isNotNull())
        .select(*MESSAGE_ID, "reason")
        .first()
    )
    if rejected:
        raise ValueError("partition {}, offset {}: {}".format(*rejected))
