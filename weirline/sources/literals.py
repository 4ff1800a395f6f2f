"""Sources built from inline values."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def lines_from_texts(spark: SparkSession, texts: Iterable[str]) -> DataFrame:
    """Convert strings to the text jobs' input schema, numbered from 1 and timestamped now."""
    lines = spark.createDataFrame(
        list(enumerate(texts, 1)), "line_no bigint, line_text string"
    )
    return lines.select(
        "line_no", F.current_timestamp().alias("received_at"), "line_text"
    )
