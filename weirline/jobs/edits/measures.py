"""Column expressions and aggregations shared by the page edit jobs."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def byte_change() -> Column:
    """Return the bytes added or removed by an edit, treating null as zero."""
    return F.coalesce("byte_diff", F.lit(0))


def net_bytes() -> Column:
    return F.sum(byte_change()).alias("net_bytes")


def edit_count() -> Column:
    return F.count("*").alias("edits")
