"""Convert rows to wide-column cells and store them in a table."""

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from weirline.sinks.table import SINGLE_BUCKET, Buckets, Table

CELL_ID = ("row_key", "col_family", "qualifier")
CELL_SCHEMA = "row_key binary, col_family string, qualifier string, cell_value binary"


def cell_columns(
    row_key: Column, family: str, qualifier: str, value: Column
) -> list[Column]:
    """Return the column expressions for one cell. ``row_key`` and ``value`` must be binary."""
    if not family:
        raise ValueError("a column family needs a name")
    return [
        row_key.alias("row_key"),
        F.lit(family).alias("col_family"),
        F.lit(qualifier).alias("qualifier"),
        value.alias("cell_value"),
    ]


def cell_table(
    spark: SparkSession, path: str, bucket: Buckets = SINGLE_BUCKET
) -> Table:
    """Open or create a table that upserts cells by ``CELL_ID``.

    Each column family has its own partition directory, created when its first cell is written.
    """
    partition_cols = ["col_family"]
    return Table.create(
        spark, path, CELL_SCHEMA, keys=CELL_ID, bucket=bucket, folders=partition_cols
    )
