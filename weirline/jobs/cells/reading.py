"""Scans and lookups over the current cell versions of a wide-column table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirline.datasets import USER_ACCOUNTS, WIDE_CELLS
from weirline.functions.binary import bytes_long, lenient_text, to_utf8_bytes
from weirline.functions.clock import from_epoch_millis, utc_date
from weirline.functions.nulls import all_not_null
from weirline.functions.text import prefix_with_label
from weirline.sinks.console import Console
from weirline.sources.cells import get_rows, scan_column

_PLAIN_DECIMAL = r"\A-?[0-9]+(\.[0-9]+)?\z"


def find_values_with_prefix(
    cells: DataFrame,
    *,
    prefix: str,
    family: str = "info",
    qualifier: str = "bar",
    echo: bool = False,
) -> DataFrame:
    """Scan one column and return the rows whose current value starts with a prefix."""
    row_key = F.col("row_key")
    value = F.col("cell_value")
    current_df = scan_column(cells, family, qualifier)
    matched_df = current_df.filter(F.startswith(value, F.lit(prefix.encode()))).select(
        F.hex(row_key).alias("row_key_hex"),
        lenient_text(row_key).alias("row_key_text"),
        lenient_text(value).alias("value_text"),
    )
    if echo:
        Console(prefix_with_label("row_key_text", "value_text")).write(matched_df)
    return matched_df


def scan_cells_by_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows whose current ``info:bar`` value starts with the table name."""
    return find_values_with_prefix(
        WIDE_CELLS.load(spark, data_dir), prefix=WIDE_CELLS.name
    )


def look_up_accounts(cells: DataFrame, accounts: DataFrame) -> DataFrame:
    """Look up rows in bulk, using account usernames as row keys."""
    keys_df = accounts.select(to_utf8_bytes(F.col("username")).alias("row_key"))
    return get_rows(cells, keys_df).select(
        F.col("row_key").cast("string").alias("username"),
        "col_family",
        "qualifier",
        "seq",
        F.hex("cell_value").alias("value_hex"),
    )


def wide_column_get(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current cells whose row key matches an account's username."""
    return look_up_accounts(
        WIDE_CELLS.load(spark, data_dir), USER_ACCOUNTS.load(spark, data_dir)
    )


def read_time_series(
    cells: DataFrame, *, family: str = "feed", qualifier: str = "reading"
) -> DataFrame:
    """Decode one column's row keys as timestamps and its current values as plain decimals."""
    value_text = lenient_text(F.col("cell_value"))
    return (
        scan_column(cells, family, qualifier)
        .withColumn("epoch_ms", bytes_long(F.col("row_key")))
        .withColumn("cell_time", from_epoch_millis(F.col("epoch_ms")))
        .filter(all_not_null("cell_time"))
        .select(
            "epoch_ms",
            "cell_time",
            utc_date("cell_time").alias("cell_date"),
            F.when(
                value_text.rlike(_PLAIN_DECIMAL), value_text.try_cast("double")
            ).alias("reading"),
        )
    )


def decode_time_keyed_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``feed:reading`` cells, keyed by binary epoch milliseconds, as a time series."""
    return read_time_series(WIDE_CELLS.load(spark, data_dir))
