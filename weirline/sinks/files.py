"""Export DataFrames as text, CSV, JSON or partitioned Parquet files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weirline.operators.routing import checked_partition
from weirline.sources.files import FILE_OPTIONS

_BYTE_ORDER_MARK = "\ufeff"
# `monotonically_increasing_id` stores the row number within a partition in its lowest 33 bits.
_ROWS_PER_TASK = 1 << 33


def write_lines(df: DataFrame, text_col: str, path: str) -> None:
    """Append the non-null ``text_col`` values to ``path`` as newline-terminated UTF-8 text."""
    line = F.col(text_col)
    # Readers strip one leading BOM per file, so add an extra one if the first line starts with it.
    is_first_row = F.monotonically_increasing_id() % _ROWS_PER_TASK == 0
    bom = F.when(
        is_first_row & line.startswith(_BYTE_ORDER_MARK), _BYTE_ORDER_MARK
    ).otherwise("")
    df.filter(line.isNotNull()).select(F.concat(bom, line)).write.mode("append").text(
        path
    )


def write_records(df: DataFrame, path: str, file_format: str) -> None:
    """Append files that round-trip losslessly through ``sources.files.read_files``."""
    options = FILE_OPTIONS.get(file_format, {})
    df.write.format(file_format).options(**options).mode("append").save(path)


def write_partitions(
    df: DataFrame, path: str, partition_expr: Column, num_partitions: int
) -> None:
    """Write Parquet to up to ``num_partitions`` ``partition_no=N`` directories.

    ``partition_expr`` selects each row's partition. Small partitions are coalesced into few files,
    while a skewed partition is written by several tasks.
    """
    output_df = df.withColumn(
        "partition_no", checked_partition(partition_expr, num_partitions)
    )
    output_df.hint("rebalance", "partition_no").write.partitionBy(
        "partition_no"
    ).parquet(path)
