"""Readers for a wide-column table stored as versioned cells."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weirline.operators.ranking import last_per_key
from weirline.sinks.cells import CELL_ID


def current_cells(versions: DataFrame) -> DataFrame:
    """Return the latest version of each cell by ``seq``."""
    return last_per_key(versions, CELL_ID, ["seq"])


def scan_column(versions: DataFrame, family: str, qualifier: str) -> DataFrame:
    """Return the latest ``cell_value`` of one column for each ``row_key``."""
    cells = versions.filter(
        (F.col("col_family") == family) & (F.col("qualifier") == qualifier)
    )
    return cells.groupBy("row_key").agg(
        F.max_by("cell_value", "seq").alias("cell_value")
    )


def get_rows(versions: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the current cells for every ``row_key`` in ``keys``.

    Versions are deduplicated first, so a frequently updated cell adds only one row to the join.
    """
    return current_cells(versions).join(
        keys.select("row_key").distinct(), "row_key", "left_semi"
    )
