"""Pivot a wide-column table into a typed relational table."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weirline.datasets import WIDE_CELLS
from weirline.functions.binary import bytes_long, strict_text
from weirline.sinks.table import Table, read_table
from weirline.sources.cells import current_cells
from weirline.storage import get_temp_dir

# Cell value decoders by type. Each returns null if the bytes are invalid for that type.
_DECODERS = {"string": strict_text, "bigint": bytes_long, "binary": lambda data: data}


@dataclass(frozen=True)
class CellColumn:
    """A cell-to-column mapping, decoded as UTF-8 text, a big-endian integer or raw bytes."""

    name: str
    family: str
    qualifier: str
    type: str

    def __post_init__(self):
        if self.type not in _DECODERS:
            raise ValueError(
                f"the type of {self.name} must be one of {', '.join(_DECODERS)}"
            )

    def is_source(self) -> Column:
        return (F.col("col_family") == self.family) & (
            F.col("qualifier") == self.qualifier
        )

    def value(self) -> Column:
        return F.when(self.is_source(), _DECODERS[self.type](F.col("cell_value")))


PROFILE_COLUMNS = (
    CellColumn("bar", "info", "bar", "string"),
    CellColumn("city", "info", "city", "string"),
    CellColumn("visits", "stats", "visits", "bigint"),
)


def tabulate_cells(
    cells: DataFrame, target: str, *, columns: Sequence[CellColumn]
) -> None:
    """Pivot the current cell versions and write one typed row per row key.

    Values that cannot be decoded become null and are counted in the row's ``unfit_cells``.
    Unmapped cells are counted in ``other_cells``.
    """
    is_mapped, is_invalid = F.lit(False), F.lit(False)
    for column in columns:
        is_mapped |= column.is_source()
        is_invalid |= column.is_source() & column.value().isNull()
    grouped = current_cells(cells).groupBy(F.hex("row_key").alias("row_key_hex"))
    typed_df = grouped.agg(
        *(F.max(column.value()).alias(column.name) for column in columns),
        F.count_if(is_invalid).alias("unfit_cells"),
        F.count_if(~is_mapped).alias("other_cells"),
    )
    Table.create(
        cells.sparkSession, target, typed_df.schema, keys=["row_key_hex"]
    ).replace(typed_df)


def cells_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row of the wide-column table as a typed profile record."""
    target = get_temp_dir(spark, "profiles")
    tabulate_cells(WIDE_CELLS.load(spark, data_dir), target, columns=PROFILE_COLUMNS)
    return read_table(spark, target)
