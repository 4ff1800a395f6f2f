"""Select the first, last or top N rows of each group."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], count: int
) -> DataFrame:
    """Return the first ``count`` rows of each group, with their 1-based rank in ``place``.

    For ``count`` up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1,000 by default), each
    task applies the per-group limit before the shuffle, so group size does not matter.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("place", rank).filter(F.col("place") <= count)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row for each key. Nulls are not filled from later rows."""
    return _one_per_key(df, keys, order, F.min_by)


def last_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the last row for each key. Nulls are not filled from earlier rows."""
    return _one_per_key(df, keys, order, F.max_by)


def _one_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    value_struct = F.struct(*(name for name in df.columns if name not in keys))
    deduped_df = df.groupBy(*keys).agg(
        agg_func(value_struct, F.struct(*order)).alias("_row")
    )
    return deduped_df.select(
        *(name if name in keys else f"_row.{name}" for name in df.columns)
    )
