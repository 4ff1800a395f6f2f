"""Materialize or cache intermediate results to avoid recomputation."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame

from weirline.storage import get_temp_dir


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Truncate lineage by writing Parquet to the shared temp directory and reading it back.

    The result survives executor loss, and later scans benefit from column pruning.
    """
    spark = rows.sparkSession
    path = get_temp_dir(spark, label)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist the DataFrame for reuse within the context. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


@contextmanager
def cached_on_disk(rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``cached``, but use executor disks instead of memory to handle data of any size."""
    try:
        yield rows.persist(StorageLevel.DISK_ONLY)
    finally:
        rows.unpersist()
