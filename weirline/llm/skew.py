"""Key salting for joining rows back to their groups when group sizes are skewed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weirline.session import shuffle_partitions

# Fewer than this many keys can exceed the split size, which bounds the broadcast of hot keys.
MAX_SPLITS = 65_536
_SPLITS_PER_TASK = 4


def with_salt_counts(df: DataFrame, groups: DataFrame, join_key: str) -> DataFrame:
    """Add ``_parts``, the number of salt buckets for each row's key. Key values should be small.

    ``groups`` is a materialized table with each key's row count in ``n_rows``. A key's salt count
    is its row count divided by the target split size, rounded up.
    """
    return _join_salt_counts(df, groups, join_key, _parts(groups))


def salted_join_to_groups(
    df: DataFrame,
    groups: DataFrame,
    join_key: str,
    salt_by: Column,
    *,
    always_shuffle: bool = False,
) -> DataFrame:
    """Inner join on ``join_key``, salting each key with the counts ``with_salt_counts`` computes.

    The salt is a hash of ``salt_by`` and the partition id, so identical rows are also spread out
    and a retried task assigns the same salts. Use ``always_shuffle`` when ``groups`` is small on
    disk but has too many rows to broadcast.
    """
    salt_count = _parts(groups)
    salt = F.pmod(F.xxhash64(salt_by, F.spark_partition_id()), "_parts")
    salted_df = _join_salt_counts(df, groups, join_key, salt_count).withColumn(
        "_salt", salt
    )
    replicated_groups = groups.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), salt_count - 1))
    )
    if always_shuffle:
        replicated_groups = replicated_groups.hint("merge")
    return salted_df.join(replicated_groups, [join_key, "_salt"]).drop(
        "_parts", "_salt", "n_rows"
    )


def _parts(groups: DataFrame) -> Column:
    num_splits = min(
        _SPLITS_PER_TASK * shuffle_partitions(groups.sparkSession), MAX_SPLITS
    )
    rows_per_split = (groups.agg(F.sum("n_rows")).first()[0] or 0) // num_splits + 1
    return F.ceil(F.col("n_rows") / rows_per_split)


def _join_salt_counts(
    df: DataFrame, groups: DataFrame, join_key: str, salt_count: Column
) -> DataFrame:
    hot_keys = (
        groups.select(join_key, salt_count.alias("_parts"))
        .filter(F.col("_parts") > 1)
        .distinct()
    )
    return df.join(F.broadcast(hot_keys), join_key, "left").fillna({"_parts": 1})
