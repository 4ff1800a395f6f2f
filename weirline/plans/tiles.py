"""Join two DataFrames that may both be heavily skewed on the same join key.

The row pairs of a key form a join matrix, which is split into tiles for hot keys. Each left row is
assigned to one row of tiles and each right row to one column, so every pair is joined in exactly
one tile (Okcan and Riedewald, "Processing theta-joins using MapReduce", 2011).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weirline.session import shuffle_partitions

# A key is split when its estimated row count on either side exceeds this threshold.
TILE_ROWS = 2048
SAMPLE_RATE = 1 / 128

# The grid is broadcast, so it is limited to this many of the hottest keys. Other keys are joined
# unsplit, and none of them can account for more than 1 / _MAX_SPLIT_KEYS of all tiles.
_MAX_SPLIT_KEYS = 50_000
_TILES_PER_TASK = 4


def tiled_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join on ``keys``, tiling hot keys. Tile sizes are computed eagerly in one pass."""
    spark = left.sparkSession
    n_tasks = shuffle_partitions(left.sparkSession)
    key_hash = F.xxhash64(*keys).alias("_key")
    shapes_df = _grid_shapes(
        left.select(key_hash), right.select(key_hash), _TILES_PER_TASK * n_tasks
    )
    shapes_table = shapes_df.toArrow()
    if not shapes_table.num_rows:
        return left.join(right, list(keys))
    grid_df = F.broadcast(spark.createDataFrame(shapes_table))

    def assign_tiles(df: DataFrame, hash_dim: str, copy_dim: str) -> DataFrame:
        joined_df = (
            df.select("*", key_hash)
            .join(grid_df, "_key", "left")
            .fillna(1, [hash_dim, copy_dim])
        )
        coords = {
            hash_dim: F.pmod(F.hash(*df.columns), hash_dim),
            copy_dim: F.col("_copy"),
        }
        tile_id = coords["_down"] * F.col("_across") + coords["_across"]
        # Assign a key's tiles to partitions round-robin. Hashing would distribute them unevenly.
        partition_id = (F.pmod("_key", F.lit(n_tasks)) + tile_id).cast("int") % n_tasks
        return (
            joined_df.withColumn(
                "_copy", F.explode(F.sequence(F.lit(0), F.col(copy_dim) - 1))
            )
            .select(*df.columns, tile_id.alias("_tile"), partition_id.alias("_task"))
            .repartitionById(n_tasks, "_task")
        )

    left_df = assign_tiles(left, "_down", "_across")
    right_df = assign_tiles(right, "_across", "_down")
    return left_df.join(right_df, [*keys, "_tile", "_task"]).drop("_tile", "_task")


def _grid_shapes(
    left_keys: DataFrame, right_keys: DataFrame, max_tiles: int
) -> DataFrame:
    """Return each hot key's grid size, ``_down`` by ``_across``, capped at about ``max_tiles``."""

    def estimate_tiles(is_on_side: Column) -> Column:
        return F.greatest(
            F.ceil(F.count_if(is_on_side) / (SAMPLE_RATE * TILE_ROWS)), F.lit(1)
        )

    is_left = F.col("is_left")
    num_tiles = F.col("_down") * F.col("_across")
    scale_factor = F.sqrt(F.greatest(num_tiles / max_tiles, F.lit(1)))
    scaled_dims = {
        dim: F.least(F.ceil(F.col(dim) / scale_factor), F.lit(max_tiles)).cast("int")
        for dim in ("_down", "_across")
    }
    return (
        left_keys.withColumn("is_left", F.lit(True))
        .union(right_keys.withColumn("is_left", F.lit(False)))
        .sample(SAMPLE_RATE, seed=1)
        .groupBy("_key")
        .agg(
            estimate_tiles(is_left).alias("_down"),
            estimate_tiles(~is_left).alias("_across"),
        )
        .filter(num_tiles > 1)
        .orderBy(num_tiles.desc())
        .limit(_MAX_SPLIT_KEYS)
        .withColumns(scaled_dims)
    )
