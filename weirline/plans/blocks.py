"""Range-partition the rows of hot keys into ordered blocks.

A window partitioned by key sends all of a key's rows to one task. Grouping by key and block instead
keeps every group near a fixed fraction of the input, and because blocks are consecutive, their
results can be merged afterwards. Block boundaries come from a hash-based sample, so they are
deterministic for a given input. They affect only how work is distributed, never the result.
"""

import json
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from weirline.functions.evaluation import once
from weirline.session import shuffle_partitions

BLOCK = "_block"

# Each boundary adds one block to a key, so there are at most twice this many nonzero blocks.
# Broadcasts of tables with one row per nonzero block rely on this bound.
MAX_BOUNDARIES = 32_768

# A block spans at least SAMPLES_PER_BLOCK sampled rows, representing about 4,000 input rows. With
# enough data, up to eight times as many samples are used, which makes block sizes more uniform.
SAMPLE_RATE = 1 / 128
SAMPLES_PER_BLOCK = 32
_MAX_OVERSAMPLING = 8
_BLOCKS_PER_TASK = 8

# Splitting costs an extra pass, so keys with less than about half a task's rows are not split.
MIN_CUTS_PER_KEY = 4

_KEY = "_key"
_SAMPLING_BUCKETS = 1 << 30


def sample_of(rows: DataFrame, identifying: Sequence[str]) -> DataFrame:
    """Sample rows for boundary estimation by hashing the columns that identify a row."""
    bucket = F.pmod(F.xxhash64(F.lit("sample"), *identifying), F.lit(_SAMPLING_BUCKETS))
    return rows.filter(bucket < int(SAMPLE_RATE * _SAMPLING_BUCKETS))


def with_blocks(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    sample: DataFrame | None = None,
) -> DataFrame:
    """Add ``BLOCK``: 0 for unsplit keys, otherwise a positive ID that increases with ``order``.

    Rows that tie on ``order`` share a block. Boundaries are computed eagerly, in one pass over
    ``keys`` and ``order``. If ``rows`` is expensive to compute, pass a ``sample`` built by applying
    the same transformations to ``sample_of`` its source.
    """
    sort_key = _position(rows, keys, order)
    id_cols = [*keys, *order]
    bounds = _find_boundaries(
        sample_of(rows, id_cols) if sample is None else sample, sort_key, id_cols
    )
    if not bounds:
        return rows.withColumn(BLOCK, F.lit(0))
    search_key = {
        name: sort_key[name] for name in _distinguishing_fields(bounds, order)
    }
    flagged_df = rows.withColumn("_is_heavy", _is_split_key(keys, bounds))
    block_id = F.when(F.col("_is_heavy"), F.col("_reached") + 1).otherwise(0)
    indexed_df = _count_boundaries_reached(flagged_df, search_key, bounds)
    return indexed_df.select(*rows.columns, once(block_id).alias(BLOCK))


def hot_key_condition(rows: DataFrame, keys: Sequence[str]) -> Column:
    """Return a predicate matching the keys with enough rows to fill several blocks."""
    sample_df = sample_of(rows, rows.columns)
    return _is_split_key(
        keys, _find_boundaries(sample_df, _position(rows, keys, ()), rows.columns)
    )


def _key_hash(keys: Sequence[str]) -> Column:
    return F.xxhash64(F.lit(0), *keys)


def _is_split_key(keys: Sequence[str], bounds: list[dict]) -> Column:
    return _key_hash(keys).isin(sorted({bound[_KEY] for bound in bounds}))


def _position(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> dict[str, Column]:
    """Return the sort key fields. Timestamps become microseconds to stay exact in JSON."""
    ts_cols = {name for name, data_type in rows.dtypes if data_type == "timestamp"}
    fields = {
        name: F.unix_micros(name) if name in ts_cols else F.col(name) for name in order
    }
    return {_KEY: _key_hash(keys), **fields}


def _as_struct(fields: dict[str, Column]) -> Column:
    return F.struct(*(field.alias(name) for name, field in fields.items()))


def _find_boundaries(
    sample_df: DataFrame, sort_key: dict[str, Column], identifying: Sequence[str]
) -> list[dict]:
    """Return evenly spaced boundaries from a sorted, bounded sample, for keys that span several."""
    n_blocks = min(
        _BLOCKS_PER_TASK * shuffle_partitions(sample_df.sparkSession), MAX_BOUNDARIES
    )
    # Capping the rows in each of `n_blocks` hash buckets bounds the sample size without a count.
    bucket = F.pmod(F.xxhash64(F.lit("lot"), *identifying), F.lit(n_blocks))
    priority = F.xxhash64(F.lit("luck"), *identifying)
    sorted_sample_df = (
        sample_df.select(
            _as_struct(sort_key).alias("position"),
            bucket.alias("lot"),
            priority.alias("luck"),
        )
        .withColumn(
            "draw", F.row_number().over(Window.partitionBy("lot").orderBy("luck"))
        )
        .filter(
            F.col("draw")
            <= SAMPLES_PER_BLOCK * min(MAX_BOUNDARIES // n_blocks, _MAX_OVERSAMPLING)
        )
        .agg(F.sort_array(F.collect_list("position")).alias("sample"))
    )
    stride = F.greatest(F.floor(F.size("sample") / n_blocks), F.lit(SAMPLES_PER_BLOCK))
    quantiles = F.filter("sample", lambda _, index: (index + 1) % stride == 0)
    candidates = json.loads(sorted_sample_df.select(F.to_json(quantiles)).first()[0])
    counts_by_key = Counter(bound[_KEY] for bound in candidates)
    return [
        bound for bound in candidates if counts_by_key[bound[_KEY]] >= MIN_CUTS_PER_KEY
    ]


def _distinguishing_fields(bounds: list[dict], order: Sequence[str]) -> list[str]:
    """Return the fewest leading sort fields that distinguish the boundaries.

    Comparing a single field is much faster than comparing several.
    """
    fields = [_KEY] if bounds[0][_KEY] != bounds[-1][_KEY] else []
    for name in order:
        fields.append(name)
        if len(
            {repr([bound.get(field) for field in fields]) for bound in bounds}
        ) == len(bounds):
            break
    return fields


def _count_boundaries_reached(
    rows: DataFrame, sort_key: dict[str, Column], bounds: list[dict]
) -> DataFrame:
    """Add ``_reached``, the number of boundaries at or before each hot-key row's sort key.

    The binary search is unrolled into one projection per step so that it stays in generated code.
    """
    key_schema: StructType = (
        rows.select(_as_struct(sort_key)).schema[0].dataType.toNullable()
    )

    def to_comparable(struct: Column) -> Column:
        return struct[key_schema.names[0]] if len(key_schema) == 1 else struct

    row_position = F.when(
        F.col("_is_heavy"), to_comparable(_as_struct(sort_key).cast(key_schema))
    )
    rows = rows.withColumn("_position", row_position)
    index = F.lit(0)
    for bit in reversed(range(len(bounds).bit_length())):
        midpoints_json = F.lit(json.dumps(bounds[(1 << bit) - 1 :: 2 << bit]))
        midpoint = F.get(
            to_comparable(F.from_json(midpoints_json, ArrayType(key_schema))), index
        )
        goes_right = F.when(midpoint <= F.col("_position"), 1).otherwise(0)
        rows = rows.withColumn("_reached", index * 2 + goes_right)
        index = F.col("_reached")
    return rows
