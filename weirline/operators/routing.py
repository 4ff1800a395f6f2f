"""Tag, filter, union and partition rows. All functions also support streaming DataFrames."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def matching_tags(**conditions: Column) -> Column:
    """Return the names of all conditions that a row matches, in alphabetical order."""
    # Unlike `array_compact`, array concatenation supports codegen.
    empty_tags = F.array().cast("array<string>")
    return F.concat(
        *(
            F.when(conditions[name], F.lit([name])).otherwise(empty_tags)
            for name in sorted(conditions)
        )
    )


def has_any_tag(tags: Column | str, names: Sequence[str]) -> Column:
    """Return whether a row has at least one of the named tags."""
    if not names or any(name is None for name in names):
        raise ValueError("a selection needs tag names, and none of them may be null")
    return F.arrays_overlap(tags, F.lit(list(names)))


def union_all(first: DataFrame, *others: DataFrame) -> DataFrame:
    """Union DataFrames by name, keeping duplicates. Types must match and are never widened."""
    for other in others:
        if dict(other.dtypes) != dict(first.dtypes):
            raise ValueError(
                f"cannot unite {first.schema.simpleString()} with {other.schema.simpleString()}"
            )
    return reduce(lambda acc, df: acc.unionByName(df), others, first)


def checked_partition(partition_id: Column, num_partitions: int) -> Column:
    """Return ``partition_id`` as an int; fail the job unless it is 0 to ``num_partitions - 1``."""
    if num_partitions < 1:
        raise ValueError("the number of partitions must be positive")
    error_message = F.format_string(
        f"partition %s is not between 0 and {num_partitions - 1}", partition_id
    )
    return F.when(
        partition_id.between(0, num_partitions - 1), partition_id.cast("int")
    ).otherwise(F.raise_error(error_message))
