"""Apply a Python function to one column in size-bounded slices of Arrow batches."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from weirline.llm.corpus import text_or_empty

# Keep slices small: Python objects use tens of times more memory than their source text.
SLICE_SIZE = 1 << 20

BatchFunction = Callable[[pa.Array], Sequence[pa.Array]]


def map_texts(docs: DataFrame, batch_fn: BatchFunction, schema: str) -> DataFrame:
    """Apply ``map_values`` to the texts. Nulls become empty and invalid UTF-8 becomes U+FFFD."""
    return map_values(docs, F.make_valid_utf8(text_or_empty()), batch_fn, schema)


def map_values(
    docs: DataFrame, value: Column, batch_fn: BatchFunction, schema: str
) -> DataFrame:
    """Apply ``batch_fn`` to a string or list column; return ``doc_id`` and the ``schema`` columns.

    Values are never split: each call receives at most ``SLICE_SIZE`` bytes or elements, plus one
    more value. Each task uses its own copy of ``batch_fn``.
    """
    input_df = docs.select("doc_id", value.alias("value"))
    output_schema = StructType([input_df.schema[0], *StructType.fromDDL(schema)])
    column_names = output_schema.names

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in pairwise(_slice_boundaries(batch[1])):
                ids, values = batch[start:end].columns
                yield pa.record_batch([ids, *batch_fn(values)], names=column_names)

    return input_df.mapInArrow(process_batches, output_schema)


def _slice_boundaries(values: pa.Array) -> list[int]:
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    sizes = length_fn(values).to_numpy().astype(np.int64)
    slice_ids = (np.cumsum(sizes) - sizes) // SLICE_SIZE
    return [*np.unique(slice_ids, return_index=True)[1].tolist(), len(values)]
