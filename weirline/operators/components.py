"""Connected components of a graph of any size and diameter.

The graph is reduced by randomised contraction (Bögeholz, Brand and Todor, "In-database connected
component analysis", 2020). Each iteration is expected to remove a constant fraction of the nodes,
so the number of iterations is logarithmic in the graph size. The remaining graph is processed in a
single task only after a count confirms that it is small enough.

Tables with one row per node always use shuffle joins. They can be small enough on disk for Spark to
broadcast them, yet many times larger in memory.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weirline.plans.lineage import materialize
from weirline.plans.lookup import salted_join

# Maximum number of edges that a single task processes in memory.
MAX_EDGES_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, task_edges: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` in the two-column ``edges`` with its ``component``.

    A component is identified by one of its nodes. Use a self-loop to include an isolated node.
    """
    edges = edges.toDF("node", "component")
    schema = edges.schema.toNullable()

    def find_local_components(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return map(_to_star_edges, _chunk_batches(batches, task_edges))

    edges = materialize(edges.mapInArrow(find_local_components, schema), "edges")
    leader_mappings = []
    while edges.count() > task_edges:
        leaders = materialize(
            _pick_leaders(edges, seed=len(leader_mappings)), "leaders"
        )
        edges = materialize(_contract_edges(edges, leaders), "edges")
        leader_mappings.append(leaders)
    # coalesce(1) is safe: at most `task_edges` edges remain, regardless of the input size.
    labels = materialize(
        edges.coalesce(1).mapInArrow(find_local_components, schema), "components"
    )
    for leaders in reversed(leader_mappings):
        leader_labels = labels.withColumnRenamed("node", "leader")
        joined_df = salted_join(
            leaders, leader_labels.hint("merge"), ["leader"], "left"
        )
        labels = joined_df.select(
            "node", F.coalesce("component", "leader").alias("component")
        )
        labels = materialize(labels, "components")
    return labels


def _pick_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Assign each node a leader: the node with the lowest hash among itself and its neighbours."""

    def make_sort_key(col_name: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(seed), col_name).alias("rank"), F.col(col_name).alias("id")
        )

    min_endpoint = F.least(make_sort_key("node"), make_sort_key("component"))
    return (
        edges.select(
            F.explode(F.array("node", "component")).alias("node"),
            min_endpoint.alias("best"),
        )
        .groupBy("node")
        .agg(F.min("best")["id"].alias("leader"))
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    """Replace each endpoint with its leader, dropping self-loops and duplicate edges."""
    # Each iteration replaces one endpoint with its leader and swaps the endpoints.
    for _ in range(2):
        edges = salted_join(edges, leaders.hint("merge"), ["node"]).select(
            F.col("component").alias("node"), F.col("leader").alias("component")
        )
    endpoint_cols = ("node", "component")
    return (
        edges.filter(F.col("node") != F.col("component"))
        .select(
            F.greatest(*endpoint_cols).alias("node"),
            F.least(*endpoint_cols).alias("component"),
        )
        .distinct()
    )


def _chunk_batches(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    buffer, num_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        num_rows += batch.num_rows
        if num_rows >= size:
            yield pa.Table.from_batches(buffer)
            buffer, num_rows = [], 0
    if num_rows:
        yield pa.Table.from_batches(buffer)


def _to_star_edges(edges: pa.Table) -> pa.RecordBatch:
    """Run union-find on ``edges`` and return one edge from each node to its component's root."""
    endpoints = pa.concat_arrays(
        [*edges[0].chunks, *edges[1].chunks]
    ).dictionary_encode()
    left, right = np.split(endpoints.indices.to_numpy(), 2)
    parent = np.arange(len(endpoints.dictionary))
    while (is_unmerged := left != right).any():
        left = left[is_unmerged]
        right = right[is_unmerged]
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        left, right = parent[left], parent[right]
    return pa.record_batch(
        [endpoints.dictionary, endpoints.dictionary.take(parent)],
        names=edges.column_names,
    )
