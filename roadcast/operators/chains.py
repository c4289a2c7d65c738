"""Reduce a graph to the chains between its junctions and dead ends.

Every edge starts as its own subchain. An endpoint is *open* if its node has degree 2, so exactly
one other subchain continues from it. Each iteration merges adjacent subchains within a partition.
Incomplete subchains are then repartitioned by their open endpoint with the lower hash, which
co-locates at least a third of the remaining adjacent pairs. Junctions are never partition keys, so
high-degree nodes cause no skew.
"""

import math
from collections.abc import Iterator
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    bool_or,
    col,
    element_at,
    explode,
    greatest,
    inline,
    least,
    lit,
    size,
    struct,
    when,
    xxhash64,
)

from roadcast.sources.scratch import materialize

NODES_PER_TASK = 500_000

_PIECES_SCHEMA = "path array<bigint>, is_open array<boolean>"


def _init_subchains(edges_df: DataFrame) -> DataFrame:
    """Create one subchain per distinct edge and flag its open endpoints, without using joins."""
    min_node = least("a", "b").alias("a")
    max_node = greatest("a", "b").alias("b")
    non_loop_edges_df = edges_df.filter(col("a") != col("b"))
    distinct_edges_df = non_loop_edges_df.groupBy(min_node, max_node).agg(
        F.min("area").alias("area")
    )
    both_directions = array(
        struct("a", "b"), struct(col("b").alias("a"), col("a").alias("b"))
    )
    open_endpoints_df = (
        distinct_edges_df.select(inline(both_directions))
        .groupBy("a")
        .agg(
            F.count("*").alias("degree"),
            array(F.min("b"), F.max("b")).alias("neighbours"),
        )
        .filter(col("degree") == 2)
        .select("a", explode("neighbours").alias("b"))
        .select(min_node, max_node, col("a").alias("open_node"))
    )
    is_open = [
        bool_or(col("open_node").eqNullSafe(col(endpoint))) for endpoint in ("a", "b")
    ]
    return (
        distinct_edges_df.unionByName(open_endpoints_df, allowMissingColumns=True)
        .groupBy("a", "b")
        .agg(array(*is_open).alias("is_open"), F.min("area").alias("area"))
        .select(array("a", "b").alias("path"), "is_open", "area")
    )


def _find_successor_ends(end_nodes: np.ndarray, is_open: np.ndarray) -> np.ndarray:
    """Map each entry endpoint to that of the next subchain, or to itself if there is none.

    The endpoints of subchain p have indices 2p and 2p + 1.
    """
    open_ends = np.flatnonzero(is_open)[np.argsort(end_nodes[is_open])]
    matches = np.flatnonzero(end_nodes[open_ends[1:]] == end_nodes[open_ends[:-1]])
    left = open_ends[matches]
    right = open_ends[matches + 1]
    successors = np.arange(len(end_nodes))
    successors[left ^ 1], successors[right ^ 1] = right, left
    return successors


def _traverse_chains(successors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each chain's entry endpoints in traversal order, and a mask of the chain starts.

    Uses pointer jumping. Isolated cycles have no terminal subchain and are dropped.
    """
    endpoints = np.arange(len(successors))
    tail = successors
    distance = (successors != endpoints).astype(np.int64)
    for _ in range(len(successors).bit_length()):
        tail, distance = tail[tail], distance + distance[tail]
    entries = np.flatnonzero((successors[tail] == tail) & (tail < tail[endpoints ^ 1]))
    entries = entries[np.lexsort((-distance[entries], tail[entries]))]
    return entries, np.diff(tail[entries], prepend=-1) != 0


def _merge_subchains(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the subchains in a partition that share an open endpoint."""
    if not (input_batches := list(batches)):
        return
    paths, open_flags = pa.concat_batches(input_batches).columns
    nodes = paths.values.to_numpy()
    offsets = paths.offsets.to_numpy()
    end_indices = np.column_stack([offsets[:-1], offsets[1:] - 1]).ravel()
    is_open = open_flags.flatten().to_numpy(zero_copy_only=False)
    end_nodes = nodes[end_indices]
    entries, is_first = _traverse_chains(_find_successor_ends(end_nodes, is_open))

    # Consecutive subchains share a node, so all but the first in a chain skip their first node.
    direction = 1 - 2 * (entries & 1)
    counts = np.diff(offsets)[entries >> 1] - ~is_first
    starts = np.cumsum(counts) - counts
    steps = np.arange(counts.sum()) - np.repeat(starts - ~is_first, counts)
    merged_nodes = nodes[
        np.repeat(end_indices[entries], counts) + np.repeat(direction, counts) * steps
    ]
    outer_ends = np.column_stack(
        [entries[is_first], entries[np.roll(is_first, -1)] ^ 1]
    ).ravel()
    merged_columns = {
        "path": pa.ListArray.from_arrays(
            np.append(starts[is_first], len(merged_nodes)), merged_nodes
        ),
        "is_open": pa.ListArray.from_arrays(
            np.arange(0, len(outer_ends) + 1, 2), is_open[outer_ends]
        ),
    }
    yield pa.record_batch(merged_columns)


def _merge_partition_key(seed: int) -> Column:
    """Return the minimum hash of a subchain's open endpoints."""
    hashes = [
        when(element_at("is_open", end), xxhash64(element_at("path", end), lit(seed)))
        for end in (1, -1)
    ]
    return least(*hashes)


def _count_required_tasks(subchains_df: DataFrame, nodes_per_task: int) -> int:
    return math.ceil(
        (subchains_df.agg(F.sum(size("path"))).first()[0] or 0) / nodes_per_task
    )


def build_junction_chains(
    edges_df: DataFrame, nodes_per_task: int = NODES_PER_TASK
) -> DataFrame:
    """Return each chain of the undirected edges `(a, b)` as a `path` of nodes, in either direction.

    `area` is any locality key shared by a bounded number of edges that are likely to be adjacent.
    It only determines the partitioning of the first iteration.
    """
    subchains_df = materialize(_init_subchains(edges_df))
    parallelism = edges_df.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        _count_required_tasks(subchains_df, nodes_per_task), parallelism
    )
    partition_key = col("area")
    completed_dfs = []
    for seed in count():
        repartitioned_df = subchains_df.repartition(
            num_partitions, partition_key
        ).select("path", "is_open")
        merged_df = materialize(
            repartitioned_df.mapInArrow(_merge_subchains, _PIECES_SCHEMA)
        )
        completed_dfs.append(
            merged_df.filter(~array_contains("is_open", True)).select("path")
        )
        subchains_df = merged_df.filter(array_contains("is_open", True))
        num_partitions = _count_required_tasks(subchains_df, nodes_per_task)
        partition_key = _merge_partition_key(seed)
        if not num_partitions:
            break
    return reduce(DataFrame.union, completed_dfs)
