"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020).

Each iteration merges every vertex into its neighbour with the lowest hash. This shrinks any graph
by a constant factor, so the number of iterations is logarithmic in its size, whatever its diameter.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from roadcast.operators.joins import lookup_join
from roadcast.sources.scratch import materialize, stores_only_result


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each vertex to the lowest-ranked vertex among itself and its neighbours.

    The first iteration ranks by id, which immediately collapses the star graphs that callers build
    around the minimum id of a group.
    """
    rank_a, rank_b = (
        xxhash64(endpoint, lit(seed)) if seed else col(endpoint)
        for endpoint in ("a", "b")
    )
    candidates_df = edges.select(
        explode(array("a", "b")).alias("vertex"),
        when(rank_a <= rank_b, col("a")).otherwise(col("b")).alias("leader"),
        least(rank_a, rank_b).alias("rank"),
    )
    return candidates_df.groupBy("vertex").agg(min_by("leader", "rank").alias("leader"))


def _relabel_vertices(df: DataFrame, column: str, mapping_df: DataFrame) -> DataFrame:
    """Replace each vertex in `column` with its representative, leaving unmapped ones unchanged."""
    joined_df = lookup_join(
        df, mapping_df.select("vertex", "leader").toDF(column, "_next"), [column]
    )
    return joined_df.withColumn(column, coalesce("_next", column)).drop("_next")


def _contract_edges(edges: DataFrame, mapping_df: DataFrame) -> DataFrame:
    relabelled_df = _relabel_vertices(
        _relabel_vertices(edges, "a", mapping_df), "b", mapping_df
    ).filter(col("a") != col("b"))
    return relabelled_df.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


@stores_only_result
def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `vertex` of the undirected edges `(a, b)` with its `component`.

    A component is identified by one of its vertices. The graph is contracted until no edges remain,
    then the labels are propagated back to the original vertices.
    """
    edges, mappings = materialize(edges), []
    for seed in count():
        mappings.append(materialize(_choose_representatives(edges, seed)))
        edges = materialize(_contract_edges(edges, mappings[-1]))
        if edges.isEmpty():
            break
    labels_df = mappings.pop()
    while mappings:
        labels_df = _relabel_vertices(mappings.pop(), "leader", labels_df)
        labels_df = materialize(labels_df) if mappings else labels_df
    return labels_df.select("vertex", col("leader").alias("component"))
