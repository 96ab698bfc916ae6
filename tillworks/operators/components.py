"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration merges every node into its minimum-hash neighbour and drops the resulting self-loops.
The graph shrinks by a constant factor regardless of topology, so even a chain of n nodes takes O(log n)
iterations, each cheaper than the last.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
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

from tillworks.operators.lookup import lookup_join
from tillworks.scratch import materialize


def components_by_shared_token(node_tokens: DataFrame) -> DataFrame:
    """Return `node` and `component` for nodes connected by shared tokens, directly or transitively.

    `node_tokens` has `node` and `token` columns. Nodes with no shared token are excluded. Each node is linked
    only to the minimum node for its token, so the edge count grows linearly with the number of nodes sharing it.
    """
    hubs = (
        node_tokens.groupBy("token")
        .agg(F.min("node").alias("other"), F.max("node").alias("greatest"))
        .filter(col("other") < col("greatest"))
    )
    return connected_components(
        lookup_join(node_tokens, hubs, "token", "inner").select("node", "other")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return `node` and `component` for each node connected to another by `edges` (`node`, `other`).

    Each component is identified by an arbitrary member node.
    """
    mappings = []
    edges = _deduplicate_edges(edges)
    while not edges.isEmpty():
        mappings.append(
            materialize(_find_min_hash_neighbours(edges, seed=len(mappings)))
        )
        relabelled = _relabel_nodes(edges, "node", mappings[-1])
        edges = _deduplicate_edges(
            _relabel_nodes(relabelled, "other", mappings[-1], profile=edges)
        )
    if not mappings:
        return edges.toDF("node", "component")
    return materialize(
        reduce(
            lambda acc, mapping: _relabel_nodes(mapping, "component", acc),
            reversed(mappings),
        )
    )


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges and drop self-loops."""
    canonical_edges = edges.select(
        least("node", "other").alias("node"), greatest("node", "other").alias("other")
    )
    return materialize(canonical_edges.filter(col("node") != col("other")).distinct())


def _find_min_hash_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Set each node's `component` to the minimum-hash node among itself and its neighbours."""

    def hash_node(column_name: str) -> Column:
        return xxhash64(lit(seed), column_name)

    min_hash_node = when(hash_node("node") < hash_node("other"), col("node")).otherwise(
        col("other")
    )
    candidates = edges.select(
        explode(array("node", "other")).alias("end"), min_hash_node.alias("winner")
    )
    return candidates.groupBy(col("end").alias("node")).agg(
        min_by("winner", hash_node("winner")).alias("component")
    )


def _relabel_nodes(
    df: DataFrame,
    column_name: str,
    mapping: DataFrame,
    profile: DataFrame | None = None,
) -> DataFrame:
    """Relabel the nodes in `column_name` using `mapping`, leaving unmapped nodes unchanged."""
    joined = lookup_join(
        df, mapping.toDF(column_name, "_merged"), column_name, profile=profile
    )
    return joined.withColumn(column_name, coalesce("_merged", column_name)).select(
        df.columns
    )
