"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duebook.operators.skew import lookup_join
from duebook.sources.scratch import materialize, scratch_scope


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each `node` with a `component`, a representative node of its connected component.

    `edges` has the columns `left` and `right`. Each iteration merges every node into its minimum
    neighbour under a new hash order and drops the resulting self-loops, until no edges remain.
    The graph is expected to shrink by a constant factor per iteration, even if it is one long
    path.
    """
    with scratch_scope(nodes.sparkSession) as materialize_result:
        mappings = [nodes.withColumn("component", F.col("node"))]
        edges = _materialize_without_self_loops(edges)
        while not edges.isEmpty():
            mappings.append(
                materialize(_find_min_neighbours(edges, len(mappings)), "merges")
            )
            edges = _materialize_without_self_loops(
                _relabel(edges, mappings[-1], "left", "right")
            )

        # Later iterations cover fewer nodes, so resolving them first keeps every join small.
        resolved = mappings.pop()
        for mapping in reversed(mappings):
            resolved = _relabel(mapping, resolved, "component")
        return materialize_result(resolved, "components")


def _materialize_without_self_loops(edges: DataFrame) -> DataFrame:
    endpoints = F.least("left", "right").alias("left"), F.greatest(
        "left", "right"
    ).alias("right")
    non_loop_edges = edges.where(F.col("left") != F.col("right"))
    return materialize(non_loop_edges.select(*endpoints).distinct(), "edges")


def _find_min_neighbours(edges: DataFrame, iteration: int) -> DataFrame:
    """Return each node's minimum neighbour, including itself, as its `component`.

    The first iteration orders nodes by value, which immediately collapses any star centred on its
    minimum node.
    """
    endpoints = F.array("left", "right")
    neighbours = edges.withColumn("node", F.explode(endpoints)).withColumn(
        "other", F.explode(endpoints)
    )
    rank = F.xxhash64(F.lit(iteration), "other") if iteration > 1 else F.col("other")
    return neighbours.groupBy("node").agg(F.min_by("other", rank).alias("component"))


def _relabel(df: DataFrame, mapping: DataFrame, *columns: str) -> DataFrame:
    """Replace each node in `columns` with its component in `mapping`, if it has one."""
    for column in columns:
        lookup = mapping.select(
            F.col("node").alias(column), F.col("component").alias("_merged")
        )
        joined = lookup_join(df, lookup, [column], "left", spread_by=df.columns)
        df = joined.withColumn(column, F.coalesce("_merged", column)).select(df.columns)
    return df
