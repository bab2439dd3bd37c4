"""Connected components using the large-star/small-star algorithm, in logarithmically many passes.

See Kiveris et al., "Connected components in MapReduce and beyond", SoCC 2014.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillwork.llm.staging import shuffle_join, stored


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each `node` of a two-column edge list to its `root`, the smallest node in its component.

    Roots have no row of their own. Neighbours are only aggregated, never collected into a list, so
    nodes may have any degree.
    """
    edges = _canonicalize_edges(edge_list)
    while not _is_star_forest(edges):
        # Large-star links larger neighbours to a node's minimum one; small-star links smaller ones.
        large_star = shuffle_join(
            edges, _find_min_neighbours(edges, "low"), ["low"], "left"
        )
        edges = _canonicalize_edges(
            large_star.select("high", F.coalesce("least", "low"))
        )
        small_star = shuffle_join(edges, _find_min_neighbours(edges, "high"), ["high"])
        edges = _canonicalize_edges(
            small_star.selectExpr("if(low = least, high, low)", "least")
        )
    return edges.toDF("node", "root")


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    pairs = edges.toDF("a", "b").where("a != b")
    return stored(
        pairs.selectExpr("greatest(a, b) AS high", "least(a, b) AS low").distinct()
    )


def _find_min_neighbours(edges: DataFrame, name: str) -> DataFrame:
    # Materialize first: a join reusing the aggregate's partitioning could not split a skewed key.
    return stored(edges.groupBy("high").agg(F.min("low")).toDF(name, "least"))


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    is_inner = F.bool_or("is_high") & (F.count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(is_inner.alias("is_inner"))
        .where("is_inner")
        .isEmpty()
    )
