"""Graph algorithms built from joins and aggregations, without collecting adjacency lists."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from tillbook.plans.lineage import materialize, materialize_counted
from tillbook.plans.skew import lookup

# PageRank iterations between checkpoints. Bounds both plan size and recomputation after a failure.
CHECKPOINT_INTERVAL = 5


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``, identified by the component's lowest node.

    The lowest node of each component is omitted from the result.

    Alternates the large-star and small-star steps of Kiveris et al. (2014) until every component
    is a star around its lowest node. The number of iterations is logarithmic, rather than linear,
    in path length.

    Args:
        edges: Undirected edges between the nodes ``a`` and ``b``.
    """
    links = edges.filter("a != b").selectExpr(
        "greatest(a, b) AS high", "least(a, b) AS low"
    )
    while True:
        links = materialize(links.distinct())
        unconverged_nodes = (
            links.selectExpr("explode(array(high, low)) AS node", "low")
            .groupBy("node")
            .agg(F.min("low").alias("lowest"), count("*").alias("degree"))
            .filter("lowest < node AND degree > 1")
        )
        if not unconverged_nodes.count():
            return links.selectExpr("high AS node", "low AS component")

        large_star = lookup(
            links, _min_neighbours(links, "low"), "low", "left"
        ).selectExpr("high", "coalesce(lowest, low) AS low")
        links = lookup(
            large_star, _min_neighbours(large_star, "high"), "high"
        ).selectExpr("IF(low = lowest, high, low) AS high", "lowest AS low")


def pagerank(edges: DataFrame, iterations: int, damping: float = 0.85) -> DataFrame:
    """Run weighted PageRank from uniform scores and return ``node``, ``degree`` and ``score``.

    Args:
        edges: Undirected edges, each listed once: ``a``, ``b`` and a positive ``weight``.
    """
    arcs = materialize(edges).selectExpr(
        "inline(array(struct(a AS source, b AS node), struct(b AS source, a AS node)))",
        "weight",
    )
    # Edges are undirected, so a node's incoming arcs also give its degree and total weight.
    totals = [count("*").alias("degree"), F.sum("weight").alias("strength")]
    nodes, n_nodes = materialize_counted(arcs.groupBy("node").agg(*totals))
    uniform_score = 1 / max(n_nodes, 1)
    scores = nodes.withColumn("score", lit(uniform_score))
    score = (1 - damping) * uniform_score + damping * expr("sum(weight * per_weight)")
    for iteration in range(iterations):
        if iteration and iteration % CHECKPOINT_INTERVAL == 0:
            scores = materialize(scores)
        contribs = scores.selectExpr("node AS source", "score / strength AS per_weight")
        scores = (
            lookup(arcs, contribs, "source")
            .groupBy("node")
            .agg(*totals, score.alias("score"))
        )
    return scores.select("node", "degree", "score")


def _min_neighbours(edges: DataFrame, node_col: str) -> DataFrame:
    """Return each node that has a lower neighbour, as ``node_col``, with its ``lowest`` one."""
    return edges.groupBy(col("high").alias(node_col)).agg(F.min("low").alias("lowest"))
