"""Market basket analysis. Quantities and repeated products within an order are ignored."""

from fractions import Fraction

from pyspark.sql import DataFrame

from tillbook.operators.baskets import Baskets, frequent_sets
from tillbook.operators.graph import pagerank
from tillbook.plans.skew import lookup


def find_copurchase_pairs(items: DataFrame, min_baskets: int) -> DataFrame:
    """Return product pairs that co-occur in at least ``min_baskets`` orders, with their lift."""
    baskets = Baskets.of(items, min_lines=min_baskets)
    product_counts = baskets.product_counts()
    return (
        baskets.pair_counts(min_baskets)
        .transform(lookup, product_counts.toDF("product_a", "n_a"), "product_a")
        .transform(lookup, product_counts.toDF("product_b", "n_b"), "product_b")
        .selectExpr(
            "product_a",
            "product_b",
            "n_baskets AS n_both",
            "n_a",
            "n_b",
            f"double(n_baskets) * {baskets.count} / (double(n_a) * n_b) AS lift",
        )
    )


def compute_pagerank(items: DataFrame, min_baskets: int, iterations: int) -> DataFrame:
    """Compute weighted PageRank over product pairs that share at least ``min_baskets`` orders."""
    baskets = Baskets.of(items, min_lines=min_baskets)
    edges = baskets.pair_counts(min_baskets).toDF("a", "b", "weight")
    return pagerank(edges, iterations).toDF("product_id", "n_neighbours", "score")


def find_frequent_itemsets(
    items: DataFrame, min_baskets: int, min_support: Fraction
) -> DataFrame:
    """Return all frequent itemsets, each as comma-separated product IDs in ascending order."""
    return frequent_sets(items, min_baskets, min_support).selectExpr(
        "array_join(products, ',') AS product_ids",
        "size(products) AS n_products",
        "n_baskets",
        "support",
    )
