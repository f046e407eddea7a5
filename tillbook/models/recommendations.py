"""Recommend products based on popularity and each customer's category affinity."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, collect_list, count, desc, expr, when

from tillbook.analytics.sales import get_sold_lines
from tillbook.functions.text import lower_trim
from tillbook.operators.relational import top_per_key
from tillbook.operators.running import running_total
from tillbook.plans.lineage import materialize, materialize_counted
from tillbook.plans.skew import lookup, spread

# Prior weight, in purchases, for shrinking a customer's category affinity toward the global average.
PRIOR_PURCHASES = 20

# Sentinel for the global ranking. Categories are lowercased, so none can collide with it.
_ALL_CATEGORIES = "ALL"

# Number of top ranks whose purchase flags fit in a single 64-bit bitmask.
_BITMASK_RANKS = 63

_PLACES_PER_ROW = 10_000


def recommend(
    items: DataFrame, orders: DataFrame, products: DataFrame, cutoff: date, n: int
) -> DataFrame:
    """Return the top ``n`` products purchased only by others, for each buyer before ``cutoff``.

    A product's ``score`` is the probability that it is the customer's next purchase: their smoothed
    share of purchases in its category, times its share of all purchases in that category.

    The top ``n`` are exact without a cross join of customers and products. Within a category the
    score is proportional to popularity, so only its ``n`` most popular unpurchased products are
    candidates. In categories the customer has never purchased from, the score is proportional to
    global popularity, so the catalog's ``n`` most popular unpurchased products cover all of them.
    """
    past_orders = orders.filter(col("order_date") < cutoff)
    lines = get_sold_lines(
        items, past_orders, products.withColumn("category", lower_trim("category"))
    )
    purchases, n_purchases = materialize_counted(
        lines.select("customer_id", "product_id", "category").distinct()
    )
    rankings = materialize(_rank_by_popularity(purchases))
    ranked_purchases = lookup(purchases.drop("category"), rankings, "product_id")
    candidates = _unpurchased_ranks(
        materialize(_summarize_ownership(ranked_purchases)), ranked_purchases, n
    )

    prior = f"{PRIOR_PURCHASES} * category_buyers / {max(n_purchases, 1)}"
    affinity = f"(IF(shelf = category, n_owned, 0) + {prior}) / (n_purchases + {PRIOR_PURCHASES})"
    scored = (
        lookup(candidates, rankings, ["shelf", "place"])
        .filter("shelf = category OR NOT array_contains(known_shelves, category)")
        .selectExpr(
            "customer_id",
            "product_id",
            f"{affinity} * buyers / category_buyers AS score",
        )
    )
    return top_per_key(
        scored, "customer_id", [desc("score"), asc("product_id")], n
    ).select("customer_id", "position", "product_id", "score")


def _rank_by_popularity(purchases: DataFrame) -> DataFrame:
    """Rank each product by buyer count, both within its category and globally.

    ``shelf`` identifies the ranking (a category or ``_ALL_CATEGORIES``) and ``place`` is the rank.
    """
    buyer_counts = purchases.groupBy("category", "product_id").agg(
        count("*").alias("buyers")
    )
    category_totals = purchases.groupBy("category").agg(
        count("*").alias("category_buyers")
    )
    exploded = lookup(buyer_counts, category_totals, "category").selectExpr(
        "*", f"explode(array(category, '{_ALL_CATEGORIES}')) AS shelf", "1 AS one"
    )
    by_popularity = [desc("buyers"), asc("product_id")]
    return running_total(exploded, "one", by_popularity, "place", per="shelf").drop(
        "one"
    )


def _summarize_ownership(ranked_purchases: DataFrame) -> DataFrame:
    """Compute a purchase count and a bitmask of purchased top ranks per customer and ranking."""
    customer_window = Window.partitionBy("customer_id")
    bitmask = (
        f"bit_or(IF(place <= {_BITMASK_RANKS}, shiftleft(1L, int(place)), 0L)) AS front"
    )
    purchased_categories = when(
        col("shelf") == _ALL_CATEGORIES, collect_list("shelf").over(customer_window)
    )
    return (
        ranked_purchases.groupBy("customer_id", "shelf")
        .agg(count("*").alias("n_owned"), expr(bitmask))
        .withColumn("n_purchases", F.max("n_owned").over(customer_window))
        .withColumn("known_shelves", purchased_categories)
    )


def _unpurchased_ranks(
    purchase_summary: DataFrame, ranked_purchases: DataFrame, n: int
) -> DataFrame:
    """Return at least the top ``n`` unpurchased ranks per customer and ranking.

    For a customer with k purchased products, these lie within the top k + n ranks. The bitmask
    covers most customers. For the rest, ranks are generated in chunks and anti-joined with their
    purchases. Chunks are distributed across tasks to avoid skew from customers who have purchased
    much of the catalog.
    """
    max_rank = f"bit_count(front) + {n}"
    bitmask_candidates = (
        purchase_summary.filter(f"{max_rank} <= {_BITMASK_RANKS}")
        .withColumn("place", expr(f"explode(sequence(1, {max_rank}))"))
        .filter("getbit(front, place) = 0")
    )
    rank_chunk = f"sequence(start, least(start + {_PLACES_PER_ROW - 1}, n_owned + {n}))"
    anti_join_candidates = (
        purchase_summary.filter(f"{max_rank} > {_BITMASK_RANKS}")
        .withColumn(
            "start", expr(f"explode(sequence(1, n_owned + {n}, {_PLACES_PER_ROW}))")
        )
        .transform(spread, "customer_id", "shelf", "start")
        .selectExpr(*purchase_summary.columns, f"explode({rank_chunk}) AS place")
        .transform(
            lookup, ranked_purchases, ["customer_id", "shelf", "place"], "left_anti"
        )
    )
    return bitmask_candidates.union(anti_join_candidates)
