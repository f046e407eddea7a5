"""Exact product co-occurrence counts and frequent itemsets for baskets of any size."""

import math
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, collect_list, desc, explode, expr

from tillbook.operators.relational import top_per_key, union_all
from tillbook.plans.lineage import materialize, materialize_counted
from tillbook.plans.skew import lookup, spread

# Orders with more lines than this are large. Also the approximate cap on products per row or group.
CHUNK_SIZE = 256

_PAIR_COLUMNS = ["product_a", "product_b"]


@dataclass(frozen=True)
class Baskets:
    """The distinct products of each order.

    Attributes:
        small: One row per small order, with its sorted ``products``.
        large: One row per large order and product: ``order_id``, ``n_lines``, ``product_id``.
            None if there are no large orders.
        count: The number of orders.
    """

    small: DataFrame
    large: DataFrame | None
    count: int
    chunk_size: int

    @classmethod
    def of(
        cls, items: DataFrame, chunk_size: int = CHUNK_SIZE, min_lines: int = 1
    ) -> "Baskets":
        """Build baskets, excluding products that appear on fewer than ``min_lines`` order lines.

        ``count`` includes all orders, even those with no products left after filtering.
        """
        lines = items.select("order_id", "product_id")
        order_sizes, n_orders = materialize_counted(
            lines.groupBy("order_id").agg(F.count("*").alias("n_lines"))
        )
        large_orders, n_large = materialize_counted(
            order_sizes.filter(f"n_lines > {chunk_size}")
        )
        if min_lines > 1:
            rare_products = (
                lines.groupBy("product_id").count().filter(col("count") < min_lines)
            )
            lines = lookup(lines, rare_products, "product_id", "left_anti")
        small = materialize(
            lookup(lines, large_orders, "order_id", "left_anti")
            .groupBy("order_id")
            .agg(expr("sort_array(collect_set(product_id)) AS products"))
            .select("products")
        )
        large = (
            materialize(lookup(lines, large_orders, "order_id").distinct())
            if n_large
            else None
        )
        return cls(small, large, n_orders, chunk_size)

    def product_counts(self) -> DataFrame:
        """Count the baskets containing each ``product_id``, as ``n_baskets``."""
        products = self.small.select(explode("products").alias("product_id"))
        if self.large is not None:
            products = products.union(self.large.select("product_id"))
        return products.groupBy("product_id").agg(F.count("*").alias("n_baskets"))

    def pair_counts(self, min_baskets: int) -> DataFrame:
        """Return the pairs ``product_a < product_b`` with ``n_baskets >= min_baskets``.

        A small basket yields a bounded number of pairs per line, but a large one yields a number
        quadratic in its size. To limit this, each product's ``min_baskets - 1`` largest baskets
        are deferred. A pair that occurs in ``min_baskets`` baskets is still generated from the
        smallest of them, and deferred baskets are then checked only for these candidate pairs. A
        single very large order thus generates no pairs, and several do so only where they overlap.
        """
        small_pairs = _pairs_within_chunks(self.small)
        if self.large is None:
            return _count_pairs(small_pairs).filter(f"n_baskets >= {min_baskets}")

        size_desc = [desc("n_lines"), asc("order_id")]
        deferred = materialize(
            top_per_key(self.large, "product_id", size_desc, min_baskets - 1)
        )
        remaining = lookup(
            self.large, deferred, ["order_id", "product_id"], "left_anti"
        )
        counts = _count_pairs(
            small_pairs.union(_pairs_by_chunks(remaining, self.chunk_size))
        )
        return _add_deferred_counts(counts, deferred, self.large).filter(
            f"n_baskets >= {min_baskets}"
        )


def frequent_sets(
    items: DataFrame, min_baskets: int, min_support: Fraction
) -> DataFrame:
    """Find all frequent itemsets of two or more products.

    An itemset is frequent if it occurs in at least ``min_baskets`` orders and in at least a
    fraction ``min_support`` of all orders.

    Each iteration extends the itemsets by one product. For each basket containing an itemset,
    ``rest`` holds the suffix of candidate extensions. Infrequent extensions are pruned from the
    suffixes and never tried with a larger itemset. Suffix length is bounded by the number of
    frequent products, which is at most the mean basket size divided by ``min_support``.

    Returns:
        The sorted ``products`` of each itemset, its ``n_baskets`` and its ``support``.
    """
    lines = materialize(items.select("order_id", "product_id").distinct())
    n_orders = lines.select("order_id").distinct().count()
    is_frequent = f"n_baskets >= {max(min_baskets, math.ceil(min_support * n_orders))}"
    frequent = (
        lines.groupBy("product_id")
        .agg(F.count("*").alias("n_baskets"))
        .filter(is_frequent)
    )
    # Sort by ascending frequency so that the most frequent product comes last and is never a prefix.
    candidates = (
        lookup(lines, frequent, "product_id")
        .groupBy("order_id")
        .agg(
            expr(
                "sort_array(collect_list(struct(n_baskets, product_id))).product_id AS rest"
            )
        )
        .selectExpr("slice(rest, 1, 0) AS products", "rest", "1L AS weight")
    )
    itemsets = []
    while True:
        candidates, n_candidates = materialize_counted(_extend_itemsets(candidates))
        if itemsets and not n_candidates:
            return union_all(itemsets).withColumn(
                "support", col("n_baskets") / max(n_orders, 1)
            )
        extensions = materialize(
            candidates.selectExpr("products", "explode(rest) AS added", "weight")
            .groupBy("products", "added")
            .agg(F.sum("weight").alias("n_baskets"))
            .filter(is_frequent)
        )
        itemsets.append(
            extensions.selectExpr(
                "sort_array(array_append(products, added)) AS products", "n_baskets"
            )
        )
        viable = extensions.groupBy("products").agg(
            collect_list("added").alias("viable")
        )
        candidates = lookup(
            candidates, viable.filter("size(viable) > 1"), "products"
        ).selectExpr("products", "array_intersect(rest, viable) AS rest", "weight")


def _extend_itemsets(candidates: DataFrame) -> DataFrame:
    """Extend each itemset with products from its suffix, summing the weights of duplicate rows."""
    return (
        candidates.filter("size(rest) > 1")
        .selectExpr("*", "explode(sequence(1, size(rest) - 1)) AS place")
        .groupBy(
            expr("array_append(products, element_at(rest, place))").alias("products"),
            expr("slice(rest, place + 1, size(rest))").alias("rest"),
        )
        .agg(F.sum("weight").alias("weight"))
    )


def _pairs_within_chunks(chunks: DataFrame) -> DataFrame:
    return chunks.selectExpr(
        "products", "posexplode(products) AS (place, product_a)"
    ).selectExpr(
        "product_a", "explode(slice(products, place + 2, size(products))) AS product_b"
    )


def _pairs_by_chunks(items: DataFrame, chunk_size: int) -> DataFrame:
    """Generate product pairs for large baskets, pairing chunks to spread the work across tasks."""
    chunks = (
        items.withColumn(
            "chunk", expr(f"pmod(hash(product_id), n_lines DIV {chunk_size} + 1)")
        )
        .groupBy("order_id", "chunk")
        .agg(expr("sort_array(collect_list(product_id)) AS products"))
    )
    other_chunks = chunks.selectExpr(
        "order_id", "chunk AS other_chunk", "products AS others"
    )
    cross_chunk_pairs = (
        chunks.filter("chunk > 0")
        .withColumn("other_chunk", expr("explode(sequence(0, chunk - 1))"))
        .transform(lookup, other_chunks, ["order_id", "other_chunk"])
        .transform(spread, "order_id", "chunk", "other_chunk")
        .selectExpr("explode(products) AS product", "others")
        .selectExpr("product", "explode(others) AS other")
        .selectExpr("least(product, other)", "greatest(product, other)")
    )
    return _pairs_within_chunks(chunks).union(cross_chunk_pairs)


def _count_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy(_PAIR_COLUMNS).agg(F.count("*").alias("n_baskets"))


def _add_deferred_counts(
    counts: DataFrame, deferred: DataFrame, large: DataFrame
) -> DataFrame:
    """Add to each pair's count the baskets that contain it and were deferred for either product."""
    counts = materialize(counts)
    deferred_pairs = union_all(
        lookup(
            counts,
            deferred.selectExpr(f"product_id AS {product_col}", "order_id"),
            product_col,
        )
        .transform(
            lookup,
            large.selectExpr(f"product_id AS {other_col}", "order_id"),
            [other_col, "order_id"],
            "left_semi",
        )
        .select(*_PAIR_COLUMNS, "order_id")
        for product_col, other_col in (_PAIR_COLUMNS, _PAIR_COLUMNS[::-1])
    )
    return (
        counts.union(deferred_pairs.distinct().selectExpr(*_PAIR_COLUMNS, "1L"))
        .groupBy(_PAIR_COLUMNS)
        .agg(F.sum("n_baskets").alias("n_baskets"))
    )
