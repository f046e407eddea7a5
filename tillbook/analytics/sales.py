"""Sales analytics by product, region and time period.

A sold line is an order item that matches an existing product and an existing, non-cancelled order.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    count_if,
    date_add,
    desc,
    explode,
    expr,
    trunc,
    when,
    zeroifnull,
)

from tillbook.functions.money import (
    discount_amount,
    gross_amount,
    net_amount,
    price_tier,
    round_to_cents,
)
from tillbook.operators.relational import top_per_key
from tillbook.operators.running import running_total
from tillbook.plans.lineage import materialize
from tillbook.plans.skew import lookup, shuffle_hash_lookup, plan_shuffle
from tillbook.reports.filtering import exclude_cancelled


def get_non_cancelled_lines(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Return the items of non-cancelled orders, with ``customer_id`` and ``order_date``."""
    non_cancelled_orders = exclude_cancelled(orders).select(
        "order_id", "customer_id", "order_date"
    )
    return lookup(items, non_cancelled_orders, "order_id")


def get_sold_lines(
    items: DataFrame, orders: DataFrame, products: DataFrame
) -> DataFrame:
    """Return sold lines enriched with ``customer_id``, ``order_date`` and ``category``."""
    categories = products.select("product_id", "category")
    return lookup(get_non_cancelled_lines(items, orders), categories, "product_id")


def revenue_rollup(
    items: DataFrame, orders: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Roll up order counts, units and net sales by state, category and month.

    The result includes subtotals and a grand total. An order has one state and one month but may
    span categories. Flagging its first line, overall and per category, makes distinct order counts
    additive, which avoids expanding the lines for every rollup level.
    """
    states = customers.select("customer_id", "state")
    orders_with_state = shuffle_hash_lookup(
        exclude_cancelled(orders), states, "customer_id"
    )
    monthly_sales = (
        _flag_first_lines(items, products)
        .join(orders_with_state, "order_id")
        .groupBy("state", "category", trunc("order_date", "month").alias("order_month"))
        .agg(
            count_if("first_in_category").alias("category_orders"),
            count_if("first_in_order").alias("distinct_orders"),
            F.sum("units").alias("units"),
            F.sum("net_sales").alias("net_sales"),
        )
    )
    level = (
        "CASE grouping_id() WHEN 0 THEN 'month' WHEN 1 THEN 'category' WHEN 3 THEN 'state' "
        "ELSE 'all' END"
    )
    order_count = (
        "IF(grouping(category) = 0, sum(category_orders), sum(distinct_orders))"
    )
    return (
        monthly_sales.rollup("state", "category", "order_month")
        .agg(
            expr(level).alias("level"),
            expr(order_count).alias("order_count"),
            F.sum("units").alias("units"),
            round_to_cents(F.sum("net_sales")).alias("net_sales"),
        )
        .select(
            "level",
            "state",
            "category",
            "order_month",
            "order_count",
            "units",
            "net_sales",
        )
    )


def compute_daily_revenue_trend(orders: DataFrame) -> DataFrame:
    """Compute daily order counts and revenue, with rolling 7-day and month-to-date revenue.

    Days in the sales period with no orders are included.
    """
    daily_totals = materialize(
        exclude_cancelled(orders)
        .groupBy("order_date")
        .agg(count("*").alias("order_count"), F.sum("total_amount").alias("revenue"))
    )
    date_range = daily_totals.agg(
        expr("sequence(min(order_date), max(order_date)) AS days")
    )
    date_spine = date_range.select(explode("days").alias("order_date"))
    # Explode each day across itself and the next six days to compute the rolling 7-day sum.
    rolling_totals = (
        daily_totals.selectExpr("*", "explode(sequence(0, 6)) AS age")
        .groupBy(date_add("order_date", "age").alias("order_date"))
        .agg(
            expr("sum(order_count) FILTER (WHERE age = 0) AS order_count"),
            expr("sum(revenue) FILTER (WHERE age = 0) AS revenue"),
            F.sum("revenue").alias("revenue_7d"),
        )
    )
    mtd_window = Window.partitionBy(trunc("order_date", "month")).orderBy("order_date")
    return date_spine.join(rolling_totals, "order_date", "left").select(
        "order_date",
        zeroifnull("order_count").alias("order_count"),
        _round_revenue(col("revenue")).alias("revenue"),
        _round_revenue(col("revenue_7d")).alias("revenue_7d"),
        _round_revenue(F.sum("revenue").over(mtd_window)).alias("revenue_mtd"),
    )


def aggregate_product_sales(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Sum ``units`` and ``net_sales`` per product, excluding cancelled orders."""
    return (
        get_non_cancelled_lines(items, orders)
        .groupBy("product_id")
        .agg(
            F.sum("quantity").alias("units"),
            round_to_cents(F.sum(net_amount())).alias("net_sales"),
        )
    )


def get_top_products(
    items: DataFrame, orders: DataFrame, products: DataFrame, n: int
) -> DataFrame:
    """Return the top ``n`` products per category by net sales, breaking ties by lowest ID."""
    sales = aggregate_product_sales(items, orders).join(products, "product_id")
    return top_per_key(sales, "category", _sales_rank_order(), n).select(
        "category", "position", "product_id", "product_name", "units", "net_sales"
    )


def assign_abc_classes(
    items: DataFrame, orders: DataFrame, products: DataFrame
) -> DataFrame:
    """Assign each product an ABC class by the cumulative net sales share of higher-ranked products.

    The class is A if that share is below 80%, B if it is below 95%, and C otherwise.
    """
    sales = materialize(
        products.join(
            aggregate_product_sales(items, orders), "product_id", "left"
        ).select("product_id", zeroifnull("net_sales").alias("net_sales"))
    )
    total_sales = round_to_cents(sales.agg(F.sum("net_sales")).scalar())
    scaled_preceding_sales = expr("100 * (cumulative_sales - net_sales)")
    abc_class = (
        when(scaled_preceding_sales < 80 * total_sales, "A")
        .when(scaled_preceding_sales < 95 * total_sales, "B")
        .otherwise("C")
    )
    return (
        running_total(sales, "net_sales", _sales_rank_order(), "cumulative_sales")
        .withColumn("cumulative_sales", round_to_cents(col("cumulative_sales")))
        .withColumn("abc_class", abc_class)
    )


def aggregate_discounts_by_tier(
    items: DataFrame, orders: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Aggregate sold line counts, gross sales and discounts by price tier and ``is_premium``."""
    customer_orders = lookup(exclude_cancelled(orders), customers, "customer_id")
    tiers = products.select(
        "product_id", price_tier(col("unit_price")).alias("price_tier")
    )
    return (
        lookup(lookup(items, customer_orders, "order_id"), tiers, "product_id")
        .groupBy("price_tier", "is_premium")
        .agg(
            count("*").alias("n_lines"),
            expr("count_if(discount_pct > 0) AS discounted_lines"),
            round_to_cents(F.sum(gross_amount())).alias("gross_sales"),
            round_to_cents(F.sum(discount_amount())).alias("discount_amount"),
        )
    )


def find_unreconciled_orders(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Return orders that have no items or whose total differs from the net sum of their items."""
    item_totals = items.groupBy("order_id").agg(
        count("*").alias("n_items"),
        round_to_cents(F.sum(net_amount())).alias("items_amount"),
    )
    return (
        orders.join(item_totals, "order_id", "left")
        .select(
            "order_id",
            "total_amount",
            zeroifnull("n_items").alias("n_items"),
            zeroifnull("items_amount").alias("items_amount"),
        )
        .withColumn("difference", round_to_cents(expr("total_amount - items_amount")))
        .filter("n_items = 0 OR difference != 0")
    )


def _flag_first_lines(items: DataFrame, products: DataFrame) -> DataFrame:
    """Return line units and net sales with ``first_in_order`` and ``first_in_category`` flags.

    Only skewed orders, which are too large for one task, are pre-aggregated by category before
    repartitioning. For other orders, this would save little and require an in-memory aggregation
    entry for nearly every line.
    """
    num_partitions, skewed_order_ids = plan_shuffle(items, "order_id")
    lines = shuffle_hash_lookup(
        items, products.select("product_id", "category"), "product_id"
    ).select(
        "order_id",
        "category",
        col("quantity").alias("units"),
        net_amount().alias("net_sales"),
    )
    if skewed_order_ids:
        is_skewed = col("order_id").isin(skewed_order_ids)
        lines = (
            lines.filter(is_skewed)
            .groupBy("order_id", "category")
            .agg(F.sum("units").alias("units"), F.sum("net_sales").alias("net_sales"))
            .unionByName(lines.filter(~is_skewed))
        )
    order_window = Window.partitionBy("order_id").orderBy("category")
    row_number = F.row_number().over(order_window)
    rank = F.rank().over(order_window)
    return lines.repartition(num_partitions, "order_id").withColumns(
        {"first_in_order": row_number == 1, "first_in_category": row_number == rank}
    )


def _sales_rank_order() -> list[Column]:
    return [desc("net_sales"), asc("product_id")]


def _round_revenue(amount: Column) -> Column:
    return round_to_cents(zeroifnull(amount), 22)
