"""Test that approximate aggregations match exact results within their error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

from tests.support import read_records, to_sorted_rows, run_sql
from tillbook.analytics import estimates, jobs
from tillbook.feed.jobs import approx_feed_cardinality
from tillbook.functions.cells import MISSING_TOKENS

EXACT_BUYERS = """
    SELECT category, CAST(date_trunc('month', order_date) AS DATE) AS order_month,
        count(*), count(DISTINCT customer_id)
    FROM shop_order_items JOIN shop_orders USING (order_id) JOIN shop_products USING (product_id)
    WHERE status != 'Cancelled'
    GROUP BY category, ROLLUP (order_month)
"""


def test_distinct_buyers(spark, tables):
    approx_rows = to_sorted_rows(jobs.approx_buyers_by_category(spark, tables))
    exact_rows = to_sorted_rows(run_sql(tables, EXACT_BUYERS))
    assert [row[:3] for row in approx_rows] == [row[:3] for row in exact_rows]
    for (*_, estimate), (*_, exact) in zip(approx_rows, exact_rows):
        assert estimate >= 1 and abs(estimate - exact) <= max(0.05 * exact, 3)


def test_feed_cardinality(spark, tables):
    records = read_records(tables, "product_feed")
    approx_rows = to_sorted_rows(approx_feed_cardinality(spark, tables))
    assert len(approx_rows) == 11
    for name, n_values, estimate in approx_rows:
        values = [
            row[name] for row in records if row[name] not in (None, *MISSING_TOKENS)
        ]
        exact = len(set(values))
        assert n_values == len(values)
        assert abs(estimate - exact) <= max(0.05 * exact, 2) and (estimate == 0) == (
            exact == 0
        )


def test_order_value_percentiles(spark, tables):
    totals = defaultdict(list)
    for order in sorted(
        read_records(tables, "shop_orders"), key=lambda row: row["total_amount"]
    ):
        totals[order["status"]].append(order["total_amount"])
    approx_rows = to_sorted_rows(jobs.approx_order_value_quantiles(spark, tables))
    assert [row[:2] for row in approx_rows] == [
        (status, percentile)
        for status in sorted(totals)
        for percentile in (25, 50, 75, 90, 99)
    ]
    assert approx_rows == sorted(approx_rows, key=lambda row: (row[0], row[3]))
    for status, percentile, n, amount in approx_rows:
        assert n == len(totals[status]) and amount in totals[status]
        assert bisect_left(totals[status], amount) <= (percentile / 100 + 0.005) * n + 1
        assert (
            bisect_right(totals[status], amount) >= (percentile / 100 - 0.005) * n - 1
        )


def assert_finds_best_sellers(actual, counts):
    actual = dict(to_sorted_rows(actual))
    total = counts.total()
    assert {
        product for product, n in counts.items() if n >= 0.005 * total
    } <= actual.keys()
    for product, estimate in actual.items():
        assert (
            counts[product] >= 0.004 * total
            and abs(estimate - counts[product]) <= 0.001 * total
        )


def test_best_sellers(spark, tables):
    counts = Counter(
        row["product_id"] for row in read_records(tables, "shop_order_items")
    )
    assert_finds_best_sellers(jobs.approx_best_sellers(spark, tables), counts)


def test_best_sellers_when_cardinality_exceeds_sketch_capacity(spark):
    items_df = spark.range(400_000).selectExpr(
        "IF(id % 200 < 20, id % 200, id) AS product_id"
    )
    counts = Counter(n % 200 if n % 200 < 20 else n for n in range(400_000))
    assert_finds_best_sellers(estimates.estimate_best_sellers(items_df, 0.005), counts)
