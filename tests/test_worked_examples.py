"""Tests against hand-computed results, with inputs on both sides of every boundary condition.

All customer, product and order data is synthetic.
"""

from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.support import assert_same_rows, create_df, write_tables
from tillbook import catalog
from tillbook.operators.asof import as_of_join
from tillbook.operators.graph import pagerank

JOBS = catalog.jobs()
day = date.fromisoformat
D = Decimal

CUSTOMERS = [
    (
        1,
        "Ana",
        "Rao",
        "ana@shop.example",
        "Pune",
        "Maharashtra",
        day("2024-01-01"),
        True,
    ),
    (2, "Bo", "Sen", "bo@shop.example", "Pune", "Maharashtra", day("2023-12-31"), None),
    (3, "Cy", "Das", "cy@shop.example", "Kochi", "Kerala", day("2024-01-31"), False),
    (
        4,
        "Di",
        "Roy",
        "di@shop.example",
        "Pune",
        "maharashtra",
        day("2024-12-31"),
        False,
    ),
    (5, "Di", "Roy", "", "Pune", "Maharashtra", day("2025-01-01"), False),
]
PRODUCTS = [
    (1, "radio", "Electronics", "Veltrix", D("2000"), 5),
    (2, "phone", "Electronics", "Veltrix", D("2000.01"), 5),
    (3, "lamp", "Home", "Lumora", D("1000"), 5),
    (4, "desk", "Home", "Oakmere", D("3000"), 5),
    (5, "cable", "electronics", "Veltrix", D("999.99"), 5),
    (6, "screen", "electronics", "Veltrix", D("3000.01"), 5),
]
ORDERS = [
    (1, 1, day("2024-08-09"), "Delivered", D("1")),
    (2, 1, day("2024-08-10"), "Delivered", D("2")),
    (3, 2, day("2024-08-14"), "Cancelled", D("4")),
    (4, 3, day("2024-08-15"), "delivered", D("8")),
    (5, 9, day("2024-08-25"), "Pending", D("16")),
    (6, 4, day("2024-08-26"), "Pending", D("32")),
]
ITEMS = [
    (1, 1, 1, 2, D("10"), D("50")),
    (2, 1, 3, 1, D("0.05"), D("50")),
    (3, 2, 3, 1, D("7"), None),
    (4, 2, 3, 1, D("7"), None),
    (5, 3, 4, 1, D("100"), D("0")),
    (6, 9, 1, 1, D("1"), None),
    (7, 4, 9, 1, D("1"), None),
]


def filter_by_keys(table, *keys):
    return [row for row in table if row[0] in keys]


def make_listing(record_no, seller, listed_on, price):
    fields = {"seller": seller, "listed_on": listed_on, "final_price": price}
    return {"record_no": record_no, "product_id": 1, **fields}


def change(change_id, order_id, status, changed_at):
    return (
        change_id,
        order_id,
        status,
        datetime.fromisoformat(changed_at),
        datetime(2025, 4, 1),
    )


@pytest.fixture(scope="module")
def shop_dir(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("worked"),
        shop_customers=CUSTOMERS,
        shop_products=PRODUCTS,
        shop_orders=ORDERS,
        shop_order_items=ITEMS,
        incoming_customers=[
            (1, 1, 1, "é" * 50, "x" * 51, "ANA@shop.example", "", " ", "2024-02-29"),
            (2, 1, 6, None, "Lal", "ana@shop.example ", "Goa", "Goa", "2025-02-29"),
            (3, 2, None, "Ed", "Lal", None, "Goa", "Goa", "2025-4-01"),
        ],
        incoming_products=[
            (1, 1, 7, "n" * 100, "c", "b", D("0.01"), 0),
            (2, 2, 7, "n" * 101, "c", "b", D("0"), -1),
            (3, 3, 8, "n", "c", "b", D("99999999.99"), None, ["stock_qty"]),
            (4, 4, 10, "n", "c", "b", D("100000000"), None, ["brand"]),
        ],
        incoming_orders=[
            (1, 1, 7, 6, "2025-04-01", None, D("0"), ["status"]),
            (2, 2, 8, 7, "2025-04-01", "pending", D("-0.01")),
        ],
        incoming_order_items=[
            (1, 1, 8, 7, 8, 2**31 - 1, D("1"), D("100")),
            (2, 1, 9, 99, 1, 2**31, D("1"), D("100.01")),
            (3, 1, 10, 99, None, 0, D("1"), D("0")),
        ],
        product_feed=[
            make_listing(1, "North", "2024-01-01", "9"),
            make_listing(2, "North", "2024-01-01", "$10"),
            make_listing(3, "North", "2024-01-02", "10.00"),
            make_listing(4, "North", "2024-01-09", "10"),
            make_listing(5, "North", "2024-01-05", "12"),
            make_listing(6, "North", "2024-01-20", "0"),
            make_listing(7, "north", "2024-01-03", "11"),
            make_listing(8, "NA", "2024-01-03", "11"),
        ],
        order_status_changes=[
            change(1, 1, "Delivered", "2024-08-09 00:00"),
            change(2, 1, "Shipped", "2024-08-10 23:00"),
            change(3, 1, "Delivered", "2024-08-11 00:30"),
            change(4, 2, "Shipped", "2024-08-09 12:00"),
            change(5, 2, "Delivered", "2024-08-09 12:00"),
            change(6, 3, "Shipped", "2024-08-20 00:00"),
            change(7, 4, "shipped", "2024-08-20 00:00"),
            change(8, 5, "Shipped", "2024-08-25 00:00"),
        ],
    )


EXPECTED = {
    "table_scan": CUSTOMERS,
    "select_columns": [
        ("Ana", "Rao", "Pune"),
        ("Bo", "Sen", "Pune"),
        ("Cy", "Das", "Kochi"),
        *[("Di", "Roy", "Pune")] * 2,
    ],
    "distinct_categories": [("Electronics",), ("Home",), ("electronics",)],
    "filter_status": filter_by_keys(ORDERS, 1, 2),
    "filter_category_price": filter_by_keys(PRODUCTS, 2),
    "filter_state_joined": filter_by_keys(CUSTOMERS, 1),
    "filter_dates_excluding": filter_by_keys(ORDERS, 2, 4, 5),
    "filter_since": filter_by_keys(ORDERS, 4, 5, 6),
    "filter_year_range": filter_by_keys(CUSTOMERS, 1, 3, 4),
    "count_orders": [(6,)],
    "delivered_revenue": [(3,)],
    "avg_price_by_category": [
        ("Electronics", D("2000.005")),
        ("Home", 2000),
        ("electronics", 2000),
    ],
    "revenue_by_status": [
        ("Pending", 2, 48),
        ("delivered", 1, 8),
        ("Cancelled", 1, 4),
        ("Delivered", 2, 3),
    ],
    "price_range_by_category": [
        ("Electronics", D("2000.01"), 2000),
        ("Home", 3000, 1000),
        ("electronics", D("3000.01"), D("999.99")),
    ],
    "having_avg_price": [("Electronics", D("2000.005"))],
    "join_inner": [
        (1, day("2024-08-09"), "Ana", "Rao", 1),
        (2, day("2024-08-10"), "Ana", "Rao", 2),
        (3, day("2024-08-14"), "Bo", "Sen", 4),
        (4, day("2024-08-15"), "Cy", "Das", 8),
        (6, day("2024-08-26"), "Di", "Roy", 32),
    ],
    "join_left": [
        (1, "Ana", 1, 1),
        (1, "Ana", 2, 2),
        (2, "Bo", 3, 4),
        (3, "Cy", 4, 8),
        (4, "Di", 6, 32),
        (5, "Di", None, None),
    ],
    "join_order_lines": [
        (1, "radio", 2, 10, 50),
        (1, "lamp", 1, D("0.05"), 50),
        *[(2, "lamp", 1, 7, None)] * 2,
        (3, "desk", 1, 100, 0),
    ],
    "price_tiers": [
        ("cable", D("999.99"), "Budget"),
        ("lamp", 1000, "Mid-Range"),
        ("radio", 2000, "Mid-Range"),
        ("phone", D("2000.01"), "Mid-Range"),
        ("desk", 3000, "Mid-Range"),
        ("screen", D("3000.01"), "Premium"),
    ],
    "delivery_split": [(2, 4)],
    "check_primary_key": [
        ("incoming_customers", 1, 1, True),
        ("incoming_customers", None, 1, False),
        ("incoming_products", 7, 2, False),
    ],
    "check_unique": [("ana@shop.example", 1, 1)],
    "check_not_null": [
        ("incoming_customers", 2, "first_name"),
        ("incoming_customers", 3, "email"),
        ("incoming_products", 4, "stock_qty"),
        ("incoming_order_items", 3, "product_id"),
    ],
    "check_predicates": [
        ("incoming_products", 2, "unit_price"),
        ("incoming_products", 2, "stock_qty"),
        ("incoming_orders", 2, "status"),
        ("incoming_orders", 2, "total_amount"),
        ("incoming_order_items", 2, "discount_pct"),
        ("incoming_order_items", 3, "quantity"),
    ],
    "check_foreign_key": [
        ("shop_orders", "customer_id", 9, 1),
        ("shop_order_items", "order_id", 9, 1),
        ("shop_order_items", "product_id", 9, 1),
        ("incoming_orders", "customer_id", 7, 1),
        ("incoming_order_items", "order_id", 99, 2),
    ],
    "check_types": [
        ("incoming_customers", 1, "last_name", "too_long"),
        ("incoming_customers", 2, "join_date", "bad_date"),
        ("incoming_customers", 3, "join_date", "bad_date"),
        ("incoming_products", 2, "product_name", "too_long"),
        ("incoming_products", 4, "unit_price", "out_of_range"),
        ("incoming_order_items", 2, "quantity", "out_of_range"),
    ],
    "revenue_rollup": [
        ("month", "Maharashtra", "Electronics", day("2024-08-01"), 1, 2, 10),
        ("month", "Maharashtra", "Home", day("2024-08-01"), 2, 3, D("14.03")),
        ("category", "Maharashtra", "Electronics", None, 1, 2, 10),
        ("category", "Maharashtra", "Home", None, 2, 3, D("14.03")),
        ("state", "Maharashtra", None, None, 2, 5, D("24.03")),
        ("all", None, None, None, 2, 5, D("24.03")),
    ],
    "cohort_retention": [(day("2024-01-01"), 7, 2, 2, 1.0, 11)],
    "feed_price_history": [
        (1, "North", day("2024-01-01"), day("2024-01-05"), 10),
        (1, "North", day("2024-01-05"), day("2024-01-09"), 12),
        (1, "North", day("2024-01-09"), None, 10),
        (1, "north", day("2024-01-03"), None, 11),
    ],
    "delivery_times_by_state": [
        ("Maharashtra", 3, 2, 2.0, 0.75, 1.5),
        (None, 1, 0, 0.0, None, None),
    ],
}


@pytest.mark.parametrize("name", EXPECTED)
def test_job_returns_expected_rows(spark, shop_dir, name):
    assert_same_rows(JOBS[name](spark, shop_dir), EXPECTED[name])


def test_pagerank_on_weighted_path_graph(spark):
    """After the first iteration, the scores are 5/24, 12/24 and 7/24."""
    edges = create_df(spark, "a int, b int, weight int", [(1, 2, 1), (2, 3, 3)])
    expected = [(1, 1, 11 / 48), (2, 2, 20 / 48), (3, 1, 17 / 48)]
    assert_same_rows(pagerank(edges, iterations=2, damping=0.5), expected)


def test_as_of_join_matches_latest_version_on_or_before_date(spark):
    versions = [
        (1, day("2024-03-31"), 10),
        (1, day("2024-04-02"), 20),
        (2, day("2020-01-01"), 30),
    ]
    expected = [
        (1, day("2024-03-30"), None),
        (1, day("2024-03-31"), 10),
        (1, day("2024-04-01"), 10),
        (1, day("2024-04-02"), 20),
        (2, day("2030-01-01"), 30),
        (3, day("2024-04-02"), None),
    ]
    sales = create_df(spark, "id int, sold date", expected)
    prices = create_df(spark, "id int, listed date, price int", versions)
    joined_df = as_of_join(sales, prices, "id", "sold", "listed", sales)
    assert_same_rows(joined_df.drop("listed"), expected)
