"""Tests that order placement matches sequential transactions, even when interrupted and resumed."""

from collections import Counter, defaultdict
from datetime import date
from decimal import Decimal

import pytest

from tests.support import assert_same_rows, read_records, to_sorted_rows, write_tables
from tillbook.changes import jobs, placement
from tillbook.changes.delivery import UnfinishedDeliveryError
from tillbook.schema import ORDER_ITEMS
from tillbook.sources.shop import Shop

RUN_DATE = date(2025, 6, 2)


def simulate_sequential_placement(data_dir):
    """Apply transactions sequentially and return the outcomes and final stock, orders and items."""
    stock = {
        row["product_id"]: row["stock_qty"]
        for row in read_records(data_dir, "shop_products")
    }
    customer_ids = {
        row["customer_id"] for row in read_records(data_dir, "shop_customers")
    }
    orders = {
        row["order_id"]: tuple(row.values())
        for row in read_records(data_dir, "shop_orders")
    }
    items = {
        r["item_id"]: tuple(r.values())
        for r in read_records(data_dir, "shop_order_items")
    }
    batches = defaultdict(lambda: ([], []))
    for table_index, name in enumerate(["incoming_orders", "incoming_order_items"]):
        for row in read_records(data_dir, name):
            batches[row["batch_id"]][table_index].append(row)

    def are_valid_new_keys(keys, existing):
        return (
            None not in keys
            and len(set(keys)) == len(keys)
            and not existing.keys() & set(keys)
        )

    outcomes = []
    for batch_id, (new_orders, new_items) in sorted(batches.items()):
        order_ids = [row["order_id"] for row in new_orders]
        demand = Counter()
        for row in new_items:
            demand[row["product_id"]] += row["quantity"] or 0
        can_commit = (
            are_valid_new_keys(order_ids, orders)
            and are_valid_new_keys([row["item_id"] for row in new_items], items)
            and all(
                row["customer_id"] in customer_ids
                and row["total_amount"] is not None
                and 0 <= row["total_amount"] < 10**10
                for row in new_orders
            )
            and all(
                row["order_id"] in order_ids
                and (row["quantity"] or 0) > 0
                and 0 < (row["unit_price"] or 0) < 10**8
                and 0 <= (row["discount_pct"] or 0) <= 100
                for row in new_items
            )
            and all(units <= stock.get(product, 0) for product, units in demand.items())
        )
        outcomes.append((batch_id, can_commit, len(new_orders), len(new_items)))
        if not can_commit:
            continue
        for row in new_orders:
            key = row["order_id"]
            orders[key] = (
                key,
                row["customer_id"],
                RUN_DATE,
                "Pending",
                row["total_amount"],
            )
        for row in new_items:
            if row["discount_pct"] is None and "discount_pct" in (row["omitted"] or []):
                row["discount_pct"] = 0
            items[row["item_id"]] = tuple(row[name] for name in ORDER_ITEMS.columns)
            stock[row["product_id"]] -= row["quantity"]
    return outcomes, stock, list(orders.values()), list(items.values())


def assert_placed_once(shop, data_dir):
    _, stock, orders, items = simulate_sequential_placement(data_dir)
    assert_same_rows(
        shop.products.select("product_id", "stock_qty"), list(stock.items())
    )
    assert_same_rows(shop.orders, orders)
    assert_same_rows(shop.order_items, items)


def test_placement_matches_sequential_transactions(spark, data_dir, tmp_path):
    outcomes = jobs.place_orders(spark, data_dir, str(tmp_path), RUN_DATE)
    assert_same_rows(outcomes, simulate_sequential_placement(data_dir)[0])
    assert_placed_once(Shop(spark, str(tmp_path), data_dir), data_dir)


def test_resumed_placement_matches_uninterrupted_run(spark, data_dir, tmp_path):
    result = jobs.resume_order_placement(spark, data_dir, str(tmp_path), RUN_DATE)
    final_stock = simulate_sequential_placement(data_dir)[1]
    initial_stock = to_sorted_rows(
        Shop(spark, data_dir).products.select("product_id", "stock_qty")
    )
    expected = [
        (key, qty, qty - final_stock[key], final_stock[key])
        for key, qty in initial_stock
    ]
    assert_same_rows(result, expected)
    assert_placed_once(Shop(spark, str(tmp_path), data_dir), data_dir)


def test_failed_instalment_is_not_committed_and_rerun_resumes(
    spark, small_dir, tmp_path, monkeypatch
):
    def get_sold_and_stock_totals(shop):
        units_sold = shop.order_items.selectExpr("sum(quantity)").first()[0]
        return units_sold, shop.products.selectExpr("sum(stock_qty)").first()[0]

    def inject_stock_write_failure(delivery):
        writes = original_instalment_writes(delivery)
        if delivery.state["instalments_done"] == 1:
            writes[-1] = lambda: 1 / 0
        return writes

    original_instalment_writes = placement.instalment_writes
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(placement, "instalment_writes", inject_stock_write_failure)
        jobs.place_orders(spark, small_dir, str(tmp_path), RUN_DATE, instalments=3)

    initial_totals = get_sold_and_stock_totals(Shop(spark, small_dir))
    totals_at_failure = get_sold_and_stock_totals(Shop(spark, str(tmp_path)))
    assert totals_at_failure != initial_totals and sum(totals_at_failure) == sum(
        initial_totals
    )
    with pytest.raises(UnfinishedDeliveryError):
        jobs.update_stock(spark, small_dir, str(tmp_path))

    # The run date was fixed when the transaction outcomes were computed, so reruns ignore a new one.
    for _ in range(2):
        jobs.place_orders(spark, small_dir, str(tmp_path), date(2030, 1, 1))
        assert_placed_once(Shop(spark, str(tmp_path)), small_dir)
    assert not jobs.update_stock(spark, small_dir, str(tmp_path)).isEmpty()


def test_rejected_transaction_does_not_reserve_keys_or_stock(spark, tmp_path):
    price = Decimal(1)
    requests = [(1, 10, 4), (2, 11, 2), (3, 11, 1), (4, 10, 0), (5, 12, 1)]
    data_dir = write_tables(
        tmp_path / "in",
        shop_customers=[(1,)],
        shop_products=[(7, "lamp", "Home", "Lumora", price, 5)],
        incoming_orders=[
            (n, n, order, 1, None, None, price) for n, order, _ in requests
        ]
        + [(6, 6, 13, 999, None, None, price)],
        incoming_order_items=[
            (n, n, n, order, 7, qty, price) for n, order, qty in requests if qty
        ],
    )
    jobs.place_orders(spark, data_dir, str(tmp_path / "db"))
    shop = Shop(spark, str(tmp_path / "db"))
    (log_table,) = [name for name in shop.names if name.endswith("/transactions")]
    assert to_sorted_rows(shop.read(log_table).select("batch_id", "reason")) == [
        (1, None),
        (2, "unavailable: product_id 7"),
        (3, None),
        (4, "unavailable: order_id 10"),
        (5, "unavailable: product_id 7"),
        (6, "foreign_key: customer_id"),
    ]
    assert shop.products.first().stock_qty == 0
