"""Test the tables and logs written by the change jobs, and that reruns are idempotent.

All customers, addresses and products are synthetic.
"""

import os
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import lit

from tests.support import (
    add_file,
    assert_same_rows,
    create_df,
    read_records,
    to_sorted_rows,
    run_sql,
    write_tables,
)
from tillbook import catalog
from tillbook.changes import jobs
from tillbook.changes.catalog import update_by_keys
from tillbook.changes.delivery import Delivery
from tillbook.changes.inserts import insert_batches
from tillbook.schema import CUSTOMERS, ORDERS, PRODUCTS, TABLES
from tillbook.sources.shop import Shop
from tillbook.sources.store import TableStore

DAY = date(2024, 1, 1)
TEN = Decimal(10)


def customer(customer_id, email, signup_date=DAY):
    return (customer_id, "Ana", "Rao", email, "Pune", "Goa", signup_date, None)


def read_log(shop, name):
    (table,) = [table for table in shop.names if table.endswith(f"/{name}")]
    return shop.read(table)


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (jobs.insert_customers, "customers"),
        (jobs.update_stock, "products"),
        (jobs.upsert_products, "products"),
        (jobs.merge_order_status, "orders"),
    ],
)
def test_job_persists_result_and_is_idempotent(
    spark, awkward_dir, tmp_path, job, table
):
    expected = run_sql(awkward_dir, catalog.equivalent_sql()[job.__name__])
    for _ in range(2):
        assert_same_rows(job(spark, awkward_dir, str(tmp_path)), expected)
        written_df = TableStore(spark, str(tmp_path)).read(table)
        assert written_df.schema == TABLES[table].schema
        assert_same_rows(written_df, expected.select(TABLES[table].columns))


def test_price_sync_updates_only_prices(spark, awkward_dir, tmp_path):
    first_run_rows = to_sorted_rows(
        jobs.sync_catalog_prices(spark, awkward_dir, str(tmp_path))
    )
    prices_df = jobs.sync_catalog_prices(spark, awkward_dir, str(tmp_path))
    products_df = Shop(spark, str(tmp_path)).products
    assert to_sorted_rows(prices_df) == first_run_rows
    assert_same_rows(
        products_df["product_id", "unit_price"], prices_df["product_id", "unit_price"]
    )
    original_df = Shop(spark, awkward_dir).products
    assert_same_rows(products_df.drop("unit_price"), original_df.drop("unit_price"))


def test_build_cascades_rejections_to_child_rows(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "export",
        shop_customers=[customer(1, "a@shop.example"), customer(2, "A@shop.example")],
        shop_products=[(1, "lamp", "Home", "Lumora", TEN, 0), (2, "", "", "", -TEN, 0)],
        shop_orders=[(1, 1, DAY, "Pending", TEN), (2, 2, DAY, "Pending", TEN)],
        shop_order_items=[(1, 1, 1, 1, TEN), (2, 2, 1, 1, TEN), (3, 1, 2, 1, TEN)],
    )
    for _ in range(2):
        counts_df = jobs.build_shop_database(
            spark, data_dir, str(tmp_path / "db"), "test_shop"
        )
        assert_same_rows(counts_df, zip(TABLES, [1, 1, 1, 1], [1, 1, 1, 2]))

    shop = Shop(spark, str(tmp_path / "db"))
    reasons = {
        name: to_sorted_rows(
            read_log(shop, f"rejected_{name}").select(spec.key, "rule", "column_name")
        )
        for name, spec in TABLES.items()
    }
    assert reasons == {
        "customers": [(2, "unique", "email")],
        "products": [(2, "check", "unit_price")],
        "orders": [(2, "foreign_key", "customer_id")],
        "order_items": [
            (2, "foreign_key", "order_id"),
            (3, "foreign_key", "product_id"),
        ],
    }
    assert to_sorted_rows(spark.table("test_shop.customers")) == [
        customer(1, "a@shop.example")
    ]
    assert (
        "email VARCHAR(100)"
        in spark.sql("SHOW CREATE TABLE test_shop.customers").first()[0]
    )


def test_load_is_atomic_and_idempotent(spark, awkward_dir, tmp_path, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Delivery, "commit", lambda self: 1 / 0)
        jobs.load_incoming_rows(spark, awkward_dir, str(tmp_path))
    assert Shop(spark, str(tmp_path)).names == []

    jobs.load_incoming_rows(spark, awkward_dir, str(tmp_path))
    outcomes = jobs.load_incoming_rows(spark, awkward_dir, str(tmp_path)).collect()
    shop = Shop(spark, str(tmp_path))
    export = Shop(spark, awkward_dir)
    for name, spec in TABLES.items():
        counts = {row.outcome: row.n_rows for row in outcomes if row.table_name == name}
        before, after = to_sorted_rows(export.read(name)), to_sorted_rows(
            shop.read(name)
        )
        assert shop.read(name).schema == spec.schema
        assert set(before) < set(after)
        assert (
            len({row[0] for row in after})
            == len(after)
            == len(before) + counts.pop("inserted")
        )
        rejected_counts_df = (
            read_log(shop, f"rejected_{name}").groupBy("outcome").count()
        )
        assert dict(to_sorted_rows(rejected_counts_df)) == {
            outcome: n for outcome, n in counts.items() if n
        }


def test_inserts_are_incremental_and_append_only(spark, tmp_path):
    db_dir = str(tmp_path / "db")
    april_dir = write_tables(
        tmp_path / "april",
        shop_customers=[customer(1, "a@shop.example")],
        incoming_customers=[(1, 1, *customer(2, "b@shop.example", "2025-04-01"))],
    )
    may_dir = write_tables(
        tmp_path / "may",
        incoming_customers=[
            (1, 1, *customer(3, "B@shop.example", "2025-05-01")),
            (2, 1, *customer(4, "d@shop.example", "2025-05-01")),
            (3, 2, *customer(5, "e@shop.example", "2025-05-01")),
        ],
        incoming_orders=[
            (1, 1, 1, 2, "2025-05-02", None, TEN, ["status"]),
            (2, 2, 2, 4, "2025-05-02", "Pending", TEN),
        ],
    )
    jobs.insert_customers(spark, april_dir, db_dir)
    initial_folders = Shop(spark, db_dir).folders("customers")
    customers_df = jobs.insert_customers(spark, may_dir, db_dir)
    assert to_sorted_rows(customers_df["customer_id", "is_new"]) == [
        (1, False),
        (2, False),
        (5, True),
    ]
    assert Shop(spark, db_dir).folders("customers")[:1] == initial_folders

    inserted_df = jobs.insert_orders(spark, may_dir, db_dir)
    assert to_sorted_rows(inserted_df) == [(1, 2, date(2025, 5, 2), "Pending", TEN)]


def test_catalog_registration_supports_relative_database_path(
    spark, small_dir, tmp_path
):
    db_dir = os.path.relpath(tmp_path / "Ana's shop")
    Shop(spark, db_dir, export_dir=small_dir).register("growing_shop")
    assert_same_rows(
        spark.table("growing_shop.customers"), Shop(spark, small_dir).customers
    )

    customers_df = jobs.insert_customers(spark, small_dir, db_dir)
    Shop(spark, db_dir).register("growing_shop")
    assert_same_rows(spark.table("growing_shop.customers"), customers_df.drop("is_new"))


def test_insert_applies_default_for_missing_column(spark, empty_dir, tmp_path):
    incoming_df = create_df(
        spark,
        "row_id int, batch_id int, product_id int, product_name string, category string, "
        "brand string, unit_price decimal(10,2)",
        [
            (1, 1, 1, "a", "b", "c", TEN),
            (2, 2, 2, "a", "b", "c", TEN),
            (3, 2, 3, "a", "b", "c", -TEN),
        ],
    )
    delivery = Delivery(Shop(spark, str(tmp_path), empty_dir), "manual")
    result = insert_batches(delivery, PRODUCTS, incoming_df)
    assert to_sorted_rows(result.refused_batches) == [(2, "check", "unit_price")]
    assert to_sorted_rows(Shop(spark, str(tmp_path)).products) == [
        (1, "a", "b", "c", TEN, 0)
    ]


def test_unique_columns_cannot_be_updated(spark, empty_dir, tmp_path):
    shop = Shop(spark, str(tmp_path), empty_dir)
    with pytest.raises(ValueError, match="email"):
        update_by_keys(
            Delivery(shop, "manual"), CUSTOMERS, shop.customers, {"email": lit("")}
        )


def test_late_arriving_change_does_not_overwrite_newer_status(spark, tmp_path):
    def make_change(change_id, order_id, status, day):
        return (
            change_id,
            order_id,
            status,
            day and datetime(2025, 4, day),
            datetime(2025, 4, 30),
        )

    db_dir = str(tmp_path / "db")
    first_dir = write_tables(
        tmp_path / "first",
        shop_orders=[(1, 1, DAY, "Pending", TEN), (2, 1, DAY, "Pending", TEN)],
        order_status_changes=[
            make_change(1, 1, "Delivered", 9),
            make_change(2, 1, "Lost", 10),
            make_change(3, 1, "Cancelled", None),
            make_change(4, 7, "Shipped", 9),
        ],
    )
    jobs.merge_order_status(spark, first_dir, db_dir)
    invalid_df = read_log(Shop(spark, db_dir), "unusable_changes").select(
        "change_id", "reason"
    )
    assert to_sorted_rows(invalid_df) == [
        (2, "unknown_status"),
        (3, "no_time"),
        (4, "unknown_order"),
    ]

    late_changes = [make_change(5, 1, "Shipped", 5), make_change(6, 2, "Shipped", 5)]
    second_dir = write_tables(tmp_path / "second", order_status_changes=late_changes)
    merged_df = jobs.merge_order_status(spark, second_dir, db_dir)
    assert to_sorted_rows(merged_df["order_id", "status"]) == [
        (1, "Delivered"),
        (2, "Shipped"),
    ]


def test_daily_revenue_includes_late_arriving_data(spark, tmp_path):
    orders = [(1, 1, DAY, "Pending", TEN), (2, 1, DAY, "Pending", TEN)]
    on_time_change = (2, 2, "Shipped", datetime(2025, 4, 9), datetime(2025, 4, 9))
    data_dir = write_tables(
        tmp_path / "in", shop_orders=orders, order_status_changes=[on_time_change]
    )
    jobs.refresh_daily_revenue(spark, data_dir, str(tmp_path / "out"))

    late_change = (1, 1, "Delivered", datetime(2025, 4, 1), datetime(2025, 4, 1))
    add_file(data_dir, "order_status_changes", [late_change])
    summary_df = jobs.refresh_daily_revenue(spark, data_dir, str(tmp_path / "out"))
    assert to_sorted_rows(summary_df) == [
        (DAY, "Delivered", 1, TEN),
        (DAY, "Shipped", 1, TEN),
    ]
    rerun_df = jobs.refresh_daily_revenue(spark, data_dir, str(tmp_path / "out"))
    assert rerun_df.inputFiles() == summary_df.inputFiles()


def test_restaged_delivery_does_not_decrement_stock_twice(spark, tmp_path):
    def run_stock_update(data_dir, **options):
        return (
            jobs.update_stock(spark, data_dir, str(tmp_path / "db"), **options)
            .first()
            .stock_qty
        )

    items = [(1, 1, 1, 1, 7), (2, 1, 2, 1, 7)]
    product = (7, "lamp", "Home", "Lumora", TEN, 10)
    input_dir = write_tables(
        tmp_path / "sent", shop_products=[product], incoming_order_items=items
    )
    assert run_stock_update(input_dir) == 9
    os.utime(tmp_path / "sent" / "incoming_order_items.parquet", (0, 0))
    assert run_stock_update(input_dir) == 9
    assert (
        run_stock_update(
            write_tables(tmp_path / "copy", incoming_order_items=items[::-1])
        )
        == 9
    )
    assert run_stock_update(input_dir, delivery_id="the next day") == 8


def test_inserted_order_items_are_persisted(spark, small_dir, tmp_path):
    outcomes = jobs.insert_order_items(spark, small_dir, str(tmp_path)).collect()
    inserted_ids = {row.row_id for row in outcomes if row.inserted}
    assert len(inserted_ids) > len(outcomes) / 2

    columns = ["item_id", "order_id", "product_id", "quantity", "unit_price"]
    rows = read_records(small_dir, "shop_order_items")
    rows += [
        r
        for r in read_records(small_dir, "extra_order_items")
        if r["row_id"] in inserted_ids
    ]
    written_df = Shop(spark, str(tmp_path)).order_items.select(columns)
    assert_same_rows(written_df, [[row[name] for name in columns] for row in rows])


def test_duplicate_cancellations_restock_only_once(spark, tmp_path):
    def make_change(change_id, order_id, status):
        return (
            change_id,
            order_id,
            status,
            datetime(2025, 4, change_id),
            datetime(2025, 4, 30),
        )

    changes = [
        make_change(1, 1, "Cancelled"),
        make_change(2, 2, "Cancelled"),
        make_change(3, 2, "Shipped"),
    ]
    changes += [make_change(4, 3, "Cancelled")]
    data_dir = write_tables(
        tmp_path / "first",
        shop_products=[(1, "a", "b", "c", TEN, 2**31 - 1), (2, "a", "b", "c", TEN, 0)],
        shop_orders=[
            (n, 1, DAY, s, TEN)
            for n, s in enumerate(["Pending"] * 2 + ["Cancelled"], 1)
        ],
        shop_order_items=[
            (1, 1, 1, 2),
            (2, 1, 1, 2),
            (3, 1, 9, 1),
            (4, 1, 2, 0),
            (5, 2, 2, 1),
        ]
        + [(6, 3, 2, 1)],
        order_status_changes=changes,
    )
    db_dir = str(tmp_path / "db")
    restocked_df = jobs.restock_cancelled_orders(spark, data_dir, db_dir)
    assert to_sorted_rows(restocked_df) == [
        (1, 2**31 - 1, 1, 4, 2**31 + 3),
        (2, 0, 0, 0, 0),
    ]
    shop = Shop(spark, db_dir)
    assert [row[3] for row in to_sorted_rows(shop.orders)] == [
        "Cancelled",
        "Pending",
        "Cancelled",
    ]
    skipped_items_df = read_log(shop, "unreturned_lines").select("item_id", "reason")
    assert to_sorted_rows(skipped_items_df) == [(3, "unknown_product"), (4, "no_units")]

    add_file(data_dir, "order_status_changes", [make_change(9, 1, "Cancelled")])
    jobs.restock_cancelled_orders(spark, data_dir, db_dir)
    assert_same_rows(Shop(spark, db_dir).products, shop.products)


def test_archiving_is_incremental_and_prevents_key_reuse(spark, tmp_path):
    december, amount = date(2023, 12, 31), Decimal(1)
    orders = [
        (1, december, "Delivered"),
        (2, december, "Shipped"),
        (3, DAY, "Cancelled"),
    ]
    data_dir = write_tables(
        tmp_path / "in",
        shop_customers=[(1,)],
        shop_orders=[
            (order_id, 1, day, status, amount) for order_id, day, status in orders
        ],
        shop_order_items=[
            (n, order_id, 1, n) for n, order_id in enumerate([1, 1, 2, 3, 9], 1)
        ],
        incoming_orders=[(n, n, n, 1, "2025-04-01", "Pending", amount) for n in (1, 4)],
    )
    db_dir = str(tmp_path / "db")
    jobs.archive_closed_orders(spark, data_dir, db_dir)
    for _ in range(2):
        summary_df = jobs.archive_closed_orders(
            spark, data_dir, db_dir, date(2024, 1, 2)
        )
    assert to_sorted_rows(summary_df) == [
        ("archive", date(2023, 12, 1), 1, amount, 2, 3),
        ("archive", DAY, 1, amount, 1, 4),
        ("live", date(2023, 12, 1), 1, amount, 1, 3),
        ("live", None, 0, 0, 1, 5),
    ]
    january_dir = Shop(spark, db_dir).folders(ORDERS.archive_name)[-1]
    assert to_sorted_rows(spark.read.parquet(january_dir).select("order_id")) == [(3,)]
    assert to_sorted_rows(
        jobs.insert_orders(spark, data_dir, db_dir).select("order_id")
    ) == [(4,)]
