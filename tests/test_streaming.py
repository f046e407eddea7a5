"""Tests that streams match batch results regardless of batching, input order or restarts."""

import random
from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException

from tests import awkward
from tests.support import (
    add_file,
    assert_same_rows,
    to_sorted_rows,
    run_sql,
    write_tables,
)
from tillbook import catalog
from tillbook.sources.shop import Shop
from tillbook.sources.store import TableStore
from tillbook.sources.tables import stream_table
from tillbook.streaming import feed, jobs, orders, status, stock

STREAMED = {
    jobs.stream_order_intake: ["incoming_orders"],
    jobs.stream_hourly_demand: ["incoming_order_items"],
    jobs.stream_orders_with_items: ["incoming_orders", "incoming_order_items"],
    jobs.stream_revenue_by_status: ["order_status_changes"],
    jobs.stream_overdue_shipments: ["order_status_changes"],
    jobs.stream_stock_levels: ["stock_adjustments"],
    jobs.stream_clean_feed: ["product_feed"],
}


def batch_result(job, data_dir):
    return run_sql(data_dir, catalog.equivalent_sql()[job.__name__])


@pytest.mark.parametrize("commit_succeeds", [False, True])
def test_writes_exactly_once_on_failure_before_or_after_commit(
    spark, awkward_dir, tmp_path, monkeypatch, commit_succeeds
):
    def failing_commit(store, **progress):
        if commit_succeeds:
            original_commit(store, **progress)
        raise OSError("connection lost")

    original_commit = TableStore.commit
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(TableStore, "commit", failing_commit)
        jobs.stream_stock_levels(spark, awkward_dir, str(tmp_path))

    levels_df = jobs.stream_stock_levels(spark, awkward_dir, str(tmp_path))
    assert_same_rows(levels_df, batch_result(jobs.stream_stock_levels, awkward_dir))


def test_initializes_output_tables_before_input_arrives(spark, tmp_path):
    tables = awkward.tables(seed=2)
    add_file(tmp_path, "shop_products", tables["shop_products"])
    for name in ("stock_adjustments", "product_feed"):
        (tmp_path / f"{name}.parquet").mkdir()
    assert jobs.stream_clean_feed(spark, str(tmp_path)).isEmpty()
    levels_df = jobs.stream_stock_levels(spark, str(tmp_path), str(tmp_path / "out"))
    assert levels_df.filter("n_adjustments = 0").count() == len(tables["shop_products"])

    add_file(tmp_path, "stock_adjustments", tables["stock_adjustments"])
    levels_df = jobs.stream_stock_levels(spark, str(tmp_path), str(tmp_path / "out"))
    assert_same_rows(levels_df, batch_result(jobs.stream_stock_levels, str(tmp_path)))


def test_running_stream_picks_up_new_files(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in", shop_products=[{"product_id": 1, "stock_qty": 2}]
    )
    adjustments = stream_table(spark, data_dir, "stock_adjustments")
    stream = stock.stock_levels(
        adjustments, Shop(spark, data_dir).products, str(tmp_path / "out")
    )
    query = stream.start("100 milliseconds")
    try:
        query.processAllAvailable()
        add_file(data_dir, "stock_adjustments", [(1, 1, -3), (1, 1, -3)])
        query.processAllAvailable()
    finally:
        query.stop()
    assert to_sorted_rows(
        TableStore(spark, stream.location).read(stock.STOCK_LEVELS)
    ) == [(1, 1, -3, -1, True)]


def test_intake_quarantines_invalid_rows_with_violated_rule(spark, tmp_path):
    base_order = {
        "batch_id": 1,
        "order_id": 2,
        "customer_id": 1,
        "order_date": "2025-04-01",
    }
    base_order |= {"status": "Pending", "total_amount": 0}
    overrides = [
        {"order_date": "soon"},
        {"customer_id": 9},
        {"order_id": 1},
        {"status": None},
        {},
        {},
    ]
    data_dir = write_tables(
        tmp_path / "in",
        shop_customers=[(1,)],
        shop_orders=[(1,)],
        incoming_orders=[
            base_order | override | {"row_id": n}
            for n, override in enumerate(overrides)
        ],
    )
    accepted_df = jobs.stream_order_intake(spark, data_dir, str(tmp_path / "out"))
    rejected_df = TableStore(spark, str(tmp_path / "out")).read(orders.REJECTED)
    assert to_sorted_rows(accepted_df.select("row_id")) == [(4,)]
    assert to_sorted_rows(rejected_df["row_id", "rule"]) == list(
        enumerate(["type", "foreign_key", "primary_key", "not_null"])
    )


def test_incremental_run_writes_only_changed_alerts(spark, tmp_path):
    def make_status_change(order_id, new_status, day):
        return (
            order_id,
            order_id,
            new_status,
            datetime(2025, 4, day),
            datetime(2025, 4, 30),
        )

    shipped_events = [
        make_status_change(order_id, "Shipped", 1) for order_id in range(50)
    ] + [make_status_change(50, "Shipped", 20)]
    data_dir = write_tables(tmp_path / "in", order_status_changes=shipped_events)
    assert (
        jobs.stream_overdue_shipments(spark, data_dir, str(tmp_path / "out")).count()
        == 50
    )

    new_events = [
        make_status_change(7, "Delivered", 2),
        make_status_change(60, "Pending", 26),
    ]
    add_file(data_dir, "order_status_changes", new_events)
    alerts_df = jobs.stream_overdue_shipments(spark, data_dir, str(tmp_path / "out"))
    assert to_sorted_rows(alerts_df.select("order_id")) == [
        (order_id,) for order_id in range(51) if order_id != 7
    ]
    store = TableStore(spark, str(tmp_path / "out"))
    written_df = spark.read.parquet(store.folders(status.OVERDUE)[-1])
    assert to_sorted_rows(written_df["order_id", "withdrawn"]) == [
        (7, True),
        (50, False),
    ]
