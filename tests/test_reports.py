"""Tests for result ordering, report persistence and the CLI."""

from collections import defaultdict
from datetime import date
from decimal import Decimal
from fractions import Fraction

import pytest

from tests.support import assert_same_rows, read_records, to_sorted_rows, write_tables
from tillbook import catalog, cli
from tillbook.analytics.jobs import build_order_line_facts
from tillbook.reports import filtering, jobs
from tillbook.sources.shop import Shop
from tillbook.sources.store import TableStore


@pytest.mark.parametrize("job", [jobs.revenue_by_status, jobs.sort_descending])
def test_sorts_by_revenue_descending(spark, small_dir, many_partitions, job):
    revenues = [row.total_revenue for row in job(spark, small_dir).collect()]
    assert len(revenues) > 1 and revenues == sorted(revenues, reverse=True)


def test_filter_in_matches_literal_values(spark):
    assert to_sorted_rows(
        filtering.filter_in(spark.range(9), "id", [6, 8, 8, None, 99])
    ) == [(6,), (8,)]


def test_rerun_overwrites_only_selected_sections(spark, small_dir, empty_dir, tmp_path):
    jobs.run_shop_reports(spark, small_dir, str(tmp_path), ["basics", "advanced"])
    summary_df = jobs.run_shop_reports(spark, empty_dir, str(tmp_path), ["advanced"])
    assert to_sorted_rows(summary_df) == [
        ("delivery_split", "advanced", 1),
        ("price_tiers", "advanced", 0),
    ]

    store = TableStore(spark, str(tmp_path))
    assert store.read("price_tiers").isEmpty()
    saved_df = spark.read.parquet(*store.folders("table_scan"))
    assert_same_rows(saved_df, jobs.table_scan(spark, small_dir))


def test_reports_can_ignore_case_and_accents_but_not_spaces(spark, tmp_path):
    day = date(2024, 8, 10)
    statuses = enumerate(["Delivered", "DELIVE\u0301RED", "delivered ", "cancélled"], 1)
    prices = [("Electronics", 1000), ("ÉLECTRONICS", 4000), ("electronics ", 2000)]
    data_dir = write_tables(
        tmp_path / "in",
        shop_customers=[{"customer_id": 1, "state": "MAHĀRĀSHTRA", "join_date": day}],
        shop_products=[
            (n, "", category, "", Decimal(price))
            for n, (category, price) in enumerate(prices, 1)
        ],
        shop_orders=[(n, 1, day, status, Decimal(10**n)) for n, status in statuses],
    )
    metrics = defaultdict(dict)
    summary_df = jobs.run_reports_ignoring_case(spark, data_dir, str(tmp_path))
    for report, key, value in to_sorted_rows(summary_df):
        metrics[report][key] = value
    assert metrics == {
        "distinct_categories": {"electronics": None, "electronics ": None},
        "filter_status": {"1": 10, "2": 100},
        "filter_category_price": {"2": 4000},
        "filter_state_joined": {"1": None},
        "filter_dates_excluding": {"1": 10, "2": 100, "3": 1000},
        "delivered_revenue": {"all": 110},
        "avg_price_by_category": {"electronics": 2500, "electronics ": 2000},
        "revenue_by_status": {"delivered": 110, "delivered ": 1000, "cancelled": 10000},
        "price_range_by_category": {"electronics": 3000, "electronics ": 0},
        "having_avg_price": {"electronics": 2500},
        "delivery_split": {"all": 2},
    }
    saved_df = TableStore(spark, str(tmp_path)).read("filter_category_price")
    assert saved_df.first().category == "ÉLECTRONICS"


def test_report_run_reads_single_shop_snapshot(spark, empty_dir, monkeypatch):
    init_calls, original_init = [], Shop.__init__
    monkeypatch.setattr(
        Shop, "__init__", lambda *args: init_calls.append(original_init(*args))
    )
    jobs.run_shop_reports(spark, empty_dir, sections=["basics"])
    assert len(init_calls) == 1


def test_rejects_unknown_section(spark, small_dir):
    with pytest.raises(ValueError, match="basics"):
        jobs.run_shop_reports(spark, small_dir, sections=["extras"])


def test_fact_rebuild_overwrites_only_selected_month(spark, awkward_dir, tmp_path):
    shipped_orders = [
        row | {"status": "Shipped"} for row in read_records(awkward_dir, "shop_orders")
    ]
    items = read_records(awkward_dir, "shop_order_items")
    updated_dir = write_tables(
        tmp_path / "newer", shop_orders=shipped_orders, shop_order_items=items
    )
    august_filter = "order_month = '2024-08-01'"

    original_df = build_order_line_facts(spark, awkward_dir, str(tmp_path / "facts"))
    partial_rebuild_df = build_order_line_facts(
        spark, updated_dir, str(tmp_path / "facts"), [date(2024, 8, 20)]
    )
    full_rebuild_df = build_order_line_facts(
        spark, updated_dir, str(tmp_path / "facts")
    )
    assert_same_rows(
        partial_rebuild_df,
        original_df.filter(f"NOT {august_filter}").union(
            full_rebuild_df.filter(august_filter)
        ),
    )
    assert full_rebuild_df.count() == original_df.count() and to_sorted_rows(
        partial_rebuild_df
    ) != to_sorted_rows(original_df)


def test_cli_parses_options_using_parameter_types():
    def parse(command):
        return vars(cli.build_parser().parse_args(command.split()))

    assert parse("filter_category_price in --price 9.50")["price"] == Decimal("9.50")
    assert parse("place_orders in --run-date 2025-06-01")["run_date"] == date(
        2025, 6, 1
    )
    assert parse("run_shop_reports in --sections joins basics")["sections"] == [
        "joins",
        "basics",
    ]
    assert parse("frequent_product_sets in --min-share 1/50")["min_share"] == Fraction(
        1, 50
    )
    assert parse("place_orders in --run-date today")["run_date"] == date.today()
    assert parse("filter_status in --ignore-case")["ignore_case"] is True
    assert parse("run_shop_reports in")["ignore_case"] is False
    with pytest.raises(SystemExit):
        parse("filter_category_price in --price cheap")


def test_cli_saves_result(spark, small_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    cli.main(
        [
            "filter_status",
            small_dir,
            "--status",
            "Shipped",
            "--save",
            str(tmp_path / "out"),
        ]
    )
    saved_df = spark.read.parquet(str(tmp_path / "out"))
    assert_same_rows(saved_df, jobs.filter_status(spark, small_dir, "Shipped"))


def test_every_sql_statement_has_matching_job():
    assert catalog.equivalent_sql().keys() <= catalog.jobs().keys()
