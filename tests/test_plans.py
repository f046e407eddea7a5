"""Tests for predicate pushdown, pruning and skew handling in physical plans."""

import re
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from tests.support import (
    assert_same_rows,
    get_final_plan,
    create_df,
    to_sorted_rows,
    run_sql,
    write_tables,
)
from tillbook import catalog
from tillbook.analytics import jobs as analytics
from tillbook.analytics import sales
from tillbook.operators.relational import join_children
from tillbook.plans import lineage, skew
from tillbook.plans.concurrency import run_concurrently
from tillbook.reports import jobs as reports
from tillbook.reports import order_lookup
from tillbook.schema import ORDERS
from tillbook.sources.shop import Shop
from tillbook.sources.store import TableStore


@pytest.fixture
def full_plans(settings):
    settings({"spark.sql.maxMetadataStringLength": "2000"})


@pytest.fixture
def hot_rows(spark, settings):
    """Return rows where a third share one key, with auto-broadcast off and low skew thresholds."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        }
    )
    return spark.range(60_000).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS text"
    )


@pytest.mark.parametrize(
    ("job", "pushed"),
    [
        (reports.filter_status, "EqualTo(status,Delivered)"),
        (reports.filter_category_price, "GreaterThan(unit_price,2000.00)"),
        (reports.filter_since, "GreaterThanOrEqual(order_date,2024-08-15)"),
        (reports.filter_dates_excluding, "LessThanOrEqual(order_date,2024-08-25)"),
        (reports.filter_year_range, "GreaterThanOrEqual(join_date,2024-01-01)"),
        (reports.filter_state_joined, "EqualTo(state,Maharashtra)"),
        (reports.revenue_by_status, "struct<status:string,total_amount:decimal(12,2)>"),
        (
            reports.join_inner,
            "struct<customer_id:bigint,first_name:string,last_name:string>",
        ),
    ],
)
def test_scan_uses_predicate_pushdown_and_column_pruning(
    spark, small_dir, full_plans, job, pushed
):
    assert pushed in get_final_plan(job(spark, small_dir))


@pytest.mark.parametrize(
    "job", [reports.join_right, reports.join_left, reports.join_full]
)
def test_join_key_filter_is_pushed_down_to_every_scan(
    spark, small_dir, full_plans, job
):
    plan = (
        job(spark, small_dir)
        .filter("customer_id = 5")
        ._jdf.queryExecution()
        .executedPlan()
    )
    scans = [line for line in plan.toString().splitlines() if "FileScan" in line]
    assert len(scans) >= 2 and all("EqualTo(customer_id,5)" in scan for scan in scans)


def test_skew_aware_lookup_broadcasts_hot_keys(hot_rows, monkeypatch):
    monkeypatch.setattr(skew, "HOT_KEYS", 3)
    counts = hot_rows.groupBy("key").count()
    joined = skew.skew_aware_lookup(hot_rows, counts, "key", "count")
    plan = get_final_plan(joined)
    assert "BroadcastHashJoin" in plan and "skew=true" not in plan
    assert_same_rows(joined, hot_rows.join(counts, "key"))


def test_bucketed_result_is_grouped_without_a_shuffle(spark):
    bucketed = lineage.materialize_bucketed(
        spark.range(9).selectExpr("id DIV 5 AS key"), "key"
    )
    assert "Exchange" not in get_final_plan(bucketed.groupBy("key").count())
    assert to_sorted_rows(bucketed.groupBy("key").count()) == [(0, 5), (1, 4)]
    assert not spark.catalog.listTables("default", "tillbook_step_*")


def test_top_products_are_limited_before_the_shuffle(spark, small_dir):
    assert "5, Partial" in get_final_plan(
        analytics.top_products_by_category(spark, small_dir)
    )


def test_rollup_sorts_lines_once_and_scales_partitions_with_row_count(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "2",
        }
    )
    items = spark.range(1_200_000).selectExpr(
        "id DIV 3 AS order_id",
        "id % 150000 AS product_id",
        "2 AS quantity",
        "1.50 AS unit_price",
        "0.00 AS discount_pct",
    )
    orders = spark.range(400_000).selectExpr(
        "id AS order_id",
        "id % 150000 AS customer_id",
        "DATE '2024-08-15' AS order_date",
        "'Shipped' AS status",
    )
    customers = spark.range(150_000).selectExpr("id AS customer_id", "'Goa' AS state")
    products = spark.range(150_000).selectExpr(
        "id AS product_id", "string(id % 2) AS category"
    )
    report = sales.revenue_rollup(items, orders, customers, products)
    plan = get_final_plan(report)
    assert set(re.findall(r"Sort \[(\w+)", plan)) == {"order_id"}
    assert "HashAggregate(keys=[order_id" not in plan
    assert re.findall(r"hashpartitioning\(order_id#\w+, (\d+)\)", plan) == ["3", "3"]
    assert to_sorted_rows(
        [row for row in report.collect() if row.level in ("all", "category")]
    ) == [
        ("all", None, None, None, 400_000, 2_400_000, 3_600_000),
        ("category", "Goa", "0", None, 400_000, 1_200_000, 1_800_000),
        ("category", "Goa", "1", None, 400_000, 1_200_000, 1_800_000),
    ]


def test_rollup_preaggregates_a_large_order_before_the_shuffle(spark, tmp_path):
    order_ids = [0] * 300 + [None] * 200 + [line % 100 + 1 for line in range(400)]
    data_dir = write_tables(
        tmp_path,
        shop_order_items=[
            (line, order, line % 7, 1 + line % 3, 9 + line, line % 4 or None)
            for line, order in enumerate(order_ids)
        ],
        shop_orders=[
            (order, order % 3, date(2024, 1 + order % 2, 9), "Shipped", 1)
            for order in range(99)
        ],
        shop_customers=[
            {"customer_id": 0, "state": "Goa"},
            {"customer_id": 1, "state": "Assam"},
        ],
        shop_products=[
            {"product_id": product, "category": category}
            for product, category in enumerate(["Home", "Toys", None] * 2)
        ],
    )
    report = analytics.revenue_rollup(spark, data_dir)
    assert re.search(
        r"HashAggregate\(keys=\[order_id.*partial_sum", get_final_plan(report)
    )
    assert_same_rows(
        report, run_sql(data_dir, catalog.equivalent_sql()["revenue_rollup"])
    )


def test_plan_shuffle_scales_partitions_and_detects_hot_keys(hot_rows, monkeypatch):
    assert skew.plan_shuffle(hot_rows, "key") == (32, [0])
    assert skew.plan_shuffle(hot_rows.selectExpr("nullif(key, 0) AS key"), "key") == (
        32,
        [],
    )
    assert skew.plan_shuffle(hot_rows.limit(0), "key") == (32, [])
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 1000)
    assert skew.plan_shuffle(hot_rows, "key") == (60, [0])


def test_shuffle_hash_lookup_splits_hot_keys_without_sorting(hot_rows, monkeypatch):
    monkeypatch.setattr(skew, "FEW_ROWS", 10)
    counts = hot_rows.groupBy("key").count()
    joined = skew.shuffle_hash_lookup(hot_rows, counts, "key")
    plan = get_final_plan(joined)
    assert "ShuffledHashJoin(skew=true)" in plan and "Sort" not in plan
    assert_same_rows(joined, hot_rows.join(counts, "key"))


def test_shuffle_hash_lookup_broadcasts_a_small_table(spark):
    joined = skew.shuffle_hash_lookup(spark.range(100), spark.range(3), "id")
    assert "BroadcastHashJoin" in get_final_plan(joined)


def test_lookup_uses_skew_join_when_plain_join_does_not(hot_rows):
    counts = hot_rows.groupBy("key").count()
    assert "skew=true" not in get_final_plan(hot_rows.join(counts, "key"))
    for how in ("inner", "left", "left_semi", "left_anti"):
        assert "skew=true" in get_final_plan(skew.lookup(hot_rows, counts, "key", how))


@pytest.mark.parametrize("how", ["left", "full"])
def test_outer_joins_handle_skewed_parent_key(spark, hot_rows, how):
    parents = spark.range(-5, 1000).selectExpr("id AS key", "-id AS name")
    joined = join_children(parents, hot_rows, "key", how)
    assert "skew=true" in get_final_plan(joined)
    assert_same_rows(joined, parents.join(hot_rows, "key", how))


def test_lookup_matches_int_and_bigint_keys(spark):
    int_keys = create_df(spark, "key int", [(1,), (None,)])
    bigint_keys = create_df(spark, "key bigint", [(1,), (2**40,), (None,)])
    assert to_sorted_rows(skew.lookup(int_keys, bigint_keys, "key")) == [(1,)]
    assert to_sorted_rows(skew.anti_join(bigint_keys, int_keys, "key")) == [
        (2**40,),
        (None,),
    ]


def test_clustered_write_preserves_rows_and_enables_partition_pruning(
    spark, awkward_dir, tmp_path, full_plans
):
    result = reports.clustered_write(spark, awkward_dir, str(tmp_path))
    partition_filters = (
        get_final_plan(result).split("PartitionFilters")[1].split("PushedFilters")[0]
    )
    assert "= Delivered" in partition_filters and ">= 2024" in partition_filters

    store = TableStore(spark, str(tmp_path))
    orders = Shop(spark, awkward_dir).orders
    assert_same_rows(store.read(order_lookup.TABLE).select(ORDERS.columns), orders)
    empty_status_orders = order_lookup.find_orders(store, "", date(1000, 1, 1))
    assert_same_rows(empty_status_orders, orders.filter("status = ''"))


def test_output_files_are_range_partitioned(
    spark, medium_dir, tmp_path, many_partitions
):
    shop = Shop(spark, str(tmp_path), medium_dir)
    shop.rewrite(ORDERS, shop.orders)
    files = sorted(Path(shop.folders("orders")[0]).glob("*.parquet"))
    parts = [
        pq.read_table(file, columns=["status", "order_date"]).to_pylist()
        for file in files
    ]
    keys = [tuple(row.values()) for part in parts for row in part]
    assert keys == sorted(keys)
    assert max(map(len, parts)) < len(keys) / 4


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized = lineage.materialize(spark.range(3))
    assert all(
        lineage.get_checkpoint_dir(spark).split(":")[-1] in file
        for file in materialized.inputFiles()
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_without_checkpoint_dir_raises(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        lineage.get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_run_concurrently_preserves_result_order(spark):
    assert run_concurrently(spark, spark.range(3).count, spark.range(1).count) == [3, 1]
