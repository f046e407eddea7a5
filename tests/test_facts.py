"""Tests for the order line fact table: shuffled columns, output files and edge cases."""

from datetime import date
from decimal import Decimal

import pytest

from tests.support import (
    assert_same_rows,
    get_final_plan,
    create_df,
    run_sql,
    get_shuffle_columns,
    write_tables,
)
from tillbook import catalog
from tillbook.analytics.facts import order_line_facts
from tillbook.analytics.jobs import build_order_line_facts
from tillbook.plans.labels import MAX_LABELS, encode_labels
from tillbook.sources.shop import Shop

AUGUST = date(2024, 8, 1)
BROADCAST_LIMIT = "spark.sql.autoBroadcastJoinThreshold"


@pytest.fixture
def odd_dir(spark, tmp_path):
    """Write synthetic tables with null, unmatched and duplicate join keys."""
    return write_tables(
        tmp_path,
        shop_order_items=[
            (1, 1, 1, 1, Decimal("0.05"), 50),
            (1, 1, 1, 1, Decimal("0.05"), 50),
            (2, 1, None, 3, 7, None),
            (3, 2, 2, None, 7, 10),
            (4, 3, 9, 2, None, 10),
            (5, 4, 2, 2**31 - 1, Decimal("99999999.99"), 0),
            (6, None, 1, 1, 7, 0),
            (7, 9, 1, 1, 7, 0),
        ],
        shop_orders=[
            (1, 1, date(2024, 8, 31), "Shipped"),
            (2, None, date(2024, 8, 2), None),
            (2, 2, date(2024, 9, 1), "Pending"),
            (3, 9, None, "Pending"),
            (4, 2, date(2024, 7, 31), ""),
            (None, 1, AUGUST, "Shipped"),
        ],
        shop_customers=[
            {"customer_id": customer_id, "state": state}
            for customer_id, state in [
                (1, "Goa"),
                (2, "Assam"),
                (2, None),
                (None, "Bihar"),
            ]
        ],
        shop_products=[
            {"product_id": product_id, "category": category, "brand": "Acme"}
            for product_id, category in [
                (1, "Home"),
                (2, "Toys"),
                (2, None),
                (None, "Books"),
            ]
        ],
    )


def test_derived_columns_are_computed_after_shuffle(spark, odd_dir):
    shop = Shop(spark, odd_dir)
    facts = order_line_facts(
        shop.order_items, shop.orders, shop.customers, shop.products
    )
    assert not {"gross_amount", "net_amount"} & set(
        dict(get_shuffle_columns(facts))["order_month"]
    )
    post_shuffle_plan = get_final_plan(facts).split("Exchange")[0]
    assert all(
        f" AS {name}#" in post_shuffle_plan for name in ("status", "state", "category")
    )


@pytest.mark.parametrize(
    ("texts", "kind"),
    [
        # Synthetic spelling variants and invalid UTF-8.
        (
            [
                b"Goa",
                b"Goa",
                b"goa",
                b"Goa ",
                "Goá".encode(),
                b"\xff",
                b"\xfe",
                b"",
                None,
            ],
            "int",
        ),
        ([b"%d" % n for n in range(MAX_LABELS)], "int"),
        ([b"%d" % n for n in range(MAX_LABELS + 1)], "string"),
        ([None], "string"),
        ([], "string"),
    ],
)
def test_label_encoding_applies_to_low_cardinality_and_round_trips(spark, texts, kind):
    df = create_df(spark, "id int, raw binary", [*enumerate(texts)])
    encoded, decoded_state = encode_labels(
        df.selectExpr("id", "string(raw) AS state"), "state"
    )
    assert dict(encoded.dtypes)["state"] == kind
    assert_same_rows(
        encoded.select("id", decoded_state.cast("binary")), [*enumerate(texts)]
    )


def test_writes_one_file_per_small_month_partition(
    spark, small_dir, settings, many_partitions
):
    settings({BROADCAST_LIMIT: "-1"})
    facts = build_order_line_facts(spark, small_dir)
    assert len(facts.inputFiles()) == facts.select("order_month").distinct().count()


@pytest.mark.parametrize(
    ("limit", "months"), [("-1", []), ("10m", []), ("-1", [AUGUST])]
)
def test_joins_on_null_and_duplicate_keys_match_sql(
    spark, odd_dir, settings, limit, months
):
    settings({BROADCAST_LIMIT: limit})
    sql = catalog.equivalent_sql()["build_order_line_facts"]
    if months:
        sql = f"FROM ({sql}) WHERE order_month = '{AUGUST}'"
    assert_same_rows(
        build_order_line_facts(spark, odd_dir, months=months), run_sql(odd_dir, sql)
    )
