"""Tests for the sold versus listed price comparison: shuffled columns and edge cases."""

from datetime import date

import pytest

from tests.support import assert_same_rows, create_df, get_shuffle_columns, write_tables
from tillbook.feed.jobs import sold_versus_feed_price
from tillbook.operators.asof import as_of_join

MARCH = date(2024, 3, 31)
APRIL = date(2024, 4, 1)
OCTOBER = date(2024, 10, 1)


@pytest.fixture(autouse=True)
def no_broadcasts(settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})


def test_listed_prices_are_shuffled_as_flat_rows(spark, small_dir):
    shuffles = get_shuffle_columns(sold_versus_feed_price(spark, small_dir))
    assert ("product_id", ["product_id", "listed_on", "feed_price"]) in shuffles
    assert {"listed_on", "feed_price"} < set(dict(shuffles)["_key"])
    assert not any("_quarters" in columns for _, columns in shuffles)


def test_price_comparison_handles_nulls_and_duplicates(spark, tmp_path):
    # Synthetic listings, some with missing or unparseable values.
    listings = [
        (1, "2024-03-31", "9"),
        (1, "2024-03-31", "8"),
        (1, "2024-03-31", "8"),
        (1, "2024-04-01", None),
        (1, "2024-10-01", "12"),
        (2, "2024-02-30", "5"),
        (None, "2024-03-31", "5"),
    ]
    items = [
        (1, 1, 1),
        (1, 1, 1),
        (2, 1, None),
        (3, 1, 2),
        (4, 2, 1),
        (5, 3, 1),
        (6, None, 1),
    ]
    orders = [(1, APRIL), (2, MARCH), (2, OCTOBER), (3, None), (None, APRIL)]
    data_dir = write_tables(
        tmp_path,
        product_feed=[
            dict(zip(["product_id", "listed_on", "final_price"], x)) for x in listings
        ],
        shop_order_items=[*((*item, 1, 10) for item in items), (7, 1, 1)],
        shop_orders=[{"order_id": order, "order_date": day} for order, day in orders],
    )
    assert_same_rows(
        sold_versus_feed_price(spark, data_dir),
        [
            (1, 1, APRIL, 10, MARCH, 8, 2),
            (1, 1, APRIL, 10, MARCH, 8, 2),
            (2, None, APRIL, 10, None, None, None),
            (3, 2, APRIL, 10, None, None, None),
            (4, 1, MARCH, 10, MARCH, 8, 2),
            (4, 1, OCTOBER, 10, OCTOBER, 12, -2),
            (5, 1, None, 10, None, None, None),
            (7, 1, APRIL, None, MARCH, 8, None),
        ],
    )


def test_as_of_join_allows_overlapping_column_names(spark):
    df = create_df(spark, "id int, day date, price int", [(1, APRIL, 10)])
    versions = create_df(
        spark, "price int, id int, day date", [(8, 1, MARCH), (12, 1, OCTOBER)]
    )
    joined = as_of_join(df, versions, "id", "day", "day", df)
    assert joined.columns == ["id", "day", "price", "price", "day"]
    assert joined.collect() == [(1, APRIL, 10, 8, MARCH)]
