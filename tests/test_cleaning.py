"""Test cleaning and profiling on tables other than the product feed."""

from decimal import Decimal

import pytest

from tests.support import create_df, to_sorted_rows
from tillbook.operators import cleaning, profiling


@pytest.fixture
def records(spark):
    rows = [("a", 1.5), ("a", 1.5), ("NA", 2.0), ("b", float("nan")), (" ", 0.125)]
    return create_df(spark, "`item.name` string, final_price double", rows)


def test_nan_and_na_tokens_count_as_missing(records):
    assert to_sorted_rows(profiling.null_counts(records)) == [
        ("final_price", 1),
        ("item.name", 1),
    ]
    assert cleaning.drop_missing(records).count() == 3
    assert cleaning.drop_missing(records, ["item.name"]).count() == 4


def test_clean_records_is_idempotent(records):
    cleaned_df = cleaning.clean_records(records)
    assert to_sorted_rows(cleaned_df) == [
        (" ", 0.125, 1, Decimal("0.13")),
        ("a", 1.5, 1, Decimal("1.50")),
    ]
    assert to_sorted_rows(cleaning.clean_records(cleaned_df)) == to_sorted_rows(
        cleaned_df
    )


def test_total_is_price_times_quantity(spark):
    prices_df = create_df(
        spark, "final_price string, quantity int", [("$1,299.50", 9), ("ask", 9)]
    )
    totals_df = cleaning.with_total_amount(
        cleaning.with_constant(prices_df, "quantity", 3)
    )
    assert to_sorted_rows(totals_df) == [
        ("$1,299.50", 3, Decimal("3898.50")),
        ("ask", 3, None),
    ]


def test_assert_complete_raises_on_missing_value(records):
    with pytest.raises(Exception, match="missing cell remains"):
        cleaning.assert_complete(records).count()


def test_shape_and_column_names(records):
    assert to_sorted_rows(profiling.shape(records)) == [(5, 2)]
    assert to_sorted_rows(profiling.column_names(records)) == [
        (1, "item.name"),
        (2, "final_price"),
    ]


def test_infers_narrowest_compatible_column_types(spark):
    rows = [
        ("1", "1", "9" * 19, "TRUE", "1", None),
        ("-2", "-.5", "1", "false", "true", "NA"),
    ]
    df = create_df(spark, ", ".join(f"{name} string" for name in "abcdef"), rows)
    expected_types = ["bigint", "double", "double", "boolean", "string", "string"]
    assert to_sorted_rows(profiling.column_types(df)) == list(
        zip("abcdef", expected_types)
    )
