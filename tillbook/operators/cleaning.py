"""Clean raw records: handle missing values, deduplicate and derive the total amount."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import assert_true, col, count, lit
from pyspark.sql.types import StringType

from tillbook.functions.cells import is_missing, null_if_missing, parse_price, quoted
from tillbook.functions.money import round_to_cents


def replace_missing_with_null(df: DataFrame) -> DataFrame:
    """Replace missing values with null, leaving all other values unchanged."""
    return df.select([null_if_missing(field).alias(field.name) for field in df.schema])


def drop_missing(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a missing value in any column of ``subset`` (all columns by default)."""
    columns = df.columns if subset is None else subset
    return df.filter(~is_missing(*[df.schema[name] for name in columns]))


def assert_complete(df: DataFrame) -> DataFrame:
    """Add a lazy assertion that fails on any missing value, without an extra scan."""
    assertion = assert_true(
        ~is_missing(*df.schema), "A record with a missing cell remains"
    )
    return df.filter(assertion.isNull())


def drop_duplicates(df: DataFrame, order_by: str) -> DataFrame:
    """Deduplicate on all columns except ``order_by``, keeping the first and adding ``n_copies``.

    Partial aggregation merges duplicates before the shuffle, so repeated rows don't cause skew.
    """
    key_cols = [quoted(name) for name in df.columns if name != order_by]
    return (
        df.groupBy(key_cols)
        .agg(F.min(order_by).alias(order_by), count("*").alias("n_copies"))
        .select(order_by, *key_cols, "n_copies")
    )


def with_constant(
    df: DataFrame, col_name: str = "quantity", value: object = 1
) -> DataFrame:
    """Add a constant column, replacing any existing column with the same name."""
    return df.withColumn(col_name, lit(value))


def with_total_amount(
    df: DataFrame, price_col: str = "final_price", quantity_col: str = "quantity"
) -> DataFrame:
    """Add ``total_amount`` as price times quantity, or null if the price cannot be parsed."""
    price = col(quoted(price_col))
    if isinstance(df.schema[price_col].dataType, StringType):
        price = parse_price(price)
    return df.withColumn(
        "total_amount", round_to_cents(price * col(quoted(quantity_col)), 12)
    )


def clean_records(df: DataFrame, price_col: str = "final_price") -> DataFrame:
    """Drop incomplete and duplicate rows, set ``quantity`` to 1 and add ``total_amount``."""
    return with_total_amount(with_constant(drop_missing(df).distinct()), price_col)
