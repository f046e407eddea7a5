"""Feed job entry points. Jobs that write use ``output_dir``, which defaults to a new directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillbook.feed import brands, duplicates, files, layouts, matching, prices
from tillbook.functions.cells import parse_price
from tillbook.operators import cleaning, profiling
from tillbook.plans.lineage import new_checkpoint_path
from tillbook.sources.shop import Shop
from tillbook.sources.store import TableStore
from tillbook.sources.tables import load_table


def csv_scan(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    columns: Sequence[str] = files.COLUMNS,
) -> DataFrame:
    """Read sellers' CSV files into typed rows, and quarantine invalid files and records."""
    store = TableStore(spark, output_dir or new_checkpoint_path(spark, "csv_scan"))
    return files.scan_files(store, files.load_records(spark, data_dir), columns)


def clean_product_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    columns: Sequence[str] = files.COLUMNS,
    price_column: str = "final_price",
) -> DataFrame:
    """Combine sellers' CSV files into one CSV of complete, deduplicated records with totals."""
    store = TableStore(spark, output_dir or new_checkpoint_path(spark, "cleaned_csv"))
    return files.clean_files(
        store, files.load_records(spark, data_dir), columns, price_column
    )


def clean_any_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    price_column: str = "final_price",
) -> DataFrame:
    """Clean CSV files with arbitrary schemas, and write a cleaned CSV and a profile per layout."""
    store = TableStore(
        spark, output_dir or new_checkpoint_path(spark, "cleaned_layouts")
    )
    return layouts.clean_layouts(
        store, files.load_records(spark, data_dir), price_column
    )


def csv_sink(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the cleaned product feed as CSV with a header, and return the saved data."""
    store = TableStore(spark, output_dir or new_checkpoint_path(spark, "cleaned_feed"))
    saved = store.replace("cleaned", clean_products(spark, data_dir), file_format="csv")
    store.commit()
    return saved


def head_rows(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Show the first records of the raw feed."""
    return profiling.head(_load_feed(spark, data_dir), "record_no", n)


def tail_rows(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Show the last records of the raw feed."""
    return profiling.tail(_load_feed(spark, data_dir), "record_no", n)


def head_tail_rows(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Show the first and last records of the feed, with missing values as null."""
    return cleaning.replace_missing_with_null(
        profiling.preview(_load_feed(spark, data_dir), "record_no", n)
    )


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records and columns of the feed."""
    return profiling.shape(_load_feed_values(spark, data_dir))


def column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the narrowest data type for each column of the feed."""
    return profiling.column_types(_load_feed_values(spark, data_dir))


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing values in each column of the feed."""
    return profiling.null_counts(_load_feed_values(spark, data_dir))


def profile_product_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the feed: shape, data types and the effect of dropping incomplete records."""
    return profiling.profile(_load_feed_values(spark, data_dir))


def approx_feed_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct values in each column of the feed."""
    return profiling.cardinality(_load_feed_values(spark, data_dir))


def feed_missing_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each combination of columns is missing, per seller."""
    return profiling.missing_patterns(_load_feed_values(spark, data_dir), per="seller")


def drop_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop feed records with any missing value."""
    return cleaning.drop_missing(_load_feed(spark, data_dir))


def drop_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the feed, keeping each record's first occurrence and its number of copies."""
    return cleaning.drop_duplicates(
        cleaning.replace_missing_with_null(_load_feed(spark, data_dir)), "record_no"
    )


def feed_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find feed records that duplicate an earlier one, ignoring formatting differences."""
    return duplicates.find_duplicate_records(_load_feed(spark, data_dir))


def clean_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop incomplete and duplicate feed records, and add quantity and total columns."""
    return cleaning.clean_records(_load_feed_values(spark, data_dir))


def derive_feed_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the total for one unit of every complete feed record, including duplicates."""
    complete = cleaning.assert_complete(
        cleaning.drop_missing(_load_feed(spark, data_dir))
    )
    price = parse_price("final_price").alias("final_price")
    priced = complete.select("record_no", "product_id", price)
    return cleaning.with_total_amount(cleaning.with_constant(priced))


def feed_price_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the price history per seller and product as validity intervals."""
    store = TableStore(spark, output_dir or new_checkpoint_path(spark, "price_history"))
    listings = prices.get_valid_listings(_load_feed(spark, data_dir))
    history = store.replace("price_history", prices.price_history(listings))
    store.commit()
    return history


def feed_price_outliers(
    spark: SparkSession, data_dir: str, factor: int = 10
) -> DataFrame:
    """Find listed prices that are outliers against the catalog, before a price sync applies them."""
    return prices.find_price_outliers(
        _load_feed(spark, data_dir), Shop(spark, data_dir).products, factor
    )


def sold_versus_feed_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the price of each order line with sellers' listed prices at the time of the order."""
    shop = Shop(spark, data_dir)
    listings = prices.get_valid_listings(_load_feed(spark, data_dir))
    return prices.compare_sold_to_listed_prices(shop.order_items, shop.orders, listings)


def match_feed_to_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match feed records with a missing or unknown product ID to the catalog by name."""
    return matching.match_by_name(
        _load_feed(spark, data_dir), Shop(spark, data_dir).products
    )


def standardize_feed_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each brand spelling in the feed to its standard name."""
    return brands.build_brand_mapping(
        _load_feed(spark, data_dir), Shop(spark, data_dir).products
    )


def _load_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "product_feed")


def _load_feed_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return _load_feed(spark, data_dir).drop("record_no")
