"""Product catalog changes: stock updates, product upserts and price syncs."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, struct, when

from tillbook.changes.delivery import Delivery
from tillbook.integrity import validation
from tillbook.integrity.rules import (
    satisfies_rules,
    uses_default,
    cast_to_schema,
    with_defaults,
)
from tillbook.operators.relational import last_per_key, upsert
from tillbook.plans.skew import semi_join, lookup
from tillbook.schema import PRODUCTS, TableSpec


def update_by_keys(
    delivery: Delivery,
    spec: TableSpec,
    update_keys: DataFrame,
    assignments: Mapping[str, Column],
) -> DataFrame:
    """Apply ``assignments`` once to each row matching ``update_keys``, ignoring duplicate keys.

    An update that violates a row-level rule is rejected and leaves the row unchanged.

    Returns:
        The updated table, with each row's ``outcome``: ``updated``, ``refused`` or ``not_listed``.
    """
    key_columns = {key.column for key in validation.unique_keys(spec)} | set(
        spec.parents
    )
    if key_columns & set(assignments):
        raise ValueError(
            f"Key columns cannot be updated: {sorted(key_columns & set(assignments))}"
        )
    shop = delivery.shop
    if not delivery.applied:
        table = shop.read(spec.name)
        outcome = when(satisfies_rules(spec, assignments), "updated").otherwise(
            "refused"
        )
        proposed = semi_join(table, update_keys, spec.key).withColumns(
            dict(assignments)
        )
        update_log = delivery.write_log(
            "updates", proposed.withColumn("outcome", outcome)
        )
        valid_updates = cast_to_schema(update_log.filter("outcome = 'updated'"), spec)
        shop.rewrite(spec, upsert(table, valid_updates, spec.key))
        delivery.commit()
    outcomes = delivery.log("updates").select(spec.key, "outcome")
    return lookup(shop.read(spec.name), outcomes, spec.key, "left").fillna(
        "not_listed", "outcome"
    )


def upsert_products(delivery: Delivery, df: DataFrame) -> DataFrame:
    """Upsert the latest valid row for each product, ordered by ``sent_at`` and then ``row_id``.

    If ``stock_qty`` is omitted, existing stock is preserved; the default applies only to new
    products. Invalid rows are written to the ``rejected_products`` log with the violated rule.

    Returns:
        The updated catalog, with each product's ``action``: ``inserted``, ``updated`` or
        ``unchanged``.
    """
    shop = delivery.shop
    if not delivery.applied:
        df = with_defaults(
            df.withColumn("keep_stock", uses_default("stock_qty")), PRODUCTS
        )
        validated = validation.validate(df, PRODUCTS, parents={})
        delivery.write_log(
            "rejected_products",
            validation.get_invalid_rows(validated).drop("keep_stock"),
        )

        valid_rows = cast_to_schema(
            validation.get_valid_rows(validated),
            PRODUCTS,
            "sent_at",
            "row_id",
            "keep_stock",
        )
        latest = last_per_key(valid_rows, ["product_id"], ["sent_at", "row_id"])
        changed = delivery.write_log(
            "changed_products", _detect_changes(latest, shop.products)
        )
        shop.rewrite(PRODUCTS, upsert(shop.products, changed, "product_id"))
        delivery.commit()
    actions = delivery.log("changed_products").select("product_id", "action")
    return lookup(shop.products, actions, "product_id", "left").fillna(
        "unchanged", "action"
    )


def sync_prices(delivery: Delivery, listings: DataFrame) -> DataFrame:
    """Update each product's list price from its latest listing by ``listed_on`` and ``record_no``.

    Returns:
        One row per product with ``old_price``, ``unit_price``, the source ``record_no`` (if any)
        and a ``changed`` flag.
    """
    shop = delivery.shop
    if not delivery.applied:
        listings = listings.select("product_id", "listed_on", "record_no", "price")
        latest = last_per_key(listings, ["product_id"], ["listed_on", "record_no"])
        prices = lookup(shop.products, latest, "product_id", "left").selectExpr(
            "product_id",
            "unit_price AS old_price",
            "coalesce(price, unit_price) AS unit_price",
            "record_no",
            "coalesce(price != unit_price, false) AS changed",
        )
        prices = delivery.write_log("prices", prices)
        shop.rewrite(
            PRODUCTS, lookup(shop.products.drop("unit_price"), prices, "product_id")
        )
        delivery.commit()
    return delivery.log("prices")


def _detect_changes(source: DataFrame, target: DataFrame) -> DataFrame:
    """Return source products that are new or differ from the target, with their ``action``."""
    product_struct = struct(*PRODUCTS.columns)
    stock_qty = expr("IF(keep_stock, coalesce(stored.stock_qty, stock_qty), stock_qty)")
    return (
        lookup(
            source,
            target.select("product_id", product_struct.alias("stored")),
            "product_id",
            "left",
        )
        .withColumn("stock_qty", stock_qty)
        .filter(~product_struct.eqNullSafe(col("stored")))
        .selectExpr(
            *PRODUCTS.columns, "IF(stored IS NULL, 'inserted', 'updated') AS action"
        )
    )
