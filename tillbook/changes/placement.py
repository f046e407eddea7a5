"""Place orders through transactions that insert orders and their items and decrement stock.

The result is equivalent to running the transactions serially in ``batch_id`` order. All of them
are evaluated once and the plan is persisted. Applying the plan then only requires writes, which
can be split into instalments and resumed by any process that opens the database.
"""

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, percentile_approx

from tillbook.changes.delivery import Delivery
from tillbook.integrity import validation
from tillbook.integrity.rules import cast_to_schema, with_defaults
from tillbook.operators.allocation import find_rejected_requests
from tillbook.operators.relational import union_all
from tillbook.plans.concurrency import run_concurrently
from tillbook.plans.lineage import materialize
from tillbook.plans.skew import lookup
from tillbook.schema import ORDER_ITEMS, ORDERS, PENDING, PRODUCTS, TableSpec
from tillbook.sources.shop import Shop


def evaluate_transactions(shop: Shop, orders: DataFrame, items: DataFrame) -> DataFrame:
    """Determine whether each transaction can commit, without modifying any table.

    Returns:
        One row per ``batch_id`` with ``committed``, ``n_orders``, ``n_items`` and, if it is
        rejected, a ``reason``.
    """
    batches = materialize(_check_batches(shop, orders, items))
    invalid_batches = batches.filter("flaw IS NOT NULL")
    claims = _build_resource_claims(
        shop.products,
        lookup(orders, invalid_batches, "batch_id", "left_anti"),
        lookup(items, invalid_batches, "batch_id", "left_anti"),
    )
    rejected_requests = find_rejected_requests(claims).withColumnRenamed(
        "request", "batch_id"
    )
    return (
        batches.join(rejected_requests, "batch_id", "left")
        .withColumn("reason", expr("coalesce(flaw, concat('unavailable: ', resource))"))
        .selectExpr(
            "batch_id", "reason IS NULL AS committed", "n_orders", "n_items", "reason"
        )
    )


def plan_placement(
    delivery: Delivery,
    orders: DataFrame,
    items: DataFrame,
    run_date: date,
    instalments: int = 1,
) -> DataFrame:
    """Evaluate the transactions and stage the rows to insert, unless already planned.

    New orders get Pending status and are dated ``run_date``, overriding the input. Their totals
    are kept as submitted and need not match their items.

    Returns:
        The result of :func:`evaluate_transactions`, as saved in the ``transactions`` log.
    """
    if instalments < 1:
        raise ValueError("A placement takes at least one instalment")
    if delivery.applied:
        return delivery.log("transactions")
    orders = orders.withColumns({"order_date": lit(run_date), "status": lit(PENDING)})
    items = with_defaults(items, ORDER_ITEMS)
    verdicts = delivery.write_log(
        "transactions", evaluate_transactions(delivery.shop, orders, items)
    )
    rejected = verdicts.filter("NOT committed")
    opening_stock = delivery.shop.products.selectExpr(
        "product_id", "stock_qty AS stock_before"
    )

    def stage_accepted_rows(spec: TableSpec, df: DataFrame) -> None:
        accepted = lookup(df, rejected, "batch_id", "left_anti")
        delivery.write_log(spec.name, cast_to_schema(accepted, spec, "batch_id"))

    *_, boundaries = run_concurrently(
        delivery.shop.spark,
        partial(stage_accepted_rows, ORDERS, orders),
        partial(stage_accepted_rows, ORDER_ITEMS, items),
        partial(delivery.write_log, "opening_stock", opening_stock),
        partial(_get_instalment_boundaries, verdicts, instalments),
    )
    delivery.commit(
        finished=not boundaries, instalment_ends=boundaries, instalments_done=0
    )
    return verdicts


def instalment_writes(delivery: Delivery) -> list[Callable[[], object]]:
    """Return the next instalment's write tasks for orders, items and stock, or none if finished."""
    shop = delivery.shop
    boundaries = delivery.state["instalment_ends"]
    n_completed = delivery.state["instalments_done"]
    if n_completed == len(boundaries):
        return []
    in_instalment = col("batch_id") <= boundaries[n_completed]
    if n_completed:
        in_instalment &= col("batch_id") > boundaries[n_completed - 1]
    orders = delivery.log(ORDERS.name).filter(in_instalment)
    items = delivery.log(ORDER_ITEMS.name).filter(in_instalment)
    products = lookup(
        shop.products, _sum_units(items), "product_id", "left"
    ).withColumn("stock_qty", expr("CAST(stock_qty - zeroifnull(units) AS int)"))
    return [
        partial(shop.insert, ORDERS, orders),
        partial(shop.insert, ORDER_ITEMS, items),
        partial(shop.rewrite, PRODUCTS, products),
    ]


def apply_instalment(delivery: Delivery) -> None:
    """Commit the next instalment, if any, to all three tables atomically."""
    writes = instalment_writes(delivery)
    if writes:
        run_concurrently(delivery.shop.spark, *writes)
        n_completed = delivery.state["instalments_done"] + 1
        is_last = n_completed == len(delivery.state["instalment_ends"])
        delivery.commit(finished=is_last, instalments_done=n_completed)


def finish_placement(shop: Shop) -> None:
    """Commit all pending instalments, using only the state stored in the database."""
    while delivery := Delivery.unfinished(shop):
        apply_instalment(delivery)


def get_stock_movements(delivery: Delivery) -> DataFrame:
    """Return each product's stock before and after a placement that has just finished."""
    units = _sum_units(delivery.log(ORDER_ITEMS.name))
    stock = delivery.log("opening_stock").join(delivery.shop.products, "product_id")
    return stock.join(units, "product_id", "left").selectExpr(
        "product_id", "stock_before", "zeroifnull(units) AS units_placed", "stock_qty"
    )


def _check_batches(shop: Shop, orders: DataFrame, items: DataFrame) -> DataFrame:
    """Validate each transaction independently, returning its row counts and any ``flaw``."""
    validated_orders = validation.validate(
        orders, ORDERS, shop.parents_of(ORDERS), shop.with_archive(ORDERS)
    )
    validated_items = validation.validate(
        items,
        ORDER_ITEMS,
        {"product_id": shop.products},
        shop.with_archive(ORDER_ITEMS),
    )
    violation_expr = "concat(violation.rule, ': ', violation.column_name) AS flaw"
    validation_results = [
        validated_orders.selectExpr("batch_id", violation_expr, "true AS is_order"),
        validated_items.selectExpr("batch_id", violation_expr, "false AS is_order"),
        _find_batch_violations(orders, items),
    ]
    return (
        union_all(validation_results)
        .groupBy("batch_id")
        .agg(
            expr("count_if(is_order) AS n_orders"),
            expr("count_if(NOT is_order) AS n_items"),
            F.min("flaw").alias("flaw"),
        )
    )


def _find_batch_violations(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Find duplicate primary keys within a batch, and items whose order is not in their batch."""
    key_references = union_all(
        df.selectExpr(
            "batch_id", f"'{key}' AS key", f"{key} AS value", f"{n_rows} AS n_rows"
        )
        for df, key, n_rows in (
            (orders, "order_id", 1),
            (items, "item_id", 1),
            (items, "order_id", 0),
        )
    )
    rule_expr = (
        f"IF(n_rows = 0, '{validation.FOREIGN_KEY}', '{validation.PRIMARY_KEY}')"
    )
    return (
        key_references.filter("value IS NOT NULL")
        .groupBy("batch_id", "key", "value")
        .agg(F.sum("n_rows").alias("n_rows"))
        .filter("n_rows != 1")
        .selectExpr("batch_id", f"concat({rule_expr}, ': ', key) AS flaw")
    )


def _build_resource_claims(
    products: DataFrame, orders: DataFrame, items: DataFrame
) -> DataFrame:
    """Build valid transactions' claims on stock and primary keys. Each key has a capacity of one."""

    def to_claims(
        df: DataFrame, key: str, amount: str = "1L", available: str = "1L"
    ) -> DataFrame:
        return df.selectExpr(
            "batch_id AS request",
            f"concat('{key} ', {key}) AS resource",
            f"{amount} AS amount",
            f"{available} AS available",
        )

    demand = lookup(_sum_units(items, "batch_id"), products, "product_id")
    return union_all(
        [
            to_claims(orders, "order_id"),
            to_claims(items, "item_id"),
            to_claims(demand, "product_id", "units", "stock_qty"),
        ]
    )


def _sum_units(items: DataFrame, *per: str) -> DataFrame:
    return items.groupBy(*per, "product_id").agg(F.sum("quantity").alias("units"))


def _get_instalment_boundaries(verdicts: DataFrame, instalments: int) -> list[int]:
    """Return the last ``batch_id`` of each instalment, chosen to give roughly equal sizes."""
    quantiles = [(index + 1) / instalments for index in range(instalments)]
    boundaries, max_id = verdicts.agg(
        percentile_approx("batch_id", quantiles), F.max("batch_id")
    ).first()
    return [] if max_id is None else [*boundaries[:-1], max_id]
