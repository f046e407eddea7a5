"""Tests that models beat simple baselines on held-out data without data leakage.

All products, brands and misspellings are synthetic.
"""

import math
from collections import Counter, defaultdict
from datetime import date, timedelta
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import coalesce, col, lit, when

from tests.support import (
    assert_same_rows,
    create_df,
    read_records,
    to_sorted_rows,
    run_sql,
    write_tables,
)
from tillbook.analytics.sales import get_sold_lines
from tillbook.feed.brands import build_brand_mapping, with_standard_brands
from tillbook.feed.jobs import standardize_feed_brands
from tillbook.functions.cells import MISSING_TOKENS, parse_date, parse_price
from tillbook.models import cancellation, demand, jobs, prices, recommendations
from tillbook.operators.cleaning import replace_missing_with_null
from tillbook.sources.shop import Shop
from tillbook.sources.tables import load_table

SOLD_LINES_SQL = """
    SELECT customer_id, product_id, category, order_date, quantity
    FROM shop_order_items JOIN shop_orders USING (order_id) JOIN shop_products USING (product_id)
    WHERE status != 'Cancelled'
"""
NEW_YEAR = date(2025, 1, 1)


def area_under_curve(scores, labels):
    n = labels.sum()
    return (scores.astype(float).rank()[labels].sum() - n * (n + 1) / 2) / (
        n * (~labels).sum()
    )


def test_cancellation_risk(spark, tables):
    scores = dict(to_sorted_rows(jobs.predict_order_cancellation(spark, tables)))
    held_out = run_sql(
        tables, "FROM shop_orders WHERE order_date >= '2024-10-01'"
    ).to_pandas()
    assert scores.keys() == set(held_out.order_id) and all(
        0 <= p <= 1 for p in scores.values()
    )

    labeled = held_out[held_out.status.isin(["Delivered", "Cancelled"])]
    is_cancelled = labeled.status == "Cancelled"
    if is_cancelled.sum() >= 200:
        baseline_auc = area_under_curve(labeled.total_amount, is_cancelled)
        assert (
            area_under_curve(labeled.order_id.map(scores), is_cancelled)
            > baseline_auc + 0.01
        )


def test_cancellation_risk_ignores_held_out_statuses(spark, small_dir):
    shop = Shop(spark, small_dir)
    modified_orders = shop.orders.withColumn(
        "status",
        when(col("order_date") < NEW_YEAR, col("status")).otherwise("Cancelled"),
    )
    assert_same_rows(
        cancellation.predict_cancellation_risk(
            modified_orders, shop.customers, NEW_YEAR
        ),
        cancellation.predict_cancellation_risk(shop.orders, shop.customers, NEW_YEAR),
    )


@pytest.mark.parametrize("status", ["Delivered", "Cancelled", "Pending"])
def test_cancellation_risk_with_single_order_status(spark, small_dir, status):
    shop = Shop(spark, small_dir)
    orders = shop.orders.withColumn("status", lit(status))
    scores = to_sorted_rows(
        cancellation.predict_cancellation_risk(orders, shop.customers, NEW_YEAR)
    )
    assert scores and all(0 <= probability <= 1 for _, probability in scores)


def purchases_by_period(data_dir):
    train = defaultdict(set)
    held_out = defaultdict(set)
    categories = {}
    for customer, product, category, day, _ in to_sorted_rows(
        run_sql(data_dir, SOLD_LINES_SQL)
    ):
        (train if day < NEW_YEAR else held_out)[customer].add(product)
        categories[product] = category.strip(" ").lower()
    return train, held_out, categories


def assert_recommends_top_candidates(spark, data_dir):
    train, _, categories = purchases_by_period(data_dir)
    buyer_counts = Counter(
        product for purchased in train.values() for product in purchased
    )
    category_totals = Counter(
        categories[product] for product in buyer_counts.elements()
    )
    recommended = defaultdict(list)
    for customer, *entry in to_sorted_rows(jobs.recommend_products(spark, data_dir)):
        recommended[customer].append(entry)

    assert recommended.keys() <= train.keys()
    prior = recommendations.PRIOR_PURCHASES
    for customer, purchased in train.items():
        category_counts = Counter(categories[product] for product in purchased)
        scores = {
            product: buyer_counts[product]
            * (
                category_counts[categories[product]]
                / category_totals[categories[product]]
                + prior / buyer_counts.total()
            )
            / (len(purchased) + prior)
            for product in buyer_counts.keys() - purchased
        }
        top_scores = sorted(scores.values(), reverse=True)[:5]
        ranked_scores = [
            (rank, scores[product]) for rank, product, _ in recommended[customer]
        ]
        assert_same_rows(ranked_scores, enumerate(top_scores, 1))
        assert [score for *_, score in recommended[customer]] == pytest.approx(
            top_scores
        )
        assert len({product for _, product, _ in recommended[customer]}) == len(
            top_scores
        )


def test_recommends_top_scoring_candidates(spark, data_dir):
    assert_recommends_top_candidates(spark, data_dir)


def test_recommendations_for_customers_who_own_most_of_the_catalog(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(recommendations, "_PLACES_PER_ROW", 40)
    sizes = [1, 57, 58, 59, 63, 64, 120, 197, 200]
    purchases = [
        (customer, product)
        for customer, size in enumerate(sizes)
        for product in range(size)
    ]
    data_dir = write_tables(
        tmp_path,
        shop_products=[(product, "lamp", "aab"[product % 3]) for product in range(200)],
        shop_orders=[
            (key, key, date(2024, 1, 1), "Shipped") for key in range(len(sizes))
        ],
        shop_order_items=[(key, *pair, 1) for key, pair in enumerate(purchases)],
    )
    assert_recommends_top_candidates(spark, data_dir)


def test_recommendation_hit_rate_against_popularity_baseline(spark, large_dir):
    train, held_out, _ = purchases_by_period(large_dir)
    buyer_counts = Counter(
        product for purchased in train.values() for product in purchased
    )
    popular = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    baseline_hits = sum(
        not held_out[customer].isdisjoint(
            [p for p in popular[: len(purchased) + 5] if p not in purchased][:5]
        )
        for customer, purchased in train.items()
    )
    recommended = to_sorted_rows(jobs.recommend_products(spark, large_dir))
    hits = {
        customer
        for customer, _, product, _ in recommended
        if product in held_out[customer]
    }
    assert len(hits) >= 0.9 * baseline_hits


def test_segments_form_compact_clusters(spark, tables):
    buyers = jobs.segment_customers(spark, tables).toArrow().to_pandas()
    expected_sql = """
        SELECT customer_id, max(max(order_date)) OVER () - max(order_date), count(*),
            sum(total_amount)
        FROM shop_orders JOIN shop_customers USING (customer_id)
        WHERE status != 'Cancelled' GROUP BY customer_id
    """
    assert_same_rows(
        buyers.drop(columns="segment").to_numpy(), run_sql(tables, expected_sql)
    )
    assert set(buyers.segment) <= set(range(5))
    if len(buyers) >= 100:
        log_features = np.log1p(
            buyers[["recency_days", "order_count", "total_spent"]].astype(float)
        )
        points = (
            (log_features - log_features.mean()) / log_features.std(ddof=0)
        ).to_numpy()
        centroids = pd.DataFrame(points).groupby(buyers.segment).mean().to_numpy()
        distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        assert len(centroids) == 5
        assert (distances.argmin(axis=1) == buyers.segment).mean() >= 0.95
        assert distances[buyers.index, buyers.segment].sum() <= 0.45 * (points**2).sum()


def test_price_estimates(spark, tables):
    feed = replace_missing_with_null(load_table(spark, tables, "product_feed")).select(
        "record_no",
        coalesce("category", lit("")).alias("category"),
        parse_price("final_price").cast("double").alias("price"),
        (parse_date("listed_on") < NEW_YEAR).eqNullSafe(True).alias("is_early"),
    )
    feed = feed.toArrow().to_pandas()
    is_train = feed.is_early & (feed.price > 0)
    estimates = {
        row[0]: row[2] for row in to_sorted_rows(jobs.impute_feed_prices(spark, tables))
    }
    assert estimates.keys() == set(feed.record_no[~is_train])
    assert all(0 < estimate < math.inf for estimate in estimates.values())

    train = feed[is_train]
    held_out = feed[~is_train & (feed.price > 0)]
    if len(held_out) >= 200:
        medians = train.groupby("category").price.median()
        baseline = held_out.category.map(medians).fillna(train.price.median())
        error = np.log(held_out.record_no.map(estimates) / held_out.price).abs().mean()
        assert error <= 0.7 * np.log(baseline / held_out.price).abs().mean()


def test_price_estimates_ignore_held_out_prices(spark, small_dir):
    feed = load_table(spark, small_dir, "product_feed")
    is_before_cutoff = parse_date("listed_on") < NEW_YEAR
    modified_feed = feed.withColumn(
        "final_price", when(is_before_cutoff, feed.final_price).otherwise("1")
    )
    assert_same_rows(
        prices.estimate_prices(modified_feed, NEW_YEAR).drop("listed_price"),
        prices.estimate_prices(feed, NEW_YEAR).drop("listed_price"),
    )
    null_estimates = prices.estimate_prices(feed, date(1000, 1, 1)).where(
        "estimated_price IS NULL"
    )
    assert null_estimates.count() == feed.count()


def test_price_estimates_handle_placeholder_product_id(spark, tmp_path):
    listings = [
        ("lamp", "10", "2024"),
        ("sofa", "900", "2024"),
        ("sofa", "90000", "2024"),
    ]
    listings += [("LAMP", None, "2025"), ("sofa", "ask", "2025")]
    feed = [
        {"record_no": record_no, "product_id": 0, "product_name": name}
        | {"final_price": price, "listed_on": f"{year}-06-01"}
        for record_no, (name, price, year) in enumerate(listings)
    ]
    estimates = to_sorted_rows(
        jobs.impute_feed_prices(spark, write_tables(tmp_path, product_feed=feed))
    )
    assert [estimate for *_, estimate in estimates] == pytest.approx(
        [10, 900], rel=0.001
    )


def test_category_suggestions(spark, tables):
    suggested = {
        row[0]: row[2]
        for row in to_sorted_rows(jobs.suggest_product_categories(spark, tables))
    }
    existing = {
        row["product_id"]: row["category"]
        for row in read_records(tables, "shop_products")
    }
    incoming = [
        r
        for r in read_records(tables, "incoming_products")
        if r["product_name"] is not None
    ]
    assert suggested.keys() == {row["row_id"] for row in incoming}
    assert set(suggested.values()) <= set(existing.values())
    name_categories = {
        (row["product_name"].lower(), suggested[row["row_id"]]) for row in incoming
    }
    assert len(name_categories) == len(dict(name_categories))

    new_products = [row for row in incoming if row["product_id"] not in existing]
    if len(new_products) >= 500:
        assert (
            np.mean(
                [row["category"] == suggested[row["row_id"]] for row in new_products]
            )
            >= 0.8
        )


def test_demand_forecast(spark, tables):
    cutoff = date(2025, 3, 3)
    units = Counter()
    for *_, category, day, quantity in to_sorted_rows(run_sql(tables, SOLD_LINES_SQL)):
        units[category, day] += quantity
    categories = {category for category, day in units if day <= cutoff}
    days = [cutoff + timedelta(days=offset) for offset in range(1, 29)]

    forecast = to_sorted_rows(jobs.forecast_category_demand(spark, tables))
    expected = [
        (category, day, units[category, day]) for category in categories for day in days
    ]
    assert_same_rows([row[:3] for row in forecast], expected)
    assert all(0 <= row[3] < math.inf for row in forecast)
    if len(units) >= 1000:
        means = {
            c: np.mean([units[c, day - timedelta(28)] for day in days])
            for c in categories
        }
        baseline_error = sum(
            abs(actual - means[category]) for category, _, actual, _ in forecast
        )
        assert (
            sum(abs(actual - predicted) for *_, actual, predicted in forecast)
            < 0.85 * baseline_error
        )


def test_demand_forecast_ignores_held_out_sales(spark, small_dir):
    shop = Shop(spark, small_dir)
    lines = get_sold_lines(shop.order_items, shop.orders, shop.products)
    train = lines.where(col("order_date") <= NEW_YEAR)
    assert_same_rows(
        demand.forecast_demand(train, NEW_YEAR, 7).drop("actual_units"),
        demand.forecast_demand(lines, NEW_YEAR, 7).drop("actual_units"),
    )


def test_flash_sale_does_not_distort_the_forecast(spark):
    days = [NEW_YEAR - timedelta(days=offset) for offset in range(70)]
    sales = [("Home", day, 2) for day in days * 10 + [days[3]] * 5000]
    lines = create_df(spark, "category string, order_date date, quantity int", sales)
    forecast = demand.forecast_demand(lines, NEW_YEAR, 7).select("forecast_units")
    assert_same_rows(forecast, [(20.0,)] * 7)


def test_brand_mapping_standardizes_spelling_variants(spark):
    brands = ["Lumora", "Lumora", "LUMORA", "Lumera", "Oak & Mere", "Bolt"]
    products = create_df(spark, "product_id bigint, brand string", enumerate(brands))
    expected = {
        "lümora Pvt. Ltd": ("Lumora", "catalog"),
        "Lumera": ("Lumera", "catalog"),
        "OAK-MERE": ("Oak & Mere", "catalog"),
        "Lumoa": ("Lumora", "typo"),
        "Lumroa": ("Lumora", "typo"),
        "Oak & Meere": ("Oak & Mere", "typo"),
        "Boat": ("Boat", "feed"),
        "Veltrix": ("Veltrix", "feed"),
        "VELTRIX ": ("Veltrix", "feed"),
        "Veltrx": ("Veltrix", "typo"),
        " ": (None, "placeholder"),
        "unbranded": (None, "placeholder"),
    }
    listings = [(None, brand) for brand in [*expected, "N/A", None, *["Veltrix"] * 9]]
    listings += [(product, "unbranded") for product in (0, 3, 4, 5)]
    mapping = build_brand_mapping(
        create_df(spark, "product_id bigint, brand string", listings), products
    )
    assert {
        brand: (name, method) for brand, name, method, _ in to_sorted_rows(mapping)
    } == expected


def test_standardized_brands_match_product_catalog(spark, tables):
    mapping = standardize_feed_brands(spark, tables)
    raw_counts = Counter(row["brand"] for row in read_records(tables, "product_feed"))
    brand_counts = {
        brand: n
        for brand, n in raw_counts.items()
        if brand not in (None, *MISSING_TOKENS)
    }
    assert_same_rows(mapping["brand", "n_records"], brand_counts.items())

    if len(brand_counts) >= 100:
        feed = with_standard_brands(load_table(spark, tables, "product_feed"), mapping)
        expected = {
            row["product_id"]: row["brand"]
            for row in read_records(tables, "shop_products")
        }
        branded = to_sorted_rows(
            feed.select("product_id", "brand").dropna(subset="brand")
        )
        assert len(branded) >= 0.99 * sum(brand_counts.values())
        assert (
            np.mean(
                [brand == expected[key] for key, brand in branded if key in expected]
            )
            >= 0.999
        )


@pytest.mark.parametrize("n_buyers", [1, 2, 3, 4])
def test_fewer_buyers_than_segments(spark, tmp_path, n_buyers):
    orders = [(n, n, NEW_YEAR, "Delivered", Decimal(10**n)) for n in range(n_buyers)]
    data_dir = write_tables(
        tmp_path, shop_customers=list(zip(range(9))), shop_orders=orders
    )
    segments = dict(
        to_sorted_rows(
            jobs.segment_customers(spark, data_dir)["customer_id", "segment"]
        )
    )
    assert list(segments) == list(range(n_buyers)) and set(segments.values()) <= set(
        range(5)
    )


def test_intermittent_demand_is_forecast_at_average_rate(spark):
    sales = [("pianos", NEW_YEAR - timedelta(28 * n), 500) for n in range(12)]
    lines = create_df(spark, "category string, order_date date, quantity int", sales)
    forecast = [
        row.forecast_units
        for row in demand.forecast_demand(lines, NEW_YEAR, 28).collect()
    ]
    assert min(forecast) > 0 and sum(forecast) == pytest.approx(500)


def test_corrects_typos_in_short_and_very_long_brands(spark):
    long_brand = "".join(chr(ord("a") + n * n % 23) for n in range(5000))
    catalog = ["Noxel", "HP", long_brand[:110], long_brand]
    expected = {"Noxl": "Noxel", "Noxell": "Noxel", "BP": "BP"}
    expected |= {name[:40] + "z" + name[41:]: name for name in catalog[2:]}
    schema = "product_id bigint, brand string"
    feed = create_df(spark, schema, [(None, raw_brand) for raw_brand in expected])
    mapping = build_brand_mapping(feed, create_df(spark, schema, enumerate(catalog)))
    assert dict(to_sorted_rows(mapping["brand", "standard_brand"])) == expected
