"""Entity resolution for customer accounts that belong to the same person."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode

from tillbook.functions.text import normalize_email, lower_trim
from tillbook.operators.graph import connected_components
from tillbook.plans.skew import lookup


def link_accounts(customers: DataFrame) -> DataFrame:
    """Return each customer's ``person_id`` (the lowest linked account ID) and ``n_accounts``.

    Accounts match on normalized email, or on first name, last name, city and state. Each connected
    component represents one person. Accounts are linked only to the lowest ID with the same match
    key, which yields the same components as linking every pair.
    """
    name_location_cols = [
        lower_trim(name) for name in ("first_name", "last_name", "city", "state")
    ]
    match_keys = customers.select(
        col("customer_id").alias("a"),
        explode(
            array(array(normalize_email("email")), array(name_location_cols))
        ).alias("trait"),
    )
    match_groups = match_keys.groupBy("trait").agg(
        F.min("a").alias("b"), count("*").alias("n_accounts")
    )
    edges = lookup(match_keys, match_groups.filter("n_accounts > 1"), "trait")
    duplicate_accounts = connected_components(edges).toDF("customer_id", "person_id")
    duplicate_counts = duplicate_accounts.groupBy("person_id").agg(
        count("*").alias("n_further")
    )
    return (
        customers.join(duplicate_accounts, "customer_id", "left")
        .selectExpr("customer_id", "coalesce(person_id, customer_id) AS person_id")
        .transform(lookup, duplicate_counts, "person_id", "left")
        .selectExpr(
            "customer_id", "person_id", "1 + zeroifnull(n_further) AS n_accounts"
        )
    )
