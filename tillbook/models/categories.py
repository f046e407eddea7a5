"""Suggest a product's category from the words in its name."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, explode, expr, lower

from tillbook.functions.text import lower_trim, word_set
from tillbook.plans.skew import lookup


def suggest_categories(products: DataFrame, df: DataFrame) -> DataFrame:
    """Add ``suggested_category`` to ``df`` based on ``product_name``, training on ``products``.

    The model is a decision list (Yarowsky, 1994). Each word maps to its most frequent category,
    scored by smoothed odds, and a name is classified by its highest-scoring word. The model has one
    row per word and scoring is a join, so it scales to any vocabulary size.

    Categories that differ only in case or surrounding whitespace are merged and returned in their
    most common spelling. Names with no known words fall back to the largest category.
    """
    labelled = products.withColumn("label", lower_trim("category"))
    categories = _mode_per_group(labelled, "category", per="label")
    labelled_words = labelled.withColumn("word", explode(word_set("product_name")))
    word_rules = lookup(
        _mode_per_group(labelled_words, "label", per="word"),
        categories.select("label", "category"),
        "label",
    ).selectExpr("word", "category", "n_most / (n_all - n_most + 1) AS odds")

    normalized = df.withColumn("_name", lower("product_name"))
    predictions = (
        normalized.select("_name", explode(word_set("_name")).alias("word"))
        .transform(lookup, word_rules, "word")
        .groupBy("_name")
        .agg(expr("max(struct(odds, category)).category AS _best"))
    )
    fallback_category = categories.agg(
        expr("max(struct(n_all, category)).category")
    ).scalar()
    return lookup(normalized, predictions, "_name", "left").select(
        *df.columns, coalesce("_best", fallback_category).alias("suggested_category")
    )


def _mode_per_group(df: DataFrame, value_col: str, per: str) -> DataFrame:
    """Return the mode of ``value_col`` by ``per``, its count ``n_most`` and group size ``n_all``."""
    return (
        df.groupBy(per, value_col)
        .count()
        .groupBy(per)
        .agg(
            expr(f"max(struct(count, {value_col})).{value_col} AS {value_col}"),
            F.max("count").alias("n_most"),
            F.sum("count").alias("n_all"),
        )
    )
