"""Exact best-match similarity search on word sets, without an all-pairs comparison."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, greatest, least, size, zeroifnull

from tillbook.operators.relational import union_all
from tillbook.plans.lineage import materialize
from tillbook.plans.skew import lookup

# A word is rare if it occurs in at most this many targets, few enough to compare all with a query.
MAX_RARE_FREQUENCY = 20

_SET_HASH = "xxhash64(words, size)"


def find_best_matches(
    queries: DataFrame, targets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Find each query's most similar target with a Jaccard similarity of at least ``threshold``.

    A set shares at least a fraction ``threshold`` of its words with any match. It is considered
    short if this allows at most two unmatched words (``spare``), e.g. up to 14 words at 4/5. Short
    sets are matched with an equi-join; only pairs with a long set need candidate verification.

    Args:
        queries: Distinct ``words``, each a sorted array without duplicates.
        targets: Distinct ``words`` with an ``id``. Ties in similarity are broken by the lowest id.
        threshold: The minimum similarity, strictly between 0 and 1.

    Returns:
        ``words`` of the query, the ``id`` of its match and their ``similarity``.
    """
    if not 0 < threshold < 1:
        raise ValueError("The threshold must lie between 0 and 1")
    max_dist = 1 - threshold
    max_unmatched = expr(
        f"int(size(words) * {max_dist.numerator} DIV {max_dist.denominator})"
    )
    size_cols = {
        "size": size("words"),
        "spare": max_unmatched,
        "is_long": max_unmatched > 2,
    }
    queries = queries.withColumns(size_cols)
    targets = targets.withColumns(size_cols)

    is_short = "size > 0 AND NOT is_long"
    pairs = [
        _match_by_shared_subset(queries.filter(is_short), targets.filter(is_short))
    ]
    if not union_all([queries, targets]).filter("is_long").isEmpty():
        may_match_long = f"size >= {math.ceil(threshold * math.ceil(3 / max_dist))}"
        pairs += _match_by_prefix_filter(
            queries.filter(may_match_long), targets.filter(may_match_long), threshold
        )
    return (
        _best_pair_per_query(union_all(pairs))
        .filter(f"shared * {threshold.denominator} >= either * {threshold.numerator}")
        .selectExpr("words", "id", "shared / either AS similarity")
    )


def _best_pair_per_query(pairs: DataFrame) -> DataFrame:
    """Select each query's best pair by intersection (``shared``) over union (``either``)."""
    best = expr("min(struct(-shared / either, id, shared, either)) AS best")
    best_pairs = pairs.groupBy("words", "size").agg(best)
    return best_pairs.select("words", "size", "best.id", "best.shared", "best.either")


def _match_by_shared_subset(queries: DataFrame, targets: DataFrame) -> DataFrame:
    """Match short sets, using their shared subset of words as the join key.

    Targets with the same size and subset are equally similar to a query that shares exactly that
    subset with them. Only the lowest id is kept, so a query joins to at most three targets per
    subset, regardless of word frequency.
    """
    subset_index = (
        _explode_subsets(targets)
        .groupBy("subset", col("size").alias("target_size"))
        .agg(F.min("id").alias("id"))
    )
    return lookup(_explode_subsets(queries), subset_index, "subset").selectExpr(
        "words", "size", "id", "shared", "size + target_size - shared AS either"
    )


def _explode_subsets(word_sets: DataFrame) -> DataFrame:
    """Explode each set into every ``subset`` it can share with a match. Index -1 drops no word."""
    return (
        word_sets.selectExpr(
            "*", "explode(sequence(-1, IF(spare > 0, size - 1, -1))) AS i"
        )
        .selectExpr(
            "*", "explode(sequence(-1, IF(spare > 1, greatest(i - 1, -1), -1))) AS j"
        )
        .selectExpr(
            "*", "array_except(words, array(get(words, i), get(words, j))) AS kept"
        )
        .selectExpr("*", "array_join(kept, ' ') AS subset", "size(kept) AS shared")
    )


def _match_by_prefix_filter(
    queries: DataFrame, targets: DataFrame, threshold: Fraction
) -> list[DataFrame]:
    """Match pairs that include a long set, using prefix filtering (Chaudhuri et al., 2006).

    Each of two matching sets has at most ``spare`` words that the other lacks, so their rarest
    shared word is among the rarest ``spare + 1`` of both. If that word is rare, it yields few
    candidates. For pairs that share no rare word, each set is reduced to a template of its common
    words and size. Names that differ only in a rare word, such as a model number, share a template
    and are compared only once.
    """
    frequencies = targets.selectExpr("explode(words) AS word").groupBy("word").count()
    queries = _split_by_rarity(queries, frequencies)
    targets = _split_by_rarity(targets, frequencies)
    rare_word = expr("explode(slice(rare, 1, spare + 1))")
    candidates = _candidate_pairs(
        queries.withColumn("key", rare_word),
        targets.withColumn("key", rare_word),
        threshold,
    )
    rare_word_matches = _compare(queries, targets, candidates)

    prefix = expr("slice(common, 1, greatest(spare + 1 - size(rare), 0)) AS prefix")
    template_cols = [col("common").alias("words"), "size", prefix]
    query_templates = queries.select(*template_cols).distinct()
    target_templates = targets.groupBy(*template_cols).agg(F.min("id").alias("id"))
    candidates = _candidate_pairs(
        *_with_partition_signatures(query_templates, target_templates, threshold),
        threshold,
    )
    best_pairs = _best_pair_per_query(
        _compare(query_templates, target_templates, candidates)
    )
    best_templates = best_pairs.withColumnRenamed("words", "common")
    template_matches = lookup(queries, best_templates, ["common", "size"])
    return [rare_word_matches, template_matches.select(rare_word_matches.columns)]


def _with_partition_signatures(
    queries: DataFrame, targets: DataFrame, threshold: Fraction
) -> tuple[DataFrame, DataFrame]:
    """Generate multi-word signatures as join keys, since one common word is not selective enough.

    If words are hashed into more partitions than two sets can have differences, the sets are equal
    in at least one partition (Arasu et al., 2006). Each key hashes a partition with a prefix word.
    """
    num = threshold.numerator
    denom = threshold.denominator
    n_parts = f"n -> int(n * {denom - num} DIV {num}) + 1"
    candidate_sizes = (
        f"sequence((size * {num} - 1) DIV {denom} + 1, size * {denom} DIV {num})"
    )
    part = "filter(words, word -> pmod(hash(word), n_parts) = part)"

    def build_signatures(word_sets: DataFrame, target_sizes: str) -> DataFrame:
        return (
            word_sets.selectExpr(
                "*",
                f"explode(array_distinct(transform({target_sizes}, {n_parts}))) AS n_parts",
            )
            .selectExpr("*", "explode(sequence(0, n_parts - 1)) AS part")
            .selectExpr(
                "words", "size", "prefix", f"xxhash64(n_parts, part, {part}) AS content"
            )
            .selectExpr("*", "explode(prefix) AS word")
            .selectExpr("words", "size", "xxhash64(content, word) AS key")
        )

    return build_signatures(queries, candidate_sizes), build_signatures(
        targets, "array(size)"
    )


def _split_by_rarity(word_sets: DataFrame, frequencies: DataFrame) -> DataFrame:
    """Add the ``rare`` and ``common`` words of each set, both sorted by ascending frequency."""
    sorted_words_sql = (
        "sort_array(collect_list(struct(count, word)) FILTER (WHERE {})).word"
    )
    return materialize(
        lookup(
            word_sets.withColumn("word", explode("words")), frequencies, "word", "left"
        )
        .withColumn("is_rare", zeroifnull("count") <= MAX_RARE_FREQUENCY)
        .groupBy(word_sets.columns)
        .agg(
            expr(sorted_words_sql.format("is_rare")).alias("rare"),
            expr(sorted_words_sql.format("NOT is_rare")).alias("common"),
        )
    )


def _candidate_pairs(
    queries: DataFrame, targets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the ``query`` and ``target`` hashes that share a ``key`` and pass the size filter."""
    probes = queries.selectExpr(f"{_SET_HASH} AS query", "size", "key")
    postings = targets.selectExpr(
        f"{_SET_HASH} AS target", "size AS target_size", "key"
    )
    min_size = least("size", "target_size")
    max_size = greatest("size", "target_size")
    return (
        lookup(probes, postings, "key")
        .filter(min_size * threshold.denominator >= max_size * threshold.numerator)
        .select("query", "target")
        .distinct()
    )


def _compare(
    queries: DataFrame, targets: DataFrame, candidates: DataFrame
) -> DataFrame:
    queries = queries.selectExpr(f"{_SET_HASH} AS query", "words", "size")
    targets = targets.selectExpr(
        f"{_SET_HASH} AS target", "id", "words AS target_words", "size AS target_size"
    )
    return (
        lookup(lookup(candidates, queries, "query"), targets, "target")
        .selectExpr("*", "size(array_intersect(words, target_words)) AS shared")
        .selectExpr(
            "words", "size", "id", "shared", "size + target_size - shared AS either"
        )
    )
