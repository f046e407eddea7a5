"""Tests for the generic operators against brute-force results on multi-partition data."""

import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, desc

from tests.support import assert_same_rows, create_df, to_sorted_rows
from tillbook.operators import allocation, similarity
from tillbook.operators.allocation import find_rejected_requests
from tillbook.operators.baskets import Baskets, frequent_sets
from tillbook.operators.graph import connected_components
from tillbook.operators.relational import join_children
from tillbook.operators.running import exact_median, rank_descending, running_total
from tillbook.operators.similarity import find_best_matches

CLAIMS = "request bigint, resource string, amount bigint, available bigint"


def test_running_total_carries_over_between_blocks(spark, many_partitions):
    rng = random.Random(1)
    rows = [(rng.choice("aaaaaabcd"), step, rng.randint(-9, 9)) for step in range(400)]
    totals, expected = Counter(), []
    for group, step, value in reversed(rows):
        totals[group] += value
        expected.append((group, step, value, totals[group]))
    df = create_df(spark, "kind string, step int, value int", rows)
    assert_same_rows(
        running_total(df, "value", [desc("step")], "sum", per="kind"), expected
    )


def test_running_total_is_correct_after_task_retries(spark, many_partitions):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up failure")

    df = spark.range(1000).mapInArrow(fail_first_attempt, "id bigint")
    expected = [(n, n * (n + 1) // 2) for n in range(1000)]
    assert_same_rows(running_total(df, "id", ["id"], "sum"), expected)


def test_ties_share_a_rank_and_leave_a_gap(spark, many_partitions):
    values = random.Random(2).choices([5] * 20 + list(range(40)), k=300)
    ranked = rank_descending(
        create_df(spark, "value int", zip(values)), "value", "rank"
    )
    assert_same_rows(
        ranked, [(v, 1 + sum(other > v for other in values)) for v in values]
    )


def test_medians_of_odd_even_and_tied_groups(spark, many_partitions):
    groups = {
        "odd": [9, 1, 4],
        "even": [1, 2, 5, 9],
        "tied": [1, 3, 3, 3],
        "split": [1, 1, 2, 2],
    }
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    medians = exact_median(
        create_df(spark, "name string, value int", rows), "value", "name"
    )
    assert dict(to_sorted_rows(medians)) == {
        "odd": 4,
        "even": 3.5,
        "tied": 3,
        "split": 1.5,
    }


def test_unsupported_join_type_raises(spark):
    with pytest.raises(ValueError, match="cross"):
        join_children(spark.range(1), spark.range(1), "id", "cross")


def assert_allocated_in_order(spark, requests, available):
    claims = [
        (request_id, resource, amount, available[resource])
        for request_id, request in enumerate(requests)
        for resource, amount in request.items()
    ]
    remaining, shortages = Counter(available), {}
    for request_id, request in enumerate(requests):
        if insufficient := {
            resource for resource in request if request[resource] > remaining[resource]
        }:
            shortages[request_id] = insufficient
        else:
            remaining.subtract(request)
    rejected = dict(
        to_sorted_rows(find_rejected_requests(create_df(spark, CLAIMS, claims)))
    )
    assert rejected.keys() == shortages.keys()
    assert all(
        resource in shortages[request_id] for request_id, resource in rejected.items()
    )


def test_allocation_under_heavy_contention(spark, many_partitions):
    rng = random.Random(3)
    available = {"hot": 60, **{f"r{n}": rng.randint(-1, 25) for n in range(25)}}
    requests = [
        {
            name: rng.randint(1, 5)
            for name in rng.choices(["hot"] * 12 + list(available), k=3)
        }
        for _ in range(200)
    ]
    assert_allocated_in_order(spark, requests, available)


@pytest.fixture
def chains_followed(monkeypatch):
    """Record the request count per dependency chain for each call to `_serve_chains`."""
    calls = []
    original_serve_chains = allocation._serve_chains

    def record_chain_sizes(claims):
        sizes = claims.groupBy("chain").agg(count_distinct("request"))
        calls.append([size for _, size in to_sorted_rows(sizes)])
        return original_serve_chains(claims)

    monkeypatch.setattr(allocation, "_serve_chains", record_chain_sizes)
    return calls


def test_exhausted_hot_resource_is_resolved_in_parallel_passes(spark, chains_followed):
    rng = random.Random(4)
    requests = [{"hot": rng.randint(1, 3)} for _ in range(200_000)]
    assert_allocated_in_order(spark, [{"hot": 3}] * 334 + requests, {"hot": 1001})
    assert chains_followed == []


def test_chains_sharing_a_hot_resource_are_processed_independently(
    spark, chains_followed
):
    requests = [
        {f"{chain}{n}": 1, f"{chain}{n + 1}": 1, "hot": 1}
        for n in range(600)
        for chain in "abc"
    ]
    available = {name: 1 for request in requests for name in request} | {"hot": 1500}
    assert_allocated_in_order(spark, requests, available)
    assert chains_followed and all(len(sizes) == 3 for sizes in chains_followed)


@pytest.fixture(scope="module")
def orders():
    """Return baskets by order ID: mostly small, some large and overlapping, one with all products."""
    rng = random.Random(4)
    baskets = [rng.choices(range(30), k=rng.randint(1, 5)) for _ in range(120)]
    baskets += [rng.choices(range(20, 80), k=rng.randint(7, 22)) for _ in range(8)]
    baskets += [[1, 2, 3, 10, 11, 12]] * 3 + [list(range(80)) * 2]
    return dict(enumerate(baskets))


def create_items_df(spark, orders):
    lines = [(order, product) for order, basket in orders.items() for product in basket]
    return create_df(spark, "order_id bigint, product_id bigint", lines)


@pytest.mark.parametrize("min_baskets", [1, 2, 3])
def test_pair_counts_are_exact_for_large_baskets(spark, orders, min_baskets):
    pair_counts = Counter(
        pair
        for basket in orders.values()
        for pair in combinations(sorted(set(basket)), 2)
    )
    product_counts = Counter(
        product for basket in orders.values() for product in set(basket)
    )
    baskets = Baskets.of(create_items_df(spark, orders), chunk_size=6)
    assert baskets.count == len(orders)
    assert_same_rows(baskets.product_counts(), product_counts.items())
    assert_same_rows(
        baskets.pair_counts(min_baskets),
        [(*pair, count) for pair, count in pair_counts.items() if count >= min_baskets],
    )


def test_oversized_order_is_not_expanded_into_pairs(spark):
    """Expanding an order with 300,000 products would generate 45 billion pairs."""
    oversized_order = spark.range(300_000).selectExpr(
        "0L AS order_id", "id AS product_id"
    )
    items = oversized_order.union(
        create_items_df(spark, {1: [5, 6], 2: [5, 6, 7], 3: [-1, 5]})
    )
    assert to_sorted_rows(Baskets.of(items).pair_counts(2)) == [
        (5, 6, 3),
        (5, 7, 2),
        (6, 7, 2),
    ]


def test_frequent_itemsets_with_oversized_order(spark):
    oversized_order = spark.range(300_000).selectExpr(
        "0L AS order_id", "id AS product_id"
    )
    items = oversized_order.union(
        create_items_df(spark, {1: [5, 6], 2: [5, 6], 3: [7]})
    )
    assert to_sorted_rows(frequent_sets(items, 2, Fraction(0))) == [([5, 6], 3, 0.75)]


def test_frequent_itemsets_of_every_size(spark, orders):
    baskets = [set(basket) for basket in orders.values()]
    expected, itemsets = [], [[product] for product in range(80)]
    while itemsets:
        candidates = [
            [*prefix, item] for prefix in itemsets for item in range(prefix[-1] + 1, 80)
        ]
        support_counts = [
            (itemset, sum(basket.issuperset(itemset) for basket in baskets))
            for itemset in candidates
        ]
        expected += [
            (itemset, n, n / len(baskets)) for itemset, n in support_counts if n >= 4
        ]
        itemsets = [itemset for itemset, n in support_counts if n >= 4]
    assert max(len(products) for products, _, _ in expected) == 6
    assert_same_rows(
        frequent_sets(create_items_df(spark, orders), 2, Fraction(4, len(orders))),
        expected,
    )


def test_connected_components_of_long_chains_and_hubs(spark):
    chain = random.Random(5).sample(range(100, 400), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((50, leaf) for leaf in range(1, 50)),
        (70, 71),
        (71, 70),
    ]
    components = connected_components(
        create_df(spark, "a bigint, b bigint", [*edges, (80, 80)])
    )
    expected = [(node, 100) for node in range(101, 400)] + [
        (node, 1) for node in range(2, 51)
    ]
    assert_same_rows(components, [*expected, (71, 70)])


@pytest.mark.parametrize("threshold", [Fraction(4, 5), Fraction(1, 2), Fraction(9, 10)])
def test_best_matches_equal_brute_force_results(spark, threshold):
    rng = random.Random(6)
    vocabulary = [f"w{n}" for n in range(34)]
    codes = [f"code{n}" for n in range(150)]
    targets = [
        frozenset(rng.sample(vocabulary, rng.randint(0, 26)) + rng.sample(codes, n % 3))
        for n in range(150)
    ]
    template = frozenset(vocabulary[:17])
    targets += [template.union(rng.sample(codes, rng.randint(0, 6))) for _ in range(60)]
    queries = {
        words
        ^ set(rng.sample([*sorted(words), *codes[:9], "w1", "new"], rng.randint(0, 5)))
        for words in targets * 4
    }
    targets = sorted(set(targets) | set(sorted(queries, key=sorted)[::7]), key=sorted)
    matches = defaultdict(list)
    for query in queries:
        for target_id, target in enumerate(targets):
            jaccard = Fraction(len(query & target), len(query | target) or 1)
            if jaccard >= threshold:
                matches[query].append((-jaccard, target_id))
    expected = [
        (sorted(q), min(hits)[1], float(-min(hits)[0])) for q, hits in matches.items()
    ]

    actual = find_best_matches(
        create_df(
            spark, "words array<string>", [(sorted(words),) for words in queries]
        ),
        create_df(
            spark, "id bigint, words array<string>", enumerate(map(sorted, targets))
        ),
        threshold,
    )
    assert_same_rows(actual, expected)


def test_long_templated_names_avoid_all_pairs_comparison(spark):
    """Every pair of the 20,000 queries and 20,000 targets meets the similarity threshold."""
    words = "sort_array(array_append(transform(sequence(1, 19), n -> 'w' || n), string(id))) words"
    queries = spark.range(10_000, 30_000).selectExpr(words)
    matches = find_best_matches(
        queries, spark.range(20_000).selectExpr("id", words), Fraction(4, 5)
    )
    summary = matches.groupBy("similarity").agg(F.count("*"), F.min("id"), F.max("id"))
    assert_same_rows(summary, [(19 / 21, 10_000, 0, 0), (1.0, 10_000, 10_000, 19_999)])


def test_long_names_with_common_words_generate_few_candidates(spark, monkeypatch):
    """A quarter of the one million pairs share one of their four rarest words."""
    counts, original_compare = [], similarity._compare

    def count_candidates(queries, targets, candidates):
        counts.append(candidates.count())
        return original_compare(queries, targets, candidates)

    monkeypatch.setattr(similarity, "_compare", count_candidates)
    rng = random.Random(7)
    names = [sorted(f"w{n}" for n in rng.sample(range(200), 15)) for _ in range(2000)]
    matches = find_best_matches(
        create_df(spark, "words array<string>", zip([*names[1000:], names[5][1:]])),
        create_df(spark, "id bigint, words array<string>", enumerate(names[:1000])),
        Fraction(4, 5),
    )
    assert to_sorted_rows(matches) == [(names[5][1:], 5, 14 / 15)]
    assert sum(counts) < 1000
