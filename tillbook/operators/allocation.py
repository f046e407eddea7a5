"""First-come, first-served allocation of limited resources to all-or-nothing requests.

A claim is a row of ``request``, ``resource``, ``amount`` and ``available``. Requests are processed
in ascending order, and one is granted only if every resource it claims has enough capacity left.
A rejected request consumes nothing, so a later request may still be granted.

That definition is sequential, but most requests can be resolved in parallel:

* A resource with enough capacity for all its claims cannot cause a rejection and is ignored.
* A request that fits even if every earlier pending request is granted can be granted.
* A request that exceeds the capacity left after confirmed grants can be rejected.

Each iteration applies these rules to all pending requests at once. A single oversubscribed resource
is resolved in a few iterations, regardless of demand. Convergence is slow only for dependency
chains, where each request competes with the next for a different resource. When an iteration makes
little progress, the next one therefore also processes the chains, sequentially within each chain
and in parallel across chains. Highly contended resources are excluded when building chains and are
still handled by the rules above.
"""

from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr
from pyspark.sql.pandas.types import to_arrow_schema

from tillbook.operators.graph import connected_components
from tillbook.operators.relational import union_all
from tillbook.operators.running import running_total
from tillbook.plans.lineage import materialize
from tillbook.plans.skew import semi_join, anti_join, lookup, spread

# A resource with at least this many claims is highly contended. The limit is multiplied by this
# factor whenever processing chains makes little progress.
CONTENTION_THRESHOLD = 32


def find_rejected_requests(claims: DataFrame) -> DataFrame:
    """Return the rejected requests, each with one ``resource`` that has insufficient capacity.

    Args:
        claims: At most one row per request and resource, with a positive ``amount``.
            ``available`` must be the same for all claims on a resource.
    """
    claims = _oversubscribed_claims(claims)
    rejections = []
    prev_pending = prev_capacity = float("inf")
    contention_limit = 1
    while True:
        claims = materialize(claims)
        rejected = claims.where("amount > available")
        rejections.append(rejected.select("request", "resource"))
        claims = anti_join(claims, rejected, "request")
        n_pending, capacity = claims.agg(
            count("*"), F.sum(col("available").cast("double"))
        ).first()
        if not n_pending:
            return (
                union_all(rejections)
                .groupBy("request")
                .agg(F.min("resource").alias("resource"))
            )

        demand = running_total(claims, "amount", ["request"], "queued", per="resource")
        if 4 * n_pending <= 3 * prev_pending or 2 * capacity <= prev_capacity:
            contention_limit = 1
            unresolved = demand.where("queued > available")
            granted = anti_join(claims, unresolved, "request")
            pending = semi_join(claims, unresolved, "request")
        else:
            contention_limit *= CONTENTION_THRESHOLD
            resolved = materialize(
                _serve_chains(_with_components(materialize(demand), contention_limit))
            )
            rejections.append(resolved.where("short").select("request", "resource"))
            granted = resolved.where("granted")
            pending = anti_join(claims, resolved, "request")
        prev_pending, prev_capacity = n_pending, capacity
        claims = _deduct_granted(pending, granted)


def _oversubscribed_claims(claims: DataFrame) -> DataFrame:
    """Return the claims on resources whose total demand exceeds their capacity."""
    oversubscribed = (
        claims.groupBy("resource")
        .agg(expr("sum(amount) > max(available) AS scarce"))
        .where("scarce")
    )
    return lookup(claims, oversubscribed, "resource", "left_semi")


def _deduct_granted(pending: DataFrame, granted: DataFrame) -> DataFrame:
    """Subtract the granted amounts from ``available`` on the pending claims.

    A request is granted ahead of an earlier pending one only if there is capacity for both, so
    deducting it early never causes the earlier request to be rejected.
    """
    allocated = granted.groupBy("resource").agg(F.sum("amount").alias("taken"))
    return lookup(pending, allocated, "resource", "left").selectExpr(
        "request", "resource", "amount", "available - zeroifnull(taken) AS available"
    )


def _with_components(demand: DataFrame, contention_limit: int) -> DataFrame:
    """Add ``chain``, the lowest request in each connected component.

    Requests are connected by oversubscribed resources with fewer than ``contention_limit`` claims.
    """
    linking_resources = (
        demand.groupBy("resource")
        .agg(
            F.min("request").alias("first"), count("*"), expr("any(queued > available)")
        )
        .toDF("resource", "first", "n_claims", "is_scarce")
        .where(f"is_scarce AND n_claims < {contention_limit}")
        .select("resource", "first")
    )
    linked = lookup(demand, linking_resources, "resource", "left")
    components = connected_components(linked.selectExpr("request AS a", "first AS b"))
    return lookup(
        linked, components.toDF("request", "chain"), "request", "left"
    ).selectExpr(
        "coalesce(chain, request) AS chain",
        "request",
        "resource",
        "amount",
        "available",
        "first IS NULL AND queued > available AS waits",
    )


def _serve_chains(claims: DataFrame) -> DataFrame:
    """Resolve each chain's requests in order, stopping at the first blocked by another chain."""

    def allocate(chain: Iterator[dict]) -> Iterator[dict]:
        remaining = {}
        for _, group in groupby(chain, itemgetter("request")):
            request = list(group)
            if any(claim["waits"] for claim in request):
                return
            shortfalls = [
                c["amount"] > remaining.setdefault(c["resource"], c["available"])
                for c in request
            ]
            granted = not any(shortfalls)
            for claim, has_shortfall in zip(request, shortfalls):
                remaining[claim["resource"]] -= claim["amount"] * granted
                yield claim | {"short": has_shortfall, "granted": granted}

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        results = (
            r
            for _, chain in groupby(rows, itemgetter("chain"))
            for r in allocate(chain)
        )
        while batch_rows := list(islice(results, 10_000)):
            yield pa.RecordBatch.from_pylist(batch_rows, to_arrow_schema(schema))

    schema = claims.selectExpr("*", "true AS short", "true AS granted").schema
    sorted_claims = spread(claims, "chain").sortWithinPartitions("chain", "request")
    return sorted_claims.mapInArrow(process_partition, schema)
