"""Link similar members within groups of any size without materializing all pairs.

Each member is first compared with its group's leader, the most typical member. Matches are
connected through the leader and need no pairwise comparison, so a group of near duplicates takes
linear time. Unmatched members are compared with all members, in block pairs of bounded size that
are distributed across the cluster. Each block pair returns a spanning forest, so the number of
edges stays close to the number of members.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    max_by,
    struct,
    when,
    xxhash64,
)

from tillbook.llm.sketches import Resemblance
from tillbook.operators.graph import connected_components
from tillbook.plans.lineage import materialize, materialize_counted
from tillbook.plans.skew import lookup

# Approximate block size in array values, or in members when the arrays are small.
BLOCK_VALUES = 1 << 19
BLOCK_MEMBERS = 512
_VALUES_PER_PRODUCT = 4096

LINKS_PER_TASK = 250_000


def spanning_links(
    members: DataFrame, arrays: DataFrame, similarity: Resemblance
) -> DataFrame:
    """Return matching edges ``a``, ``b`` that span the components of each group's similarity graph.

    Args:
        members: Rows of ``group``, ``node``, and the node's ``typicality`` and array ``size``.
        arrays: The sorted ``values`` of each ``node``.
    """
    non_leaders = materialize(_get_non_leader_members(members))

    def filter_leader_matches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = zip(
                _to_numpy_arrays(batch["values"]), _to_numpy_arrays(batch["leading"])
            )
            is_match = pa.array(
                [similarity.holds(a, [b])[0] for a, b in pairs], pa.bool_()
            )
            yield batch.select(["node", "leader"]).filter(is_match)

    # The leader's array is replicated per member, so join it last to avoid shuffling the copies.
    pairs = lookup(non_leaders.select("node", "leader").distinct(), arrays, "node")
    pairs = lookup(
        pairs, arrays.selectExpr("node AS leader", "values AS leading"), "leader"
    )
    leader_edges = materialize(
        pairs.mapInArrow(filter_leader_matches, "node long, leader long")
    )

    flagged = lookup(
        non_leaders,
        leader_edges.withColumn("settled", lit(True)),
        ["node", "leader"],
        "left",
    )
    forest_edges = (
        lookup(_build_block_pairs(flagged.fillna(False, "settled")), arrays, "node")
        .groupBy("group", "low", "high")
        .applyInArrow(
            lambda block_pair: _build_spanning_forest(block_pair, similarity),
            "a long, b long",
        )
    )
    return leader_edges.toDF("a", "b").union(forest_edges)


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``component``, identified by the lowest node id.

    Each task first contracts its partition's edges into star graphs to reduce later joins.
    """
    materialized_edges, n_edges = materialize_counted(edges)
    partitioned_edges = materialized_edges.repartition(
        max(math.ceil(n_edges / LINKS_PER_TASK), 1)
    )
    return connected_components(
        partitioned_edges.mapInArrow(_contract_edges, "a long, b long")
    )


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parents = {}

    def find_root(node: int) -> int:
        while node in parents:
            parents[node] = parents.get(parents[node], parents[node])
            node = parents[node]
        return node

    for batch in batches:
        for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist()):
            low, high = sorted((find_root(a), find_root(b)))
            if low != high:
                parents[high] = low
    if parents:
        yield pa.record_batch({"a": list(parents), "b": list(map(find_root, parents))})


def _get_non_leader_members(members: DataFrame) -> DataFrame:
    """Return all members except each group's ``leader``, deduplicating identical groups."""
    groups = members.groupBy("group").agg(
        max_by("node", struct("typicality", "node")).alias("leader"),
        bit_xor(xxhash64("node")).alias("content"),
        count("*").alias("n_members"),
    )
    return (
        lookup(members, groups.filter("n_members > 1"), "group")
        .filter("node != leader")
        .select(xxhash64("content", "leader").alias("group"), "node", "leader", "size")
        .distinct()
    )


def _build_block_pairs(members: DataFrame) -> DataFrame:
    """Hash members into blocks, unmatched first, and pair each unmatched block with every block."""
    block_fraction = greatest(col("size") / BLOCK_VALUES, lit(1 / BLOCK_MEMBERS))
    block_fraction = least(block_fraction, lit(1.0))
    groups = members.groupBy("group").agg(
        ceil(F.sum(when(~col("settled"), block_fraction).otherwise(0))).alias("n_open"),
        ceil(F.sum(when(col("settled"), block_fraction).otherwise(0))).alias(
            "n_settled"
        ),
        count("*").alias("n_members"),
    )
    block_expr = (
        "IF(settled, n_open + pmod(hash(node), n_settled), pmod(hash(node), n_open))"
    )
    return (
        lookup(members, groups.filter("n_open > 0 AND n_members > 1"), "group")
        .withColumn("block", expr(block_expr))
        .withColumn(
            "other",
            expr("explode(sequence(0, n_open + IF(settled, 0, n_settled) - 1))"),
        )
        .selectExpr(
            "group",
            "node",
            "block",
            "least(block, other) AS low",
            "greatest(block, other) AS high",
        )
    )


def _build_spanning_forest(block_pair: pa.Table, similarity: Resemblance) -> pa.Table:
    nodes = block_pair["node"].to_numpy()
    blocks = block_pair["block"].to_numpy()
    left, right = (
        np.flatnonzero(blocks == block_pair[side][0].as_py())
        for side in ("low", "high")
    )
    edges = []
    if len(left) and len(right):
        arrays = _to_numpy_arrays(block_pair["values"].combine_chunks())
        sizes = np.array([len(array) for array in arrays])
        overlaps = _count_overlaps(
            [arrays[i] for i in left], [arrays[i] for i in right]
        )
        is_candidate = overlaps >= similarity.needed(
            sizes[left, None] + sizes[right] - overlaps
        )
        if left[0] == right[0]:
            is_candidate = np.triu(is_candidate, 1)
        tree_ids = np.arange(len(nodes))
        for row in np.flatnonzero(is_candidate.any(axis=1)):
            member = left[row]
            candidates = right[
                is_candidate[row] & (tree_ids[right] != tree_ids[member])
            ]
            if len(candidates):
                matches = candidates[
                    similarity.holds(arrays[member], [arrays[i] for i in candidates])
                ]
                matched_tree_ids, first_indices = np.unique(
                    tree_ids[matches], return_index=True
                )
                tree_ids[np.isin(tree_ids, matched_tree_ids)] = tree_ids[member]
                edges += [(member, other) for other in matches[first_indices]]
    endpoints = nodes[np.array(edges, np.int64).reshape(-1, 2)]
    return pa.table({"a": endpoints[:, 0], "b": endpoints[:, 1]})


def _count_overlaps(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Compute the intersection size of every left/right array pair using matrix multiplication."""
    rows = np.repeat(
        np.arange(len(left) + len(right)), [len(array) for array in left + right]
    )
    unique_values, columns = np.unique(
        np.concatenate(left + right), return_inverse=True
    )
    present_by_side = np.zeros((2, len(unique_values)), bool)
    present_by_side[(rows >= len(left)).astype(int), columns] = True
    is_common = present_by_side.all(axis=0)
    common_mask = is_common[columns]
    rows = rows[common_mask]
    columns = (np.cumsum(is_common) - 1)[columns[common_mask]]

    overlaps = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, n_common := int(is_common.sum()), _VALUES_PER_PRODUCT):
        width = min(_VALUES_PER_PRODUCT, n_common - start)
        in_slice = (columns >= start) & (columns < start + width)
        incidence = np.zeros((len(left) + len(right), width), np.float32)
        incidence[rows[in_slice], columns[in_slice] - start] = 1
        overlaps += (incidence[: len(left)] @ incidence[len(left) :].T).astype(np.int64)
    return overlaps


def _to_numpy_arrays(list_array: pa.ListArray) -> list[np.ndarray]:
    values = list_array.values.to_numpy()
    bounds = list_array.offsets.to_pylist()
    return [values[start:end] for start, end in zip(bounds, bounds[1:])]
