"""Mix sources to target weights using full epochs plus a weighted sample for the remainder.

A source whose target is 2.4 times its size contributes every document twice. The remaining 0.4 is
sampled without replacement following Efraimidis and Spirakis (2006): each document gets an
exponential key divided by its quality weight, and documents are selected in key order until the
budget is exhausted. Keys are derived from hashes, so reruns and task retries are deterministic. The
running total of sizes is range-partitioned, so a large source is spread across many tasks. The
sample reduces to one cutoff key per source, which can filter documents without a shuffle.

Sizes are counts of whitespace-delimited words. A null or empty text has size 0 and uses no budget.
Null sources and ids are treated as ordinary values. Rows with the same id, source, text and quality
are all counted and are sampled together. Documents with null or non-positive quality are sampled
last. Ties go to the lower id. Empty input produces an empty mix. Other columns are ignored.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_repeat,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    log,
    log1p,
    nanvl,
    sequence,
    sha2,
    shiftrightunsigned,
    size,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from tillbook.llm.expressions import WHITESPACE_TOKEN_PATTERN, let, extract_matches
from tillbook.llm.verdicts import broadcast_if_small, document_key
from tillbook.operators.running import running_total
from tillbook.plans.lineage import materialize
from tillbook.plans.skew import lookup

Weights = Mapping[str | None, float] | Sequence[float]

MAX_EPOCHS = 3
_MIN_QUALITY = 1e-12
_UNIFORM_BITS = 52


def lexical_diversity(text: Column | str = "text") -> Column:
    """Return a quality weight from 0 to 1 that is low for repetitive text of any length."""
    return let(
        extract_matches(text, WHITESPACE_TOKEN_PATTERN),
        lambda words: try_divide(
            log1p(size(array_distinct(words))), log1p(size(words))
        ),
    )


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    quality: Column,
    budget_share: float = 1.0,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 0,
) -> DataFrame:
    """Compute the number of copies of each document in the mix.

    Args:
        weights: Weight per source; unlisted sources get 0. A sequence is assigned round-robin
            to the sources in code point order, nulls last.
        quality: A deterministic expression over ``docs``. Higher values are sampled more often.
        budget_share: The size of the mix as a multiple of the size of ``docs``.
        max_epochs: Caps each target at this multiple of its source's size. The excess is
            redistributed to the other sources by weight.

    Returns:
        One row per input row, with ``doc_id``, ``source``, ``size``, ``source_size``, the source's
        ``target``, and ``copies``. Each source's total is within half a document of its target.
    """
    sampled = _sample_by_source(
        docs, _sampling_key(docs, quality, seed), weights, budget_share, max_epochs
    )
    return (
        sampled.withColumn("copies", col("epochs") + col("is_drawn").cast("long"))
        .withColumn("repeat", explode(sequence(lit(1), "n_rows")))
        .select(
            "ticket.key.doc_id",
            "origin.source",
            "size",
            "source_size",
            "target",
            "copies",
        )
    )


def mix_documents(
    docs: DataFrame,
    weights: Weights,
    quality: Column,
    budget_share: float = 1.0,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 0,
) -> DataFrame:
    """Return each row of ``docs`` unchanged, with the number of copies given by :func:`plan_mix`.

    Rows are joined to one cutoff per source, so text is not shuffled regardless of the document
    count, unless there are too many sources to broadcast.
    """

    def hash_source(source_col: str) -> Column:
        return struct(sha2(col(source_col).cast("string"), 256).alias("name")).alias(
            "digest"
        )

    sampling_key = _sampling_key(docs, quality, seed)
    cutoffs = (
        _sample_by_source(docs, sampling_key, weights, budget_share, max_epochs)
        .groupBy("origin", "epochs")
        .agg(F.max(when(col("is_drawn"), col("ticket"))).alias("cutoff"))
        .select(hash_source("origin.source"), "epochs", "cutoff")
    )
    keyed_docs = docs.select(
        hash_source("source"), sampling_key.alias("ticket"), struct("*").alias("row")
    )
    copies = expr("int(epochs + IF(ticket <= cutoff, 1, 0))")
    return (
        lookup(keyed_docs, broadcast_if_small(cutoffs), "digest", "left")
        .select("row", explode(array_repeat(lit(True), copies)))
        .select("row.*")
    )


def _sampling_key(docs: DataFrame, quality: Column, seed: int) -> Column:
    """Build the sort key for sampling: an exponential key, with the document key as tiebreaker."""
    doc_key = document_key(docs, "source")
    bits = shiftrightunsigned(xxhash64(lit(seed), doc_key), 64 - _UNIFORM_BITS)
    uniform = (bits + 0.5) / 2**_UNIFORM_BITS
    weight = greatest(nanvl(quality.cast("double"), lit(0.0)), lit(_MIN_QUALITY))
    return struct((-log(uniform) / weight).alias("draw"), doc_key.alias("key"))


def _sample_by_source(
    docs: DataFrame,
    sampling_key: Column,
    weights: Weights,
    budget_share: float,
    max_epochs: int,
) -> DataFrame:
    """Return sampling keys with their source's full ``epochs``; ``is_drawn`` adds one more copy."""
    key_costs = materialize(
        docs.select(
            sampling_key.alias("ticket"),
            struct("source").alias("origin"),
            size(extract_matches("text", WHITESPACE_TOKEN_PATTERN))
            .cast("long")
            .alias("size"),
        )
        .groupBy("ticket", "origin", "size")
        .agg(count("*").alias("n_rows"))
        .withColumn("cost", expr("size * n_rows"))
    )
    targets = _compute_source_targets(key_costs, weights, budget_share, max_epochs)
    cumulative = running_total(
        key_costs, "cost", ["ticket.draw", "ticket.key"], "through", per="origin"
    )
    return (
        lookup(cumulative, targets, "origin")
        .withColumn("epochs", zeroifnull(floor(try_divide("target", "source_size"))))
        .withColumn(
            "is_drawn", expr("through - cost / 2 < target - epochs * source_size")
        )
    )


def _compute_source_targets(
    key_costs: DataFrame, weights: Weights, budget_share: float, max_epochs: int
) -> DataFrame:
    """Allocate the word budget by weight, redistributing any excess to uncapped sources."""
    sizes = key_costs.groupBy("origin").agg(F.sum("cost").alias("source_size"))
    sources = materialize(_with_weights(sizes, weights))
    cap = col("source_size") * max_epochs
    words_per_weight = 0.0
    while True:
        is_capped = cap <= col("weight") * words_per_weight
        remaining_budget = F.sum("source_size") * budget_share - F.sum(
            when(is_capped, cap).otherwise(0)
        )
        uncapped_weight = F.sum(when(~is_capped, col("weight")))
        next_words_per_weight = sources.agg(
            try_divide(remaining_budget, uncapped_weight)
        ).first()[0]
        if next_words_per_weight is None or next_words_per_weight <= words_per_weight:
            target = least(col("weight") * words_per_weight, cap.cast("double"))
            return sources.select("origin", "source_size", target.alias("target"))
        words_per_weight = next_words_per_weight


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    name = col("origin.source")
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or min(values) < 0:
        raise ValueError("Give at least one weight, and none below 0")
    if isinstance(weights, Mapping):
        cases = [
            when(name.eqNullSafe(key), float(value)) for key, value in weights.items()
        ]
        return sources.withColumn("weight", coalesce(*cases, lit(0.0)))
    ranked = running_total(
        sources.withColumn("one", lit(1)), "one", [name.asc_nulls_last()], "n"
    )
    weight_array = lit([float(value) for value in values])
    return ranked.withColumn("weight", weight_array[(col("n") - 1) % len(values)])
