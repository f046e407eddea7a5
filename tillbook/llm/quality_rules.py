"""Rejecting documents by their statistics, with built-in functions only.

Two fixed rules reject documents that are very short or repeat themselves. The rest are rejected if
their statistics lie far, by Mahalanobis distance, from a robust estimate for their language and
source. So what is usual for one source need not be for another, and junk cannot widen the limits
unless it makes up a quarter of a group.

A null or empty text has no words, fails the fixed rules and has no distance. Null is a language
and a source like any other. A group too small to estimate is judged by its whole language; if that
is too small as well, only the fixed rules apply. Each row, repeated or without an id, counts and
gets its own verdict. An empty table gives an empty result. Other columns play no part.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    explode,
    expr,
    get,
    length,
    lit,
    nullif,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from tillbook.llm.expressions import (
    WHITESPACE_TOKEN_PATTERN,
    covered_length,
    let,
    extract_matches,
    null_to_empty,
)
from tillbook.llm.robust import chi_squared_quantile, fit_mcd
from tillbook.llm.verdicts import document_key, exclude_documents
from tillbook.plans.lineage import materialize

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5
MIN_GROUP_SIZE = 30

# The share of a normally distributed group that would be rejected.
FALSE_ALARM_RATE = 1e-6

# The coordinates, each with the least spread that counts as normal. Logarithms and arcsines of
# roots make lengths and shares roughly normal.
_FEATURE_SCALE_FLOORS = {
    "ln(n_words)": 0.5,
    "ln(word_chars / n_words)": 0.1,
    "asin(sqrt(n_symbols / word_chars))": 0.04,
    "asin(sqrt(n_capitals / word_chars))": 0.08,
    "asin(sqrt(n_dup_lines / n_lines))": 0.15,
    "asin(sqrt(n_repeat_words / n_words))": 0.15,
}


def text_statistics(text: Column | str) -> Column:
    """A struct of counts, in which words are whatever lies between ASCII white space.

    ``n_words``; ``word_chars``, their code points; ``n_symbols``, characters of ``#*$%&|<>``;
    ``n_capitals``; ``n_lines`` that have a word; ``n_dup_lines``, those equal to an earlier one;
    and ``n_repeat_words``, the words in any five-word window that occurs more than once.
    """
    text = null_to_empty(text)

    def of(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": size(extract_matches(text, r"[#*$%&|<>]")),
            "n_capitals": size(extract_matches(text, r"\p{Lu}")),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeat_words(words),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    worded_lines = F.filter(
        split(text, "\n"), lambda line: line.rlike(WHITESPACE_TOKEN_PATTERN)
    )
    return let(
        extract_matches(text, WHITESPACE_TOKEN_PATTERN),
        lambda words: let(worded_lines, lambda lines: of(words, lines)),
    )


def evaluate_quality_rules(
    docs: DataFrame,
    false_alarm_rate: float = FALSE_ALARM_RATE,
    min_group_size: int = MIN_GROUP_SIZE,
) -> DataFrame:
    """Per row: ``doc_id``, its statistics, ``base_failed``, ``distance``, ``kept`` and ``key``."""
    measured = materialize(
        docs.select(
            document_key(docs).alias("key"),
            "lang",
            "source",
            text_statistics("text").alias("all"),
        )
    ).select("key", "lang", "source", "all.*")
    by_source = struct("lang", "source", lit(False).alias("pooled"))
    by_language = struct(
        "lang", nullif("source", "source").alias("source"), lit(True).alias("pooled")
    )
    placed = measured.withColumn(
        "x", when(col("n_words") > 0, array(*map(expr, _FEATURE_SCALE_FLOORS)))
    )
    points = placed.filter("n_words > 0").select(
        explode(array(by_source, by_language)).alias("group"), "x"
    )
    estimates = fit_mcd(points, list(_FEATURE_SCALE_FLOORS.values()))

    judged = placed.filter("n_words > 0").withColumn(
        "distance", lit(None).cast("double")
    )
    reliable = when(col("n_points") >= min_group_size, sqrt("distance2"))
    for group in (by_source, by_language):
        judged = estimates.distances(judged.withColumn("group", group)).select(
            *placed.columns, coalesce("distance", reliable).alias("distance")
        )

    limit = (
        chi_squared_quantile(1 - false_alarm_rate, len(_FEATURE_SCALE_FLOORS)) ** 0.5
    )
    base_failed = expr(
        f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    )
    return judged.unionByName(
        placed.filter("n_words = 0"), allowMissingColumns=True
    ).select(
        "key.doc_id",
        *measured.drop("key", "lang", "source").columns,
        base_failed.alias("base_failed"),
        "distance",
        (~base_failed & (zeroifnull("distance") <= limit)).alias("kept"),
        "key",
    )


def remove_outliers(
    docs: DataFrame, false_alarm_rate: float = FALSE_ALARM_RATE
) -> DataFrame:
    """The documents that :func:`judge_documents` keeps, unchanged."""
    return exclude_documents(
        docs, evaluate_quality_rules(docs, false_alarm_rate).filter("NOT kept")
    )


def _count_repeat_words(words: Column) -> Column:
    """Most texts are cleared by the hashes of their windows. The others sort the windows."""
    starts = sequence(lit(1), size(words) - REPEAT_WINDOW + 1)
    hashes = transform(
        starts, lambda start: xxhash64(F.slice(words, start, REPEAT_WINDOW))
    )
    windows = transform(
        starts,
        lambda start: struct(
            concat_ws(" ", F.slice(words, start, REPEAT_WINDOW)).alias("wording"),
            struct(start.alias("start"), (start + REPEAT_WINDOW).alias("end")).alias(
                "span"
            ),
        ),
    )

    def with_equal_neighbour(ordered: Column) -> Column:
        return F.filter(
            ordered,
            lambda window, i: (window["wording"] == get(ordered, i - 1)["wording"])
            | (window["wording"] == get(ordered, i + 1)["wording"]),
        )["span"]

    return (
        when(size(words) <= REPEAT_WINDOW, 0)
        .when(size(array_distinct(hashes)) == size(words) - REPEAT_WINDOW + 1, 0)
        .otherwise(
            covered_length(sort_array(let(sort_array(windows), with_equal_neighbour)))
        )
    )
