"""Finding and removing text that also occurs in a benchmark, with built-in functions only.

Words are runs of letters and digits, with A to Z lower-cased. A *window* is a run of consecutive
words of one benchmark item; an item with fewer words is one window. A document's word is *hit* if
it lies in an occurrence of any window.

The windows are broadcast as a hash table and the documents are scanned where they lie, so only
hits and word counts are shuffled. One scan gives both, as splitting the texts is most of the work.

Null and empty texts have no words and are never contaminated. An item without an id causes hits
but is not listed. Repeated items count once. Every document row, repeated or without an id, is
judged by its own text. Other columns are ignored, and come back unchanged from the removals.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat_ws,
    explode,
    explode_outer,
    expr,
    flatten,
    greatest,
    isnotnull,
    isnull,
    lit,
    octet_length,
    pmod,
    regexp_extract,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from tillbook.llm.expressions import (
    SEPARATOR_PATTERN,
    WORD_PATTERN,
    ascii_lower,
    covered_length,
    let,
    extract_matches,
)
from tillbook.llm.verdicts import document_key, exclude_documents
from tillbook.operators.relational import union_all
from tillbook.plans.lineage import materialize
from tillbook.plans.skew import lookup

WINDOW_WORDS = 13
MIN_HIT_PERCENT = 5

# A benchmark whose windows take more room is split by hash, and scanned for one part at a time.
MAX_BROADCAST_BYTES = 128 << 20
_ROW_BYTES = 96

# A whole window is hashed only where its first words match.
_PREFIX_WORDS = 3


def measure_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    min_hit_percent: int = MIN_HIT_PERCENT,
) -> DataFrame:
    """How much of each document occurs in the benchmark.

    Returns:
        Per row: ``doc_id``, ``n_words``, ``n_hit``, the sorted ``item_ids`` as strings, the
        ``spans`` of the occurrences (word positions from 0, end exclusive), and ``contaminated``,
        which says that some words, and at least ``min_hit_percent`` of them, are hit.
    """
    sized, hits = _find_benchmark_hits(docs, benchmark, window_words)
    return (
        lookup(sized, hits.drop("n_words"), "key", "left")
        .select(
            "key.doc_id",
            "n_words",
            zeroifnull("n_hit").alias("n_hit"),
            coalesce("item_ids", array()).alias("item_ids"),
            coalesce("spans", array()).alias("spans"),
        )
        .withColumn("contaminated", _is_contaminated(min_hit_percent))
    )


def remove_contaminated_documents(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    min_hit_percent: int = MIN_HIT_PERCENT,
) -> DataFrame:
    """The documents that are not contaminated."""
    _, hits = _find_benchmark_hits(docs, benchmark, window_words)
    return exclude_documents(docs, hits.filter(_is_contaminated(min_hit_percent)))


def remove_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """All documents, each hit word cut from the text with the marks and spaces that follow it."""
    keyed = docs.select(document_key(docs).alias("key"), struct("*").alias("row"))
    _, hits = _find_benchmark_hits(docs, benchmark, window_words)
    text = col("row.text")
    shortened = when(isnull("spans"), text).otherwise(
        _remove_word_spans(text, col("spans"))
    )
    return (
        lookup(keyed, hits.select("key", "spans"), "key", "left")
        .select(col("row").withField("text", shortened).alias("row"))
        .select("row.*")
    )


def extract_benchmark_windows(
    benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Each distinct ``window``, an array of normalised words, of each ``item_id``."""
    last_start = greatest(size("words") - window_words + 1, lit(1))
    return (
        benchmark.select(
            col("item_id").cast("string"), _normalized_words().alias("words")
        )
        .filter("size(words) > 0")
        .withColumn("first", explode(sequence(lit(1), last_start)))
        .select("item_id", F.slice("words", "first", window_words).alias("window"))
        .distinct()
    )


def _find_benchmark_hits(
    docs: DataFrame, benchmark: DataFrame, window_words: int
) -> tuple[DataFrame, DataFrame]:
    """The ``key`` and ``n_words`` of every document row, and the hits of each key that has any."""
    windows = materialize(extract_benchmark_windows(benchmark, window_words))
    n_bytes, shortest = windows.agg(
        F.sum(octet_length(concat_ws(" ", "item_id", "window")) + _ROW_BYTES),
        F.min(size("window")),
    ).first()
    n_parts = math.ceil((n_bytes or 1) / MAX_BROADCAST_BYTES)
    opening_words = min(shortest or 1, _PREFIX_WORDS)
    part_of_window = pmod(xxhash64("window", "item_id"), lit(n_parts))
    scans = [
        materialize(
            _find_window_occurrences(
                docs, windows.filter(part_of_window == part), opening_words
            )
        )
        for part in range(n_parts)
    ]
    sized = scans[0].filter("width IS NULL").select("key", "n_words")
    return sized, _aggregate_hits_by_document(
        union_all(scans).filter("width IS NOT NULL")
    )


def _aggregate_hits_by_document(occurrences: DataFrame) -> DataFrame:
    span = struct("start", expr("start + width").alias("end"))
    return (
        occurrences.groupBy("key", "n_words")
        .agg(
            sort_array(collect_set(span)).alias("spans"),
            sort_array(collect_set("item_id")).alias("item_ids"),
        )
        .withColumn("n_hit", covered_length(col("spans")))
    )


def _find_window_occurrences(
    docs: DataFrame, windows: DataFrame, opening_words: int
) -> DataFrame:
    """A row for each occurrence of a window, and one without a ``width`` for the end of each text.

    This is one generated loop over each document's words, which are not copied between its steps.
    """
    openings = windows.select(
        xxhash64(F.slice("window", 1, opening_words)).alias("opening"),
        size("window").alias("width"),
    ).distinct()
    hashed = windows.select(
        xxhash64("window").alias("hash"),
        concat_ws(" ", "window").alias("wording"),
        "item_id",
    )
    here = F.slice("words", col("start") + 1, "width")
    opening_here = F.slice("words", col("start") + 1, opening_words)
    opens = (xxhash64(opening_here) == col("opening")) & expr(
        "start + width <= size(words)"
    )
    occurs = (xxhash64(here) == col("hash")) & (concat_ws(" ", here) == col("wording"))
    at_end = col("start") == size("words")
    return (
        docs.select(document_key(docs).alias("key"), _normalized_words().alias("words"))
        # Without "outer", the planner adds a test for emptiness that splits each text again.
        .withColumn("start", explode_outer(sequence(lit(0), size("words"))))
        .join(broadcast(openings), opens, "left")
        .filter(isnotnull("opening") | at_end)
        .join(broadcast(hashed), occurs, "left")
        .filter(isnotnull("hash") | at_end)
        .select("key", _count_words().alias("n_words"), "start", "width", "item_id")
    )


def _normalized_words() -> Column:
    return extract_matches(ascii_lower("text"), WORD_PATTERN)


def _count_words() -> Column:
    return size("words").cast("long")


def _is_contaminated(min_hit_percent: int) -> Column:
    return (col("n_hit") > 0) & (100 * col("n_hit") >= min_hit_percent * col("n_words"))


def _remove_word_spans(text: Column, spans: Column) -> Column:
    hit = flatten(
        transform(spans, lambda span: sequence(span["start"], span["end"] - 1))
    )

    def unhit(pieces: Column) -> Column:
        positions = array_except(sequence(lit(0), size(pieces) - 1), hit)
        return transform(positions, lambda position: pieces[position])

    return concat_ws(
        "",
        regexp_extract(text, f"^{SEPARATOR_PATTERN}*", 0),
        let(extract_matches(text, f"{WORD_PATTERN}{SEPARATOR_PATTERN}*"), unhit),
    )
