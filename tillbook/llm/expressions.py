"""Column expressions for document text."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    greatest,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    struct,
    transform,
    translate,
    when,
)

# Matches a token delimited by ASCII whitespace.
WHITESPACE_TOKEN_PATTERN = r"[^\x20\x09-\x0D]+"
# Listed individually: Java regex uses a lookup table for single characters but tests ranges in turn.
_SEPARATORS = "".join(
    rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)
# Matches a run of ASCII alphanumeric and non-ASCII characters.
WORD_PATTERN = f"[^{_SEPARATORS}]+"
SEPARATOR_PATTERN = f"[{_SEPARATORS}]"


def null_to_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def extract_matches(text: Column | str, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches of a pattern, or an empty array for null text."""
    return regexp_extract_all(null_to_empty(text), lit(pattern), 0)


def ascii_lower(text: Column | str) -> Column:
    """Lowercase only A-Z, so the result is independent of locale and Unicode version."""
    translated = translate(text, ascii_uppercase, ascii_lowercase)
    # Fast path: on ASCII text, lower() is equivalent and avoids a per-character lookup.
    return when(length(text) == octet_length(text), lower(text)).otherwise(translated)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and use it in ``body``.

    An ordinary column may be inlined into a higher-order function's lambda, where it would be
    recomputed for every array element.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def covered_length(spans: Column) -> Column:
    """Count the distinct positions covered by sorted, half-open ``[start, end)`` spans."""

    def merge_span(acc: Column, span: Column) -> Column:
        max_end = greatest(acc["reach"], span["end"])
        added_length = max_end - greatest(acc["reach"], span["start"])
        return struct(
            max_end.alias("reach"), (acc["total"] + added_length).alias("total")
        )

    initial = struct(lit(0).alias("reach"), lit(0).alias("total"))
    return aggregate(spans, initial, merge_span)["total"].cast("long")
