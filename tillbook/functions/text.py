"""Text normalization for matching and comparison."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_remove,
    coalesce,
    col,
    collect_list,
    lit,
    lower,
    reflect,
    regexp_replace,
    sha2,
    sort_array,
    split,
    struct,
    to_json,
    trim,
    unhex,
    when,
)

# Spark has no Unicode normalization function, but it ships this ICU class for its collations.
_NORMALIZER = "com.ibm.icu.text.Normalizer"
_COMBINING_MARKS = r"[\u0300-\u036f]"


def fold_case_and_accents(text: Column) -> Column:
    """Lowercase text and strip accents, in any Unicode normalization form. Spaces are preserved.

    The ICU call does not support codegen, so apply this to distinct values rather than every row.
    """
    decomposed = reflect(
        lit(_NORMALIZER), lit("decompose"), coalesce(text, lit("")), lit(False)
    )
    return when(
        text.isNotNull(), lower(regexp_replace(decomposed, _COMBINING_MARKS, ""))
    )


def equals(df: DataFrame, column: str, value: str, ignore_case: bool = False) -> Column:
    """Check whether a column of ``df`` equals ``value``, optionally ignoring case and accents.

    With ``ignore_case``, a subquery first finds the matching distinct values, which avoids
    normalizing or shuffling every row.
    """
    if not ignore_case:
        return col(column) == value
    matches = (
        df.select(column)
        .distinct()
        .filter(fold_case_and_accents(col(column)) == fold_case_and_accents(lit(value)))
    )
    return array_contains(matches.agg(collect_list(column)).scalar(), col(column))


def lower_trim(text: Column | str) -> Column:
    """Lowercase text and trim surrounding spaces. Accents are preserved."""
    return lower(trim(text))


def word_set(text: Column | str) -> Column:
    """Split text on spaces into a sorted array of distinct lowercase words."""
    return sort_array(array_distinct(array_remove(split(lower(text), " "), "")))


def digest(*columns: Column | str) -> Column:
    """Return a 32-byte SHA-256 hash of the columns, to compare or track records of any length."""
    return unhex(sha2(to_json(struct(*columns)), 256))


def normalize_email(email: Column | str) -> Column:
    """Lowercase and trim an email address, and remove its ``+tag``."""
    return regexp_replace(lower_trim(email), r"\A([^+@]*)\+[^@]*@", "$1@")
