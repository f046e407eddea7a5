"""Read and write CSV files with a header row."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    explode_outer,
    expr,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    substring,
    transform,
    when,
)
from pyspark.sql.types import StructType

from tillbook.functions.cells import quoted
from tillbook.operators.cleaning import replace_missing_with_null
from tillbook.operators.profiling import with_inferred_types
from tillbook.operators.relational import empty_dataframe, union_all
from tillbook.plans.lineage import materialize
from tillbook.plans.skew import lookup

# Spark's defaults trim whitespace, escape with a backslash and end a record at any line break.
# Unless charToEscapeQuoteEscaping is also set, the reader drops NULs from fields containing a quote.
_STANDARD_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "multiLine": True,
}
LOSSLESS_CSV_OPTIONS = {
    **_STANDARD_CSV_OPTIONS,
    "lineSep": "\n",
    "quoteAll": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Schema for CSV records with arbitrary columns. ``header`` holds the fields of the file's first
# record, and ``header_text`` the raw text through the end of that record. A header-only file yields
# one row with null ``fields``. ``raw_text`` is kept when the field count differs from the header's.
RECORD_SCHEMA = (
    "file_id bigint, file_name string, header_text string, header array<string>, "
    "fields array<string>, raw_text string"
)

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD = r'(?:"(?:[^"]++|"")*+")?+(?:[^,\r\n]++|\r(?!\n))*+'
_NEXT_FIELD = rf"\G,({_FIELD})"
_RECORD = rf"{_FIELD}(?:,{_FIELD})*+"
_NEXT_RECORD = rf"\G({_RECORD})(?:\r?\n|\z)"
_FIRST_RECORD = rf"\A\ufeff?((?:\r?\n)*+({_RECORD}))(?:\r?\n|\z)"


def read_csv(
    spark: SparkSession, path: str, schema: str | None = None, multiline: bool = True
) -> DataFrame:
    """Read CSV files of any size with the same header, converting missing-value tokens to null.

    Args:
        schema: DDL for the columns to read, such as ``sku string, rating double``. Values that
            cannot be cast become null. If omitted, an extra pass infers all column types.
        multiline: Whether quoted fields may contain line breaks. If false, Spark can split a large
            file across tasks.
    """
    raw_df = replace_missing_with_null(
        spark.read.csv(path, **{**_STANDARD_CSV_OPTIONS, "multiLine": multiline})
    )
    if schema is None:
        return with_inferred_types(raw_df)
    fields = StructType.fromDDL(schema)
    return raw_df.select(
        [col(quoted(field.name)).try_cast(field.dataType) for field in fields]
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV with headers to a new directory, preserving quotes, line breaks and whitespace."""
    df.write.options(**LOSSLESS_CSV_OPTIONS).csv(path)


def read_folder(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read a directory's ``*.csv`` files into :data:`RECORD_SCHEMA` rows using Spark's reader.

    Files may be of any size. A first pass finds each file's header. Files are then grouped by
    column count and read with that many columns, so the reader flags records with a different
    field count as corrupt.
    """
    first_record = expr("min_by(struct(fields, raw_text), position) AS first")
    headers = materialize(
        _read_fields(spark, input_dir, 1)
        .groupBy("file_name")
        .agg(first_record)
        .selectExpr(
            "file_name",
            "coalesce(first.raw_text, first.fields[0]) AS header_text",
            "first.fields AS header",
        )
    )
    file_groups = (
        headers.groupBy(size("header")).agg(collect_list("file_name")).collect()
    )
    if not file_groups:
        return empty_dataframe(spark, StructType.fromDDL(RECORD_SCHEMA))
    # Materialize so that the records of one large file can be split across tasks.
    records = materialize(
        union_all(_read_fields(spark, input_dir, *group) for group in file_groups)
    )
    position_bounds = records.groupBy("file_name").agg(
        F.min("position").alias("first"), F.max("position").alias("last")
    )
    return (
        lookup(
            records,
            materialize(headers.join(position_bounds, "file_name")),
            "file_name",
        )
        .filter("position > first OR first = last")
        .selectExpr(
            "xxhash64(file_name) AS file_id",
            "url_decode(replace(file_name, '+', '%2B')) AS file_name",
            "header_text",
            "header",
            "IF(position > first, fields, NULL) AS fields",
            "raw_text",
        )
    )


def split_files(files: DataFrame) -> DataFrame:
    """Parse whole CSV files from a ``content`` column into :data:`RECORD_SCHEMA` rows.

    Spark's reader takes paths, not a column. The task that holds a file only finds its record
    boundaries; the records of a large file are then rebalanced across tasks for parsing.
    """
    content = coalesce("content", lit(""))
    lines = regexp_extract_all(
        regexp_replace(content, _FIRST_RECORD, ""), lit(_NEXT_RECORD)
    )
    return (
        files.select(
            "file_id",
            "file_name",
            regexp_extract(content, _FIRST_RECORD, 1).alias("header_text"),
            _split_record(regexp_extract(content, _FIRST_RECORD, 2)).alias("header"),
            array_remove(lines, "").alias("lines"),
        )
        .withColumn("text", explode_outer("lines"))
        .drop("lines")
        .hint("rebalance")
        .withColumn("fields", _split_record(col("text")))
        .withColumn("raw_text", when(size("fields") != size("header"), col("text")))
        .drop("text")
    )


def to_csv_record(fields: Column | str) -> Column:
    """Serialize an array of fields as one CSV record, quoting every field."""
    quote = lit('"')
    return array_join(
        transform(fields, lambda f: concat(quote, replace(f, quote, lit('""')), quote)),
        ",",
    )


def _read_fields(
    spark: SparkSession,
    input_dir: str,
    num_cols: int,
    file_names: list[str] | None = None,
) -> DataFrame:
    """Read each record's ``fields``, with a ``position`` that increases within each file."""
    field_cols = [f"cell{index}" for index in range(num_cols)]
    df = spark.read.options(**_STANDARD_CSV_OPTIONS, pathGlobFilter="*.csv").csv(
        input_dir,
        ", ".join(f"{name} string" for name in [*field_cols, "irregular"]),
        header=False,
        columnNameOfCorruptRecord="irregular",
        # An auto-detected line separator would also be normalized inside quoted fields.
        lineSep="\n",
    )
    df = df.select("*", "_metadata.file_name")
    if file_names is not None:
        df = df.filter(col("file_name").isin(file_names))
    *leading_fields, last_field = (coalesce(name, lit("")) for name in field_cols)
    parsed_fields = array(*leading_fields, regexp_replace(last_field, r"\r\z", ""))
    raw_text = regexp_replace("irregular", r"\A\ufeff?(?:\r?\n)*+|\r?\n\z", "")
    return (
        df.withColumn("raw_text", raw_text)
        .select(
            "file_name",
            monotonically_increasing_id().alias("position"),
            coalesce(_split_record(col("raw_text")), parsed_fields).alias("fields"),
            "raw_text",
            expr("cell0 <=> '\\r' AND coalesce(raw_text, '') = '' AS is_blank_line"),
        )
        .filter("NOT is_blank_line")
        .drop("is_blank_line")
    )


def _split_record(text: Column) -> Column:
    raw_fields = regexp_extract_all(concat(lit(","), text), lit(_NEXT_FIELD))
    unquoted = transform(raw_fields, _unquote)
    return when(text.contains('"'), unquoted).otherwise(split(text, ","))


def _unquote(field: Column) -> Column:
    unescaped = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(field.like('"%"'), unescaped).otherwise(field)
