"""Dictionary encoding of low-cardinality string columns for cheaper shuffles and sorts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, col, lit, try_element_at

# Limit the dictionary size: it is embedded in the query plan and searched for every row.
MAX_LABELS = 256


def encode_labels(df: DataFrame, col_name: str) -> tuple[DataFrame, Column]:
    """Encode a string column as integers and return the DataFrame and a decoding expression.

    Labels are collected eagerly, so ``df`` must be deterministic. Nulls are preserved. A column
    with more than :data:`MAX_LABELS` distinct values is left unchanged.
    """
    # Cast to binary so that even invalid UTF-8 round-trips through Python unchanged.
    label_bytes = col(col_name).cast("binary")
    label_rows = df.select(label_bytes).dropna().distinct().take(MAX_LABELS + 1)
    if not 0 < len(label_rows) <= MAX_LABELS:
        return df, col(col_name)
    labels = lit(sorted(label for (label,) in label_rows))
    encoded_df = df.withColumn(
        col_name, array_position(labels, label_bytes).cast("int")
    )
    # Spark treats a plain element_at on these labels as non-nullable, even for a null index.
    decoded_col = try_element_at(labels, col(col_name)).cast(
        df.schema[col_name].dataType
    )
    return encoded_df, decoded_col.alias(col_name)
