"""File layout optimization for data skipping."""

from pyspark.sql import DataFrame


def cluster_by_range(df: DataFrame, *columns: str) -> DataFrame:
    """Range-partition and sort rows so that each output file covers a narrow range of ``columns``.

    Parquet stores min/max statistics per row group and page, so filters on these columns can skip
    data. End the list with a unique column so that a skewed value is split across files.
    """
    return df.repartitionByRange(*columns).sortWithinPartitions(*columns)
