"""Test helpers for building input tables and comparing results."""

import math
import re
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillbook.sources.tables import INPUT_SCHEMAS


def arrow_table(schema, rows):
    """Build an Arrow table from dicts or tuples in column order. Omitted columns are null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_df(spark, schema, rows):
    return spark.createDataFrame(arrow_table(schema, rows), schema)


def write_tables(data_dir, **tables):
    """Write all input tables to a directory and return its path. Omitted tables are empty."""
    for name in INPUT_SCHEMAS:
        add_file(data_dir, name, tables.get(name, []))
    return str(data_dir)


def add_file(data_dir, name, rows):
    """Atomically add a Parquet part file to an input table."""
    table_dir = Path(data_dir) / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    target_path = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    # Write to a hidden file and rename it so a running stream never reads a partial file.
    temp_path = table_dir / f".{target_path.name}"
    pq.write_table(arrow_table(INPUT_SCHEMAS[name], rows), temp_path)
    temp_path.rename(target_path)


def read_records(data_dir, name):
    """Read an input table as a list of dicts without using Spark."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_sql(data_dir, sql):
    """Run a DuckDB query against the input tables and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS:
            if name in sql:
                connection.register(name, pq.read_table(f"{data_dir}/{name}.parquet"))
        return connection.sql(sql).to_arrow_table()


def to_sorted_rows(result):
    """Convert a DataFrame, Arrow table or list of rows to sorted tuples, with nulls last."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns))
    return sorted(
        map(tuple, result), key=lambda row: [(value is None, value) for value in row]
    )


def assert_same_rows(actual, expected):
    """Assert that the rows are equal as multisets, within floating-point tolerance."""
    actual = to_sorted_rows(actual)
    expected = to_sorted_rows(expected)
    for row, expected_row in zip(actual, expected):
        matches = len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        )
        assert matches, f"found {row} where {expected_row} was expected"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, not {len(expected)}"


def get_final_plan(df):
    """Execute the DataFrame and return the final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def get_shuffle_columns(df):
    """Return the first partition key and input column names of each planned hash shuffle."""
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    shuffles = re.findall(
        r"\) Exchange\nInput (.*)\nArguments: hashpartitioning\((\w+)", plan
    )
    return [(key, re.findall(r"(\w+)#", columns)) for columns, key in shuffles]


def _values_match(found, wanted):
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return found == wanted
