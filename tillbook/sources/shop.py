"""A snapshot of the shop database: customers, products, orders and order items."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.cells import quoted
from tillbook.plans.layout import cluster_by_range
from tillbook.schema import (
    CUSTOMERS,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    TABLES,
    Field,
    TableSpec,
)
from tillbook.sources.files import Folder
from tillbook.sources.store import TableStore
from tillbook.sources.tables import load_table


class Shop(TableStore):
    """The shop's tables at ``location``, which is a database directory or a plain export.

    A table that no job has written yet is read from the export in ``export_dir``, which defaults
    to ``location``. The export is never modified: each table is copied on first write.
    """

    def __init__(
        self, spark: SparkSession, location: str, export_dir: str | None = None
    ):
        super().__init__(spark, location)
        self._export_dir = export_dir or location

    @classmethod
    def open(cls, spark: SparkSession, source: "str | Shop") -> "Shop":
        """Open the latest snapshot at a path, or return an already open snapshot unchanged."""
        return source if isinstance(source, cls) else cls(spark, source)

    @property
    def customers(self) -> DataFrame:
        return self.read(CUSTOMERS.name)

    @property
    def products(self) -> DataFrame:
        return self.read(PRODUCTS.name)

    @property
    def orders(self) -> DataFrame:
        return self.read(ORDERS.name)

    @property
    def order_items(self) -> DataFrame:
        return self.read(ORDER_ITEMS.name)

    @property
    def tables(self) -> dict[str, DataFrame]:
        return {name: self.read(name) for name in TABLES}

    def read(self, name: str) -> DataFrame:
        if name in TABLES and name not in self.names:
            return load_table(self.spark, self._export_dir, TABLES[name].export_name)
        return super().read(name)

    def with_archive(self, spec: TableSpec) -> DataFrame:
        """Return the table's active and archived rows. New rows must not reuse their keys."""
        active_df = self.read(spec.name)
        if spec.archive_name not in self.names:
            return active_df
        return active_df.union(self.read(spec.archive_name).select(spec.columns))

    def parents_of(self, spec: TableSpec) -> dict[str, DataFrame]:
        """Map each foreign key column of ``spec`` to the table it references."""
        return {column: self.read(parent) for column, parent in spec.parents.items()}

    def rewrite(self, spec: TableSpec, df: DataFrame) -> None:
        """Overwrite the table with ``df``, sorted by its clustering keys if it has any."""
        df = df.selectExpr(spec.columns)
        if spec.cluster_by:
            df = cluster_by_range(df, *spec.cluster_by, spec.key)
        self.replace(spec.name, df)

    def insert(self, spec: TableSpec, df: DataFrame) -> None:
        """Append validated rows matching the schema, sorting new files by the clustering keys."""
        df = df.selectExpr(spec.columns)
        if spec.cluster_by:
            df = df.sortWithinPartitions(*spec.cluster_by)
        if spec.name not in self.names:
            df = self.read(spec.name).union(df)
        self.append(spec.name, df)

    def register(self, database: str) -> None:
        """Register the current tables in Spark's catalog as ``<database>.customers`` and so on.

        A catalog table points to a single directory, so tables with appended data are compacted
        first. Register again to expose later commits.
        """
        specs_to_rewrite = [
            spec
            for spec in TABLES.values()
            if spec.name not in self.names or len(self.folders(spec.name)) > 1
        ]
        for spec in specs_to_rewrite:
            self.rewrite(spec, self.read(spec.name))
        if specs_to_rewrite:
            self.commit()

        db_location = self._sql_location(f"{self.location}/_catalog")
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quoted(database)} LOCATION {db_location}"
        )
        for spec in TABLES.values():
            table = f"{quoted(database)}.{spec.name}"
            table_location = self._sql_location(self.folders(spec.name)[0])
            if self.spark.catalog.tableExists(table):
                self.spark.sql(f"ALTER TABLE {table} SET LOCATION {table_location}")
            else:
                columns = ", ".join(_column_definition(field) for field in spec.fields)
                self.spark.sql(
                    f"CREATE TABLE {table} ({columns}) USING parquet LOCATION {table_location}"
                )

    def _sql_location(self, path: str) -> str:
        """Return the absolute path as a SQL string literal.

        The catalog would resolve a relative path against its warehouse directory.
        """
        absolute_path = Folder(self.spark, path).absolute
        return "'" + absolute_path.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _column_definition(field: Field) -> str:
    if field.max_length:
        return f"{field.name} varchar({field.max_length})"
    return f"{field.name} {field.data_type.simpleString()}"
