"""Schemas for the shop's four tables: columns, constraints and clustering keys.

Parquet enforces no constraints, so they are declared here once and every check, load and
insert derives its rules from these declarations.
"""

from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

# Valid order statuses.
PENDING = "Pending"
SHIPPED = "Shipped"
DELIVERED = "Delivered"
CANCELLED = "Cancelled"
ORDER_STATUSES = (PENDING, SHIPPED, DELIVERED, CANCELLED)


@dataclass(frozen=True)
class Field:
    """A column definition and its constraints.

    Attributes:
        max_length: Maximum string length in characters (code points).
        default: Value used when an insert omits the column.
        check: SQL predicate that must not evaluate to false; null passes.
        unique: Whether values must be unique after lowercasing.
        parent: Table referenced by this foreign key. Its primary key has the same column name.
    """

    name: str
    data_type: DataType
    required: bool = True
    max_length: int | None = None
    default: bool | int | str | None = None
    check: str | None = None
    unique: bool = False
    parent: str | None = None


@dataclass(frozen=True)
class TableSpec:
    """A table definition. Its first field is the primary key.

    Attributes:
        cluster_by: Columns that lookups filter on; the table's files are sorted by them.
    """

    name: str
    fields: tuple[Field, ...]
    cluster_by: tuple[str, ...] = ()

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(field.name, field.data_type) for field in self.fields]
        )

    @property
    def parents(self) -> dict[str, str]:
        """The parent table of each foreign key column."""
        return {field.name: field.parent for field in self.fields if field.parent}

    @property
    def export_name(self) -> str:
        """Name of the input dataset containing an export of the table."""
        return f"shop_{self.name}"

    @property
    def archive_name(self) -> str:
        return f"archived_{self.name}"

    @property
    def incoming_name(self) -> str:
        """Name of the input dataset containing unvalidated rows to insert."""
        return f"incoming_{self.name}"


CUSTOMERS = TableSpec(
    "customers",
    (
        Field("customer_id", LongType()),
        Field("first_name", StringType(), max_length=50),
        Field("last_name", StringType(), max_length=50),
        Field("email", StringType(), max_length=100, unique=True),
        Field("city", StringType(), max_length=50),
        Field("state", StringType(), max_length=50),
        Field("join_date", DateType()),
        Field("is_premium", BooleanType(), required=False, default=False),
    ),
    cluster_by=("state", "city"),
)

PRODUCTS = TableSpec(
    "products",
    (
        Field("product_id", LongType()),
        Field("product_name", StringType(), max_length=100),
        Field("category", StringType(), max_length=50),
        Field("brand", StringType(), max_length=50),
        Field("unit_price", DecimalType(10, 2), check="unit_price > 0"),
        Field("stock_qty", IntegerType(), default=0, check="stock_qty >= 0"),
    ),
    cluster_by=("category",),
)

ORDERS = TableSpec(
    "orders",
    (
        Field("order_id", LongType()),
        Field("customer_id", LongType(), parent="customers"),
        Field("order_date", DateType()),
        Field(
            "status",
            StringType(),
            max_length=20,
            default=PENDING,
            check=f"status IN {ORDER_STATUSES}",
        ),
        Field("total_amount", DecimalType(12, 2), check="total_amount >= 0"),
    ),
    cluster_by=("status", "order_date"),
)

ORDER_ITEMS = TableSpec(
    "order_items",
    (
        Field("item_id", LongType()),
        Field("order_id", LongType(), parent="orders"),
        Field("product_id", LongType(), parent="products"),
        Field("quantity", IntegerType(), check="quantity > 0"),
        Field("unit_price", DecimalType(10, 2), check="unit_price > 0"),
        Field(
            "discount_pct",
            DecimalType(5, 2),
            required=False,
            default=0,
            check="discount_pct BETWEEN 0 AND 100",
        ),
    ),
)

# Listed in load order: parent tables must be loaded before their children.
TABLES = {spec.name: spec for spec in (CUSTOMERS, PRODUCTS, ORDERS, ORDER_ITEMS)}
