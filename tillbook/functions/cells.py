"""Missing-value detection and price, date and number parsing for raw text columns."""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, regexp_extract, translate, when
from pyspark.sql.types import DoubleType, FloatType, StringType, StructField

# Null markers written by spreadsheets and data tools. Matching is case- and whitespace-sensitive.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# \A and \z are used because $ would also match before a final line break.
_PRICE = r"\A(?:\$|₹|Rs\.)?(-?(?:[0-9]+|[0-9]*\.[0-9]+))\z"
_ISO_DATE = r"\A[1-9][0-9]{3}-[0-9]{2}-[0-9]{2}\z"
_UNSIGNED_NUMBER = r"\A[0-9]+(?:\.[0-9]+)?\z"


def quoted(name: str) -> str:
    """Quote a column name so that CSV headers with dots or spaces resolve."""
    return "`" + name.replace("`", "``") + "`"


def is_missing(*fields: StructField) -> Column:
    """Check whether any field is null, NaN or a missing-value token. Never returns null."""
    conditions = []
    for field in fields:
        quoted_name = quoted(field.name)
        conditions.append(f"{quoted_name} IS NULL")
        if isinstance(field.dataType, StringType):
            conditions.append(f"{quoted_name} IN {MISSING_TOKENS}")
        elif isinstance(field.dataType, FloatType | DoubleType):
            conditions.append(f"isnan({quoted_name})")
    return expr(" OR ".join(conditions) or "false")


def null_if_missing(field: StructField) -> Column:
    """Replace NaN and missing-value tokens with null."""
    return when(~is_missing(field), col(quoted(field.name)))


def parse_price(text: Column | str) -> Column:
    """Parse a price such as ``Rs. 1,299.5`` as decimal(10,2), returning null if invalid.

    Spaces, commas and one leading currency symbol are ignored. Half cents round away from zero.
    """
    cleaned = translate(text, " ,", "")
    return regexp_extract(cleaned, _PRICE, 1).try_cast("decimal(10,2)")


def valid_date_sql(text_expr: str) -> str:
    """Build SQL to parse a strict ``YYYY-MM-DD`` date (year >= 1000), yielding null if invalid."""
    return f"IF({text_expr} RLIKE r'{_ISO_DATE}', try_cast({text_expr} AS date), NULL)"


def parse_date(name: str) -> Column:
    """Parse a string column as a date using :func:`valid_date_sql`."""
    return expr(valid_date_sql(quoted(name)))


def parse_number(text: Column) -> Column:
    """Parse an unsigned number, such as a rating, as a double, returning null if invalid."""
    return when(text.rlike(_UNSIGNED_NUMBER), text.try_cast("double"))
