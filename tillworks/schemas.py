"""Raw source schemas and serving table definitions."""

from dataclasses import dataclass, replace

RAW_ORDER_SCHEMA = (
    "id BIGINT, customer_id BIGINT, credit_card STRING, order_date STRING, delivery_date STRING, "
    "product STRUCT<product_id: BIGINT, quantity: BIGINT>"
)
RAW_ORDER_COLUMNS = (
    "id",
    "customer_id",
    "credit_card",
    "order_date",
    "delivery_date",
    "product",
)
FLAT_ORDER_COLUMNS = (*RAW_ORDER_COLUMNS[:-1], "product_id", "quantity_product")
RAW_PRODUCT_COLUMNS = ("id", "category", "sub_category", "product", "price")
OPTIONAL_PRODUCT_COLUMNS = ("stock_quantity", "description")

# The load timestamp column is named differently in staged files and declared tables.
STAGED_AT = "current_timestamp"
LOAD_DATE = "load_date"


@dataclass(frozen=True)
class ColumnSpec:
    """A column definition and its constraints.

    `default` is the SQL expression used when a batch omits the column. An invalid value causes its row to be
    rejected, unless the column is `lenient`, in which case the value is loaded as null.
    """

    name: str
    type: str = "string"
    max_length: int | None = None
    required: bool = False
    default: str | None = None
    lenient: bool = False

    def ddl(self) -> str:
        sql_type = f"varchar({self.max_length})" if self.max_length else self.type
        return f"`{self.name}` {sql_type}" + (
            f" DEFAULT {self.default}" if self.default else ""
        )


@dataclass(frozen=True)
class TableSpec:
    """A table definition.

    Parquet tables do not enforce primary key or NOT NULL constraints; `tillworks.operators.constraints` does.
    """

    name: str
    columns: tuple[ColumnSpec, ...]
    key: str | None = "id"

    @property
    def column_names(self) -> list[str]:
        return [column.name for column in self.columns]

    def ddl(self) -> str:
        return ", ".join(column.ddl() for column in self.columns)

    def without_length_limits(self) -> "TableSpec":
        return replace(
            self,
            columns=tuple(replace(column, max_length=None) for column in self.columns),
        )


# Columns, types, length limits and defaults of the three serving tables.
CUSTOMERS = TableSpec(
    "customers",
    (
        ColumnSpec("id", "bigint", required=True),
        ColumnSpec("first_name", max_length=255),
        ColumnSpec("last_name", max_length=255),
        ColumnSpec("email", max_length=255),
        ColumnSpec("gender", max_length=50),
        ColumnSpec("phone", max_length=50),
        ColumnSpec("country", max_length=100),
        ColumnSpec("city", max_length=100),
        ColumnSpec("birthday", "date"),
        ColumnSpec("company", max_length=100),
        ColumnSpec("department_comp", max_length=100),
        ColumnSpec("job", max_length=100),
        ColumnSpec(LOAD_DATE, "timestamp"),
    ),
)
PRODUCTS = TableSpec(
    "products",
    (
        ColumnSpec("id", "bigint", required=True),
        ColumnSpec("name", max_length=255, required=True),
        ColumnSpec("category", max_length=100),
        ColumnSpec("price", "decimal(10,2)", required=True),
        ColumnSpec("stock_quantity", "int", default="0"),
        ColumnSpec("description"),
        ColumnSpec(LOAD_DATE, "timestamp", default="current_timestamp()"),
    ),
)
ORDERS = TableSpec(
    "orders",
    (
        ColumnSpec("id", "bigint", required=True),
        ColumnSpec("customer_id", "bigint", required=True),
        ColumnSpec("credit_card", max_length=20),
        ColumnSpec("order_date", "date", required=True),
        ColumnSpec("delivery_date", "date", lenient=True),
        ColumnSpec("cash_or_card", max_length=4, required=True),
        ColumnSpec("is_delivered", "int", required=True),
        ColumnSpec("product_id", "bigint", required=True),
        ColumnSpec("quantity_product", "int", required=True),
        ColumnSpec(LOAD_DATE, "timestamp", default="current_timestamp()"),
    ),
)

CUSTOMER_COLUMNS = tuple(name for name in CUSTOMERS.column_names if name != LOAD_DATE)
CUSTOMER_ATTRIBUTES = CUSTOMER_COLUMNS[1:]

# The warehouse table stores every customer attribute as an unbounded string and has no primary key.
SOURCE_CUSTOMERS = TableSpec(
    "source_customers",
    (ColumnSpec("id", "bigint"), *(ColumnSpec(name) for name in CUSTOMER_ATTRIBUTES)),
    key=None,
)

# Schemas for the tables that can be read as streams, which need a schema before the first file arrives.
_CHANGE_METADATA_SCHEMA = "update_id BIGINT, changed_at TIMESTAMP, change_type STRING"
FEED_SCHEMAS = {
    "raw_orders": f"{RAW_ORDER_SCHEMA}, landed_at TIMESTAMP",
    "order_updates": f"{_CHANGE_METADATA_SCHEMA}, {RAW_ORDER_SCHEMA}",
    "customer_updates": f"{_CHANGE_METADATA_SCHEMA}, {SOURCE_CUSTOMERS.ddl()}",
}
