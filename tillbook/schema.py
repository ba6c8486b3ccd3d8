"""The shop's data model: tables, columns and constraints.

Parquet enforces none of these constraints. Validation, loading, intake and deletes all read them
from this module, so each constraint is defined in one place.
"""

from dataclasses import dataclass
from enum import Enum, auto

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Allowed values of the enum columns, in their declared sort order.
ORDER_STATUSES = ("pending", "paid", "shipped", "delivered", "cancelled")
PAYMENT_STATUSES = ("pending", "succeeded", "failed", "refunded")
PAYMENT_METHODS = ("credit_card", "debit_card", "bank_transfer", "cash")
MOVEMENT_KINDS = ("in", "out")

# An order in one of these statuses must have been paid for.
SETTLED_STATUSES = ("paid", "shipped", "delivered")

ID = LongType()
INT = IntegerType()
TEXT = StringType()
MONEY = DecimalType(10, 2)
TIMESTAMP = TimestampType()


class Default(Enum):
    """Column defaults that are computed at runtime."""

    INSERTION_TIME = auto()


class OnDelete(Enum):
    """The referential action applied to a child row when its parent row is deleted."""

    RESTRICT = auto()
    CASCADE = auto()
    SET_NULL = auto()


@dataclass(frozen=True)
class Field:
    """A column and its constraints. Bounds are inclusive and lengths are in code points."""

    name: str
    type: DataType
    required: bool = True
    default: object = None
    max_length: int | None = None
    minimum: int | None = None
    maximum: int | None = None
    domain: tuple[str, ...] = ()
    references: str | None = None
    on_delete: OnDelete | None = None


@dataclass(frozen=True)
class UniqueKey:
    """A unique constraint on one or more columns."""

    name: str
    columns: tuple[str, ...]


@dataclass(frozen=True)
class Table:
    """A table definition. The first field is its key: ``id`` in stored tables, ``seq`` in feeds."""

    name: str
    fields: tuple[Field, ...]
    unique: UniqueKey | None = None

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def value_fields(self) -> tuple[Field, ...]:
        """All fields except the row identifier."""
        return self.fields[1:]

    @property
    def foreign_keys(self) -> list[Field]:
        return [field for field in self.fields if field.references]

    @property
    def schema(self) -> StructType:
        """The read schema. All fields are nullable so validation can detect NOT NULL violations."""
        return StructType(
            [StructField(field.name, field.type) for field in self.fields]
        )

    def field(self, name: str) -> Field:
        return self.fields[self.columns.index(name)]


def _stored_table(name: str, *fields: Field, unique: UniqueKey | None = None) -> Table:
    return Table(name, (Field("id", ID), *fields), unique)


def _feed_table(name: str, *fields: Field) -> Table:
    return Table(name, (Field("seq", ID), *fields))


def _foreign_key(name: str, parent: str, on_delete: OnDelete) -> Field:
    required = on_delete is not OnDelete.SET_NULL
    return Field(name, ID, required=required, references=parent, on_delete=on_delete)


def _timestamp_field(name: str) -> Field:
    return Field(name, TIMESTAMP, default=Default.INSERTION_TIME)


CATEGORIES = _stored_table(
    "categories",
    Field("name", TEXT, max_length=100),
    _foreign_key("parent_id", "categories", OnDelete.SET_NULL),
    _timestamp_field("created_at"),
)
PRODUCTS = _stored_table(
    "products",
    Field("sku", TEXT, max_length=50),
    Field("name", TEXT, max_length=200),
    _foreign_key("category_id", "categories", OnDelete.RESTRICT),
    Field("price", MONEY, minimum=0),
    Field("cost", MONEY, minimum=0),
    Field("stock", INT, minimum=0, default=0),
    Field("active", BooleanType(), default=True),
    _timestamp_field("created_at"),
    unique=UniqueKey("sku", ("sku",)),
)
CUSTOMERS = _stored_table(
    "customers",
    Field("email", TEXT, max_length=150),
    Field("name", TEXT, max_length=150),
    Field("country", TEXT, max_length=60, required=False),
    _timestamp_field("registered_at"),
    unique=UniqueKey("email", ("email",)),
)
SALES_ORDERS = _stored_table(
    "sales_orders",
    _foreign_key("customer_id", "customers", OnDelete.RESTRICT),
    Field("status", TEXT, domain=ORDER_STATUSES, default="pending"),
    Field("total", MONEY, minimum=0, default=0),
    _timestamp_field("ordered_at"),
)
ORDER_LINES = _stored_table(
    "order_lines",
    _foreign_key("order_id", "sales_orders", OnDelete.CASCADE),
    _foreign_key("product_id", "products", OnDelete.RESTRICT),
    Field("quantity", INT, minimum=1),
    Field("unit_price", MONEY, minimum=0),
)
PAYMENTS = _stored_table(
    "payments",
    _foreign_key("order_id", "sales_orders", OnDelete.CASCADE),
    Field("amount", MONEY, minimum=0),
    Field("method", TEXT, domain=PAYMENT_METHODS),
    Field("status", TEXT, domain=PAYMENT_STATUSES, default="pending"),
    _timestamp_field("paid_at"),
)
STOCK_MOVEMENTS = _stored_table(
    "stock_movements",
    _foreign_key("product_id", "products", OnDelete.RESTRICT),
    Field("kind", TEXT, domain=MOVEMENT_KINDS),
    Field("quantity", INT, minimum=1),
    Field("reason", TEXT, max_length=200, required=False),
    _foreign_key("order_id", "sales_orders", OnDelete.SET_NULL),
    _timestamp_field("moved_at"),
)
REVIEWS = _stored_table(
    "reviews",
    _foreign_key("product_id", "products", OnDelete.CASCADE),
    _foreign_key("customer_id", "customers", OnDelete.CASCADE),
    Field("rating", ShortType(), minimum=1, maximum=5),
    Field("comment", TEXT, required=False),
    _timestamp_field("reviewed_at"),
    unique=UniqueKey("product_customer", ("product_id", "customer_id")),
)
ORDER_AUDIT = _stored_table(
    "order_audit",
    _foreign_key("order_id", "sales_orders", OnDelete.CASCADE),
    Field("old_status", TEXT, domain=ORDER_STATUSES, required=False),
    Field("new_status", TEXT, domain=ORDER_STATUSES),
    _timestamp_field("changed_at"),
)

# Feeds are unvalidated and have at-least-once delivery. Rows with the same seq are duplicates.
ORDER_UPDATES = _feed_table(
    "order_updates",
    Field("order_id", ID, references="sales_orders"),
    Field("status", TEXT, domain=ORDER_STATUSES, required=False),
    Field("total", MONEY, minimum=0, required=False),
    Field("changed_at", TIMESTAMP),
)
MOVEMENT_FEED = _feed_table(
    "movement_feed",
    Field("product_id", ID, references="products"),
    Field("kind", TEXT, domain=MOVEMENT_KINDS),
    Field("quantity", INT, minimum=1),
    Field("reason", TEXT, required=False),
    Field("moved_at", TIMESTAMP),
)
INTAKE_ROWS = _feed_table(
    "intake_rows",
    Field("batch_id", ID),
    Field("target", TEXT),
    Field("payload", TEXT, required=False),
    Field("received_at", TIMESTAMP),
)

# Tables in dependency order: each references only itself or tables in earlier tiers.
DEPENDENCY_TIERS = (
    (CATEGORIES, CUSTOMERS),
    (PRODUCTS, SALES_ORDERS),
    (ORDER_LINES, PAYMENTS, STOCK_MOVEMENTS, REVIEWS, ORDER_AUDIT),
)
STORED_TABLES = tuple(table for tier in DEPENDENCY_TIERS for table in tier)
FEEDS = (ORDER_UPDATES, MOVEMENT_FEED, INTAKE_ROWS)
INTAKE_TARGETS = (
    CATEGORIES,
    PRODUCTS,
    CUSTOMERS,
    SALES_ORDERS,
    ORDER_LINES,
    PAYMENTS,
    REVIEWS,
)


def get_referencing_fields(parent: Table) -> list[tuple[Table, Field]]:
    """Return the (stored table, foreign key) pairs that reference ``parent``."""
    return [
        (table, field)
        for table in STORED_TABLES
        for field in table.foreign_keys
        if field.references == parent.name
    ]
