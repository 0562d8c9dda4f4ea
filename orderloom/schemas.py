"""Schemas and storage layouts for every table the library reads or writes.

Non-nullable fields are required: writing a null to one fails.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BIGINT = LongType()
TEXT = StringType()
DATE = DateType()
INSTANT = TimestampType()
PRICE = DecimalType(10, 2)
AMOUNT = DecimalType(15, 2)
TOTAL = DecimalType(20, 2)
DAYS = DecimalType(10, 1)
# The metadata key that marks an audit column.
AUDIT = "audit"


@dataclass(frozen=True)
class Table:
    """A table definition: name, schema, optional upsert key and storage layout."""

    name: str
    schema: StructType
    key: tuple[str, ...] = ()
    # The table is partitioned by the month of this column, which holds a date or a yyyy-MM string.
    month_from: str | None = None
    sort_by: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()


def nullable_field(
    name: str, data_type: DataType, comment: str | None = None
) -> StructField:
    return StructField(name, data_type, True, {"comment": comment} if comment else None)


def required_field(
    name: str, data_type: DataType, comment: str | None = None
) -> StructField:
    return StructField(
        name, data_type, False, {"comment": comment} if comment else None
    )


def declare_table(name: str, *fields: StructField, **layout) -> Table:
    return Table(name, StructType(list(fields)), **layout)


def with_audit_columns(table: Table, *fields: StructField) -> Table:
    """Return a copy of the table with audit columns, hidden from catalog views and readers of the base schema."""
    audit_fields = (
        StructField(
            field.name, field.dataType, field.nullable, {**field.metadata, AUDIT: True}
        )
        for field in fields
    )
    return replace(table, schema=StructType([*table.schema, *audit_fields]))


ORDER_ID = nullable_field("order_id", BIGINT)
CRAFTSMAN_ID = nullable_field("craftsman_id", BIGINT)
PRODUCT_ID = nullable_field("product_id", BIGINT)
CUSTOMER_ID = nullable_field("customer_id", BIGINT)
LOAD_TIME = required_field(
    "load_dttm", INSTANT, "Load that last inserted or changed the row"
)
ACTION = required_field(
    "action", TEXT, "What the latest merge did with the row: inserted, updated or kept"
)
NULL_COLUMNS = required_field(
    "null_columns", TEXT, "Required columns that have no value, joined by commas"
)

ORDER_DETAILS = (
    nullable_field("order_created_date", DATE),
    nullable_field("order_completion_date", DATE),
    nullable_field("order_status", TEXT),
)
CRAFTSMAN_DETAILS = (
    nullable_field("craftsman_name", TEXT),
    nullable_field("craftsman_address", TEXT),
    nullable_field("craftsman_birthday", DATE),
    nullable_field("craftsman_email", TEXT),
)
PRODUCT_DETAILS = (
    nullable_field("product_name", TEXT),
    nullable_field("product_description", TEXT),
    nullable_field("product_type", TEXT),
    nullable_field("product_price", PRICE),
)
CUSTOMER_DETAILS = (
    nullable_field("customer_name", TEXT),
    nullable_field("customer_address", TEXT),
    nullable_field("customer_birthday", DATE),
    nullable_field("customer_email", TEXT),
)

_ORDER_FIELDS = (ORDER_ID, *ORDER_DETAILS)
_CRAFTSMAN_FIELDS = (CRAFTSMAN_ID, *CRAFTSMAN_DETAILS)
_PRODUCT_FIELDS = (PRODUCT_ID, *PRODUCT_DETAILS)
_CUSTOMER_FIELDS = (CUSTOMER_ID, *CUSTOMER_DETAILS)

# Tables exported by the four sources.
SRC1_ORDERS = declare_table(
    "src1_orders_wide",
    *_ORDER_FIELDS,
    *_CRAFTSMAN_FIELDS,
    *_PRODUCT_FIELDS,
    *_CUSTOMER_FIELDS,
)
SRC2_LISTINGS = declare_table(
    "src2_masters_products", *_CRAFTSMAN_FIELDS, *_PRODUCT_FIELDS
)
SRC2_ORDERS = declare_table(
    "src2_orders_customers", *_ORDER_FIELDS, CRAFTSMAN_ID, PRODUCT_ID, *_CUSTOMER_FIELDS
)
SRC3_ORDERS = declare_table(
    "src3_orders", *_ORDER_FIELDS, CRAFTSMAN_ID, *_PRODUCT_FIELDS, CUSTOMER_ID
)
SRC3_CRAFTSMEN = declare_table("src3_craftsmen", *_CRAFTSMAN_FIELDS)
SRC3_CUSTOMERS = declare_table("src3_customers", *_CUSTOMER_FIELDS)
EXT_ORDERS = declare_table(
    "ext_products_orders",
    *_ORDER_FIELDS,
    *_CRAFTSMAN_FIELDS,
    *_PRODUCT_FIELDS,
    CUSTOMER_ID,
)
EXT_CUSTOMERS = declare_table("ext_customers", *_CUSTOMER_FIELDS)

# The common staging schema that every source is conformed to.
STAGING = declare_table(
    "staging", *_ORDER_FIELDS, *_CRAFTSMAN_FIELDS, *_PRODUCT_FIELDS, *_CUSTOMER_FIELDS
)
STAGING_REJECTS = declare_table("staging_rejects", *STAGING.schema, NULL_COLUMNS)

# Warehouse dimension and fact tables.
D_CRAFTSMAN = declare_table(
    "d_craftsman",
    required_field("craftsman_id", BIGINT),
    *CRAFTSMAN_DETAILS,
    LOAD_TIME,
    key=("craftsman_id",),
)
D_PRODUCT = declare_table(
    "d_product",
    required_field("product_id", BIGINT),
    *PRODUCT_DETAILS,
    LOAD_TIME,
    key=("product_id",),
)
D_CUSTOMER = declare_table(
    "d_customer",
    required_field("customer_id", BIGINT),
    *CUSTOMER_DETAILS,
    LOAD_TIME,
    key=("customer_id",),
)
_DIMENSION_IDS = (
    required_field("product_id", BIGINT),
    required_field("craftsman_id", BIGINT),
    required_field("customer_id", BIGINT),
)
F_ORDER = declare_table(
    "f_order",
    required_field("order_id", BIGINT),
    *_DIMENSION_IDS,
    *ORDER_DETAILS,
    LOAD_TIME,
    key=("order_id",),
    month_from="order_created_date",
    sort_by=("load_dttm",),
)
INCOMING_FACTS = declare_table(
    "incoming_facts",
    nullable_field("source_order_id", BIGINT),
    *_DIMENSION_IDS,
    *ORDER_DETAILS,
)

# The customer mart and its supporting tables.
MART_KEY = ("customer_id", "report_period")
MART = declare_table(
    "customer_report_mart",
    required_field(
        "id", BIGINT, "Number of the row; stays the same when the row is updated"
    ),
    required_field("customer_id", BIGINT, "Warehouse id of the customer"),
    required_field("customer_name", TEXT, "Customer's full name"),
    required_field("customer_address", TEXT, "Customer's current address"),
    required_field("customer_birthday", DATE, "Customer's date of birth"),
    required_field("customer_email", TEXT, "Customer's email address"),
    required_field("total_spent", AMOUNT, "Sum of the prices of the month's orders"),
    required_field(
        "platform_earnings",
        AMOUNT,
        "The marketplace's 10% share of total_spent, in whole cents",
    ),
    required_field(
        "count_order", BIGINT, "Orders placed in the month, whatever their status"
    ),
    required_field(
        "avg_order_price", PRICE, "Mean price of the month's orders that have a price"
    ),
    nullable_field(
        "median_time_order_completed",
        DAYS,
        "Median days from placing to completion; empty if none completed",
    ),
    required_field(
        "top_product_category",
        TEXT,
        "Product type ordered most in the month; the smallest on ties",
    ),
    required_field(
        "top_craftsman_id",
        BIGINT,
        "Craftsman ordered from most over all months; the smallest id on ties",
    ),
    required_field(
        "count_order_created", BIGINT, "Orders of the month that have not been started"
    ),
    required_field(
        "count_order_in_progress", BIGINT, "Orders of the month that are being made"
    ),
    required_field(
        "count_order_delivery", BIGINT, "Orders of the month that are on their way"
    ),
    required_field("count_order_done", BIGINT, "Orders of the month that are finished"),
    required_field(
        "count_order_not_done", BIGINT, "Orders of the month with any status but done"
    ),
    required_field(
        "report_period", TEXT, "Month in which the orders were placed, as yyyy-MM"
    ),
    key=MART_KEY,
    month_from="report_period",
    sort_by=("customer_id",),
)
MART_REJECTS = declare_table(
    "mart_rejects",
    required_field("customer_id", BIGINT),
    nullable_field("report_period", TEXT),
    NULL_COLUMNS,
    required_field("count_order", BIGINT),
    nullable_field("total_spent", AMOUNT),
    key=MART_KEY,
)
LOAD_LOG = declare_table(
    "mart_load_log",
    required_field("id", BIGINT, "Number of the mart update"),
    required_field(
        "load_dttm",
        INSTANT,
        "The mart holds everything that was loaded up to this time",
    ),
)
# A mart and load log written by a legacy job.
LEGACY_MART = declare_table("legacy_mart", *MART.schema)
LEGACY_LOG = declare_table("legacy_mart_log", *LOAD_LOG.schema)
CRAFTSMAN_COUNTS = declare_table(
    "mart_craftsman_counts",
    required_field("customer_id", BIGINT),
    nullable_field("month", DATE, "First day of the month; empty for undated orders"),
    required_field("craftsman_id", BIGINT),
    required_field(
        "order_count",
        BIGINT,
        "Orders, or a correction to their number; add up the rows",
    ),
)
# Orders that the streaming job has applied to the mart so far.
PRICED_ORDERS = declare_table(
    "mart_priced_orders",
    *F_ORDER.schema,
    nullable_field("product_type", TEXT),
    nullable_field("product_price", PRICE),
    required_field("product_load_dttm", INSTANT),
    month_from="order_created_date",
)
# Months affected by the latest update's delta. Jobs that modify the mart any other way omit this table.
TOUCHED_MONTHS = declare_table(
    "mart_touched_months",
    required_field("customer_id", BIGINT),
    nullable_field("month", DATE, "First day of the month; empty for undated orders"),
    required_field("delta_orders", BIGINT),
    required_field("latest_load", INSTANT),
)
