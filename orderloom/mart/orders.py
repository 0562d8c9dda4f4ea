"""Source orders for the mart: facts with a matching row in both the customer and product dimensions."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from orderloom.functions.dates import timestamp_literal
from orderloom.operators.joins import JoinType, Lookup, look_up
from orderloom.schemas import D_CUSTOMER, D_PRODUCT, F_ORDER
from orderloom.sources.tables import Tables, open_tables

LOAD_TIME_COLUMNS = ("load_dttm", "customer_load_dttm", "product_load_dttm")
# An order is ready for the mart once its fact, customer and product rows are all loaded.
READY_TIME = f"greatest({', '.join(LOAD_TIME_COLUMNS)})"


def build_product_lookup(products: DataFrame, how: JoinType = "inner") -> Lookup:
    product_attributes = products.selectExpr(
        "product_id", "product_type", "product_price", "load_dttm AS product_load_dttm"
    )
    return Lookup(product_attributes, ["product_id"], how)


def with_products(
    facts: DataFrame, products: DataFrame, how: JoinType = "inner"
) -> DataFrame:
    """Add each fact's product type and price."""
    return look_up(facts, build_product_lookup(products, how), spread_by=["order_id"])


def get_dated_orders(
    facts: DataFrame, products: DataFrame, how: JoinType = "inner"
) -> DataFrame:
    """Return the facts that have a creation date, enriched with product type and price."""
    orders = with_products(
        facts.filter("order_created_date IS NOT NULL"), products, how
    )
    return orders.drop("load_dttm", "product_load_dttm")


@dataclass(frozen=True)
class OrderTables:
    """The mart's three source tables from the warehouse, optionally filtered."""

    facts: DataFrame
    customers: DataFrame
    products: DataFrame

    @classmethod
    def of(cls, warehouse: Tables) -> OrderTables:
        return cls(
            warehouse.read(F_ORDER),
            warehouse.read(D_CUSTOMER),
            warehouse.read(D_PRODUCT),
        )

    def as_of(self, cutoff: datetime) -> OrderTables:
        """Filter to rows loaded at or before `cutoff`. The predicate is pushed down to each table's scan."""
        is_loaded = f"load_dttm <= {timestamp_literal(cutoff)}"
        return OrderTables(
            self.facts.filter(is_loaded),
            self.customers.filter(is_loaded),
            self.products.filter(is_loaded),
        )

    def priced(self) -> DataFrame:
        """Inner join facts to products to add type and price. Customers are not joined yet."""
        return with_products(self.facts, self.products)

    def joined(self) -> DataFrame:
        """Return one row per order with its customer columns, product type and price, and `LOAD_TIME_COLUMNS`."""
        customer_lookup = Lookup(
            self.customers.withColumnRenamed("load_dttm", "customer_load_dttm"),
            ["customer_id"],
        )
        return look_up(
            self.facts,
            build_product_lookup(self.products),
            customer_lookup,
            spread_by=["order_id"],
        )


def read_order_tables(spark: SparkSession, folder: str) -> OrderTables:
    return OrderTables.of(open_tables(spark, folder))
