"""Clustering of customers and product listings into connected components, linked transitively by shared keys."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame

from orderloom.functions.dates import UNKNOWN_BIRTHDAY
from orderloom.functions.rows import exprs
from orderloom.operators.components import (
    find_connected_components,
    build_edges_by_key,
    with_component_totals,
)
from orderloom.storage.scratch import materialize
from orderloom.warehouse.dimensions import PRODUCT


def cluster_customers(customers: DataFrame, facts: DataFrame) -> DataFrame:
    """Cluster customers that share an email (trimmed, ignoring ASCII case) or an exact name and birthday."""
    normalized_email = (
        f"translate(trim(customer_email), '{ascii_uppercase}', '{ascii_lowercase}')"
    )
    email_keys = customers.filter("trim(customer_email) <> ''").selectExpr(
        "customer_id AS node",
        f"{normalized_email} AS text",
        "CAST(NULL AS date) AS birthday",
    )
    name_birthday_keys = customers.filter(
        f"trim(customer_name) <> '' AND customer_birthday <> {UNKNOWN_BIRTHDAY}"
    ).selectExpr(
        "customer_id AS node", "customer_name AS text", "customer_birthday AS birthday"
    )
    edges = build_edges_by_key(
        email_keys.union(name_birthday_keys), ["text", "birthday"]
    )

    order_counts = facts.groupBy(*exprs("customer_id AS node")).agg(
        *exprs("count(*) AS orders")
    )
    nodes = customers.selectExpr("customer_id AS node").join(
        order_counts, "node", "left"
    )
    clustered = with_component_totals(
        find_connected_components(nodes, edges),
        "min(node) AS cluster_id",
        "count(*) AS cluster_size",
        "coalesce(sum(orders), 0) AS cluster_orders",
    )
    return clustered.selectExpr(
        "node AS customer_id", "cluster_id", "cluster_size", "cluster_orders"
    )


def cluster_products(source_rows: DataFrame) -> DataFrame:
    """Cluster listings, identified by `source` and `product_id`, that have ever shared a natural key."""
    listings = (
        source_rows.filter("product_id IS NOT NULL")
        .selectExpr("source", "product_id", *PRODUCT.key)
        .distinct()
    )
    listing_keys = materialize(
        listings.selectExpr("struct(source, product_id) AS node", *PRODUCT.key)
    )
    edges = build_edges_by_key(listing_keys.filter(PRODUCT.has_key), PRODUCT.key)
    families = with_component_totals(
        find_connected_components(listing_keys.select("node").distinct(), edges),
        "min(node) AS family",
        "count(*) AS family_size",
    )
    return families.selectExpr(
        "node.*",
        "family.source AS family_source",
        "family.product_id AS family_product_id",
        "family_size",
    )
