"""Entry points for the matching jobs. Each reads its input tables from a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderloom.matching import clusters, linkage
from orderloom.matching.near_duplicates import find_near_duplicate_pairs
from orderloom.schemas import D_CUSTOMER, F_ORDER
from orderloom.sources.staging import SOURCES, union_source_rows
from orderloom.sources.tables import open_tables, read_tables
from orderloom.warehouse.dimensions import PRODUCT


def customer_identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster warehouse customers into persons or households, with each cluster's size and orders.

    Rows are linked by email, or by name and birthday. Each cluster is identified by its smallest customer id.
    """
    return clusters.cluster_customers(*read_tables(spark, folder, D_CUSTOMER, F_ORDER))


def product_families(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster source product ids into one family per product, across sources and price changes.

    The source id links a product's price versions, and a shared natural key links products across sources. Each
    family is identified by its smallest source and id.
    """
    return clusters.cluster_products(
        union_source_rows(open_tables(spark, folder), [PRODUCT.id, *PRODUCT.key])
    )


def customer_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Find pairs of warehouse customers with the same birthday and nearly identical names.

    Names are within an edit distance of one. The pairs are intended for manual review; no records are
    merged.
    """
    return find_near_duplicate_pairs(*read_tables(spark, folder, D_CUSTOMER))


def customer_record_linkage(
    spark: SparkSession, folder: str, threshold: float = linkage.MATCH_THRESHOLD
) -> DataFrame:
    """Resolve source customer records to persons using probabilistic record linkage.

    Returns one row per distinct record, with its `person_id`, best match, agreeing fields, and match probability
    and log-odds. The model is fitted on the records themselves and needs no labels; see `linkage`.
    """
    tables = open_tables(spark, folder)
    customers_by_source = {
        source.name: tables.read(table)
        for source in SOURCES
        for table in source.tables
        if "customer_name" in table.columns
    }
    return linkage.link_records(customers_by_source, threshold)
