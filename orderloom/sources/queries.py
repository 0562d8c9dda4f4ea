"""Staging queries over a folder of source tables. Queries given an `output` also publish their result there."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderloom.functions.status import NORMALIZED_STATUS
from orderloom.schemas import STAGING, STAGING_REJECTS
from orderloom.sources import staging
from orderloom.sources.tables import check_types, open_tables
from orderloom.storage.store import publish_table


def sources_unify(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Build the staging table as the deduplicated union of orders from all four sources.

    Column types are validated first, and values are not cleaned. Rows are duplicates only if all 19 columns match,
    so an order id can appear in multiple rows.
    """
    tables = open_tables(spark, folder)
    check_types(tables, staging.SOURCE_TABLES)
    return publish_table(STAGING.name, staging.staged_rows(tables), output)


def sources_conformed(spark: SparkSession, folder: str) -> DataFrame:
    """Return each source's distinct rows in the staging schema, with the source name and normalized status.

    Unlike the staging table, this deduplicates only within each source, so a source's joins can be
    inspected in isolation.
    """
    conformed_df = staging.union_source_rows(open_tables(spark, folder)).distinct()
    return conformed_df.selectExpr(
        "source", *STAGING.columns, f"{NORMALIZED_STATUS} AS clean_status"
    )


def staging_rejects(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return staged orders that cannot be loaded as facts, with the names of their null key columns.

    An order requires a creation date and the natural keys of its craftsman, product and customer. Empty strings are
    valid, and the product description is optional.
    """
    rejected_df = staging.rejected_rows(open_tables(spark, folder))
    return publish_table(
        STAGING_REJECTS.name, staging.with_reject_reasons(rejected_df), output
    )
