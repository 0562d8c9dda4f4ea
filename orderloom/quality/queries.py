"""Data quality queries, each run against a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderloom.mart.orders import read_order_tables
from orderloom.operators.joins import union_labelled
from orderloom.quality import (
    accounting,
    reconciliation,
    source_checks,
    staging_checks,
    warehouse_checks,
)
from orderloom.schemas import D_PRODUCT, EXT_CUSTOMERS, EXT_ORDERS, F_ORDER
from orderloom.sources.staging import (
    EXT,
    SOURCE_TABLES,
    SOURCES,
    union_source_rows,
    staged_rows,
)
from orderloom.sources.tables import check_types, open_tables, read_tables
from orderloom.storage.store import publish_table
from orderloom.warehouse.dimensions import DIMENSIONS
from orderloom.warehouse.facts import (
    NATURAL_FACT_KEY,
    NATURAL_KEYS,
    build_facts,
    build_surrogate_key_lookups,
    match_facts,
)
from orderloom.warehouse.key_codes import with_codes


def new_source_audit(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Audit the newest source before its first load. Column type mismatches raise; other issues are reported.

    Returns one row per check with its number of findings: nulls, duplicate order IDs, repeat purchases, returning
    and unknown customers, and statuses outside the four standard stages.
    """
    tables = open_tables(spark, folder)
    check_types(tables, EXT.tables)
    findings = source_checks.audit(tables.read(EXT_ORDERS), tables.read(EXT_CUSTOMERS))
    return publish_table("source_audit", findings, output)


def dq_null_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the newest source's orders that have unexpected nulls, with the affected column names.

    These are the unmodified rows behind the audit's null counts, to be reported back to the source.
    """
    return source_checks.find_null_rows(*read_tables(spark, folder, EXT_ORDERS))


def dq_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Count null and blank values in every column of every source table.

    Returns one row per table and column. Blank strings are counted separately because null checks miss them.
    """
    tables = open_tables(spark, folder)
    profiles = {
        table.name: source_checks.profile_nulls(tables.read(table))
        for table in SOURCE_TABLES
    }
    return union_labelled("table_name", profiles)


def dq_duplicate_order_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Find order IDs that occur more than once within a source, as exact duplicates or as different versions.

    If `version_count` is 1, staging deduplicates the rows. Otherwise, each version becomes a fact.
    """
    tables = open_tables(spark, folder)
    duplicates = {
        source.name: source_checks.find_duplicate_order_ids(tables.read(source.orders))
        for source in SOURCES
    }
    return union_labelled("source", duplicates)


def dq_outdated_order_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Find orders that a source exports at multiple status stages, which a load would double-count.

    Orders are identified by ID, craftsman, product, customer and date, to distinguish an outdated version from a
    reused ID.
    """
    tables = open_tables(spark, folder)
    versions = {
        source.name: source_checks.find_outdated_versions(tables.read(source.orders))
        for source in SOURCES
    }
    return union_labelled("source", versions)


def dq_repeat_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """Find customer-product pairs that occur more than once in the newest source.

    `order_count` distinguishes a real repeat purchase from a single order exported twice.
    """
    return source_checks.find_repeat_purchases(*read_tables(spark, folder, EXT_ORDERS))


def dq_orders_per_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each source's distribution of orders per customer, to show whether it has returning customers.

    Orders are counted by distinct order ID. `customer_share` sums to 1 within a source.
    """
    tables = open_tables(spark, folder)
    orders = {
        source.name: tables.read(source.orders).select("order_id", "customer_id")
        for source in SOURCES
    }
    return source_checks.compute_order_count_distribution(
        union_labelled("source", orders)
    )


def dq_source_join_losses(spark: SparkSession, folder: str) -> DataFrame:
    """Count the orders that each source's lookup joins drop or fan out before staging.

    Returns one row per lookup table, with counts of orders that have a null join key, no match, one match or
    multiple matches. These losses happen before staging, so they never appear in quarantine.
    """
    tables = open_tables(spark, folder)
    losses = {
        lookup.table.name: source_checks.count_join_losses(
            tables.read(source.orders), tables.read(lookup.table), lookup.on
        )
        for source in SOURCES
        for lookup in source.lookups
    }
    return union_labelled("lookup_table", losses)


def dq_order_id_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Find order IDs shared by different rows in the unioned sources, which is why facts get surrogate keys.

    Returns each ID with its staged row count and the sources that use it.
    """
    return staging_checks.find_order_id_collisions(
        union_source_rows(open_tables(spark, folder))
    )


def dq_dim_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find natural keys with conflicting attribute values that a dimension merge has to resolve.

    Returns one row per dimension and key, with its variant and staged row counts. Most conflicts are changes of
    address or product type.
    """
    tables = open_tables(spark, folder)
    return staging_checks.dimension_conflicts(
        staged_rows(tables, staging_checks.build_conflict_pruner(tables))
    )


def dq_fact_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find fact table merge keys shared by multiple staged orders.

    Returns one row per shared key. If its orders have different states, the merge result depends on how they are
    matched to the stored facts.
    """
    return staging_checks.find_fact_conflicts(
        union_source_rows(open_tables(spark, folder))
    )


def dq_status_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Count facts per raw status value and flag whether the mart's status counts recognise it.

    An unknown status counts as not done, but is not included in any of the four stages.
    """
    return warehouse_checks.compute_status_histogram(
        *read_tables(spark, folder, F_ORDER)
    )


def dq_warehouse_integrity(spark: SparkSession, folder: str) -> DataFrame:
    """Count null and duplicate natural keys, unreferenced rows and orphan facts for each dimension.

    These checks are needed because Parquet has no primary or foreign key constraints. `dim_duplicate_repair`
    removes the duplicate rows.
    """
    tables = open_tables(spark, folder)
    facts = tables.read(F_ORDER)
    results = {
        dim.table.name: warehouse_checks.check_dimension_integrity(
            facts, tables.read(dim.table), dim
        )
        for dim in DIMENSIONS
    }
    return union_labelled("dimension", results)


def dq_order_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Find stored orders with invalid or inconsistent dates, status or price.

    Returns one row per order and violated rule; `warehouse_checks.ANOMALIES` lists the rules.
    """
    return warehouse_checks.find_order_anomalies(
        *read_tables(spark, folder, F_ORDER, D_PRODUCT)
    )


def late_fact_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile late-arriving facts to show how many closed reporting months each day's loads affect.

    Returns one row per UTC load date. A fact is late if its order was placed before the month it was loaded in.
    """
    return warehouse_checks.profile_late_facts(*read_tables(spark, folder, F_ORDER))


def source_warehouse_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile monthly order counts and amounts between the sources and the warehouse.

    A positive gap is data not yet loaded. For a negative gap, see `facts_missing_at_source` and `dq_surplus_facts`.
    """
    tables = open_tables(spark, folder)
    return reconciliation.reconcile_monthly_totals(
        union_source_rows(tables), tables.read(F_ORDER), tables.read(D_PRODUCT)
    )


def load_row_accounting(spark: SparkSession, folder: str) -> DataFrame:
    """Count each source's exported rows by outcome: dropped, duplicate, shared, rejected or loaded as facts.

    Returns one row per source. The five counts sum to its exported rows plus any rows added by lookup join fan-out.
    Summed across sources, `fact_rows` equals the fact count after a full load into an empty warehouse.
    """
    return accounting.count_source_row_outcomes(open_tables(spark, folder))


def fact_status_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Dry-run the fact merge and report the status transitions it would make, flagging regressions.

    Returns one row per pair of old and new status. The two are equal if only the completion date would change.
    """
    tables = open_tables(spark, folder)
    incoming = build_facts(
        staged_rows(tables, with_codes),
        build_surrogate_key_lookups(tables),
        compute_once=True,
        sources=tables,
    )
    return accounting.count_status_transitions(
        match_facts(tables.read(F_ORDER), incoming)
    )


def mart_order_accounting(spark: SparkSession, folder: str) -> DataFrame:
    """Report the monthly counts and amounts of stored orders that the mart includes and excludes.

    Orphan, rejected and mart orders sum to the stored orders, which explains why the mart's totals are lower than
    the fact table's.
    """
    return accounting.compute_mart_coverage(read_order_tables(spark, folder))


def facts_missing_at_source(spark: SparkSession, folder: str) -> DataFrame:
    """Find stored orders that no longer exist in any source. Loads never delete, so reports still count them.

    Facts are matched to source rows on natural keys and order date, as warehouse and source IDs are unrelated.
    """
    tables = open_tables(spark, folder)
    return reconciliation.find_facts_missing_at_source(
        union_source_rows(tables, NATURAL_FACT_KEY), tables
    )


def dq_surplus_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Find orders with more rows in the warehouse than in the sources, with the overcounted amount.

    Returns one row per fact key. The usual cause is a duplicate dimension row that received a copy of each order.
    """
    tables = open_tables(spark, folder)
    incoming = build_facts(
        staged_rows(tables, with_codes),
        build_surrogate_key_lookups(tables),
        compute_once=True,
        sources=tables,
    )
    return reconciliation.surplus_facts(incoming, tables)


def source_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the overlap of craftsmen, products and customers across the sources and the warehouse.

    Natural keys are counted per combination of systems that contain them, which shows what is unique to a source.
    """
    tables = open_tables(spark, folder)
    return reconciliation.count_key_overlap(
        union_source_rows(tables, NATURAL_KEYS), tables
    )


def source_id_crosswalk(spark: SparkSession, folder: str) -> DataFrame:
    """Map each source's craftsman, product and customer IDs to their warehouse IDs.

    Use this to trace a fact back to its source records. An ID has multiple rows if its natural key has changed,
    for example after a price change.
    """
    tables = open_tables(spark, folder)
    id_columns = [dimension.id for dimension in DIMENSIONS]
    return reconciliation.build_id_crosswalk(
        union_source_rows(tables, [*id_columns, *NATURAL_KEYS]), tables
    )
