"""Build facts from staged orders and merge them into the fact table."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.dates import timestamp_literal, order_in_periods
from orderloom.functions.rows import any_null, any_of, exprs, names_where
from orderloom.functions.status import NORMALIZED_STATUS, HAS_LEGACY_SPELLING
from orderloom.operators.joins import (
    INPUT_PARTITION_ID,
    JoinType,
    Lookup,
    combine_lookups,
    sparse_join,
    look_up,
    order_broadcasts_last,
    union_all,
    with_bitmap_flag,
)
from orderloom.operators.numbering import add_row_number_in_parts, with_new_ids
from orderloom.operators.skew import is_small, materialize_if_large
from orderloom.schemas import (
    ACTION,
    BIGINT,
    F_ORDER,
    INCOMING_FACTS,
    ORDER_DETAILS,
    STAGING,
    TEXT,
    declare_table,
    with_audit_columns,
    nullable_field,
    required_field,
)
from orderloom.sources.staging import exported_values
from orderloom.sources.tables import Tables
from orderloom.storage.scratch import materialize
from orderloom.storage.store import Quarantine, Draft, Snapshot, get_partition_months
from orderloom.warehouse.dimensions import (
    CRAFTSMAN,
    CUSTOMER,
    DIMENSIONS,
    PRODUCT,
    Dimension,
    get_surviving_ids,
)
from orderloom.warehouse.key_codes import (
    build_key_code_lookup,
    code_column,
    code_of,
    map_key_codes_to_ids,
)

# Order ids are source-specific, so these columns identify an order instead.
FACT_KEY = ("product_id", "craftsman_id", "customer_id", "order_created_date")
_FACT_MATCH_KEY = (*FACT_KEY, "turn")
NATURAL_KEYS = tuple(column for dimension in DIMENSIONS for column in dimension.key)
# The fact key expressed in the sources' natural key columns.
NATURAL_FACT_KEY = (*NATURAL_KEYS, "order_created_date")

MERGED_FACTS = with_audit_columns(
    F_ORDER,
    ACTION,
    required_field("merged_in", BIGINT, "Version whose merge the action belongs to"),
)
_LATEST_MERGE_VERSION = f"{F_ORDER.name}.merged_in"
HELD_BACK_ORDERS = declare_table(
    "held_back_orders",
    INCOMING_FACTS.schema["source_order_id"],
    *ORDER_DETAILS,
    *(STAGING.schema[column] for column in NATURAL_KEYS),
    nullable_field(
        "product_id",
        BIGINT,
        "The product, if it was found; its description is then left out",
    ),
    required_field(
        "unresolved",
        TEXT,
        "Parts of the fact key that could not be found, joined by commas",
    ),
)
HELD_BACK_QUARANTINE = Quarantine(HELD_BACK_ORDERS, "unresolved <> ''")

# For each dimension, a mapping from natural keys to surrogate keys.
SurrogateKeyLookups = Mapping[Dimension, DataFrame]


def build_surrogate_key_lookups(warehouse: Tables) -> SurrogateKeyLookups:
    """Build a lookup per dimension. Products come first so long descriptions can be dropped before the other joins."""
    return {
        dimension: get_surviving_ids(warehouse.read(dimension.table), dimension)
        for dimension in (PRODUCT, CUSTOMER, CRAFTSMAN)
    }


def build_facts(
    staged: DataFrame,
    key_lookups: SurrogateKeyLookups,
    compute_once: bool = False,
    all_stored: bool = False,
    sources: Tables | None = None,
) -> DataFrame:
    """Build one incoming fact per staged order that has a creation date and a match in all three dimensions.

    Set `compute_once` unless `staged` is a stored table. Set `all_stored` if the dimensions were just
    merged from the same orders, which saves a scan of their keys. If the orders were staged using `with_codes`,
    pass their `sources`: keys are then checked against the sources, and large inputs are staged without their text columns.
    """
    dated_orders = staged.filter("order_created_date IS NOT NULL")
    return _resolve_surrogate_keys(
        dated_orders, key_lookups, "inner", compute_once, all_stored, sources
    ).selectExpr(*INCOMING_FACTS.columns)


def build_facts_with_unresolved(
    staged: DataFrame, key_lookups: SurrogateKeyLookups, compute_once: bool = False
) -> DataFrame:
    """Return the rows of `build_facts` plus the unresolved orders, to be written with `HELD_BACK_QUARANTINE`.

    Unresolved orders retain the values needed to resolve them later, and `unresolved` lists the missing key parts.
    """
    null_checks = {
        dimension.entity: f"{dimension.id} IS NULL" for dimension in DIMENSIONS
    }
    null_checks["order_created_date"] = "order_created_date IS NULL"
    return _resolve_surrogate_keys(
        staged, key_lookups, "left", compute_once
    ).selectExpr("*", f"{names_where(null_checks)} AS unresolved")


def match_facts(target: DataFrame, incoming: DataFrame) -> DataFrame:
    """Pair existing (`old`) and incoming (`new`) fact states. The missing side is null for unmatched rows.

    Several orders can share a key. Within a key, incoming and existing orders are matched by row
    number, which makes the merge idempotent. Both sides are unioned and shuffled once, then numbered
    and paired within their partitions.
    """
    state_exprs = ["order_completion_date", f"{NORMALIZED_STATUS} AS order_status"]
    combined = target.selectExpr(
        *FACT_KEY, "order_id", *state_exprs, "true AS is_stored"
    ).union(
        materialize_if_large(incoming).selectExpr(
            *FACT_KEY, "source_order_id", *state_exprs, "false"
        )
    )
    sort_columns = ["order_id", "order_completion_date", "order_status"]
    agg_exprs = exprs(
        "max(order_id) FILTER (WHERE is_stored) AS order_id",
        "max(struct(order_completion_date, order_status)) FILTER (WHERE is_stored) AS old",
        "max(struct(order_completion_date, order_status)) FILTER (WHERE NOT is_stored) AS new",
    )
    numbered_parts = add_row_number_in_parts(
        combined, FACT_KEY, sort_columns, "turn", apart=["is_stored"]
    )
    return union_all(
        [part.groupBy(*_FACT_MATCH_KEY).agg(*agg_exprs) for part in numbered_parts]
    )


def get_fact_upserts(
    target: DataFrame, incoming: DataFrame, batch_time: datetime, max_id: Column
) -> DataFrame:
    """Return the facts to insert or update, each with its `action`.

    New facts get sequential ids after `max_id`, ordered by fact key and `turn`, because the next merge
    matches rows in id order.
    """
    changed = match_facts(target, incoming).filter(
        "new IS NOT NULL AND NOT new <=> old"
    )
    upserts = changed.selectExpr(
        "order_id",
        *_FACT_MATCH_KEY,
        "new.*",
        "if(old IS NULL, 'inserted', 'updated') AS action",
    )
    upserts_with_ids = with_new_ids(
        materialize(upserts), "order_id", max_id, _FACT_MATCH_KEY
    )
    return upserts_with_ids.selectExpr(
        "* EXCEPT (turn)", f"{timestamp_literal(batch_time)} AS load_dttm"
    )


def merge_facts(
    target: DataFrame, incoming: DataFrame, batch_time: datetime, max_id: Column
) -> DataFrame:
    """Upsert the incoming facts into the fact table, adding an `action` to each row. No rows are deleted."""
    upserts = get_fact_upserts(target, incoming, batch_time, max_id)
    updated_ids = upserts.filter("action = 'updated'").select("order_id")
    unchanged = sparse_join(
        clean_statuses(target), updated_ids, ["order_id"], "left_anti"
    )
    return unchanged.selectExpr(*F_ORDER.columns, "'kept' AS action").unionByName(
        upserts
    )


def write_merged_facts(
    draft: Draft, merged: DataFrame, into_own_facts: bool = False
) -> None:
    """Write the result of `merge_facts`. If the target was the draft's own fact table, rewrite only changed months."""
    months = None
    if into_own_facts and _LATEST_MERGE_VERSION in draft.properties:
        months = get_partition_months(F_ORDER, merged.filter("action <> 'kept'"))
        merged = merged.filter(order_in_periods(months))
    draft.replace(
        MERGED_FACTS,
        merged.selectExpr("*", f"{draft.version} AS merged_in"),
        months=months,
    )
    draft.properties[_LATEST_MERGE_VERSION] = draft.version


def read_latest_merge(snapshot: Snapshot) -> DataFrame:
    """Read the facts with their `action` from the latest merge and their pre-merge id as `stored_order_id`."""
    action_expr = (
        f"if(merged_in = {snapshot.properties[_LATEST_MERGE_VERSION]}, action, 'kept')"
    )
    stored_id_expr = (
        f"if({action_expr} = 'inserted', NULL, order_id) AS stored_order_id"
    )
    return snapshot.read(MERGED_FACTS).selectExpr(
        *F_ORDER.columns, stored_id_expr, f"{action_expr} AS action"
    )


def clean_statuses(facts: DataFrame) -> DataFrame:
    """Normalize legacy spellings of `in_progress` and flag the affected rows as `changed`."""
    columns = (
        f"{NORMALIZED_STATUS} AS order_status" if name == "order_status" else name
        for name in F_ORDER.columns
    )
    return facts.selectExpr(*columns, f"{HAS_LEGACY_SPELLING} AS changed")


def join_dimensions(facts: DataFrame, warehouse: Tables) -> DataFrame:
    """Left join the facts to the craftsman, customer and product dimensions. The widest are joined last."""
    customer, craftsman, product = (
        Lookup(
            warehouse.read(dimension.table).drop("load_dttm"), [dimension.id], "left"
        )
        for dimension in (CUSTOMER, CRAFTSMAN, PRODUCT)
    )
    return look_up(
        facts,
        *order_broadcasts_last([customer, *combine_lookups(facts, craftsman, product)]),
        spread_by=["order_id"],
    )


def _resolve_surrogate_keys(
    staged: DataFrame,
    key_lookups: SurrogateKeyLookups,
    how: JoinType,
    compute_once: bool,
    all_stored: bool = False,
    sources: Tables | None = None,
) -> DataFrame:
    """Replace source ids with warehouse surrogate keys. Large inputs are joined on hashed keys (see `key_codes`)."""
    detail_exprs = [
        "order_id AS source_order_id",
        "order_completion_date",
        f"{NORMALIZED_STATUS} AS order_status",
    ]
    orders = staged.selectExpr(*detail_exprs, *NATURAL_FACT_KEY)
    if is_small(orders):
        code_mappings = {}
    elif sources is None:
        orders = materialize(orders) if compute_once else orders
        compute_once = False
        code_mappings = map_key_codes_to_ids(
            key_lookups, None if all_stored else orders.select
        )
        orders = orders.selectExpr("*", *map(code_of, code_mappings))
    else:
        code_mappings = map_key_codes_to_ids(
            key_lookups, partial(exported_values, sources)
        )
        key_columns = () if len(code_mappings) == len(key_lookups) else NATURAL_KEYS
        orders = staged.selectExpr(
            *detail_exprs,
            *key_columns,
            "order_created_date",
            *map(code_column, code_mappings),
        )
        orders = materialize(orders) if compute_once else orders
        compute_once = False
    product, customer, craftsman = (
        (
            build_key_code_lookup(dimension, code_mappings[dimension], how)
            if dimension in code_mappings
            else dimension.by_key(key_lookups[dimension], how)
        )
        for dimension in (PRODUCT, CUSTOMER, CRAFTSMAN)
    )
    lookups = [
        replace(product, then=_nullify_resolved_descriptions),
        customer,
        craftsman,
    ]
    if len(code_mappings) == len(key_lookups):
        if how == "left":
            orders = _nullify_resolved_keys(orders, code_mappings)
        else:
            lookups = [*combine_lookups(orders, product, craftsman), customer]
    joined = look_up(
        orders,
        *lookups,
        spread_by=["source_order_id", INPUT_PARTITION_ID],
        compute_once=compute_once,
    )
    return joined.drop(*map(code_column, key_lookups))


def _nullify_resolved_keys(
    orders: DataFrame, code_mappings: Mapping[Dimension, DataFrame]
) -> DataFrame:
    """Set the natural key columns to null, except on orders that may be quarantined."""
    unmatched_lookups = (
        Lookup(mapping.filter(f"{dimension.id} IS NULL"), [code_column(dimension)])
        for dimension, mapping in code_mappings.items()
    )
    may_be_unresolved = any_of(
        [
            "may_be_unknown",
            any_null(["order_created_date", *map(code_column, code_mappings)]),
        ]
    )
    key_exprs = {
        column: F.expr(f"if({may_be_unresolved}, {column}, NULL)")
        for column in NATURAL_KEYS
    }
    return (
        with_bitmap_flag(orders, "may_be_unknown", *unmatched_lookups)
        .withColumns(key_exprs)
        .drop("may_be_unknown")
    )


def _nullify_resolved_descriptions(orders: DataFrame) -> DataFrame:
    return orders.withColumn(
        "product_description",
        F.expr("if(product_id IS NULL, product_description, NULL)"),
    )
