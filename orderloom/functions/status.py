"""Order status constants and SQL expressions."""

# Order lifecycle stages, and the two legacy spellings of `in_progress` found in source data.
STATUSES = ("created", "in_progress", "delivery", "done")
LEGACY_SPELLINGS = ("in-progress", "in progress")

OPEN_STATUSES = STATUSES[:-1]

HAS_LEGACY_SPELLING = f"coalesce(order_status IN {LEGACY_SPELLINGS}, false)"
# Normalize only the two legacy spellings; leave case, whitespace and null issues for the data quality checks to report.
NORMALIZED_STATUS = (
    f"if(order_status IN {LEGACY_SPELLINGS}, 'in_progress', order_status)"
)
IS_NONSTANDARD = f"order_status NOT IN {STATUSES}"
IS_KNOWN = f"coalesce({NORMALIZED_STATUS} IN {STATUSES}, false)"
IS_OPEN = f"order_status IN {OPEN_STATUSES + LEGACY_SPELLINGS}"

# Aggregates counting orders per status and orders not done. Null statuses are excluded from all counts.
STATUS_COUNTS = (
    *(
        f"count_if({NORMALIZED_STATUS} = '{status}') AS count_order_{status}"
        for status in STATUSES
    ),
    "count_if(order_status <> 'done') AS count_order_not_done",
)
STATUS_COUNT_COLUMNS = (
    *(f"count_order_{status}" for status in STATUSES),
    "count_order_not_done",
)


def status_to_stage(status_expr: str) -> str:
    """Build an expression for a normalized status's 1-based position in `STATUSES`, or null if it is not listed."""
    return f"int(nullif(array_position(array{STATUSES}, {status_expr}), 0))"


def stage_to_status(stage_expr: str) -> str:
    return f"element_at(array{STATUSES}, {stage_expr})"
