"""Small marketplace datasets for tests. All names, addresses and emails are fictional."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from orderloom.defaults import BATCH_TIME, WATERMARK
from orderloom.plans.warehouse_load import WAREHOUSE_TABLES
from orderloom.schemas import LEGACY_LOG, LEGACY_MART, Table
from orderloom.sources.staging import SOURCE_TABLES

MICROSECOND = timedelta(microseconds=1)


def utc(*fields: int) -> datetime:
    return datetime(*fields, tzinfo=timezone.utc)


# A valid order with a default for every column of every table. Tests override only the values they need.
DEFAULT_ROW = {
    "order_id": 1,
    "order_created_date": date(2024, 3, 5),
    "order_completion_date": date(2024, 3, 9),
    "order_status": "done",
    "craftsman_id": 1,
    "craftsman_name": "Pia Potter",
    "craftsman_address": "1 Kiln Lane",
    "craftsman_birthday": date(1980, 1, 2),
    "craftsman_email": "pia@example.test",
    "product_id": 1,
    "product_name": "Mug",
    "product_description": "Blue glaze",
    "product_type": "ceramics",
    "product_price": Decimal("10.00"),
    "customer_id": 1,
    "customer_name": "Bo Buyer",
    "customer_address": "2 Market Row",
    "customer_birthday": date(1990, 3, 4),
    "customer_email": "bo@example.test",
    "load_dttm": utc(2024, 3, 10, 3),
    # The mart row aggregated from this order alone.
    "id": 1,
    "total_spent": Decimal("10.00"),
    "platform_earnings": Decimal("1.00"),
    "count_order": 1,
    "avg_order_price": Decimal("10.00"),
    "median_time_order_completed": Decimal("4.0"),
    "top_product_category": "ceramics",
    "top_craftsman_id": 1,
    "count_order_created": 0,
    "count_order_in_progress": 0,
    "count_order_delivery": 0,
    "count_order_done": 1,
    "count_order_not_done": 0,
    "report_period": "2024-03",
}


def make_arrow_table(table: Table, rows: list[dict]) -> pa.Table:
    schema = to_arrow_schema(table.schema.toNullable())
    return pa.Table.from_pylist([DEFAULT_ROW | row for row in rows], schema)


def make_df(spark: SparkSession, table: Table, *rows: dict) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table, list(rows)))


def write_tables(folder: Path, **rows_by_table: list[dict]) -> str:
    """Write every table to the folder as Parquet. Unspecified tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for table in (*SOURCE_TABLES, *WAREHOUSE_TABLES, LEGACY_MART, LEGACY_LOG):
        pq.write_table(
            make_arrow_table(table, rows_by_table.pop(table.name, [])),
            folder / f"{table.name}.parquet",
        )
    assert not rows_by_table, f"unknown tables: {list(rows_by_table)}"
    return str(folder)


def assign_order_ids(*orders: dict) -> list[dict]:
    return [{"order_id": order_id, **order} for order_id, order in enumerate(orders, 1)]


# Deliberately corrupted values. The last two names sort differently by code point and in UTF-16.
_NAMES = [
    "Ann",
    "ann",
    "Ann ",
    "Anna",
    "Anne",
    "Zoë",
    "Zoe\u0308",
    "Иван",
    "",
    " ",
    None,
    "A～",
    "A😀",
]
_EMAILS = [
    "a@example.test",
    "A@EXAMPLE.TEST ",
    "b@example.test",
    "É@example.test",
    "é@example.test",
    "",
    " ",
    None,
]
_TEXTS = ["plain", "Plain", ' a "b", c\\d\r\ne\n', "", "～", "😀", None]
_TYPES = ["toys", "Toys", "toys ", "soap", "", "～", "😀", None]
_STATUSES = [
    "created",
    "in_progress",
    "in progress",
    "in-progress",
    "delivery",
    "done",
    "Done",
    "done ",
    "",
    None,
]
_PRICES = [
    *map(Decimal, ["0.00", "0.05", "-0.05", "0.10", "10.25", "-3.35", "99999999.99"]),
    None,
]
_BIRTHDAYS = [date(1900, 1, 1), date(1969, 12, 31), date(2000, 2, 29), None]
_DAYS = [
    *(
        date(2023, 12, 31),
        date(2024, 1, 1),
        date(2024, 2, 29),
        date(2024, 4, 1),
        date(2024, 6, 30),
        date(2024, 7, 1),
    ),
    *(
        date(2024, 8, 31),
        date(2024, 9, 30),
        date(2024, 10, 30),
        date(2024, 10, 31),
        date(2024, 11, 30),
    ),
    *(date(2024, 12, 1), None),
]
_LOAD_TIMESTAMPS = [
    *[utc(2024, 10, 1) - MICROSECOND] * 4,
    utc(2024, 10, 1),
    WATERMARK,
    WATERMARK + MICROSECOND,
    BATCH_TIME,
]
_VALUES = {
    "name": _NAMES,
    "email": _EMAILS,
    "address": _TEXTS,
    "birthday": _BIRTHDAYS,
    "description": _TEXTS,
    "type": _TYPES,
    "price": _PRICES,
}
_ENTITIES = ("craftsman", "product", "customer")


def generate_edge_case_tables(
    seed: int, num_orders: int = 240, num_members: int = 48
) -> dict[str, list[dict]]:
    """Generate tables with nulls, ties, duplicates, boundary values and a hot key that holds a third of the rows."""
    rng = random.Random(seed)

    def generate_attributes(entity: str) -> dict:
        values_by_column = {
            f"{entity}_{name}": values for name, values in _VALUES.items()
        }
        return {
            column: rng.choice(values)
            for column, values in values_by_column.items()
            if column in DEFAULT_ROW
        }

    defaults = {
        entity: {column: DEFAULT_ROW[column] for column in generate_attributes(entity)}
        for entity in _ENTITIES
    }
    base_attributes = {
        entity: [
            defaults[entity],
            *(generate_attributes(entity) for _ in range(num_members - 1)),
        ]
        for entity in _ENTITIES
    }

    def generate_member(entity: str, member_id: int) -> dict:
        """Return a dimension member with its base attributes, occasionally overridden by random values."""
        overrides = {
            column: value
            for column, value in generate_attributes(entity).items()
            if rng.random() < 0.04
        }
        return {
            f"{entity}_id": member_id,
            **base_attributes[entity][member_id],
            **overrides,
        }

    def generate_order(order_id: int) -> dict:
        is_hot_key = rng.random() < 1 / 3
        row = {
            "order_id": order_id,
            "order_created_date": _DAYS[0] if is_hot_key else rng.choice(_DAYS),
            "order_completion_date": rng.choice(_DAYS),
            "order_status": rng.choice(_STATUSES),
            "load_dttm": rng.choice(_LOAD_TIMESTAMPS),
        }
        for entity in _ENTITIES:
            row |= generate_member(
                entity, 0 if is_hot_key else rng.randrange(num_members)
            )
        return row

    def generate_export() -> list[dict]:
        rows = [
            generate_order(rng.randrange(-5, num_orders)) for _ in range(num_orders)
        ]
        for row in rng.sample(rows, num_orders // 20):
            row[f"{rng.choice(_ENTITIES)}_id"] = None
        return rows + rows[: num_orders // 20] + rows[:1] * (num_orders // 4)

    def generate_lookup(entity: str) -> list[dict]:
        return [
            generate_member(entity, member_id)
            for member_id in [
                *range(num_members - 3),
                *rng.choices(range(num_members), k=12),
            ]
        ]

    def generate_dimension(entity: str) -> list[dict]:
        rows = [
            generate_member(entity, member_id) for member_id in range(num_members - 6)
        ]
        rows += [
            generate_member(entity, 0) | {f"{entity}_id": -i}
            for i in range(1, num_members // 2)
        ]
        return [row | {"load_dttm": rng.choice(_LOAD_TIMESTAMPS)} for row in rows]

    src1_rows = generate_export()
    src2_rows = generate_export()
    facts = [
        row
        for row in src1_rows
        if all(row[f"{entity}_id"] is not None for entity in _ENTITIES)
    ][: num_orders // 2]
    # Repeat the hot key under the smallest id of its duplicate dimension rows, which is the id a merge matches on.
    facts += [
        generate_order(0)
        | {f"{entity}_id": 1 - num_members // 2 for entity in _ENTITIES}
        for _ in range(num_orders // 4)
    ]
    facts += [generate_order(0) for _ in range(2 * num_orders)]
    return {
        "src1_orders_wide": src1_rows,
        "src2_orders_customers": src2_rows,
        "src2_masters_products": rng.sample(src2_rows, num_orders // 2),
        "src3_orders": generate_export(),
        "src3_craftsmen": generate_lookup("craftsman"),
        "src3_customers": generate_lookup("customer"),
        "ext_products_orders": generate_export() + src1_rows[: num_orders // 10],
        "ext_customers": generate_lookup("customer"),
        **{f"d_{entity}": generate_dimension(entity) for entity in _ENTITIES},
        "f_order": [
            row | {"order_id": order_id} for order_id, row in enumerate(facts, -3)
        ],
        "legacy_mart": [
            {
                "id": 2 * i,
                "customer_id": row["customer_id"],
                "report_period": f"{row['order_created_date']:%Y-%m}",
            }
            for i, row in enumerate(facts[:num_orders], 1)
            if row["order_created_date"]
        ],
        "legacy_mart_log": [{"id": 1, "load_dttm": WATERMARK}, {"id": 2}],
    }
