"""Streaming jobs on live data, read from Parquet files in one landing directory per table."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from orderloom import schemas
from orderloom.schemas import Table
from orderloom.sources.tables import Tables
from orderloom.streaming import merges, monitors, staging
from orderloom.streaming.feeds import read_stream
from orderloom.streaming.sink import StreamJob
from orderloom.warehouse.dimensions import DIMENSIONS, Dimension


@dataclass(frozen=True)
class LiveInputs:
    """A job's inputs: files streamed from `<landing>/<table>`, and static `tables`."""

    landing: str
    tables: Tables
    files_per_batch: int = 1000

    def stream(self, table: Table) -> DataFrame:
        path = f"{self.landing.rstrip('/')}/{table.name}"
        return read_stream(self.tables.spark, path, table.schema, self.files_per_batch)


def _stage_ext(inputs: LiveInputs) -> StreamJob:
    return staging.stage_with_customers(
        inputs.stream(schemas.EXT_ORDERS), inputs.tables.read(schemas.EXT_CUSTOMERS)
    )


def _stage_src2(inputs: LiveInputs) -> StreamJob:
    return staging.stage_with_listings(
        inputs.stream(schemas.SRC2_ORDERS), inputs.stream(schemas.SRC2_LISTINGS)
    )


def _make_dimension_merge_job(
    dimension: Dimension,
) -> Callable[[LiveInputs], StreamJob]:
    def build_job(inputs: LiveInputs) -> StreamJob:
        initial_df = inputs.tables.read(dimension.table)
        return merges.merge_into_dimension(
            inputs.stream(schemas.SRC1_ORDERS), initial_df, dimension
        )

    return build_job


def _merge_facts(inputs: LiveInputs) -> StreamJob:
    return merges.merge_into_facts(inputs.stream(schemas.SRC1_ORDERS), inputs.tables)


def _refresh_mart(inputs: LiveInputs) -> StreamJob:
    customers = inputs.tables.read(schemas.D_CUSTOMER)
    products = inputs.tables.read(schemas.D_PRODUCT)
    return merges.refresh_mart(inputs.stream(schemas.F_ORDER), customers, products)


def _count_statuses(inputs: LiveInputs) -> StreamJob:
    return monitors.count_daily_statuses(
        inputs.stream(schemas.F_ORDER), inputs.tables.read(schemas.D_PRODUCT)
    )


def _monitor_ext_quality(inputs: LiveInputs) -> StreamJob:
    return monitors.watch_source_quality(inputs.stream(schemas.EXT_ORDERS))


LIVE_JOBS: dict[str, Callable[[LiveInputs], StreamJob]] = {
    "stage-ext": _stage_ext,
    "stage-src2": _stage_src2,
    **{
        f"merge-{dimension.entity}": _make_dimension_merge_job(dimension)
        for dimension in DIMENSIONS
    },
    "merge-facts": _merge_facts,
    "refresh-mart": _refresh_mart,
    "count-statuses": _count_statuses,
    "watch-ext": _monitor_ext_quality,
}
