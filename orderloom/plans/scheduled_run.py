"""The end-to-end scheduled pipeline, from source exports to the mart."""

from __future__ import annotations

from datetime import datetime

from orderloom.mart.orders import OrderTables
from orderloom.plans.mart_update import build_mart, update_mart
from orderloom.plans.warehouse_load import WarehouseLoad
from orderloom.schemas import MART
from orderloom.storage.store import Snapshot, Store


def load_and_update(load: WarehouseLoad, mart_store: Store) -> Snapshot:
    """Publish the warehouse, build or update the mart from that same version, and return the mart snapshot.

    Safe to retry after a failure at any point: the load resumes or is a no-op, and the mart's watermark
    is published atomically with its rows. Rows timestamped by the load always reach the mart, even
    when a past batch time is rerun on corrected exports.
    """
    tables = OrderTables.of(load.run())
    if MART not in mart_store.snapshot():
        return build_mart(tables, mart_store)
    return update_mart(
        tables, mart_store, redo_after=load.batch_time - datetime.resolution
    )
