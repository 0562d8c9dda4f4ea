"""Store maintenance: compaction, version retention and catalog registration for SQL access."""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping

from orderloom.storage import catalog, files
from orderloom.storage.store import (
    CATALOG_NAMES,
    Draft,
    Snapshot,
    Store,
    month_of_folder,
)


def compact(store: Store) -> Snapshot:
    """Compact the tables or partitions fragmented by updates or micro-batches, without changing their rows."""
    draft = store.draft()
    original_tables = dict(draft.tables)
    for name, entry in original_tables.items():
        folder_counts = Counter(map(month_of_folder, entry["folders"]))
        patched_months = set(map(month_of_folder, entry["patches"]))
        if fragmented_months := patched_months | {
            month for month, count in folder_counts.items() if count > 1
        }:
            draft.compact(draft.describe(name), fragmented_months)
    return store.snapshot() if draft.tables == original_tables else draft.publish()


def set_catalog_names(draft: Draft, catalog_names: Mapping[str, str]) -> None:
    """Set the catalog name under which each table is registered, for this version and all later ones."""
    catalog.check_names(draft.spark, catalog_names.values())
    draft.properties[CATALOG_NAMES] = {
        **draft.properties.get(CATALOG_NAMES, {}),
        **catalog_names,
    }


def register(store: Store, catalog_names: Mapping[str, str]) -> Snapshot:
    """Register published tables in the catalog immediately, with their column comments; see `set_catalog_names`."""
    draft = store.draft()
    set_catalog_names(
        draft,
        {draft.describe(table).name: name for table, name in catalog_names.items()},
    )
    return draft.publish()


def find_expired_folders(store: Store, keep_versions: int) -> list[str]:
    """Return the folders referenced only by versions older than the latest `keep_versions`.

    Deleting them is left to the operator, who knows whether those versions still have readers.
    A running job's uncommitted output belongs to no version yet, so it is never listed.
    """
    if keep_versions < 1:
        raise ValueError("At least the newest version must be kept.")
    versions = store.versions()

    def get_referenced_folders(selected_versions: list[int]) -> set[str]:
        entries = [
            entry
            for version in selected_versions
            for entry in store.snapshot(version).tables.values()
        ]
        return {
            f"{store.root}/{folder}"
            for entry in entries
            for folder in (*entry["folders"], *entry["patches"])
        }

    expired = get_referenced_folders(
        versions[:-keep_versions]
    ) - get_referenced_folders(versions[-keep_versions:])
    return sorted(folder for folder in expired if files.exists(store.spark, folder))


def create_views(snapshot: Snapshot) -> None:
    """Register each table in a snapshot as a temporary view of the same name, with its column comments."""
    for name in snapshot.tables:
        snapshot.read(snapshot.describe(name)).createOrReplaceTempView(name)
