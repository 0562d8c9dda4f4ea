"""Tests for atomic table publishing, upserts and scratch space."""

from __future__ import annotations

import random
import shutil
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow as pa
import pytest
from pyspark.errors import PySparkException

from orderloom.schemas import (
    BIGINT,
    TEXT,
    declare_table,
    nullable_field,
    required_field,
)
from orderloom.storage import store as store_module
from orderloom.storage import upkeep
from orderloom.storage.scratch import materialize, new_shared_path, scratch_scope
from orderloom.storage.store import (
    Quarantine,
    ConcurrentPublishError,
    MissingTableError,
)
from tests.comparing import assert_rows

ITEMS = declare_table(
    "items",
    required_field("id", BIGINT, "Number of the item"),
    required_field("name", TEXT),
    key=("id",),
)
NULL_NAME_QUARANTINE = Quarantine(
    declare_table("nameless_items", nullable_field("id", BIGINT), key=("id",)),
    "name IS NULL",
)


def items(spark, names_by_id: dict):
    return spark.createDataFrame(
        pa.table(
            {
                "id": list(names_by_id),
                "name": pa.array(names_by_id.values(), pa.string()),
            }
        )
    )


def publish(store, names_by_id: dict):
    draft = store.draft()
    draft.replace(ITEMS, items(store.spark, names_by_id))
    return draft.publish()


def test_draft_is_not_visible_until_published(spark, store):
    publish(store, {1: "old"})
    draft = store.draft()
    draft.replace(ITEMS, items(spark, {1: "new"}))
    assert_rows(store.snapshot().read(ITEMS), "name", ("old",))
    draft.publish()
    assert_rows(store.snapshot().read(ITEMS), "name", ("new",))
    assert_rows(store.snapshot(1).read(ITEMS), "name", ("old",))


def test_second_concurrent_publish_is_rejected(store):
    stale_draft = store.draft()
    publish(store, {1: "first"})
    with pytest.raises(ConcurrentPublishError):
        stale_draft.publish()
    assert_rows(store.snapshot().read(ITEMS), "name", ("first",))


def test_missing_table_raises_except_with_read_or_empty(store):
    with pytest.raises(MissingTableError, match="items"):
        store.snapshot().read(ITEMS)
    assert_rows(store.snapshot().read_or_empty(ITEMS), "id name")


def test_null_in_required_column_fails_write(store):
    with pytest.raises(PySparkException, match="items.name must not be null"):
        publish(store, {1: None})
    assert store.versions() == []


def test_quarantined_rows_may_have_nulls_in_required_columns(spark, store):
    draft = store.draft()
    draft.replace(ITEMS, items(spark, {1: "a", 2: None, 3: ""}), NULL_NAME_QUARANTINE)
    assert_rows(draft.read(ITEMS), "id name", (1, "a"), (3, ""))
    assert_rows(draft.read(NULL_NAME_QUARANTINE.table), "id", (2,))


def test_upserts_and_deletes_match_dict_semantics_across_compactions(
    spark, store, monkeypatch
):
    monkeypatch.setattr(store_module, "MAX_PATCHES", 3)
    rng, expected = random.Random(1), {}
    for step in range(7):
        changes = {
            key: rng.choice([None, f"step {step}"]) for key in rng.sample(range(12), 6)
        }
        draft = store.draft()
        draft.upsert(ITEMS, items(spark, changes), removed="name IS NULL")
        snapshot = draft.publish()
        expected = {key: name for key, name in (expected | changes).items() if name}
        assert_rows(snapshot.read(ITEMS), "id name", *expected.items())
        filtered_df = snapshot.read(ITEMS, only=lambda df: df.filter("id < 5"))
        assert_rows(filtered_df, "id", *((key,) for key in expected if key < 5))
        assert len(snapshot.tables[ITEMS.name]["patches"]) <= 3


def test_repeated_upserts_to_one_partition_do_not_rewrite_others(spark, store):
    table = declare_table(
        "by_month",
        *ITEMS.schema,
        nullable_field("month", TEXT),
        key=("id",),
        month_from="month",
    )
    draft = store.draft()
    df = spark.sql(
        "VALUES (1, 'a', '2024-01'), (2, 'b', NULL), (3, 'c', '2024-02') AS rows(id, name, month)"
    )
    draft.replace(table, df)
    other_partitions = {
        folder
        for folder in draft.tables[table.name]["folders"]
        if not folder.endswith("2024-02")
    }
    for step in range(20):
        draft.upsert(
            table,
            spark.sql(f"SELECT 3 AS id, 'step {step}' AS name, '2024-02' AS month"),
        )
    entry = draft.tables[table.name]
    assert (
        len(other_partitions) == 2
        and other_partitions < set(entry["folders"])
        and len(entry["patches"]) <= store_module.MAX_PATCHES
    )
    assert_rows(draft.read(table), "id name", (1, "a"), (2, "b"), (3, "step 19"))
    assert all(
        "period=undated" in path
        for path in draft.read(table, months=["undated"]).inputFiles()
    )


def test_decide_once_reuses_first_value(store):
    assert [
        store.decide_once("shards", lambda: shard_count) for shard_count in (4, 8)
    ] == [4, 4]


def test_retained_versions_stay_readable_after_deleting_expired_folders(spark, store):
    publish(store, {1: "a", 2: "b"})
    draft = store.draft()
    draft.upsert(ITEMS, items(spark, {2: "c"}))
    draft.publish()
    assert upkeep.find_expired_folders(store, keep_versions=1) == []

    assert upkeep.compact(store).version == upkeep.compact(store).version == 3
    expired_folders = upkeep.find_expired_folders(store, keep_versions=1)
    assert (
        len(expired_folders) == 2
        and upkeep.find_expired_folders(store, keep_versions=2) == []
    )
    for folder in expired_folders:
        shutil.rmtree(folder)
    assert_rows(store.snapshot().read(ITEMS), "id name", (1, "a"), (2, "c"))


def test_views_include_column_comments(spark, store):
    upkeep.create_views(publish(store, {1: "a"}))
    assert_rows(
        spark.sql("DESCRIBE items"),
        "col_name comment",
        ("id", "Number of the item"),
        ("name", None),
    )


def test_scratch_scope_deletes_only_its_own_files(spark):
    def write_scratch_file() -> Path:
        return Path(urlparse(materialize(spark.range(0, 3, 1, 1)).inputFiles()[0]).path)

    unscoped_file = write_scratch_file()
    with scratch_scope(spark):
        scoped_file = write_scratch_file()
        assert scoped_file.exists()
    assert unscoped_file.exists() and not scoped_file.exists()


def test_cluster_scratch_space_requires_shared_checkpoint_dir():
    def make_cluster_session(settings: dict) -> SimpleNamespace:
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=settings, sparkContext=context)

    assert new_shared_path(
        make_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"}), "x"
    ).startswith("hdfs:///shared/orderloom/")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_shared_path(make_cluster_session({}), "x")
