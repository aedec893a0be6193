"""Shared pieces of the jobs: writing registry snapshots and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loglens.operators.registry import REGISTRY_COLUMNS
from loglens.operators.snapshots import SnapshotStore
from loglens.session import new_run_dir
from loglens.sources import tables

REGISTRY_TABLE = "registry"


def save_registry(spark: SparkSession, registry: DataFrame, root: str | None = None) -> DataFrame:
    """Write ``registry`` as the next snapshot under ``root`` and return it read back."""
    store = SnapshotStore(spark, root or new_run_dir(spark, "registry"))
    last = store.latest_before()
    batch_id = 0 if last is None else last + 1
    store.write(REGISTRY_TABLE, batch_id, registry.select(*REGISTRY_COLUMNS))
    store.commit(batch_id, [REGISTRY_TABLE])
    return store.read(REGISTRY_TABLE, batch_id)


def current_registry(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The latest snapshot under ``root``, so that jobs given the same folder continue one
    registry; without a folder or a snapshot in it, the registry table."""
    store = SnapshotStore(spark, root) if root else None
    last = store.latest_before() if store else None
    return tables.host_registry(spark, data_dir) if last is None else store.read(REGISTRY_TABLE, last)
