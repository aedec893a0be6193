"""Versioned registry snapshots with replay-safe commits.

Plain Parquet cannot be updated in place, so each version of a table is written to
its own folder ``<root>/<table>/batch_id=<id>`` and a small manifest records the
committed batch ids.  A batch is committed only after all its tables are written;
re-running a committed batch is a no-op, and re-running an uncommitted one overwrites
its own folders.  Readers take the latest committed version.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_MANIFEST_SCHEMA = "batch_id bigint, tables string, committed_at_ms bigint"


class SnapshotStore:
    """Committed versions of one or more tables under ``root``.

    The recorded batch ids are read from the manifest once and then kept in memory;
    a stream is the only writer of its store, so the cached view stays exact and a
    micro-batch costs no manifest reads.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._ids: set[int] | None = None

    @property
    def manifest_path(self) -> str:
        return f"{self.root}/_manifest"

    def table_path(self, table: str, batch_id: int) -> str:
        return f"{self.root}/{table}/batch_id={batch_id}"

    def _load(self) -> set[int]:
        if self._ids is None:
            try:
                manifest = self.spark.read.schema(_MANIFEST_SCHEMA).parquet(self.manifest_path)
                self._ids = {r["batch_id"] for r in manifest.select("batch_id").distinct().collect()}
            except Exception as err:  # the manifest does not exist before the first commit
                if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
                    raise
                self._ids = set()
        return self._ids

    def committed_ids(self) -> list[int]:
        return sorted(self._load())

    def only_committed(self, df: DataFrame) -> DataFrame:
        """Rows of ``df`` whose ``batch_id`` is recorded; partial output of a batch
        that failed and was never re-run is ignored.  Batches are recorded in order, so
        only the latest id is needed."""
        last = self.latest_before()
        return df.where(F.lit(False) if last is None else F.col("batch_id") <= last)

    def is_committed(self, batch_id: int) -> bool:
        return batch_id in self._load()

    def latest_before(self, batch_id: int | None = None) -> int | None:
        """Latest committed batch id (below ``batch_id`` when given)."""
        ids = [i for i in self._load() if batch_id is None or i < batch_id]
        return max(ids) if ids else None

    def read(self, table: str, batch_id: int) -> DataFrame:
        return self.spark.read.parquet(self.table_path(table, batch_id))

    def write(self, table: str, batch_id: int, df: DataFrame) -> None:
        df.write.mode("overwrite").parquet(self.table_path(table, batch_id))

    def commit(self, batch_id: int, tables: list[str]) -> None:
        row = self.spark.sql("SELECT * FROM VALUES (bigint(:batch_id), :tables, bigint(:at)) AS t(batch_id, tables, committed_at_ms)",
                             {"batch_id": int(batch_id), "tables": ",".join(tables), "at": int(time.time() * 1000)})
        row.write.mode("append").parquet(self.manifest_path)
        self._load().add(int(batch_id))

    def tables_of(self, batch_id: int) -> list[str]:
        """Tables written by a recorded batch."""
        manifest = self.spark.read.schema(_MANIFEST_SCHEMA).parquet(self.manifest_path)
        row = manifest.where(F.col("batch_id") == batch_id).select("tables").first()
        return row["tables"].split(",") if row else []
