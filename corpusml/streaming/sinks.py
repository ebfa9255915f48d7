"""Idempotent Parquet sinks that commit each batch ID exactly once.

Each batch is written to a staging folder and committed with a single rename, so an interrupted run
never leaves a partial batch in the table, and replayed batches are detected and skipped. Like
Spark's streaming checkpoints, this requires storage with atomic renames and one writer at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from corpusml.operators.frames import create_small_dataframe
from corpusml.sources.storage import FileSystem

ALWAYS_REWRITE_BYTES = 256 * 2**20
RETAINED_SNAPSHOTS = 5
INHERITED_SNAPSHOT_GROWTH = 4


def write_if_absent(
    spark: SparkSession, folder: str, name: str, write_fn: Callable[[str], None]
) -> str:
    """Atomically create ``<folder>/<name>`` with ``write_fn`` if it does not exist, and return its path."""
    fs = FileSystem(spark, folder)
    target_path = f"{folder}/{name}"
    if not fs.exists(target_path):
        staging_path = f"{folder}/_drafts/{uuid.uuid4().hex}"
        write_fn(staging_path)
        fs.make_folder(staging_path)
        fs.publish(staging_path, target_path)
    return target_path


class BatchTable:
    """An append-only table with one ``batch=<n>`` partition per batch, compatible with any Parquet reader."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.path = path
        self._spark = spark
        self._schema = StructType.fromDDL(schema)
        self._files = FileSystem(spark, path)

    def commit(self, df: DataFrame, batch_id: int) -> None:
        self._write(df, f"batch={batch_id}")

    def read(self) -> DataFrame:
        return self._read(
            [f"{self.path}/batch={batch_id}" for batch_id in self._numbers("batch")]
        )

    def next_batch(self) -> int:
        return max(self._numbers("batch"), default=-1) + 1

    def _numbers(self, kind: str) -> list[int]:
        name_parts = (name.partition("=") for name in self._files.names_in(self.path))
        return sorted(
            int(batch_id) for prefix, _, batch_id in name_parts if prefix == kind
        )

    def _write(self, df: DataFrame, name: str) -> str:
        return write_if_absent(
            self._spark, self.path, name, df.to(self._schema).write.parquet
        )

    def _read(self, folders: list[str]) -> DataFrame:
        if not folders:
            return create_small_dataframe(self._spark, [], self._schema.toDDL())
        return self._spark.read.schema(self._schema).parquet(*folders)


class MergedTable(BatchTable):
    """A table with one row per key, updated by merging in each batch.

    ``snapshot=<n>`` holds the table as of batch n. Small tables write a new snapshot for every
    batch. Large tables append batches as deltas and merge on read, compacting once the deltas
    reach the size of the snapshot. The amortized cost of a batch is therefore proportional to the
    batch size rather than the table size.

    A run deletes only folders that it wrote itself. To avoid leaving a copy of the table after every
    scheduled run, a previous run's snapshot is replaced only once the deltas are several times its
    size. ``superseded_folders`` lists the folders that a retention job may delete.

    Args:
        merge_fn: reduces rows to one per key. Merging partial results must match merging all rows at once.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge_fn: Callable[[DataFrame], DataFrame],
        always_rewrite_bytes: int = ALWAYS_REWRITE_BYTES,
    ):
        super().__init__(spark, path, schema)
        self._merge = merge_fn
        self._always_rewrite_bytes = always_rewrite_bytes
        self._own_folders: set[str] = set()
        self._retired: list[list[str]] = []

    def commit(self, df: DataFrame, batch_id: int) -> None:
        if batch_id < self.next_batch():
            return
        df = df.to(self._schema)
        snapshot, deltas = self._live_folders()
        snapshot_bytes, delta_bytes = (
            sum(map(self._files.size_of, folders)) for folders in (snapshot, deltas)
        )
        if self._own_folders.issuperset(snapshot):
            skip_compaction = snapshot_bytes > max(
                delta_bytes, self._always_rewrite_bytes
            )
        else:
            skip_compaction = INHERITED_SNAPSHOT_GROWTH * snapshot_bytes > delta_bytes
        if skip_compaction:
            self._own_folders.add(self._write(self._merge(df), f"batch={batch_id}"))
        else:
            merged_df = self._merge(self._read(snapshot + deltas).unionByName(df))
            self._own_folders.add(self._write(merged_df, f"snapshot={batch_id}"))
            self._retire(snapshot + deltas)

    def read(self) -> DataFrame:
        snapshot, deltas = self._live_folders()
        df = self._read(snapshot + deltas)
        return self._merge(df) if deltas else df

    def next_batch(self) -> int:
        return max(super().next_batch(), max(self._numbers("snapshot"), default=-1) + 1)

    def superseded_folders(self) -> list[str]:
        """Return the snapshot and batch folders already compacted into the latest snapshot."""
        snapshot, deltas = self._live_folders()
        folders = (
            f"{self.path}/{kind}={batch_id}"
            for kind in ("snapshot", "batch")
            for batch_id in self._numbers(kind)
        )
        return [folder for folder in folders if folder not in snapshot + deltas]

    def _retire(self, superseded: list[str]) -> None:
        """Expire old versions, retaining the last few for in-flight readers and all written by previous runs."""
        self._retired.append(superseded)
        if len(self._retired) >= RETAINED_SNAPSHOTS:
            for folder in self._own_folders.intersection(self._retired.pop(0)):
                self._files.delete(folder)
                self._own_folders.remove(folder)

    def _live_folders(self) -> tuple[list[str], list[str]]:
        """Return the folders of the latest snapshot, if any, and of the batches committed after it."""
        snapshot_ids = self._numbers("snapshot")[-1:]
        delta_ids = [
            batch_id
            for batch_id in self._numbers("batch")
            if batch_id > max(snapshot_ids, default=-1)
        ]
        return (
            [f"{self.path}/snapshot={batch_id}" for batch_id in snapshot_ids],
            [f"{self.path}/batch={batch_id}" for batch_id in delta_ids],
        )
