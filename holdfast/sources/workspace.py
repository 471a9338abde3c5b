"""A job's output directory, with write operations that make the job safe to rerun."""

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from holdfast.runtime import materialize, get_shared_dir
from holdfast.sources.tables import exists, read_if_present, rename, table_path

PARTITION_COLUMN = "part"

_NUM_HASH_PARTITIONS = 16
_BLOCK_BITS = 17


def hash_partition(*keys: str) -> Column:
    """Hash ``keys`` to distribute an upserted table's rows evenly across a fixed number of partitions."""
    return F.pmod(F.xxhash64(*keys), F.lit(_NUM_HASH_PARTITIONS))


def counter_partition(counter_column: str) -> Column:
    """Partition a history table by ranges of an increasing per-deployment counter, so appends touch few partitions."""
    return F.shiftright(
        counter_column, _BLOCK_BITS
    ) * _NUM_HASH_PARTITIONS + hash_partition("deployment_id")


@dataclass(frozen=True)
class Workspace:
    """A directory of plain Parquet tables with the same layout as the input tables.

    One job's workspace can therefore be another job's ``data_dir``. Concurrent writes to the
    same table are not supported.
    """

    spark: SparkSession
    root: str

    @classmethod
    def open(cls, spark: SparkSession, output_dir: str | None) -> "Workspace":
        """Open the workspace at ``output_dir``, defaulting to a new one in the cluster's shared directory."""
        root = output_dir or f"{get_shared_dir(spark)}/holdfast-{uuid.uuid4().hex}"
        return cls(spark, str(root).rstrip("/"))

    def folder(self, name: str) -> str:
        """Return the path for a non-table artifact, such as a model or streaming checkpoint."""
        return f"{self.root}/{name}"

    def path(self, name: str) -> str:
        """Return the path of a table's current version."""
        return self._current(table_path(self.root, name))

    def has(self, name: str) -> bool:
        """Return whether a table exists."""
        return exists(self.spark, self.path(name))

    def read(self, name: str, schema: StructType | str) -> DataFrame:
        """Read the ``schema`` columns in order, or return an empty DataFrame if the table does not exist."""
        return read_if_present(self.spark, self.path(name), schema)

    def read_beside(self, name: str, rows: DataFrame, part: Column) -> DataFrame:
        """Read only the partitions that ``rows`` maps to. ``rows`` must be a stored table or materialized."""
        if not self.has(name):
            return self.read(name, rows.schema)
        partition_values = [row[0] for row in rows.select(part).distinct().collect()]
        return (
            self.read(name, rows.withColumn(PARTITION_COLUMN, part).schema)
            .filter(F.col(PARTITION_COLUMN).isin(partition_values))
            .drop(PARTITION_COLUMN)
        )

    def replace(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite a table and read it back. If the write fails, the previous version is left intact."""
        with self._swapped_in(table_path(self.root, name)) as standby_path:
            rows.write.mode("overwrite").parquet(standby_path)
        return self.read(name, rows.schema)

    @contextmanager
    def replacing(self, name: str) -> Iterator["Workspace"]:
        """Yield a staging workspace for related tables, which atomically replace :meth:`published` on success."""
        with self._swapped_in(self.folder(name)) as standby_path:
            yield Workspace(self.spark, standby_path)

    def published(self, name: str) -> "Workspace":
        """Return the workspace last published by :meth:`replacing`."""
        return Workspace(self.spark, self._current(self.folder(name)))

    def replace_partitions(
        self, name: str, rows: DataFrame, partition_column: str
    ) -> None:
        """Dynamically overwrite the partitions present in ``rows``, committing once all are written."""
        writer = rows.write.partitionBy(partition_column).option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.mode("overwrite").parquet(self.path(name))

    def append(self, name: str, rows: DataFrame, part: Column | None = None) -> None:
        """Append rows to a table, optionally partitioned by the expression ``part``."""
        writer = (
            rows.write
            if part is None
            else rows.withColumn(PARTITION_COLUMN, part).write.partitionBy(
                PARTITION_COLUMN
            )
        )
        writer.mode("append").parquet(self.path(name))

    def append_new(
        self,
        name: str,
        rows: DataFrame,
        keys: Sequence[str],
        part: Column | None = None,
    ) -> DataFrame:
        """Append rows whose keys are not already in the table, and return the full table.

        Idempotent, even after an interrupted call. If given, ``part`` derives a row's partition from its key,
        and only the affected partitions are scanned for existing keys, regardless of table size.
        """
        new_df = rows
        if self.has(name):
            if part is None:
                existing_df = self.read(name, rows.schema)
            else:
                rows = materialize(rows)
                existing_df = self.read_beside(name, rows, part)
            new_df = rows.join(
                existing_df,
                [rows[key].eqNullSafe(existing_df[key]) for key in keys],
                "left_anti",
            )
        self.append(name, new_df, part)
        return self.read(name, rows.schema)

    def upsert(
        self,
        name: str,
        updates_df: DataFrame,
        keys: Sequence[str],
        part: Column,
        batch_id: int | None = None,
        combine: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Upsert ``updates_df`` into a table, rewriting only the affected partitions.

        ``part`` derives a row's partition from its key. An incoming row replaces the existing row
        with the same key. If ``combine`` is given, it instead reduces the union of existing and
        incoming rows to one row per key.

        New partitions are staged before any existing ones are overwritten. When a stream replays
        ``batch_id`` after a restart, the staged rows are republished instead of being merged
        again, so even running totals count each batch exactly once.
        """
        if batch_id is None and not self.has(name):
            self._publish(name, updates_df, part)
            return
        updates_df = materialize(updates_df)
        if updates_df.isEmpty():
            return
        revision = uuid.uuid4().hex if batch_id is None else str(batch_id)
        staging_dir = self.folder(f"staging/{name}")
        revision_path = f"{staging_dir}/revision={revision}"
        if not (
            exists(self.spark, f"{staging_dir}/_SUCCESS")
            and exists(self.spark, revision_path)
        ):
            existing_df = self.read_beside(name, updates_df, part)
            if combine:
                merged_df = combine(existing_df.unionByName(updates_df))
            else:
                merged_df = existing_df.join(
                    updates_df, list(keys), "left_anti"
                ).unionByName(updates_df)
            writer = merged_df.withColumn(
                "revision", F.lit(revision)
            ).write.partitionBy("revision")
            writer.option("partitionOverwriteMode", "static").mode("overwrite").parquet(
                staging_dir
            )
        self._publish(
            name, self.spark.read.schema(updates_df.schema).parquet(revision_path), part
        )

    def _publish(self, name: str, rows: DataFrame, part: Column) -> None:
        self.replace_partitions(
            name,
            rows.withColumn(PARTITION_COLUMN, part).hint("rebalance", PARTITION_COLUMN),
            PARTITION_COLUMN,
        )

    @contextmanager
    def _swapped_in(self, live_path: str) -> Iterator[str]:
        """Yield a standby path for writing a new version, then swap it with ``live_path``.

        The old version remains under ``previous`` as a backup until the next write overwrites it.
        """
        standby_path = self._spare(live_path)
        self._finish_swap(live_path)
        yield standby_path
        if exists(self.spark, live_path):
            rename(self.spark, live_path, f"{standby_path}.outgoing")
        rename(self.spark, standby_path, live_path)
        self._finish_swap(live_path)

    def _finish_swap(self, live_path: str) -> None:
        """Move the outgoing version to the standby path, or restore it if the new version never went live."""
        if exists(self.spark, outgoing_path := f"{self._spare(live_path)}.outgoing"):
            rename(
                self.spark,
                outgoing_path,
                self._spare(live_path) if exists(self.spark, live_path) else live_path,
            )

    def _current(self, live_path: str) -> str:
        """Return the path of the latest committed version, even during a swap."""
        outgoing_path = f"{self._spare(live_path)}.outgoing"
        return (
            outgoing_path
            if not exists(self.spark, live_path) and exists(self.spark, outgoing_path)
            else live_path
        )

    def _spare(self, live_path: str) -> str:
        return self.folder(f"previous{live_path.removeprefix(self.root)}")
