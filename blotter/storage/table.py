"""Parquet tables with atomic, manifest-based commits.

Spark's overwrite mode deletes the old files before writing the new ones, so readers can see an
empty table and a failed job leaves it empty. Here each write goes to a new folder, which becomes
visible only once a small manifest file lists it. Readers use the latest manifest. A table supports
one writer at a time and never deletes data: `unused_folders` lists candidates for a retention job.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Collection, Mapping
from dataclasses import asdict, dataclass, field, replace
from datetime import datetime, timezone
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from blotter.operators.versions import DELETED_COLUMN, drop_tombstones
from blotter.session import create_local_df
from blotter.storage.buckets import Buckets
from blotter.storage.folder import Folder

# Validates written rows before they become visible to readers. Raises to abort the commit.
Validator = Callable[[DataFrame], None]


class MicroBatch(NamedTuple):
    """Identifies a streaming micro-batch. Spark assigns batch IDs in processing order."""

    source: str
    number: int


class Delivery(NamedTuple):
    """The part of a batch received so far. Batches may arrive out of order and in parts."""

    number: int | None
    rows: int
    last_load_seq: int | None


@dataclass(frozen=True)
class Manifest:
    """Snapshot metadata for one version of a table."""

    version: int = 0
    written_at: str | None = None
    columns: dict[str, str] = field(default_factory=dict)
    folders: list[str] = field(default_factory=list)
    partition_by: str | None = None
    # The last committed micro-batch ID per stream, and all merged deliveries.
    batches: dict[str, int] = field(default_factory=dict)
    deliveries: list[list] = field(default_factory=list)
    # Lineage: a free-form writer tag, and the versions of the tables whose keys are referenced.
    tag: str | None = None
    built_on: dict[str, int] = field(default_factory=dict)
    # Keyed tables only: the first folder is the base, and the optional second one is the delta.
    key: list[str] = field(default_factory=list)
    newest_by: list[str] = field(default_factory=list)
    buckets: int = 0
    # Views only: SQL select expressions and a filter over the table at the path `source`.
    source: str | None = None
    expressions: list[str] = field(default_factory=list)
    condition: str | None = None

    @property
    def is_view(self) -> bool:
        return self.source is not None

    @property
    def schema(self) -> str:
        return ", ".join(f"`{name}` {dtype}" for name, dtype in self.columns.items())

    @property
    def layout(self) -> Buckets:
        return Buckets(self.key, self.buckets)

    def covers(self, batch: MicroBatch | Delivery | None) -> bool:
        """Return whether this exact batch has already been committed."""
        if isinstance(batch, Delivery):
            return list(batch) in self.deliveries
        return batch is not None and batch.number <= self.batches.get(batch.source, -1)

    def after(self, batch: MicroBatch | Delivery | None) -> Manifest:
        if isinstance(batch, Delivery):
            return replace(self, deliveries=[*self.deliveries, list(batch)])
        return replace(self, batches=self.batches | dict([batch] if batch else []))


class MissingTableError(LookupError):
    """Raised when reading a table that has no committed version."""


class Table:
    """A table or view stored in its own folder."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self._manifests = Folder(spark, f"{path}/manifests")
        self.path = self._manifests.uri.removesuffix("/manifests")
        self._data = f"{self.path}/data"

    def manifest(self) -> Manifest:
        """Return the latest manifest, or an empty one (version 0) if the table was never written.

        Versions are contiguous, so an exponential search finds the latest in O(log n) file checks.
        """

        def is_missing(version: int) -> bool:
            return not self._manifests.holds(_manifest_name(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        version = (
            bisect_left(range(upper_bound), True, upper_bound // 2 + 1, key=is_missing)
            - 1
        )
        return self._load(version) if version else Manifest()

    def exists(self) -> bool:
        return self._manifests.holds(_manifest_name(1))

    def read(self, version: int | None = None) -> DataFrame:
        """Read a snapshot of the latest or given version. Later writes don't affect the result."""
        manifest = self._load(version) if version else self._published()
        if manifest.is_view:
            source_df = Table(self.spark, manifest.source).read()
            return source_df.where(manifest.condition).selectExpr(*manifest.expressions)
        return (
            drop_tombstones(self._stored_rows(manifest))
            if manifest.key
            else self.scan(manifest, manifest.folders)
        )

    def scan(self, manifest: Manifest, folders: list[str]) -> DataFrame:
        """Read the given data folders using the manifest's schema."""
        if not folders:
            return create_local_df(self.spark, [], manifest.schema)
        reader = self.spark.read.schema(manifest.schema)
        if manifest.partition_by:
            return (
                reader.option("basePath", self._data)
                .parquet(*folders)
                .select(*manifest.columns)
            )
        return reader.parquet(*folders)

    def select_sql(self, namespace: str) -> str:
        """Build a SELECT for the current snapshot, registering bucketed folders in `namespace`."""
        current = self._published()
        if current.key:
            return self._keyed_sql(current, namespace)
        if not current.folders:
            nulls = (
                f"CAST(NULL AS {dtype}) AS `{c}`"
                for c, dtype in current.columns.items()
            )
            return f"SELECT {', '.join(nulls)} LIMIT 0"
        relation = f"parquet.`{current.folders[0]}`"
        if len(current.folders) > 1:
            subdirs = ",".join(
                folder.removeprefix(f"{self._data}/") for folder in current.folders
            )
            relation = f"parquet.`{self._data}/{{{subdirs}}}`"
        if current.partition_by:
            relation += f" WITH ('basePath' = {json.dumps(self._data)})"
        columns = (
            f"CAST(`{c}` AS {dtype}) AS `{c}`" for c, dtype in current.columns.items()
        )
        return f"SELECT {', '.join(columns)} FROM {relation}"

    def replace(
        self,
        df: DataFrame,
        *,
        partition_by: str | None = None,
        options: Mapping[str, str] | None = None,
        gate: Validator | None = None,
        tag: str | None = None,
        built_on: Mapping[str, int] | None = None,
    ) -> None:
        """Overwrite the table atomically. Nothing is committed if the write or `gate` fails."""
        current = self.manifest()
        updated = Manifest(
            current.version,
            columns=dict(df.dtypes),
            folders=self._write(df, partition_by, options),
            partition_by=partition_by,
            batches=current.batches,
            tag=tag,
            built_on=dict(built_on or {}),
        )
        if gate:
            gate(self.scan(updated, updated.folders))
        self._publish(updated)

    def append(self, df: DataFrame, batch: MicroBatch | None = None) -> None:
        """Append rows, creating the table if needed. Already committed batches are skipped."""
        current = self.manifest()
        if not current.covers(batch):
            columns = self._columns_after(current, df)
            folders = current.folders + self._write(df, current.partition_by)
            self._publish(replace(current, columns=columns, folders=folders), batch)

    def replace_partitions(self, df: DataFrame, values: Collection[int]) -> None:
        """Overwrite the partitions in `values` with the matching rows of `df`."""
        current = self._published()
        partition_col = current.partition_by
        if partition_col is None:
            raise ValueError(f"The table at {self.path} isn't partitioned")
        self._columns_after(current, df)
        replaced_suffixes = tuple(f"/{partition_col}={value}" for value in values)
        retained = [
            folder
            for folder in current.folders
            if not folder.endswith(replaced_suffixes)
        ]
        added = self._write(df.where(col(partition_col).isin(*values)), partition_col)
        self._publish(replace(current, folders=retained + added))

    def compact(self) -> Manifest:
        """Compact the output of previous appends or merges into one folder of large files."""
        current = self._published()
        if current.key:
            folders = self._write_buckets(
                current, current.layout.arrange(self._stored_rows(current))
            )
        else:
            folders = self._write(
                self.scan(current, current.folders), current.partition_by
            )
        return self._publish(replace(current, folders=folders))

    def link(self, path: str, schema: StructType) -> None:
        """Point the table at external Parquet files without copying them."""
        columns = {column.name: column.dataType.simpleString() for column in schema}
        folders = [Folder(self.spark, path).uri]
        self._publish(
            Manifest(self.manifest().version, columns=columns, folders=folders)
        )

    def define_view(
        self,
        source: Table,
        expressions: list[str],
        condition: str,
        tag: str | None = None,
    ) -> None:
        """Store a view definition. The view always reads the latest version of its source."""
        view = Manifest(
            source=source.path, expressions=expressions, condition=condition, tag=tag
        )
        self._publish(replace(view, version=self.manifest().version))

    def size_bytes(self) -> int:
        """Return the total size of the data files in the current snapshot."""
        return self._bytes_in(self.manifest().folders)

    def unused_folders(self) -> list[str]:
        """List unreferenced folders, from old versions and from failed or in-progress writes."""
        active = self.manifest().folders
        folders = (
            f"{self._data}/{name}" for name in Folder(self.spark, self._data).names()
        )
        return [
            folder
            for folder in folders
            if not any(path.startswith(folder) for path in active)
        ]

    def _bytes_in(self, folders: list[str]) -> int:
        return sum(Folder(self.spark, folder).data_bytes() for folder in folders)

    def _load(self, version: int) -> Manifest:
        return Manifest(
            **json.loads(self._manifests.read_text(_manifest_name(version)))
        )

    def _published(self) -> Manifest:
        manifest = self.manifest()
        if manifest.version == 0:
            raise MissingTableError(f"No table is stored at {self.path}")
        return manifest

    def _bucketed(self, manifest: Manifest, folder: str) -> DataFrame:
        return manifest.layout.read(self.spark, folder, manifest.schema)

    def _stored_rows(self, manifest: Manifest) -> DataFrame:
        """Return the union of the delta and the base rows that it doesn't supersede."""
        base_df = self._bucketed(manifest, manifest.folders[0])
        if len(manifest.folders) == 1:
            return base_df
        delta_df = self._bucketed(manifest, manifest.folders[1])
        if manifest.newest_by:
            base_df = base_df.join(delta_df.hint("shuffle_hash"), manifest.key, "anti")
        return delta_df.unionByName(base_df)

    def _keyed_sql(self, manifest: Manifest, namespace: str) -> str:
        names = [
            f"{namespace}.files_{folder.rpartition('=')[2]}"
            for folder in manifest.folders
        ]
        for name, folder in zip(names, manifest.folders, strict=True):
            manifest.layout.declare(self.spark, name, folder, manifest.schema)
        columns = ", ".join(f"`{name}`" for name in manifest.columns)
        query = f"SELECT {columns} FROM {names[0]}"
        if len(names) > 1:
            if manifest.newest_by:
                anti_join = f"{names[0]} ANTI JOIN {names[1]} recent USING ({', '.join(manifest.key)})"
                query = f"SELECT /*+ SHUFFLE_HASH(recent) */ {columns} FROM {anti_join}"
            query += f" UNION ALL SELECT {columns} FROM {names[1]}"
        if DELETED_COLUMN in manifest.columns:
            return f"SELECT * EXCEPT ({DELETED_COLUMN}) FROM ({query}) WHERE NOT {DELETED_COLUMN}"
        return query

    def _columns_after(self, manifest: Manifest, df: DataFrame) -> dict[str, str]:
        columns = dict(df.dtypes)
        if manifest.version and columns != manifest.columns:
            raise ValueError(
                f"{self.path} has the columns {manifest.columns}, not {columns}"
            )
        return manifest.columns or columns

    def _write(
        self,
        df: DataFrame,
        partition_by: str | None = None,
        options: Mapping[str, str] | None = None,
    ) -> list[str]:
        folder = self._new_folder()
        df.write.options(**(options or {})).parquet(folder, partitionBy=partition_by)
        if partition_by is None:
            return [folder]
        return [
            f"{folder}/{name}"
            for name in Folder(self.spark, folder).names()
            if "=" in name
        ]

    def _write_buckets(self, manifest: Manifest, bucketed_df: DataFrame) -> list[str]:
        folder = self._new_folder()
        manifest.layout.write(bucketed_df, folder)
        return [folder]

    def _new_folder(self) -> str:
        return f"{self._data}/write_id=w{uuid.uuid4().hex}"

    def _publish(
        self, manifest: Manifest, batch: MicroBatch | Delivery | None = None
    ) -> Manifest:
        """Commit `manifest` as the next version after the one it was derived from."""
        now = datetime.now(timezone.utc).isoformat()
        updated = replace(
            manifest.after(batch), version=manifest.version + 1, written_at=now
        )
        self._manifests.create_text(
            _manifest_name(updated.version), json.dumps(asdict(updated))
        )
        return updated


def _manifest_name(version: int) -> str:
    return f"{version:010d}.json"
