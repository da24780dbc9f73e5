"""A file-based warehouse that groups tables by namespace and registers them in Spark's catalog."""

from __future__ import annotations

import re
import uuid
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from blotter.storage.folder import Folder
from blotter.storage.keyed import KeyedTable
from blotter.storage.scratch import new_scratch_path
from blotter.storage.table import Table

# Default namespace for each layer. Can be overridden per warehouse.
DEFAULT_NAMESPACES = {
    "raw": "raw",
    "quarantine": "quarantine",
    "staging": "staging",
    "dimensions": "dw",
    "facts": "dw",
    "reports": "reports",
    "monitoring": "monitoring",
    "state": "state",
}


class TableName(NamedTuple):
    layer: str
    name: str


class Warehouse:
    """Stores tables under `<root>/<namespace>/<table>`, mapping each layer to one namespace.

    The folders are the source of truth, so no metastore is needed. Tables published by a full
    overwrite are also registered in the session catalog for SQL tools, under `catalog_prefix` +
    namespace. Set the prefix to None to disable registration.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        namespaces: Mapping[str, str] | None = None,
        catalog_prefix: str | None = "",
    ) -> None:
        overrides = {layer: name.strip() for layer, name in (namespaces or {}).items()}
        for layer, name in overrides.items():
            if layer not in DEFAULT_NAMESPACES or not re.fullmatch(
                r"\w+", name, re.ASCII
            ):
                raise ValueError(
                    f"Can't route the layer {layer!r} to the namespace {name!r}"
                )
        self.spark = spark
        self.root = Folder(spark, root).uri
        self.namespaces = DEFAULT_NAMESPACES | overrides
        self.catalog_prefix = catalog_prefix

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty, isolated warehouse that lasts until the application ends.

        It is never registered in a persistent metastore, where its entries would outlive its files.
        """
        has_metastore = spark.conf.get("spark.sql.catalogImplementation") != "in-memory"
        prefix = None if has_metastore else f"run_{uuid.uuid4().hex[:12]}_"
        return cls(spark, new_scratch_path(spark, "warehouse"), catalog_prefix=prefix)

    def table(self, name: TableName) -> Table:
        return Table(self.spark, self._path(name))

    def keyed(
        self, name: TableName, key: Sequence[str], newest_by: Sequence[str] = ()
    ) -> KeyedTable:
        return KeyedTable(self.spark, self._path(name), key, newest_by)

    def read(self, name: TableName) -> DataFrame:
        """Read the current snapshot of a table or view."""
        return self.table(name).read()

    def tables_in(self, namespace: str) -> dict[str, Table]:
        """Return the tables in a namespace by name, excluding views."""
        published = self._published_in(namespace)
        return {
            name: table
            for name, table in published.items()
            if not table.manifest().is_view
        }

    def publish(self, name: TableName, df: DataFrame, **kwargs) -> DataFrame:
        """Overwrite, register and read back a table. `kwargs` are passed to `Table.replace`."""
        table = self.table(name)
        table.replace(df, **kwargs)
        self.register(name)
        return table.read()

    def publish_view(
        self,
        name: TableName,
        source: TableName,
        expressions: list[str],
        condition: str,
        tag: str | None = None,
    ) -> None:
        """Create or replace a view over `source`, filtered by a SQL condition."""
        self.register(source)
        self.table(name).define_view(self.table(source), expressions, condition, tag)
        self.register(name)

    def register(self, name: TableName) -> None:
        """Point a table's catalog entry at its current data files."""
        self._enter(self.table(name))

    def register_all(self) -> None:
        """Refresh all catalog entries. Call this in a new session, or after appends and merges."""
        published = [
            table
            for namespace in sorted(set(self.namespaces.values()))
            for table in self._published_in(namespace).values()
        ]
        for table in sorted(published, key=lambda t: t.manifest().is_view):
            self._enter(table)

    def catalog_name(self, name: TableName) -> str:
        return ".".join(self._catalog_parts(self._path(name)))

    def new_export_path(self, prefix: str) -> str:
        """Return a unique folder path for exported files."""
        return f"{self.root}/exported-files/{prefix}-{uuid.uuid4().hex}"

    def stream_checkpoint(self, stream_name: str) -> str:
        """Return a stream's checkpoint location, which is stored alongside its target tables."""
        return f"{self.root}/stream-progress/{stream_name}"

    def _published_in(self, namespace: str) -> dict[str, Table]:
        folder = Folder(self.spark, f"{self.root}/{namespace}")
        tables = {
            name: Table(self.spark, f"{folder.uri}/{name}") for name in folder.names()
        }
        return {name: table for name, table in tables.items() if table.exists()}

    def _enter(self, table: Table) -> None:
        if self.catalog_prefix is None:
            return
        namespace, name = self._catalog_parts(table.path)
        sql_args = {"folder": table.path.rpartition("/")[0]}
        self.spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {namespace} LOCATION :folder", sql_args
        )
        manifest = table.manifest()
        if manifest.is_view:
            source = ".".join(self._catalog_parts(manifest.source))
            query = f"SELECT {', '.join(manifest.expressions)} FROM {source} WHERE {manifest.condition}"
        else:
            query = table.select_sql(namespace)
        self.spark.sql(f"CREATE OR REPLACE VIEW {namespace}.{name} AS {query}")

    def _catalog_parts(self, path: str) -> tuple[str, str]:
        *_, namespace, name = path.split("/")
        return f"`{self.catalog_prefix}{namespace}`", f"`{name}`"

    def _path(self, name: TableName) -> str:
        return f"{self.root}/{self.namespaces[name.layer]}/{name.name}"
