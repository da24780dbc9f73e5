"""Fault injection for restart and recovery tests."""

from __future__ import annotations

from blotter.storage.table import Table
from blotter.storage.warehouse import TableName, Warehouse


class InjectedFailure(RuntimeError):
    pass


class FlakyWarehouse(Warehouse):
    """A warehouse that fails once, after a batch's files are written but before they are committed."""

    _stop: tuple[TableName, int] | None = None

    def stop_before(self, name: TableName, batch_no: int) -> None:
        self._stop = (name, batch_no)

    def table(self, name):
        return self._flaky(name, super().table(name))

    def keyed(self, name, key, version_columns=()):
        return self._flaky(name, super().keyed(name, key, version_columns))

    def _flaky(self, name: TableName, table: Table) -> Table:
        original_publish = table._publish

        def publish_or_fail(manifest, batch=None):
            if batch and self._stop == (name, batch.number):
                self._stop = None
                raise InjectedFailure(f"Stopped before {name.name}")
            return original_publish(manifest, batch)

        table._publish = publish_or_fail
        return table
