"""A table that takes upserts and deletes at a cost that follows the batch, not the table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from carbonpanel.storage.relations import CommitMarker
from carbonpanel.storage.warehouse import LIVE, Warehouse

DELETED = "_deleted"
MAX_PENDING_BATCHES = 24


class KeyedTable:
    """Changes are appended to `<name>_changes`, and the view `<name>` shows each key's last one.

    Every so many batches the changes are rewritten as the rows that are current.
    """

    def __init__(self, warehouse: Warehouse, name: str, keys: Sequence[str]):
        self._changes = warehouse.table(LIVE, f"{name}_changes")
        self._current = warehouse.view(LIVE, name)
        self._keys = keys

    def exists(self) -> bool:
        return self._current.exists()

    def read(self) -> DataFrame:
        return self._current.read()

    def apply(self, changes: DataFrame, mark: CommitMarker) -> None:
        """Upsert one row per key. A row deletes its key instead if it has DELETED set to true."""
        columns = [column for column in changes.columns if column != DELETED]
        deleted = DELETED if DELETED in changes.columns else f"false AS {DELETED}"
        sequence = f"{self._changes.version() + 1}L AS _sequence"
        # Staged even when repeated, because a stream saves its state only if the batch is read.
        batch = self._changes.stage(changes.selectExpr(*columns, sequence, deleted))
        self._changes.append(batch, mark)
        if not self.exists():
            self._current.publish(self._last_changes(columns))
        if len(self._changes.folders()) > MAX_PENDING_BATCHES:
            current = self.read().selectExpr(
                "*", "0L AS _sequence", f"false AS {DELETED}"
            )
            self._changes.replace(current)

    def _last_changes(self, columns: Sequence[str]) -> str:
        return f"""
            SELECT {", ".join(columns)}
            FROM (
                SELECT *, max(_sequence) OVER (PARTITION BY {", ".join(self._keys)}) AS _last
                FROM {self._changes.sql_name}
            )
            WHERE _sequence = _last AND NOT {DELETED}
        """
