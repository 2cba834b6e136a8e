"""A warehouse that stores the tables and views of every layer under one root folder."""

from __future__ import annotations

import re
from collections.abc import Iterator

from pyspark.sql import SparkSession

from carbonpanel.storage.files import Folder, unique_name
from carbonpanel.storage.relations import Table, View
from carbonpanel.storage.scratch import scratch_folder

DEV, PROD = TARGETS = ("dev", "prod")

RAW = "raw"
STAGING, INTERMEDIATE, MARTS = MODEL_LAYERS = ("staging", "intermediate", "marts")
AUDIT = "audit"
LIVE = "live"

# In dependency order: a view may read any table, but only the views of earlier layers.
LAYERS = (RAW, *MODEL_LAYERS, AUDIT, LIVE)


class Warehouse:
    """The tables and views of one target environment. Targets share only the raw layer."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        target: str = DEV,
        suffix: str = "",
        raw_namespace: str = RAW,
    ):
        """`suffix` is appended to every database name so that warehouses can share a catalog.

        Loads write to `raw_namespace`, and newly built staging views read from it.
        """
        if target not in TARGETS:
            raise ValueError(
                f"target must be one of {', '.join(TARGETS)}, not {target!r}"
            )
        is_reserved = raw_namespace.removeprefix(f"{DEV}_") in set(LAYERS) - {RAW}
        if is_reserved or not re.fullmatch("[a-z][a-z0-9_]*", raw_namespace):
            raise ValueError(f"{raw_namespace!r} cannot name the raw namespace")
        self.spark = spark
        self.root = Folder(spark, root).qualified()
        self.target = target
        self.suffix = suffix
        self.raw_namespace = raw_namespace

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        root: str,
        target: str = DEV,
        suffix: str = "",
        raw_namespace: str = RAW,
    ) -> Warehouse:
        """Open a warehouse and register its published relations in the session catalog."""
        warehouse = cls(spark, root, target, suffix, raw_namespace)
        for relation in [*warehouse.tables(), *warehouse.views()]:
            relation.register()
        return warehouse

    @classmethod
    def sandbox(cls, spark: SparkSession, target: str = DEV) -> Warehouse:
        """Create an empty, isolated warehouse for this application only."""
        return cls(
            spark,
            scratch_folder(spark, "warehouse").path,
            target,
            unique_name("_sandbox"),
        )

    def beside(
        self, target: str | None = None, raw_namespace: str | None = None
    ) -> Warehouse:
        """Return a warehouse with the same root and catalog but another target or raw namespace."""
        target = target or self.target
        raw_namespace = raw_namespace or self.raw_namespace
        return Warehouse(self.spark, self.root.path, target, self.suffix, raw_namespace)

    def namespace(self, layer: str) -> str:
        """Return a layer's namespace, prefixed with the target outside prod. Raw data is shared."""
        if layer == RAW:
            return self.raw_namespace
        return layer if self.target == PROD else f"{self.target}_{layer}"

    def table(self, layer: str, name: str) -> Table:
        namespace = self.namespace(layer)
        return Table(self.root, namespace, namespace + self.suffix, name)

    def view(self, layer: str, name: str) -> View:
        namespace = self.namespace(layer)
        return View(self.root, namespace, namespace + self.suffix, name)

    def tables(self) -> list[Table]:
        """List all published tables."""
        tables = (self.table(layer, name) for layer, name in self._names(Table.KIND))
        return [table for table in tables if table.exists()]

    def views(self) -> list[View]:
        """List all published views in dependency order."""
        views = (self.view(layer, name) for layer, name in self._names(View.KIND))
        return [view for view in views if view.exists()]

    def unused_folders(self) -> list[str]:
        """List paths orphaned by old versions or failed writes. Delete only while no job runs."""
        referenced_paths = {
            path
            for namespace in (self.root / "tables").names()
            for name in (self.root / "tables" / namespace).names()
            for path in Table(self.root, namespace, namespace, name).folders()
        }
        ancestor_paths = {
            path[: slash.start()]
            for path in referenced_paths
            for slash in re.finditer("/", path)
        }

        def iter_orphaned_paths(folder: Folder) -> Iterator[str]:
            for child in folder.children():
                if child.path in ancestor_paths:
                    yield from iter_orphaned_paths(child)
                elif child.path not in referenced_paths:
                    yield child.path

        return list(iter_orphaned_paths(self.root / "data"))

    def _names(self, kind: str) -> list[tuple[str, str]]:
        return [
            (layer, name)
            for layer in LAYERS
            for name in (self.root / f"{kind}s" / self.namespace(layer)).names()
        ]
