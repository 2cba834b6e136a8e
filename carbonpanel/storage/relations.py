"""Versioned tables and views that are published atomically.

Rows are always staged in a new folder that is invisible to readers. Publishing then writes a small
version manifest listing the table's folders and points the Spark catalog at them. A job that
fails before this commit leaves the previous version intact. Files are never modified or deleted.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from os.path import commonprefix
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from carbonpanel.storage.files import Folder, unique_name

MAX_ROWS_PER_FILE = 4_000_000
DEFAULT_CODEC = "zstd"
_CODEC = "spark.sql.parquet.compression.codec"
_PART = "part"


class NotPublishedError(LookupError):
    """Raised when a table or view is read before it has been published."""


class CommitMarker(NamedTuple):
    """Idempotency key for a job's write, which lets a retry detect that it already committed."""

    writer: str
    token: str


@dataclass(frozen=True)
class PendingBatch:
    """Rows that are staged but not yet published."""

    folder: Folder
    schema: StructType
    rows: int | None = None

    def read(self) -> DataFrame:
        return self.folder.spark.read.schema(self.schema).parquet(self.folder.path)

    def select(self, *columns: str) -> PendingBatch:
        """Return a batch over the same files, projected to `columns`."""
        return PendingBatch(
            self.folder, StructType([self.schema[name] for name in columns]), self.rows
        )

    def part_paths(self) -> list[str]:
        return [partition.path for partition in self.folder.children()]


def sql_string(text: str) -> str:
    """Quote and escape `text` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


class Relation:
    """A named table or view in a warehouse namespace, tracked by numbered version manifests."""

    KIND: str

    def __init__(self, root: Folder, namespace: str, database: str, name: str):
        self.spark = root.spark
        self.name = name
        self.namespace = namespace
        self.sql_name = f"`{database}`.`{name}`"
        self._root = root
        self._database = database
        self._versions = root / f"{self.KIND}s" / namespace / name

    def version(self) -> int:
        """Return the current version: the number of times the relation has been published."""
        return self._versions.count()

    def version_mark(self) -> CommitMarker:
        """Return the commit marker for a downstream table derived from the current version."""
        return CommitMarker(self.name, f"{self.namespace}:{self.version()}")

    def exists(self) -> bool:
        return self.version() > 0

    def is_newer_than(self, other: Relation) -> bool:
        """Return whether this relation was last published after `other`. Both must exist."""
        return self._published_millis() > other._published_millis()

    def _published_millis(self) -> int:
        return self._versions.modified_millis(
            f"{self._published()['version']:010d}.json"
        )

    def _latest(self) -> dict:
        version = self.version()
        return self._versions.read_json(f"{version:010d}.json") if version else {}

    def _published(self) -> dict:
        manifest = self._latest()
        if not manifest:
            raise NotPublishedError(
                f"{self.namespace}.{self.name} has not been loaded or built yet"
            )
        return manifest

    def _add_version(self, base_manifest: dict, **content) -> None:
        """Commit the version after `base_manifest`. Fails if a concurrent writer already did."""
        version = base_manifest.get("version", 0) + 1
        self._versions.write_json(
            f"{version:010d}.json", {"version": version, **content}
        )

    def _create_database(self) -> None:
        location = sql_string((self._root / "databases" / self._database).path)
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{self._database}` LOCATION {location}"
        )


class View(Relation):
    """A view in the Spark catalog, which reflects the current data of its upstream relations."""

    KIND = "view"

    def read(self) -> DataFrame:
        self._published()
        return self.spark.table(self.sql_name)

    def reads(self, relation: Relation) -> bool:
        return relation.sql_name in self._latest().get("query", "")

    def publish(self, query: str) -> None:
        self._define(query)
        self._add_version(self._latest(), query=query)

    def register(self) -> None:
        """Register the published version in the session catalog."""
        self._define(self._published()["query"])

    def _define(self, query: str) -> None:
        self._create_database()
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.sql_name} AS {query}")


class Table(Relation):
    """A table backed by one or more Parquet folders."""

    KIND = "table"

    def read(self, paths: Sequence[str] | None = None) -> DataFrame:
        """Read the current snapshot, or only `paths`. Later commits do not affect the result."""
        manifest = self._published()
        return self._scan(manifest, manifest["folders"] if paths is None else paths)

    def folders(self) -> list[str]:
        return self._latest().get("folders", [])

    def size_bytes(self) -> int:
        return sum(Folder(self.spark, path).size_bytes() for path in self.folders())

    def can_list(self, path: str) -> bool:
        """Return whether `path` is on the warehouse file system. A location cannot span several."""
        return Folder(self.spark, path).shares_file_system(self._root)

    def has_mark(self, mark: CommitMarker) -> bool:
        """Return whether `mark` matches its writer's latest commit."""
        return self.token_of(mark.writer) == mark.token

    def token_of(self, writer: str) -> str | None:
        return self._latest().get("marks", {}).get(writer)

    def stage(self, df: DataFrame, partition_expr: str | None = None) -> PendingBatch:
        """Write rows without publishing them, partitioned by `partition_expr` if given."""
        folder = self._root / "data" / unique_name(self.name)
        observation = Observation()
        output_df = (
            df
            if partition_expr is None
            else df.withColumn(_PART, F.expr(partition_expr))
        )
        (
            output_df.observe(observation, F.expr("count(1) AS rows"))
            .write.option("maxRecordsPerFile", MAX_ROWS_PER_FILE)
            .option("compression", self.spark.conf.get(_CODEC, None) or DEFAULT_CODEC)
            .parquet(folder.path, partitionBy=None if partition_expr is None else _PART)
        )
        return PendingBatch(
            folder, df.schema.toNullable(), observation.get.get("rows", 0)
        )

    def stage_both(
        self, df: DataFrame, condition: str
    ) -> tuple[PendingBatch, PendingBatch]:
        """Stage the rows that match `condition` and those that do not, in a single pass."""
        observation = Observation()
        observed_df = df.observe(observation, F.expr(f"count_if({condition}) AS rows"))
        batch = self.stage(observed_df, f"IF({condition}, 'kept', 'aside')")
        matched, unmatched = (
            (batch.folder / f"{_PART}={value}").create() for value in ("kept", "aside")
        )
        match_count = observation.get.get("rows", 0)
        return PendingBatch(matched, batch.schema, match_count), PendingBatch(
            unmatched, batch.schema, batch.rows - match_count
        )

    def adopt(self, path: str, schema: StructType) -> None:
        """Publish existing Parquet data as the table, without copying it."""
        self.replace(PendingBatch(Folder(self.spark, path).qualified(), schema))

    def replace(
        self, *sources: DataFrame | PendingBatch, mark: CommitMarker | None = None
    ) -> None:
        """Overwrite the table's data and schema with one or more sources that share a schema."""
        base_manifest = self._latest()
        batches = [self._staged(source) for source in sources]
        self._publish(
            base_manifest,
            batches[0].schema,
            [batch.folder.path for batch in batches],
            mark,
        )

    def replace_and_count(self, df: DataFrame) -> int:
        """Overwrite the table with `df` and return the number of rows written."""
        base_manifest = self._latest()
        batch = self.stage(df)
        self._publish(base_manifest, batch.schema, [batch.folder.path], None)
        return batch.rows

    def append(
        self, source: DataFrame | PendingBatch, mark: CommitMarker | None = None
    ) -> None:
        """Append rows unless `mark` is already committed. Missing columns are null."""
        if mark and self.has_mark(mark):
            # The previous attempt may have failed between the commit and the catalog update.
            return self.register()
        base_manifest = self._latest()
        schema = self._schema_accepting(base_manifest, source.schema)
        folders = base_manifest.get("folders", [])
        if folders and not self.can_list(folders[0]):
            folders = [self.stage(self._scan(base_manifest, folders)).folder.path]
        self._publish(
            base_manifest, schema, [*folders, self._staged(source).folder.path], mark
        )

    def replace_paths(
        self,
        paths: Collection[str],
        schema: StructType,
        mark: CommitMarker | None = None,
    ) -> None:
        """Publish a version made up of exactly these existing or newly staged files and folders."""
        if not paths:
            paths = [(self._root / "data" / unique_name(self.name)).create().path]
        self._publish(self._latest(), schema, list(paths), mark)

    def replace_partitions(self, df: DataFrame, column: str) -> PendingBatch:
        """Overwrite the partition for each value of the integer `column` that occurs in `df`.

        Single-partition folders are replaced or retained without being read. Unpartitioned
        folders, such as those from appends, are split into partitions when first encountered.
        """
        base_manifest = self._latest()
        schema = self._schema_accepting(base_manifest, df.schema)
        partition_expr = (
            f"concat('{column}_', coalesce(CAST({column} AS STRING), 'null'))"
        )
        batch = self.stage(df.hint("rebalance", column), partition_expr)
        if not batch.rows:
            return batch
        folders = batch.part_paths()
        replaced_partitions = {_parse_partition_value(path) for path in folders}
        unpartitioned_paths = []
        for path in base_manifest.get("folders", []):
            if not _parse_partition_value(path).startswith(f"{column}_"):
                unpartitioned_paths.append(path)
            elif _parse_partition_value(path) not in replaced_partitions:
                folders.append(path)
        if unpartitioned_paths:
            retained_df = self._scan(base_manifest, unpartitioned_paths).filter(
                ~F.expr(partition_expr).isin(replaced_partitions)
            )
            folders += self.stage(
                retained_df.hint("rebalance", column), partition_expr
            ).part_paths()
        self._publish(base_manifest, schema, folders, None)
        return batch

    def register(self) -> None:
        """Register the published version in the session catalog."""
        manifest = self._published()
        self._define(StructType.fromJson(manifest["schema"]), manifest["folders"])

    def _staged(self, source: DataFrame | PendingBatch) -> PendingBatch:
        return source if isinstance(source, PendingBatch) else self.stage(source)

    def _scan(self, manifest: dict, folders: Sequence[str]) -> DataFrame:
        return self.spark.read.schema(StructType.fromJson(manifest["schema"])).parquet(
            *folders
        )

    def _schema_accepting(
        self, base_manifest: dict, incoming_schema: StructType
    ) -> StructType:
        if not base_manifest:
            return incoming_schema.toNullable()
        table_schema = StructType.fromJson(base_manifest["schema"])
        unknown_fields = sorted(
            set(_field_signatures(incoming_schema))
            - set(_field_signatures(table_schema))
        )
        if unknown_fields:
            raise ValueError(f"{self.name} has no columns {', '.join(unknown_fields)}")
        return table_schema

    def _publish(
        self,
        base_manifest: dict,
        schema: StructType,
        folders: list[str],
        mark: CommitMarker | None,
    ) -> None:
        markers = base_manifest.get("marks", {}) | (
            {mark.writer: mark.token} if mark else {}
        )
        self._add_version(
            base_manifest, schema=schema.jsonValue(), folders=folders, marks=markers
        )
        self._define(schema, folders)

    def _define(self, schema: StructType, folders: list[str]) -> None:
        """Register the table as an external table, so the catalog does not own its files.

        An existing entry is altered in place. It is dropped only if a column is removed or changed.
        """
        location = _build_path_glob(folders)
        if self.spark.catalog.tableExists(self.sql_name):
            metadata = [
                row[:2]
                for row in self.spark.sql(f"DESC EXTENDED {self.sql_name}").collect()
            ]
            columns = [
                ":".join(column) for column in metadata[: metadata.index(("", ""))]
            ]
            if dict(metadata)["Type"] != "EXTERNAL":
                raise ValueError(
                    f"{self.sql_name} exists and does not belong to a warehouse"
                )
            if columns == _field_signatures(schema)[: len(columns)]:
                alter_table = f"ALTER TABLE {self.sql_name}"
                if unquote(dict(metadata)["Location"]) != location:
                    self.spark.sql(f"{alter_table} SET LOCATION {sql_string(location)}")
                if new_fields := schema[len(columns) :]:
                    self.spark.sql(
                        f"{alter_table} ADD COLUMNS ({new_fields.toNullable().toDDL()})"
                    )
                return
            self.spark.sql(f"DROP TABLE {self.sql_name}")
        self._create_database()
        self.spark.sql(
            f"CREATE TABLE {self.sql_name} ({schema.toDDL()}) "
            f"USING parquet LOCATION {sql_string(location)}"
        )


def _build_path_glob(folders: Sequence[str]) -> str:
    """Return a single path or glob pattern that matches exactly these folders."""
    if len(folders) == 1:
        return folders[0]
    parent = commonprefix(folders).rpartition("/")[0]
    relative_paths = (path[len(parent) + 1 :].replace(",", r"\,") for path in folders)
    return f"{parent}/{{{','.join(relative_paths)}}}"


def _parse_partition_value(path: str) -> str:
    """Return a folder's partition value, or an empty string if it is not a partition folder."""
    name = path.rpartition("/")[2]
    return name.removeprefix(f"{_PART}=") if name.startswith(f"{_PART}=") else ""


def _field_signatures(schema: StructType) -> list[str]:
    return [field.simpleString() for field in schema]
