"""Versioned collections of tables with snapshot reads and atomic commits.

A dataset is a folder. In its unversioned form it holds one ``<table>.parquet`` per table. Jobs
never modify these files: they write new Parquet folders and then commit a small manifest,
``_versions/<n>.json``, which lists each table's folders. Readers use the latest manifest, so they
see either all of a job's writes or none, and a failed job leaves the previous version intact.
Unchanged tables are referenced rather than copied.

``<table>.parquet`` always remains the table's inbox (landing path): files delivered there are
appended to the table. A job that rewrites the table records which files it has ingested, so that
none is counted twice.
"""

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from threading import Lock
from typing import Any
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillbook.schema import FEEDS, STORED_TABLES
from tillbook.session import run_concurrently
from tillbook.sources import files
from tillbook.sources.buckets import Buckets
from tillbook.sources.literal import create_literal_df
from tillbook.sources.scratch import resolve_output_folder

Layout = Callable[[DataFrame], DataFrameWriter]

DECLARED_SCHEMAS = {table.name: table.schema for table in (*STORED_TABLES, *FEEDS)}

# Key in ``notes`` that maps each rewritten table to the inbox files it has already ingested.
_INGESTED_DELIVERIES = "absorbed_deliveries"

_append_lock = Lock()


@dataclass(frozen=True)
class TableFiles:
    """A table's storage locations and schema."""

    folders: tuple[str, ...]
    schema: StructType

    def read(self, spark: SparkSession) -> DataFrame:
        if not self.folders:
            return create_literal_df(spark, [], self.schema)
        if len(self.folders) == 1 and (buckets := Buckets.of(self.folders[0])):
            return buckets.read(spark, self.folders[0], self.schema)
        return spark.read.schema(self.schema).parquet(*self.folders)


@dataclass
class Dataset:
    """A snapshot of a set of tables. Jobs store their progress metadata in ``notes``."""

    spark: SparkSession
    root: str
    version: int = 0
    tables: dict[str, TableFiles] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)
    _inboxes: dict[str, DataFrame] = field(default_factory=dict, repr=False)

    @staticmethod
    def open(spark: SparkSession, root: str, version: int | None = None) -> "Dataset":
        """Load a published version, plus any new inbox files for the declared tables."""
        dataset = Dataset.published(spark, root, version)
        for name, schema in DECLARED_SCHEMAS.items():
            dataset.tables.setdefault(name, TableFiles((dataset.inbox(name),), schema))
        ingested = dataset.notes.get(_INGESTED_DELIVERIES, {})
        if deliveries := dataset._deliveries(dataset._rewritten()):
            dataset.notes[_INGESTED_DELIVERIES] = deliveries
        for name, inbox_files in deliveries.items():
            new_files = sorted(
                set(inbox_files).difference(ingested.get(name, inbox_files))
            )
            table = dataset.tables[name]
            paths = dataset._paths(name) if new_files else {}
            dataset.tables[name] = replace(
                table, folders=(*table.folders, *map(paths.get, new_files))
            )
        return dataset

    @staticmethod
    def published(
        spark: SparkSession, root: str, version: int | None = None
    ) -> "Dataset":
        """Load a published version from ``root``, by default the latest. Version 0 is empty."""
        root = files.qualify_path(spark, str(root))
        if version is None:
            version = _get_latest_version(spark, root)
        if version == 0:
            return Dataset(spark, root)
        manifest = json.loads(files.read_text(spark, _manifest_path(root, version)))
        tables = {
            name: _from_manifest_entry(entry, root)
            for name, entry in manifest["tables"].items()
        }
        return Dataset(spark, root, version, tables, manifest["notes"])

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def __getitem__(self, name: str) -> DataFrame:
        table = self.tables[name]
        if table.folders[:1] != (self.inbox(name),):
            return table.read(self.spark)
        inbox_df = self._delivered(name).toDF(*table.schema.names)
        appended = replace(table, folders=table.folders[1:])
        return (
            inbox_df.union(appended.read(self.spark)) if appended.folders else inbox_df
        )

    def inbox(self, name: str) -> str:
        """Return the landing path for a table's incoming files."""
        return f"{self.root}/{name}.parquet"

    def absorbed_files(self, name: str) -> dict[str, str]:
        """Return the paths of inbox files superseded by a rewrite, keyed by URI-encoded name."""
        ingested = self.notes.get(_INGESTED_DELIVERIES, {}).get(name)
        active_paths = set(self.tables[name].folders)
        paths = self._paths(name) if ingested else {}
        return {
            file: paths[file]
            for file in ingested or ()
            if paths[file] not in active_paths
        }

    def location(self, name: str) -> str:
        """Return a table's most recently written folder."""
        return self.tables[name].folders[-1]

    def create_views(self) -> None:
        """Register each existing table as a temporary view."""
        for name in filter(self.exists, self.tables):
            self[name].createOrReplaceTempView(name)

    def exists(self, name: str) -> bool:
        """Return whether a table exists. A declared table must first be published or get files."""
        return all(
            files.exists(self.spark, folder) for folder in self.tables[name].folders[:1]
        )

    def fingerprint(self, names: Sequence[str]) -> int | None:
        """Return a hash that changes when a file in these tables is added, removed or rewritten."""
        folders = [folder for name in names for folder in self.tables[name].folders]
        files_df = self.spark.read.load(folders, "binaryFile", recursiveFileLookup=True)
        return files_df.agg(
            F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
        ).first()[0]

    def draft(self, output_dir: str | None) -> "Draft":
        """Start the next version of ``output_dir`` from this snapshot.

        ``output_dir`` may be this dataset's own root. If ``None``, a new shared folder is used.
        """
        root = files.qualify_path(
            self.spark, str(resolve_output_folder(self.spark, output_dir))
        )
        latest, notes = self.version, dict(self.notes)
        if root != self.root:
            latest = _get_latest_version(self.spark, root)
            notes.pop(_INGESTED_DELIVERIES, None)
        return Draft(
            self.spark, root, latest + 1, dict(self.tables), notes, self._inboxes
        )

    def is_latest(self) -> bool:
        return not files.exists(self.spark, _manifest_path(self.root, self.version + 1))

    def _delivered(self, name: str) -> DataFrame:
        """Read a table's inbox, caching the listing so that repeated reads see the same files."""
        inbox = self.inbox(name)
        if inbox not in self._inboxes:
            reader = self.spark.read.schema(DECLARED_SCHEMAS[name])
            self._inboxes.setdefault(inbox, reader.parquet(inbox))
        return self._inboxes[inbox]

    def _paths(self, name: str) -> dict[str, str]:
        inbox = self.inbox(name)
        uris = self._delivered(name).inputFiles()
        rel_paths = (uri.rpartition(f"/{name}.parquet/")[2] for uri in uris)
        return {
            rel_path.rpartition("/")[2]: (
                inbox if ":/" in rel_path else f"{inbox}/{unquote(rel_path)}"
            )
            for rel_path in rel_paths
        }

    def _rewritten(self) -> list[str]:
        declared = (name for name in DECLARED_SCHEMAS if name in self)
        return [
            name
            for name in declared
            if self.inbox(name) not in self.tables[name].folders[:1]
        ]

    def _deliveries(self, names: Sequence[str]) -> dict[str, list[str]]:
        inboxes = files.glob_paths(self.spark, self.inbox("*")) if names else []
        return {
            name: sorted(self._paths(name)) if self.inbox(name) in inboxes else []
            for name in names
        }


class Draft(Dataset):
    """An uncommitted version. Its writes are visible only to itself until ``publish``."""

    @staticmethod
    def empty(spark: SparkSession, output_dir: str | None) -> "Draft":
        """Start a version of ``output_dir`` that inherits nothing from the previous version."""
        root = files.qualify_path(spark, str(resolve_output_folder(spark, output_dir)))
        return Draft(spark, root, _get_latest_version(spark, root) + 1)

    @staticmethod
    def continuing(spark: SparkSession, output_dir: str | None) -> "Draft":
        """Start a version of ``output_dir`` based on its latest published version."""
        latest = Dataset.published(spark, resolve_output_folder(spark, output_dir))
        return latest.draft(latest.root)

    def replace(
        self, name: str, df: DataFrame, layout: Layout | None = None
    ) -> DataFrame:
        """Overwrite a table with ``df`` and return the rows read back from storage."""
        self.tables[name] = self.write(name, df, layout)
        return self[name]

    def replace_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Overwrite several tables concurrently."""
        run_concurrently(
            self.spark, lambda name: self.replace(name, tables[name]), tables
        )

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append ``df`` to a table, creating it if needed, and return the new rows from storage."""
        added = self.write(name, df)
        with _append_lock:
            existing_folders = self.tables[name].folders if name in self else ()
            self.tables[name] = TableFiles(
                existing_folders + added.folders, added.schema
            )
        return added.read(self.spark)

    def append_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Append to several tables concurrently."""
        added = run_concurrently(
            self.spark, lambda name: self.append(name, tables[name]), tables
        )
        return dict(zip(tables, added, strict=True))

    def rename(self, name: str, new_name: str) -> None:
        """Rename a table without rewriting its data, replacing any table called ``new_name``."""
        self.tables[new_name] = self.tables.pop(name)

    def clear(self, name: str, schema: StructType) -> None:
        """Make ``name`` an empty table."""
        self.tables[name] = TableFiles((), schema)

    def publish(self, **notes: Any) -> Dataset:
        """Commit this version. Raises ``FileExistsError`` if another writer committed first."""
        ingested = self.notes.get(_INGESTED_DELIVERIES, {})
        if rewritten := [name for name in self._rewritten() if name not in ingested]:
            self.notes[_INGESTED_DELIVERIES] = ingested | self._deliveries(rewritten)
        manifest = {
            "tables": {
                name: _to_manifest_entry(table, self.root)
                for name, table in self.tables.items()
            },
            "notes": self.notes | notes,
        }
        files.create_text(
            self.spark, _manifest_path(self.root, self.version), json.dumps(manifest)
        )
        return Dataset(
            self.spark, self.root, self.version, dict(self.tables), manifest["notes"]
        )

    def new_folder(self, name: str, as_partition: bool = False) -> str:
        """Return a unique folder path for a table in this version.

        ``as_partition`` uses a Hive-style ``v=`` name so that one scan can read partitions from
        multiple versions. Other folders avoid it because some Parquet readers would infer a
        partition column.
        """
        prefix = "v=" if as_partition else "v"
        return f"{self.root}/{name}/{prefix}{self.version}-{uuid4().hex[:12]}"

    def write(
        self,
        name: str,
        df: DataFrame,
        layout: Layout | None = None,
        as_partition: bool = False,
    ) -> TableFiles:
        """Write ``df`` to a new folder without registering it, enforcing any declared schema."""
        if name in DECLARED_SCHEMAS:
            df = df.select(*DECLARED_SCHEMAS[name].names).to(DECLARED_SCHEMAS[name])
        folder = self.new_folder(name, as_partition)
        (layout(df) if layout else df.write).parquet(folder)
        return TableFiles((folder,), df.schema)


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables from the same dataset snapshot."""
    dataset = Dataset.open(spark, data_dir)
    return [dataset[name] for name in names]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table from a dataset using its declared schema."""
    return Dataset.open(spark, data_dir)[name]


def list_superseded_folders(
    spark: SparkSession, root: str, keep_versions: int = 1
) -> list[str]:
    """List table folders in ``root`` that the last ``keep_versions`` versions don't reference.

    Nothing is deleted. Folders of an in-progress version and partly referenced ones are excluded.
    """
    if keep_versions < 1:
        raise ValueError("the current version must be kept")
    latest = Dataset.published(spark, root)
    retained_versions = range(
        max(latest.version - keep_versions, 0) + 1, latest.version + 1
    )
    tables = [
        table
        for n in retained_versions
        for table in Dataset.published(spark, root, n).tables.values()
    ]
    in_use = {folder for table in tables for folder in table.folders}
    in_use |= {folder.rpartition("/")[0] for folder in in_use}
    uncommitted = files.glob_paths(
        spark, f"{latest.root}/*/{{v,v=}}{latest.version + 1}-*"
    )
    all_folders = files.glob_paths(spark, f"{latest.root}/*/v[=0-9]*-*")
    return sorted(set(all_folders) - in_use - set(uncommitted))


def _manifest_path(root: str, version: int) -> str:
    return f"{root}/_versions/{version:010d}.json"


def _get_latest_version(spark: SparkSession, root: str) -> int:
    latest = files.get_last_matching_name(spark, f"{root}/_versions/*.json")
    return int(latest.removesuffix(".json")) if latest else 0


def _to_manifest_entry(table: TableFiles, root: str) -> dict[str, Any]:
    """Serialize a table's entry. Paths under ``root`` are relative so the dataset can be moved."""
    return {
        "folders": [folder.removeprefix(f"{root}/") for folder in table.folders],
        "schema": table.schema.jsonValue(),
    }


def _from_manifest_entry(entry: Mapping[str, Any], root: str) -> TableFiles:
    folders = tuple(
        path if ":/" in path else f"{root}/{path}" for path in entry["folders"]
    )
    return TableFiles(folders, StructType.fromJson(entry["schema"]))
