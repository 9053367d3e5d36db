"""A directory of versioned tables where jobs publish results for users and downstream jobs."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from foresift.sources.storage import (
    hadoop_path,
    new_checkpoint_path,
    path_exists,
    read_text,
    write_text,
)

log = logging.getLogger(__name__)

_COMMITTED = "_COMMITTED"
_PART_OF = "_PART_OF"
_MANIFEST = "manifest.json"
# A concurrent reader may still be using the previous version.
_REFRESH_VERSIONS_TO_RETAIN = 2


@dataclass(frozen=True)
class Workspace:
    """Versioned table store. Each save writes the next version (``NAME/1``, ``NAME/2``, ...), then a commit marker.

    Readers use the latest committed version, so a crash leaves the previous version active and a table can be computed
    from its own previous version. Data written by earlier runs is never deleted.

    Tables that must stay consistent with each other are saved in a :meth:`snapshot`. Instead of individual commit
    markers, their versions are listed in a manifest, which is versioned and committed like a table.
    """

    spark: SparkSession
    folder: str
    _refreshed: dict[str, list[str]] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    @classmethod
    def at(cls, spark: SparkSession, folder: str | None) -> Workspace:
        """Open a workspace at ``folder``, defaulting to a new path under the checkpoint directory."""
        if folder is None:
            folder = new_checkpoint_path(spark, "output")
            log.info("no folder was given, so tables go to %s", folder)
        return cls(spark, folder)

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def commit(self, name: str, write_fn: Callable[[str], None]) -> str:
        """Call ``write_fn`` to create a new version directory. On success, commit it and return its path."""
        version_path = f"{self.path(name)}/{max(self._numbered(name), default=0) + 1}"
        write_fn(version_path)
        self._mark(name, version_path)
        return version_path

    @contextmanager
    def snapshot(self, name: str) -> Iterator[Workspace]:
        """Yield a workspace whose tables are committed atomically on exit, or not at all if the block raises."""
        pending = _PendingSnapshot(self.spark, self.folder, name)
        yield pending
        self._commit_manifest(name, pending.versions)

    def load_snapshot(self, name: str, *tables: str) -> list[DataFrame]:
        """Load tables from a single manifest, so they are consistent even while a rebuild is being committed."""
        versions = self._manifest(self.latest(name))
        return [
            self._load(table, versions.get(table) and self.path(versions[table]))
            for table in tables
        ]

    def restore(self, name: str, version: int) -> None:
        """Roll back a snapshot to an earlier version by recommitting that version's manifest."""
        version_path = f"{self.path(name)}/{version}"
        if not path_exists(self.spark, f"{version_path}/{_COMMITTED}"):
            raise FileNotFoundError(
                f"{name} has no committed version {version} in {self.folder}"
            )
        self._commit_manifest(name, self._manifest(version_path))

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Commit ``df`` as Parquet and return a DataFrame that reads the saved version."""
        return self.spark.read.schema(df.schema).parquet(
            self.commit(name, df.write.parquet)
        )

    def save_json(self, name: str, df: DataFrame) -> DataFrame:
        """Commit ``df`` as JSON Lines; structs and arrays become nested objects and lists."""
        version_path = self.commit(name, partial(df.write.json, ignoreNullFields=False))
        return self.spark.read.schema(df.schema).json(version_path)

    def refresh(self, name: str, df: DataFrame) -> DataFrame:
        """Save a table that is rewritten every micro-batch, and delete expired versions written by this instance."""
        version_paths = self._refreshed.setdefault(name, [])
        version_paths.append(self.commit(name, df.write.parquet))
        if len(version_paths) > _REFRESH_VERSIONS_TO_RETAIN:
            fs, expired_path = hadoop_path(self.spark, version_paths.pop(0))
            fs.delete(expired_path, True)
        return self.spark.read.schema(df.schema).parquet(version_paths[-1])

    def save_batch(self, name: str, batch_id: int, df: DataFrame) -> DataFrame:
        """Append one micro-batch to a table. A replayed batch supersedes its earlier version."""
        return self.save(f"{name}/{batch_id}", df)

    def latest(self, name: str) -> str | None:
        """Return the path of a table's latest committed version, or None if there is none."""
        relative_paths = (
            f"{name}/{version}"
            for version in sorted(self._numbered(name), reverse=True)
        )
        return next(
            (self.path(path) for path in relative_paths if self._is_in_force(path)),
            None,
        )

    def has(self, name: str) -> bool:
        return self.latest(name) is not None

    def load(self, name: str) -> DataFrame:
        return self._load(name, self.latest(name))

    def load_or_empty(self, name: str, schema: StructType) -> DataFrame:
        """Load a table, or return an empty DataFrame if it has not been saved yet."""
        return self._read([name], schema)

    def load_batches(self, name: str, schema: StructType) -> DataFrame:
        """Load the latest version of every batch committed by ``save_batch``."""
        return self._read(
            [f"{name}/{batch_id}" for batch_id in self._numbered(name)], schema
        )

    def _mark(self, name: str, version_path: str) -> None:
        write_text(self.spark, f"{version_path}/{_COMMITTED}", "")

    def _is_in_force(self, relative_path: str) -> bool:
        if path_exists(self.spark, self.path(f"{relative_path}/{_COMMITTED}")):
            return True
        pointer_path = self.path(f"{relative_path}/{_PART_OF}")
        snapshot_name = path_exists(self.spark, pointer_path) and read_text(
            self.spark, pointer_path
        )
        return (
            bool(snapshot_name)
            and relative_path in self._manifest(self.latest(snapshot_name)).values()
        )

    def _commit_manifest(self, name: str, versions: dict[str, str]) -> None:
        content = json.dumps(versions, indent=2, sort_keys=True)
        self.commit(
            name,
            lambda version_path: write_text(
                self.spark, f"{version_path}/{_MANIFEST}", content
            ),
        )

    def _manifest(self, version_path: str | None) -> dict[str, str]:
        """Read the mapping of table names to version paths. Paths are relative so the workspace can be moved."""
        return (
            json.loads(read_text(self.spark, f"{version_path}/{_MANIFEST}"))
            if version_path
            else {}
        )

    def _load(self, name: str, version_path: str | None) -> DataFrame:
        if version_path is None:
            raise FileNotFoundError(
                f"{name} is absent from {self.folder}; run the job that writes it first"
            )
        return self.spark.read.parquet(version_path)

    def _read(self, names: list[str], schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            *filter(None, map(self.latest, names))
        )

    def _numbered(self, name: str) -> list[int]:
        fs, table_dir = hadoop_path(self.spark, self.path(name))
        entries = (
            [entry.getPath().getName() for entry in fs.listStatus(table_dir)]
            if fs.exists(table_dir)
            else []
        )
        return [int(entry) for entry in entries if entry.isdecimal()]


@dataclass(frozen=True)
class _PendingSnapshot(Workspace):
    """An uncommitted snapshot. It can read its own writes, which are not yet visible to other readers."""

    name: str
    versions: dict[str, str] = field(default_factory=dict)

    def _mark(self, name: str, version_path: str) -> None:
        write_text(self.spark, f"{version_path}/{_PART_OF}", self.name)
        self.versions[name] = version_path.removeprefix(self.path(""))

    def _is_in_force(self, relative_path: str) -> bool:
        return relative_path in self.versions.values() or super()._is_in_force(
            relative_path
        )
