"""Versioned, file-based output tables.

Each write goes to a new subfolder of ``_writes`` and is committed only once ``_CURRENT.json`` references it::

    {"commit": 2, "last": "_writes/write=_/commit=000000002_9f2c41d0", "folders": ["_writes/..."]}

The table consists of the ``part-*`` files under ``folders``, both for this library and for external readers. As a
result, a failed job leaves the table unchanged, a table can be overwritten from itself, and no files are ever deleted.
Concurrent writers are not supported.
"""

import json
import re
import uuid
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from vitalspark import filesystem, schemas
from vitalspark.operators.normalize import conform_schema

POINTER_FILE = "_CURRENT.json"

# Before the pointer is updated, it is backed up and the write it references gets a commit marker.
_BACKUP_POINTER_FILE = "_PREVIOUS.json"
_COMMIT_MARKER = "_COMMITTED"
_COMPACTED_PREFIX = "merged-up-to-"
_WRITES_DIR = "_writes"
_LABEL_PATTERN = r"[A-Za-z0-9][\w.-]*"


class TableVersion(NamedTuple):
    """Table state after ``commit`` writes: the last write's folder and the active data folders, oldest first."""

    commit: int = 0
    last: str = ""
    folders: Sequence[str] = ()


def parse_partition_value(folder: str, name: str) -> str:
    """Return the value of the last ``name=value`` segment in a folder path."""
    return folder.rpartition(f"/{name}=")[2].partition("/")[0]


class Table:
    """A file-based table that supports overwrites, appends and reads.

    Writes with a ``label`` are idempotent: repeating one, for example after a job restart, is a no-op.
    Without a ``schema``, the table uses the schema of the written data. With ``merge_after``, each group of that
    many appends is compacted once into a single folder, which keeps reads fast as a log grows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | None = None,
        *,
        file_format: str = "parquet",
        options: Mapping[str, str] | None = None,
        partition_by: Sequence[str] = (),
        merge_after: int | None = None,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.file_format = file_format
        self.options = dict(options or {})
        self.partition_by = list(partition_by)
        self.merge_after = merge_after

    def version(self) -> TableVersion:
        """Read the current version from the pointer file, falling back to the backup if it is partially written."""
        return (
            self._read_version(POINTER_FILE)
            or self._read_version(_BACKUP_POINTER_FILE)
            or TableVersion()
        )

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self.version().commit > 0

    def replace(self, df: DataFrame, label: str | None = None) -> DataFrame:
        """Overwrite the table with ``df`` and return the written rows, read back from storage."""
        return self._write(df, label, stays=lambda folder: False)

    def append(self, df: DataFrame, label: str | None = None) -> DataFrame:
        """Append ``df`` to the table and return the appended rows, read back from storage."""
        if self.merge_after:
            self._merge_appends()
        return self._write(df, label, stays=lambda folder: True)

    def compact(self) -> None:
        """Rewrite the table in a single commit so that readers no longer scan the folders of earlier writes."""
        self.replace(self.read())

    def written(self, label: str) -> DataFrame | None:
        """Return the rows of the committed write with this label, or None if there is no such write."""
        folder = self._labelled(label, self.version())
        return self.load([folder]).drop("commit") if folder else None

    def read(self) -> DataFrame:
        """Read the table. The result is empty if the table has a schema but has never been written."""
        return self.load(self.folders()).drop("commit")

    def folders(self) -> list[str]:
        """Return the data folders of the current version, oldest first."""
        return [f"{self.path}/{folder}" for folder in self.version().folders]

    def superseded_folders(self) -> list[str]:
        """Return the write folders that new readers no longer use, which a retention job can expire."""
        version = self.version()
        active_commits = {
            parse_partition_value(folder, "commit")
            for folder in (*version.folders, version.last)
        }
        markers = filesystem.glob(
            self.spark, f"{self.path}/{_WRITES_DIR}/*/*/{_COMMIT_MARKER}"
        )
        return [
            path.rpartition("/")[0]
            for path in markers
            if parse_partition_value(path, "commit") not in active_commits
        ]

    def load(
        self,
        folders: Sequence[str],
        schema: StructType | None = None,
        condition: str = "true",
    ) -> DataFrame:
        """Read the given table folders, adding a ``commit`` column that sorts in write order."""
        schema = schema or self.schema
        reader = self.spark.read.format(self.file_format).options(
            basePath=f"{self.path}/{_WRITES_DIR}", **self.options
        )
        if schema is None:
            if not folders:
                raise FileNotFoundError(f"No table at {self.path}")
            return reader.load(list(folders)).filter(condition).drop("write", "bucket")
        output_schema = schemas.struct(schema, commit=schemas.STRING).toNullable()
        if not folders:
            return conform_schema(self.spark.range(0).drop("id"), output_schema)
        # An empty partitioned write produces no files, so there are no partition columns to discover.
        file_schema = StructType(
            [field for field in schema if field.name not in self.partition_by]
        )
        return conform_schema(
            reader.schema(file_schema).load(list(folders)).filter(condition),
            output_schema,
        )

    def _merge_appends(self) -> None:
        version = self.version()
        uncompacted = [
            folder
            for folder in version.folders
            if not parse_partition_value(folder, "write").startswith(_COMPACTED_PREFIX)
        ]
        if len(uncompacted) >= self.merge_after:
            df = self.load([f"{self.path}/{folder}" for folder in uncompacted]).drop(
                "commit"
            )
            self._write(
                df,
                f"{_COMPACTED_PREFIX}{version.commit}",
                stays=lambda folder: folder not in uncompacted,
            )

    def _read_version(self, file_name: str) -> TableVersion | None:
        try:
            return TableVersion(
                **json.loads(
                    filesystem.read_text(self.spark, f"{self.path}/{file_name}")
                )
            )
        except ValueError:
            return None

    def _point_to(self, new_version: TableVersion, old_version: TableVersion) -> None:
        if old_version.commit and old_version != self._read_version(
            _BACKUP_POINTER_FILE
        ):
            filesystem.write_text(
                self.spark, f"{self.path}/{old_version.last}/{_COMMIT_MARKER}", ""
            )
            filesystem.write_text(
                self.spark,
                f"{self.path}/{_BACKUP_POINTER_FILE}",
                json.dumps(old_version._asdict()),
            )
        filesystem.write_text(
            self.spark,
            f"{self.path}/{POINTER_FILE}",
            json.dumps(new_version._asdict(), indent=1),
        )

    def _labelled(self, label: str, version: TableVersion) -> str | None:
        if not re.fullmatch(_LABEL_PATTERN, label):
            raise ValueError(
                f"A label is a letter or digit followed by those, '_', '.' and '-', not {label!r}"
            )
        if parse_partition_value(version.last, "write") == label:
            return f"{self.path}/{version.last}"
        markers = version.commit and filesystem.glob(
            self.spark, f"{self.path}/{_WRITES_DIR}/write={label}/*/{_COMMIT_MARKER}"
        )
        return markers[0].rpartition("/")[0] if markers else None

    def _write(
        self, df: DataFrame, label: str | None, stays: Callable[[str], bool]
    ) -> DataFrame:
        """Write ``df`` and commit a new version, retaining the existing folders for which ``stays`` is true."""
        output_df = conform_schema(df, self.schema) if self.schema else df
        old_version = self.version()
        folder = None if label is None else self._labelled(label, old_version)
        if folder is None:
            relative_path = f"{_WRITES_DIR}/write={label or '_'}/commit={old_version.commit + 1:09d}_{uuid.uuid4().hex[:8]}"
            folder = f"{self.path}/{relative_path}"
            new_folders = [
                relative_path + subfolder for subfolder in self._save(output_df, folder)
            ]
            self._point_to(
                TableVersion(
                    old_version.commit + 1,
                    relative_path,
                    [*filter(stays, old_version.folders), *new_folders],
                ),
                old_version,
            )
        return self.load([folder], output_df.schema).drop("commit")

    def _save(self, df: DataFrame, folder: str) -> list[str]:
        """Write the data files and return the path suffix of each independently replaceable unit."""
        df.write.save(
            folder,
            self.file_format,
            partitionBy=self.partition_by or None,
            **self.options,
        )
        return [""]
