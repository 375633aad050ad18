"""Atomic commits across multiple Parquet tables, so readers never see partial writes.

Plain Parquet has neither MERGE nor an atomic overwrite. A job therefore writes each change to a new
folder and then publishes a small version file that lists the folders of every table:

    <path>/_versions/000000000007.json
    <path>/<table>/write=<id>/*.parquet

Files are immutable, so a job that fails midway leaves the last committed version intact.
"""

from __future__ import annotations

import json
import math
import posixpath
import time
import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from itertools import takewhile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from depthline.operators.ranking import latest_per_key
from depthline.session import RETENTION_SECONDS, TABLE_FOLDERS, get_setting
from depthline.sources.files import HadoopPath

_VERSIONS_DIR = "_versions"
_REVISION, _RETRACTS = "_revision", "_retracts"
# Parquet skips data at page level, so small pages minimize the extra rows read when filtering sorted data.
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": 1000}


@dataclass(frozen=True)
class _TableMetadata:
    """A table's schema, folders (oldest first), file layout and merge rules."""

    schema: dict
    folders: Sequence[str] = ()
    key: Sequence[str] = ()
    newest_by: str | None = None
    present_if: str | None = None
    sorted_by: Sequence[str] = ()
    revisions: int = 0
    file_format: str = "parquet"


class Store:
    """The tables under one path, as of the latest version when the store is opened.

    Writes are visible to this instance immediately and to other readers after `commit`. A path supports one
    writer at a time. A reader can keep using a superseded version for `spark.depthline.retentionSeconds`.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._root = HadoopPath(spark, path)
        self._max_folders = get_setting(spark, TABLE_FOLDERS)
        self._retention_seconds = get_setting(spark, RETENTION_SECONDS)
        # Maps each path written by this instance to the earliest time it may be deleted.
        self._written_here: dict[str, float] = {}
        self._tables: dict[str, _TableMetadata] = {}
        self.version = 0
        self.batch_id: int | None = None
        # Job settings that the tables depend on in addition to the input; committed with the tables.
        self.settings: dict | None = None
        if version_files := self._version_files():
            manifest = json.loads(version_files[-1].read_text())
            self.version = manifest["version"]
            self.batch_id = manifest["batch_id"]
            self.settings = manifest.get("settings")
            self._tables = {
                name: _TableMetadata(**table)
                for name, table in manifest["tables"].items()
            }

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def names(self) -> list[str]:
        return list(self._tables)

    def folders(self, name: str) -> list[str]:
        """Return the full paths of a table's folders."""
        return [f"{self._root.path}/{folder}" for folder in self._table(name).folders]

    def read(self, name: str, key_filter: Column | None = None) -> DataFrame:
        """Read a table's current rows, excluding internal columns (those prefixed with an underscore).

        `key_filter` must reference only key or group columns. It is pushed down to every folder before the
        merge, so Parquet can skip non-matching data if the table is sorted by those columns.
        """
        table = self._table(name)
        return _select_visible_rows(
            table, self._combine(name, table, table.folders, key_filter)
        )

    def read_written(self, name: str) -> DataFrame:
        """Read a table's physical rows, including any superseded rows and tombstones still on disk."""
        return self._scan(name, self._table(name), self._table(name).folders)

    def sql(self, statement: str, **parameters: object) -> DataFrame:
        """Run SQL with each table registered as a temp view under its basename. Use `:name` for parameters."""
        for name in self.names():
            self.read(name).createOrReplaceTempView(posixpath.basename(name))
        return self.spark.sql(statement, args=parameters)

    def replace(
        self, name: str, df: DataFrame, file_format: str = "parquet"
    ) -> DataFrame:
        """Overwrite the table with `df` in a single unpartitioned folder, and return the stored rows."""
        self._tables.pop(name, None)
        self._add(
            name, df, _TableMetadata(df.schema.jsonValue(), file_format=file_format)
        )
        return self.read(name)

    def append(
        self, name: str, df: DataFrame, sorted_by: Sequence[str] = ()
    ) -> DataFrame:
        """Append `df` to the table, sorting each file by `sorted_by`, and return the written rows."""
        return self._add(
            name, df, _TableMetadata(df.schema.jsonValue(), sorted_by=sorted_by)
        )

    def upsert(
        self,
        name: str,
        df: DataFrame,
        key_cols: Sequence[str],
        newest_by: str,
        present_if: str | None = None,
        sorted_by: Sequence[str] | None = None,
    ) -> DataFrame:
        """Upsert `df`, which must have one row per key, into the table and return the written rows.

        For each key, the row with the greatest `newest_by` is kept regardless of write order; that column
        may be null only in the table's first write. If the row fails the SQL condition `present_if`, the key
        is deleted. The row stays on disk as a tombstone, so a late-arriving older row cannot restore
        the key. Only `df` is written, not the whole table; each file is sorted, by default by the key.
        """
        return self._add(
            name,
            df,
            _TableMetadata(
                df.schema.jsonValue(),
                (),
                key_cols,
                newest_by,
                present_if,
                sorted_by or key_cols,
            ),
        )

    def revise(
        self,
        name: str,
        df: DataFrame,
        stale_groups: DataFrame | None,
        group_col: str,
        *since_cols: str,
    ) -> DataFrame:
        """Retract the rows of `stale_groups` (all rows if None), append `df`, and return the written rows.

        With `since_cols`, only a group's rows at or after those values are retracted. `stale_groups` is written
        alongside the new rows as retractions, so other groups are neither read nor rewritten.
        """
        changelog = df.withColumn(_RETRACTS, F.lit(False))
        if stale_groups is None:
            base_metadata = _TableMetadata(
                {}, present_if=f"NOT {_RETRACTS}", sorted_by=[group_col, *since_cols]
            )
        else:
            base_metadata = self._table(name)
            changelog = changelog.unionByName(
                stale_groups.withColumn(_RETRACTS, F.lit(True)),
                allowMissingColumns=True,
            )
        changelog = changelog.withColumn(
            _REVISION, F.lit(base_metadata.revisions).cast("long")
        )
        table = self._tables[name] = replace(
            base_metadata,
            schema=changelog.schema.jsonValue(),
            revisions=base_metadata.revisions + 1,
        )
        return _select_visible_rows(table, self._add(name, changelog, table))

    def replace_partitions(
        self, name: str, df: DataFrame, partition_col: str, *subpartition_cols: str
    ) -> None:
        """Overwrite the `partition_col` partitions present in `df`, subpartitioning them by `subpartition_cols`."""
        table = _TableMetadata(df.schema.jsonValue())
        folder = self._write(name, table, df, partition_col, *subpartition_cols)
        new_partitions = [
            child
            for child in (self._root / folder).children()
            if child.startswith(f"{partition_col}=")
        ]
        existing_folders = self._tables[name].folders if name in self else ()
        retained_folders = [
            path
            for path in existing_folders
            if posixpath.basename(path) not in new_partitions
        ]
        self._tables[name] = replace(
            table,
            folders=[
                *retained_folders,
                *(f"{folder}/{child}" for child in new_partitions),
            ],
        )

    def commit(self, batch_id: int | None = None) -> None:
        """Commit all pending writes atomically. Streaming jobs pass the ID of the completed micro-batch."""
        self.version += 1
        self.batch_id = self.batch_id if batch_id is None else batch_id
        tables = {name: asdict(table) for name, table in self._tables.items()}
        manifest = {
            "version": self.version,
            "batch_id": self.batch_id,
            "settings": self.settings,
            "tables": tables,
        }
        file_name = f"{self.version:012d}.json"
        (self._root / _VERSIONS_DIR).publish_text(file_name, json.dumps(manifest))
        self._discard_superseded(f"{_VERSIONS_DIR}/{file_name}")

    def expired(self) -> list[str]:
        """List the folders and version files superseded for at least `spark.depthline.retentionSeconds`.

        These are left over from earlier runs and are safe to delete in the returned order while a job runs. They
        are only listed, because the library deletes only files that it wrote in the same run.
        """
        files = self._version_files()
        cutoff = time.time() - self._retention_seconds
        num_expired = sum(
            1
            for _ in takewhile(
                lambda next_version: next_version.modified() <= cutoff, files[1:]
            )
        )
        candidate_folders = _get_referenced_folders(files[:num_expired])
        retained_folders = _get_referenced_folders(files[num_expired:])
        folders = [
            self._root / folder
            for folder in sorted(candidate_folders - retained_folders)
        ]
        return [
            location.path
            for location in (*folders, *files[:num_expired])
            if location.exists()
        ]

    def _version_files(self) -> list[HadoopPath]:
        folder = self._root / _VERSIONS_DIR
        return [folder / name for name in folder.children() if name.endswith(".json")]

    def _table(self, name: str) -> _TableMetadata:
        if name not in self:
            raise KeyError(
                f"{self._root.path} has no table {name!r}, only {self.names()}"
            )
        return self._tables[name]

    def _write(
        self, name: str, table: _TableMetadata, df: DataFrame, *partition_by: str
    ) -> str:
        folder = f"{name}/write=v{self.version + 1}-{uuid.uuid4().hex}"
        writer = df.write
        if table.sorted_by:
            writer = df.sortWithinPartitions(*table.sorted_by).write.options(
                **_SMALL_PAGE_OPTIONS
            )
        writer.save(
            f"{self._root.path}/{folder}",
            table.file_format,
            partitionBy=list(partition_by) or None,
        )
        self._written_here[folder] = math.inf
        return folder

    def _scan(
        self,
        name: str,
        table: _TableMetadata,
        folders: Sequence[str],
        key_filter: Column | None = None,
    ) -> DataFrame:
        schema = StructType.fromJson(table.schema)
        reader = self.spark.read.schema(schema).option("mode", "FAILFAST")
        if folders:
            reader = reader.option("basePath", f"{self._root.path}/{name}")
        df = reader.load(
            [f"{self._root.path}/{folder}" for folder in folders], table.file_format
        )
        return (df if key_filter is None else df.where(key_filter)).select(
            *schema.names
        )

    def _combine(
        self,
        name: str,
        table: _TableMetadata,
        folders: Sequence[str],
        key_filter: Column | None = None,
    ) -> DataFrame:
        df = self._scan(name, table, folders, key_filter)
        if len(folders) == 1 or not (table.key or table.revisions):
            return df
        if table.revisions:
            return _drop_retracted_rows(
                df, self._scan(name, table, folders[1:], key_filter), *table.sorted_by
            )
        if key_filter is not None:
            return latest_per_key(df, table.key, [table.newest_by])
        return _merge_latest_rows(
            self._scan(name, table, folders[:1]),
            self._scan(name, table, folders[1:]),
            table,
        )

    def _add(
        self, name: str, df: DataFrame, initial_metadata: _TableMetadata
    ) -> DataFrame:
        table = self._tables.get(name, initial_metadata)
        folder = self._write(name, table, df)
        folders = [*table.folders, folder]
        if len(folders) > self._max_folders:
            folders = self._consolidate(name, table, folders)
        self._tables[name] = replace(table, folders=folders)
        return self._scan(name, table, [folder])

    def _consolidate(
        self, name: str, table: _TableMetadata, folders: list[str]
    ) -> list[str]:
        """Compact the newest folders into one, in order. Include an older one only once newer ones total its size or more."""
        sizes = [(self._root / folder).size() for folder in folders]
        max_start = len(folders) - 2
        start = next(
            (
                index
                for index in range(max_start)
                if sizes[index] <= sum(sizes[index + 1 :])
            ),
            max_start,
        )
        merged = self._combine(name, table, folders[start:])
        merged = (
            merged.repartitionByRange(*table.sorted_by) if table.sorted_by else merged
        )
        return [*folders[:start], self._write(name, table, merged)]

    def _discard_superseded(self, version_file: str) -> None:
        """Delete this instance's superseded files after the retention period. Never delete files from other runs."""
        folders = {
            folder for table in self._tables.values() for folder in table.folders
        }
        now = time.monotonic()
        for path in (
            self._written_here.keys() - folders - set(map(posixpath.dirname, folders))
        ):
            self._written_here[path] = min(
                self._written_here[path], now + self._retention_seconds
            )
            if self._written_here[path] <= now:
                (self._root / path).discard()
                del self._written_here[path]
        self._written_here[version_file] = math.inf


def _get_referenced_folders(version_files: Sequence[HadoopPath]) -> set[str]:
    manifests = (json.loads(file.read_text()) for file in version_files)
    return {
        folder
        for manifest in manifests
        for table in manifest["tables"].values()
        for folder in table["folders"]
    }


def _select_visible_rows(table: _TableMetadata, df: DataFrame) -> DataFrame:
    visible_df = df.where(table.present_if) if table.present_if else df
    return visible_df.select(
        *[column for column in df.columns if not column.startswith("_")]
    )


def _merge_latest_rows(
    base_df: DataFrame, delta_df: DataFrame, table: _TableMetadata
) -> DataFrame:
    """Return the latest row per key, avoiding a shuffle of the large `base_df` when `delta_df` is small.

    Only base rows that could supersede a delta row are compared; there are none when rows arrive in order.
    """
    join_condition = [
        base_df[column].eqNullSafe(delta_df[column]) for column in table.key
    ]
    is_candidate = (
        F.col(table.newest_by) >= delta_df.agg(F.min(table.newest_by)).scalar()
    )
    candidates_df = (
        base_df.where(is_candidate)
        .join(delta_df, join_condition, "left_semi")
        .unionByName(delta_df)
    )
    unchanged_df = base_df.join(delta_df, join_condition, "left_anti")
    return unchanged_df.unionByName(
        latest_per_key(candidates_df, table.key, [table.newest_by])
    )


def _drop_retracted_rows(
    df: DataFrame, delta_df: DataFrame, group_col: str, *since_cols: str
) -> DataFrame:
    retractions = delta_df.where(_RETRACTS)
    join_condition = [
        df[group_col] == retractions[group_col],
        *[df[column] >= retractions[column] for column in since_cols],
    ]
    return df.join(
        retractions,
        [*join_condition, df[_REVISION] < retractions[_REVISION]],
        "left_anti",
    )


def publish(
    df: DataFrame, target: str, name: str, file_format: str = "parquet"
) -> DataFrame:
    """Overwrite the table `name` under `target` with `df`, commit, and return the stored rows."""
    store = Store(df.sparkSession, target)
    stored_df = store.replace(name, df, file_format)
    store.commit()
    return stored_df
