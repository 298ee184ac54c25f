"""A file-based store of output tables with atomic commits.

Spark writes each result to a new directory under ``data/``. A commit then publishes a small JSON
manifest in ``commits/`` that lists every table's directories, along with metadata values (marks)
such as the next available keys. Readers use the latest manifest, so they never see a partial commit,
and an interrupted job leaves only unreferenced directories. Files are never overwritten or deleted.
"""

from __future__ import annotations

import json
import logging
import re
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, regexp_extract, when
from pyspark.sql.types import StructType

from shopledger import files
from shopledger.session import Result, run_concurrently

_log = logging.getLogger(__name__)

_PARTITION_COLUMN = "segment"
_DEFAULT_PARTITION = "all"
_COMMIT_FILE_PATTERN = re.compile(r"\d{12}\.json")
_WRITE_OPTIONS = {
    "parquet": {},
    "json": {"ignoreNullFields": "false", "encoding": "UTF-8"},
}


class ConcurrentCommitError(RuntimeError):
    """Raised when another job concurrently modified the same table or mark."""


class Store:
    """A snapshot of the store at its latest commit, plus any writes staged by the commit in progress.

    A table may be split into named partitions (segments), which can be read and overwritten independently.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._in_commit = False
        commit_files = [
            name
            for name in self._list("commits")
            if _COMMIT_FILE_PATTERN.fullmatch(name)
        ]
        self.version = (
            int(max(commit_files).removesuffix(".json")) if commit_files else 0
        )
        self.refresh()

    def refresh(self) -> None:
        """Reload the snapshot from the latest commit."""
        while files.exists(self.spark, self._commit_file(self.version + 1)):
            self.version += 1
        manifest = (
            json.loads(files.read_text(self.spark, self._commit_file(self.version)))
            if self.version
            else {}
        )
        self._tables, self._marks = manifest.get("tables", {}), manifest.get(
            "marks", {}
        )

    def has(self, table: str) -> bool:
        return table in self._tables

    def tables(self) -> list[str]:
        return sorted(self._tables)

    def segments(self, table: str) -> list[str]:
        return sorted(self._tables[table]["segments"]) if self.has(table) else []

    def folders(self, table: str, partitions: Iterable[str] | None = None) -> list[str]:
        """Return the table's data directories, for tools that read the files without this library."""
        partition_dirs = self._tables[table]["segments"]
        selected = partition_dirs if partitions is None else partitions
        return [
            f"{self.root}/{data_dir}"
            for partition in selected
            for data_dir in partition_dirs.get(partition, [])
        ]

    def read(self, table: str, partitions: Iterable[str] | None = None) -> DataFrame:
        metadata = self._tables[table]
        reader = self.spark.read.schema(StructType.fromJson(metadata["schema"])).format(
            metadata["format"]
        )
        return reader.option("mode", "FAILFAST").load(self.folders(table, partitions))

    def read_if_any(self, table: str) -> DataFrame | None:
        return self.read(table) if self.has(table) else None

    def mark(self, name: str, default: Any = None) -> Any:
        return self._marks.get(name, default)

    @contextmanager
    def commit(self) -> Iterator[None]:
        """Commit the block's writes atomically, rolling back on failure. Nested blocks join the outer commit."""
        if self._in_commit:
            yield
            return
        self._in_commit = True
        try:
            base_entries = self._entries()
            yield
            self._publish(base_entries)
        except BaseException:
            self.refresh()
            raise
        finally:
            self._in_commit = False

    def together(self, writes: Iterable[Callable[[], Result]]) -> list[Result]:
        """Run writes to different tables concurrently in a single commit."""
        with self.commit():
            return run_concurrently(self.spark, writes)

    def append(
        self,
        table: str,
        df: DataFrame,
        partition_expr: Column | None = None,
        replacing: Iterable[str] = (),
    ) -> None:
        """Truncate the partitions in ``replacing``, then append ``df`` partitioned by ``partition_expr``."""
        self._write(table, df, partition_expr, set(replacing), "parquet")

    def append_unshuffled(
        self,
        table: str,
        df: DataFrame,
        partition_expr: Column,
        replacing: Iterable[str],
        bulk_dfs: Mapping[str, DataFrame],
    ) -> None:
        """Like ``append``, but skip the shuffle when each task of ``df`` already writes to only a few partitions.

        ``bulk_dfs`` maps partition names to additional rows, which are copied without a shuffle or a sort.
        """
        data_dir = self._new_folder(table)
        df.withColumn(_PARTITION_COLUMN, partition_expr).write.partitionBy(
            _PARTITION_COLUMN
        ).parquet(f"{self.root}/{data_dir}")
        for partition, bulk_df in bulk_dfs.items():
            if not bulk_df.isEmpty():
                bulk_df.select(df.columns).write.mode("append").parquet(
                    f"{self.root}/{data_dir}/{_PARTITION_COLUMN}={partition}"
                )
        self._enter(
            table, df.schema, self._segments_in(data_dir), set(replacing), "parquet"
        )

    def replace(
        self,
        table: str,
        df: DataFrame,
        partition_expr: Column | None = None,
        file_format: str = "parquet",
    ) -> DataFrame:
        """Overwrite the table with ``df`` and return a DataFrame that reads the written files."""
        self._write(table, df, partition_expr, set(self.segments(table)), file_format)
        return self.read(table)

    def clear(self, table: str) -> None:
        """Truncate the table if it exists."""
        if self.segments(table):
            with self.commit():
                self._tables[table] = self._tables[table] | {"segments": {}}

    def gather(self, table: str, partition: str) -> None:
        """Compact a partition into a single directory without changing its rows."""
        self._write(
            table,
            self.read(table, [partition]),
            lit(partition),
            {partition},
            self._tables[table]["format"],
        )

    def rewrite(self, table: str, transform: Callable[[DataFrame], DataFrame]) -> None:
        """Rewrite a table with ``transform``, which must preserve all columns. Each row stays in its partition."""
        if self.segments(table):
            partition = regexp_extract(
                "_metadata.file_path", f"/{_PARTITION_COLUMN}=([^/]+)/[^/]+$", 1
            )
            transformed = transform(
                self.read(table).withColumn(
                    _PARTITION_COLUMN,
                    when(partition == "", _DEFAULT_PARTITION).otherwise(partition),
                )
            )
            self.replace(
                table,
                transformed,
                col(_PARTITION_COLUMN),
                self._tables[table]["format"],
            )

    def set_mark(self, name: str, value: Any) -> None:
        with self.commit():
            self._marks[name] = value

    def unused_folders(self) -> list[str]:
        """List directories the latest commit does not reference. Delete them only when no job is using the store."""
        referenced_dirs = {
            path.split(f"/{_PARTITION_COLUMN}=")[0]
            for table in self._tables
            for path in self.folders(table)
        }
        data_dirs = (
            f"data/{table}/{name}"
            for table in self._list("data")
            for name in self._list(f"data/{table}")
        )
        return sorted(
            {f"{self.root}/{data_dir}" for data_dir in data_dirs} - referenced_dirs
        )

    def _write(
        self,
        table: str,
        df: DataFrame,
        partition_expr: Column | None,
        replacing: set[str],
        file_format: str,
    ) -> None:
        data_dir = self._new_folder(table)
        writer = df.write
        if partition_expr is not None:
            # Without rebalancing, every task would write a small file to every partition.
            writer = (
                df.withColumn(_PARTITION_COLUMN, partition_expr)
                .hint("rebalance", _PARTITION_COLUMN)
                .write.partitionBy(_PARTITION_COLUMN)
            )
        writer.format(file_format).options(**_WRITE_OPTIONS[file_format]).save(
            f"{self.root}/{data_dir}"
        )
        new_dirs = (
            {_DEFAULT_PARTITION: data_dir}
            if partition_expr is None
            else self._segments_in(data_dir)
        )
        schema = StructType(
            [
                field
                for field in df.schema
                if partition_expr is None or field.name != _PARTITION_COLUMN
            ]
        )
        self._enter(table, schema, new_dirs, replacing, file_format)

    def _new_folder(self, table: str) -> str:
        return f"data/{table}/{self.version + 1:012d}-{uuid.uuid4().hex}"

    def _segments_in(self, data_dir: str) -> dict[str, str]:
        dir_names = [
            name
            for name in self._list(data_dir)
            if name.startswith(f"{_PARTITION_COLUMN}=")
        ]
        return {name.partition("=")[2]: f"{data_dir}/{name}" for name in dir_names}

    def _enter(
        self,
        table: str,
        schema: StructType,
        new_dirs: dict[str, str],
        replacing: set[str],
        file_format: str,
    ) -> None:
        """Register each partition's new directory in the table's manifest entry."""
        with self.commit():
            existing_dirs = self._tables[table]["segments"] if self.has(table) else {}
            partition_dirs = {
                partition: dirs
                for partition, dirs in existing_dirs.items()
                if partition not in replacing
            }
            for partition, new_dir in new_dirs.items():
                partition_dirs[partition] = [
                    *partition_dirs.get(partition, []),
                    new_dir,
                ]
            self._tables[table] = {
                "format": file_format,
                "schema": schema.jsonValue(),
                "segments": partition_dirs,
            }

    def _list(self, relative_dir: str) -> list[str]:
        return files.list_directory(self.spark, f"{self.root}/{relative_dir}")

    def _commit_file(self, version: int) -> str:
        return f"{self.root}/commits/{version:012d}.json"

    def _state(self) -> dict[str, dict[str, Any]]:
        return {"tables": self._tables, "marks": self._marks}

    def _entries(self) -> dict[tuple[str, str], Any]:
        return {
            (section, name): value
            for section, entries in self._state().items()
            for name, value in entries.items()
        }

    def _publish(self, base_entries: dict[tuple[str, str], Any]) -> None:
        """Write the manifest. If another job committed first, rebase and retry unless the changes conflict."""
        changes = {
            key: value
            for key, value in self._entries().items()
            if value != base_entries.get(key)
        }
        while changes:
            try:
                files.publish_text(
                    self.spark,
                    self._commit_file(self.version + 1),
                    json.dumps(self._state()),
                )
            except FileExistsError as error:
                self.refresh()
                for (section, name), value in changes.items():
                    if self._state()[section].get(name) != base_entries.get(
                        (section, name)
                    ):
                        raise ConcurrentCommitError(
                            f"{name} in {self.root} was changed by another job"
                        ) from error
                    self._state()[section][name] = value
            else:
                self.version += 1
                _log.info(
                    "commit %d in %s: %s",
                    self.version,
                    self.root,
                    ", ".join(name for _, name in changes),
                )
                return
