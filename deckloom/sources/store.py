"""Versioned store for job outputs: plain Parquet tables, logs and models, with a manifest of their current paths.

Every write goes to a new folder `<root>/<name>/<id>` and is committed by adding a manifest file to
`<root>/_current`. As a result, multi-table writes are atomic, an interrupted write has no effect, and a job can
read a table it is about to overwrite. Any Parquet reader can load a table from the paths in `Store.folders`. Nothing
is deleted: see `Store.superseded`.
"""

from __future__ import annotations

import json
import logging
import uuid
from bisect import bisect_left
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from threading import RLock
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from deckloom.session import run_in_parallel
from deckloom.sources.folders import (
    list_child_names,
    exists,
    new_run_folder,
    read_text,
    write_text,
)

logger = logging.getLogger(__name__)

# A job writes several outputs concurrently, so manifest commits must be serialized.
_COMMIT_LOCK = RLock()


@dataclass(frozen=True)
class Change:
    """An upsert: `rows` replace all rows with matching keys, and keys in `removed` are deleted. Keys must be non-null.

    If the caller knows which of these keys may already exist in the table, passing them as `present` skips the
    lookup for the rest.
    """

    rows: DataFrame
    key: Sequence[str]
    removed: DataFrame | None = None
    present: DataFrame | None = None


class _Output(NamedTuple):
    """A manifest entry: an output's folders (or files, for partly superseded folders) and, for tables, the schema."""

    folders: list[str]
    schema: dict | None = None


class Store:
    """Named outputs under one root folder. Supports only one writer process at a time."""

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = str(root) if root else new_run_folder(spark)
        self._last_seen: tuple[int, dict[str, _Output]] = (0, {})

    def has(self, name: str) -> bool:
        return name in self._outputs()

    def read(self, name: str) -> DataFrame:
        """Read the table's current snapshot. Later writes do not affect the returned DataFrame."""
        return self._scan(self._require(name))

    def rows_of(self, name: str, keys: DataFrame) -> DataFrame:
        """Return the rows matching `keys`. Only the key columns are read from files with no matches."""
        table = self._require(name)
        matched_files, _ = self._divide(table, keys)
        return self._scan(table._replace(folders=matched_files)).join(
            keys, keys.columns, "left_semi"
        )

    def replace(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite the table with `rows` and return the written table."""
        self.replace_all({name: rows})
        return self.read(name)

    def replace_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Overwrite multiple tables in one atomic commit."""
        self._switch(
            dict(
                zip(
                    tables,
                    run_in_parallel(
                        partial(self._write_table, *table) for table in tables.items()
                    ),
                )
            )
        )

    def create(self, schemas: Mapping[str, StructType]) -> None:
        """Create empty tables with the given schemas, skipping any that already exist."""
        existing = self._outputs()
        self._switch(
            {
                name: _Output([], schema.jsonValue())
                for name, schema in schemas.items()
                if name not in existing
            }
        )

    def append(self, name: str, rows: DataFrame) -> None:
        """Append rows to the table in a new folder."""
        self._extensible(name, rows)
        appended = self._write_table(name, rows)
        with _COMMIT_LOCK:
            self._switch(
                {
                    name: appended._replace(
                        folders=self._extensible(name, rows).folders + appended.folders
                    )
                }
            )

    def insert_missing(self, name: str, rows: DataFrame, key: Sequence[str]) -> None:
        """Insert rows whose key is not yet in the table, leaving existing rows unchanged."""
        self.append(
            name,
            (
                rows.join(self.read(name), list(key), "left_anti")
                if self.has(name)
                else rows
            ),
        )

    def upsert(
        self,
        name: str,
        rows: DataFrame,
        key: Sequence[str],
        removed: DataFrame | None = None,
    ) -> None:
        """Apply a `Change` to a table."""
        self.upsert_all({name: Change(rows, key, removed)})

    def upsert_all(self, changes: Mapping[str, Change]) -> None:
        """Upsert into multiple tables in one atomic commit.

        New rows go to a new folder. Only existing files that contain a changed key are rewritten (copy-on-write).
        """
        new_outputs = run_in_parallel(
            partial(self._write_changed, *change) for change in changes.items()
        )
        self._switch(dict(zip(changes, new_outputs)))

    def publish(self, name: str, write_fn: Callable[[str], None]) -> str:
        """Call `write_fn` with a new folder, commit that folder as the output, and return its path."""
        self._switch({name: _Output([self._write(name, write_fn)])})
        return self.folder(name)

    def log(self, name: str, rows: DataFrame) -> str:
        """Publish rows as tab-separated text under `logs/`."""
        options = {
            "sep": "\t",
            "escape": '"',
            "ignoreLeadingWhiteSpace": False,
            "ignoreTrailingWhiteSpace": False,
        }
        return self.publish(f"logs/{name}", rows.write.options(**options).csv)

    def log_all(self, logs: Mapping[str, DataFrame]) -> None:
        run_in_parallel(partial(self.log, name, rows) for name, rows in logs.items())

    def report(self, name: str, metrics: Any) -> None:
        """Log a small set of metrics and publish them as JSON under `reports/`."""
        text = json.dumps(metrics, ensure_ascii=False)
        logger.info("%s: %s", name, text)
        self.publish(
            f"reports/{name}",
            lambda folder: write_text(self.spark, f"{folder}/report.json", text),
        )

    def read_report(self, name: str) -> Any:
        return json.loads(
            read_text(self.spark, f"{self.folder(f'reports/{name}')}/report.json")
        )

    def folders(self, name: str) -> list[str]:
        """Return an output's current folders. A folder partly rewritten by an upsert is listed as its active files."""
        return [f"{self.root}/{folder}" for folder in self._require(name).folders]

    def folder(self, name: str) -> str:
        """Return the single folder of a published output or a fully overwritten table."""
        (folder,) = self.folders(name)
        return folder

    def superseded(self, name: str) -> list[str]:
        """List folders left by old versions and interrupted runs. They can be deleted once no job uses them."""
        active_folders = {
            path.removeprefix(f"{name}/").partition("/")[0]
            for path in self._require(name).folders
        }
        all_folders = list_child_names(self.spark, f"{self.root}/{name}")
        return [
            f"{self.root}/{name}/{folder}"
            for folder in all_folders
            if folder not in active_folders
        ]

    def _scan(self, table: _Output) -> DataFrame:
        reader = self.spark.read.schema(StructType.fromJson(table.schema))
        return reader.parquet(*(f"{self.root}/{folder}" for folder in table.folders))

    def _write(self, name: str, write_fn: Callable[[str], None]) -> str:
        folder = f"{name}/{uuid.uuid4().hex}"
        write_fn(f"{self.root}/{folder}")
        return folder

    def _write_table(self, name: str, rows: DataFrame) -> _Output:
        return _Output([self._write(name, rows.write.parquet)], rows.schema.jsonValue())

    def _write_changed(self, name: str, change: Change) -> _Output:
        target = self._extensible(name, change.rows)
        key_columns = list(change.key)
        columns = StructType.fromJson(target.schema).names
        new_output = self._write_table(name, change.rows.select(columns))
        if change.present is not None:
            keys = change.present.select(key_columns)
        else:
            keys = self._scan(new_output).select(key_columns)
            keys = (
                keys
                if change.removed is None
                else keys.union(change.removed.select(key_columns))
            )
        matched_files, retained_paths = self._divide(target, keys)
        if matched_files:
            unchanged_rows = self._scan(target._replace(folders=matched_files)).join(
                keys, key_columns, "left_anti"
            )
            retained_paths += self._write_table(
                name, unchanged_rows.select(columns)
            ).folders
        return target._replace(folders=retained_paths + new_output.folders)

    def _divide(self, table: _Output, keys: DataFrame) -> tuple[list[str], list[str]]:
        """Split a table's paths into the files that contain any of `keys` and the remaining folders and files."""
        if not table.folders or keys.isEmpty():
            return [], list(table.folders)
        file_keys = self._scan(table).selectExpr(
            *keys.columns, "substring_index(_metadata.file_path, '/', -2) AS _file"
        )
        matched_suffixes = {
            file
            for (file,) in file_keys.join(keys, keys.columns, "left_semi")
            .select("_file")
            .distinct()
            .collect()
        }
        matched_folders = {file.partition("/")[0] for file in matched_suffixes}
        matched_files = []
        unmatched_paths = []
        for folder in table.folders:
            paths = [folder]
            if folder.rpartition("/")[2] in matched_folders:
                paths = [
                    f"{folder}/{file}"
                    for file in list_child_names(self.spark, f"{self.root}/{folder}")
                ]
            for path in paths:
                (
                    matched_files
                    if "/".join(path.split("/")[-2:]) in matched_suffixes
                    else unmatched_paths
                ).append(path)
        return matched_files, unmatched_paths

    def _extensible(self, name: str, rows: DataFrame) -> _Output:
        """Validate `rows` against the table's schema and return its manifest entry, or an empty one for a new table."""
        table = self._outputs().get(name, _Output([], rows.schema.jsonValue()))
        expected_dtypes = {
            field.name: field.dataType.simpleString()
            for field in StructType.fromJson(table.schema)
        }
        if dict(rows.dtypes) != expected_dtypes:
            raise ValueError(
                f"{name} has the columns {expected_dtypes}, but the new rows have {dict(rows.dtypes)}"
            )
        return table

    def _require(self, name: str) -> _Output:
        if (output := self._outputs().get(name)) is None:
            raise FileNotFoundError(f"{self.root} holds no {name}")
        return output

    def _outputs(self) -> dict[str, _Output]:
        return self._current()[1]

    def _switch(self, new_outputs: Mapping[str, _Output]) -> None:
        with _COMMIT_LOCK:
            next_version, outputs = self._current()
            manifest = {
                name: output._asdict()
                for name, output in (outputs | new_outputs).items()
            }
            write_text(self.spark, self._pointer(next_version), json.dumps(manifest))

    def _current(self) -> tuple[int, dict[str, _Output]]:
        """Return the version count and the latest manifest. Versions are contiguous, which allows a binary search."""

        def is_unused_version(version: int) -> bool:
            return not exists(self.spark, self._pointer(version))

        version_count, outputs = self._last_seen
        upper_bound = version_count
        while not is_unused_version(upper_bound):
            upper_bound += upper_bound - version_count + 1
        if upper_bound > version_count:
            version_count = bisect_left(
                range(upper_bound), True, version_count + 1, key=is_unused_version
            )
            manifest = json.loads(
                read_text(self.spark, self._pointer(version_count - 1))
            )
            outputs = {
                name: _Output(output["folders"], output["schema"])
                for name, output in manifest.items()
            }
            self._last_seen = version_count, outputs
        return version_count, outputs

    def _pointer(self, version: int) -> str:
        return f"{self.root}/_current/{version:010d}.json"
