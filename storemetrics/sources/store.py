"""A directory of Parquet tables with atomic multi-table commits.

Jobs write data first and commit afterwards. Spark writes each change to its own directories,
``<table>/[<partition>=<value>/]write=<n>-<id>/``, and a small manifest, ``_versions/<n>.json``, then lists the
directories that make up every table. Readers use the latest manifest, so an interrupted job's writes are
never visible. No files are overwritten or deleted. A store supports one writer at a time.
"""

import json
import logging
from bisect import bisect_left
from collections import Counter
from collections.abc import Collection, Container, Iterable, Iterator
from contextlib import contextmanager
from copy import deepcopy
from functools import partial
from itertools import count
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storemetrics import scratch
from storemetrics.operators.keys import anti_join_null_safe
from storemetrics.session import run_concurrently
from storemetrics.sources import folders
from storemetrics.sources.tables import Table

logger = logging.getLogger(__name__)

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class ConcurrentWriteError(RuntimeError):
    """Another writer committed first; rerun the job against the latest version."""


def collect_partition_values(df: DataFrame, column: str) -> set[str | None]:
    """Collect the distinct partition values in `df`. Partitions are days or periods, so the result is small."""
    return {
        value
        for (value,) in df.select(column)
        .distinct()
        .selectExpr(f"string({column})")
        .collect()
    }


def _parse_partition_value(write_dir: str) -> str | None:
    """Return a write directory's partition value, or None for a null partition or an unpartitioned table."""
    value = write_dir.rpartition("/")[0].partition("=")[2]
    return None if value in ("", _NULL_PARTITION) else value


def _version_file_path(store_dir: str, version: int) -> str:
    return f"{store_dir}/_versions/{version:012d}.json"


def _find_latest_version_file(spark: SparkSession, store_dir: str) -> str | None:
    """Find the latest manifest by exponential search, which relies on version numbers having no gaps."""

    def is_missing(version: int) -> bool:
        return not folders.exists(spark, _version_file_path(store_dir, version))

    if is_missing(1):
        # Either no version exists yet or the old ones have expired, so listing is cheap.
        return folders.last_match(spark, f"{store_dir}/_versions/*.json")
    upper_bound = next(2**exponent for exponent in count(1) if is_missing(2**exponent))
    return _version_file_path(
        store_dir,
        bisect_left(range(upper_bound), True, upper_bound // 2, key=is_missing) - 1,
    )


def _parse_version_number(write_dir: str) -> int:
    """Return the version that added a write directory, or 0 if its name has no version number."""
    return int(write_dir.rpartition("=")[2].rpartition("-")[0] or 0)


class Store:
    """The latest snapshot of the store at `folder`, or a new store in the scratch directory if it is omitted."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = (
            str(folder).rstrip("/")
            if folder
            else scratch.new_scratch_path(spark, "store")
        )
        manifest_path = _find_latest_version_file(spark, self.folder)
        empty_manifest = {"number": 0, "tables": {}, "folders": {}, "notes": {}}
        self._version = (
            json.loads(folders.read_text(spark, manifest_path))
            if manifest_path
            else empty_manifest
        )

    @property
    def version(self) -> int:
        """The number of committed changes."""
        return self._version["number"]

    def tables(self) -> dict[str, Table]:
        """Return the latest definition of every table ever written, keyed by name."""
        definitions = self._version["tables"].items()
        return {
            name: Table(name, ddl, tuple(key), partition)
            for name, (ddl, key, partition) in definitions
        }

    def has(self, table: Table) -> bool:
        """Return whether `table` was ever written, even if it is empty."""
        return table.name in self._version["tables"]

    def partitions(self, table: Table, written_after: int = -1) -> set[str | None]:
        """Return the non-empty partitions of `table`, optionally only those written after version `written_after`."""
        return {
            _parse_partition_value(path)
            for path in self._folders(table)
            if _parse_version_number(path) > written_after
        }

    def note(self, key: str, default: Any = None) -> Any:
        """Return a metadata value, such as a cursor, that was committed with the tables."""
        value = self._version["notes"].get(key)
        return default if value is None else value

    def path(self, table: Table) -> str:
        """Return the root directory of `table`."""
        return f"{self.folder}/{table.name}"

    def row_count(self, table: Table) -> int | None:
        """Return the count cached by `Change.note_row_count`, or None if unset or the table has changed since."""
        return self.note(f"row_count.{table.name}")

    def live_folders(
        self, table: Table, partitions: Container[str | None] | None = None
    ) -> list[str]:
        """Return the immutable directories that make up `table`, optionally limited to `partitions`."""
        return [
            f"{self.path(table)}/{write_dir}"
            for write_dir in self._folders(table)
            if partitions is None or _parse_partition_value(write_dir) in partitions
        ]

    def read(
        self, table: Table, partitions: Container[str | None] | None = None
    ) -> DataFrame:
        """Read the committed rows of `table`, pruning to `partitions`, if given, before any files are listed."""
        return self.read_folders(table, self.live_folders(table, partitions))

    def read_folders(self, table: Table, paths: Collection[str]) -> DataFrame:
        """Read a subset of a table's `live_folders`."""
        if not paths:
            return table.empty(self.spark)
        reader = self.spark.read.schema(f"{table.ddl}, write string").option(
            "basePath", self.path(table)
        )
        return reader.parquet(*paths).select(*table.columns)

    def unused_folders(self, table: Table) -> list[str]:
        """Return directories of superseded or uncommitted writes, which a retention policy may delete between jobs."""
        live_dirs = set(self._folders(table))
        return [
            f"{self.path(table)}/{path}"
            for path in self._written(table, "*")
            if path not in live_dirs
        ]

    @contextmanager
    def change(self) -> Iterator["Change"]:
        """Open a transaction: writes staged in the ``with`` block run on exit and are committed atomically."""
        change = Change(self, deepcopy(self._version))
        yield change
        manifest = change.run()
        try:
            folders.publish_text(
                self.spark,
                _version_file_path(self.folder, manifest["number"]),
                json.dumps(manifest),
            )
        except FileExistsError as exc:
            raise ConcurrentWriteError(
                f"{self.folder} changed while this job was running"
            ) from exc
        self._version = manifest
        logger.info("Published version %d of %s", manifest["number"], self.folder)

    def _folders(self, table: Table) -> list[str]:
        return self._version["folders"].get(table.name, [])

    def _written(self, table: Table, write_id: str) -> list[str]:
        segments = [f"{table.partition}=*"] * bool(table.partition) + [
            f"write={write_id}"
        ]
        paths = folders.glob_paths(self.spark, "/".join([self.path(table), *segments]))
        return ["/".join(path.split("/")[-len(segments) :]) for path in paths]


class Change:
    """The staged writes and metadata of one `Store.change` transaction. Each table can be written once per change."""

    def __init__(self, store: Store, manifest: dict):
        self.store = store
        self._version = manifest
        self._writes: dict[Table, DataFrame] = {}
        self._write_id = f"{manifest['number'] + 1}-{uuid4().hex}"

    def folder(self, table: Table, partition_value: Column) -> Column:
        """Return a column expression for this change's own output directory in a partition, such as a period."""
        table_root = folders.qualify_path(self.store.spark, self.store.path(table))
        return F.concat(
            F.lit(f"{table_root}/{table.partition}="),
            partition_value,
            F.lit(f"/write={self._write_id}"),
        )

    def append(self, table: Table, df: DataFrame) -> None:
        """Append `df` to `table`."""
        if table in self._writes:
            raise ValueError(f"{table.name} is already written by this change")
        self._writes[table] = table.conform(df)
        self._version["tables"][table.name] = (table.ddl, table.key, table.partition)
        self._version["folders"].setdefault(table.name, [])
        self._version["notes"].pop(f"row_count.{table.name}", None)

    def append_new(self, table: Table, df: DataFrame) -> None:
        """Append the rows of `df` whose key isn't stored yet, checking only the partitions present in `df`."""
        partitions = (
            collect_partition_values(df, table.partition)
            if table.partition and self.store.has(table)
            else None
        )
        self.append(
            table,
            anti_join_null_safe(df, self.store.read(table, partitions), table.key),
        )

    def replace(self, table: Table, df: DataFrame) -> None:
        """Overwrite the entire table with `df`."""
        self._version["folders"][table.name] = []
        self.append(table, df)

    def retire(self, table: Table, partitions: Container[str | None]) -> None:
        """Logically delete the existing rows in `partitions`, keeping any rows appended by this change."""
        live_dirs = self._version["folders"].get(table.name, [])
        self._version["folders"][table.name] = [
            d for d in live_dirs if _parse_partition_value(d) not in partitions
        ]
        self._version["notes"].pop(f"row_count.{table.name}", None)

    def replace_partitions(
        self, table: Table, partitions: Iterable[str | None], df: DataFrame
    ) -> None:
        """Overwrite `partitions` with `df`, emptying those that have no rows in `df`."""
        self.retire(table, set(partitions))
        self.append(table, df)

    def upsert(self, table: Table, df: DataFrame) -> None:
        """Upsert `df` by the table's key, rewriting only the affected partitions."""
        if not self.store.has(table):
            self.append(table, df)
            return
        df = scratch.materialize(table.conform(df))
        partitions = (
            collect_partition_values(df, table.partition) if table.partition else {None}
        )
        merged_df = anti_join_null_safe(
            self.store.read(table, partitions), df, table.key
        ).unionByName(df)
        self.replace_partitions(table, partitions, merged_df)

    def compact(self, table: Table, most_folders: int = 1) -> None:
        """Compact each partition, or an unpartitioned table, into one directory if it has more than `most_folders`."""
        dir_counts = Counter(
            _parse_partition_value(write_dir)
            for write_dir in self.store._folders(table)
        )
        if fragmented := {
            partition
            for partition, dir_count in dir_counts.items()
            if dir_count > most_folders
        }:
            self.replace_partitions(
                table, fragmented, self.store.read(table, fragmented)
            )

    def note(self, key: str, value: Any) -> None:
        """Set a small JSON metadata value, such as a cursor, to be committed with the tables."""
        self._version["notes"][key] = value

    def note_row_count(self, table: Table, row_count: int) -> None:
        """Cache the table's row count as of this change, avoiding a recount until the table is next written."""
        self.note(f"row_count.{table.name}", row_count)

    def run(self) -> dict:
        """Write all staged tables concurrently and return the manifest to commit."""
        write_actions = [
            partial(self._write, table, df) for table, df in self._writes.items()
        ]
        for table, write_dirs in zip(
            self._writes, run_concurrently(self.store.spark, *write_actions)
        ):
            self._version["folders"][table.name] += write_dirs
        return {**self._version, "number": self._version["number"] + 1}

    def _write(self, table: Table, df: DataFrame) -> list[str]:
        if table.partition:
            # Rebalance so that a small partition gets one file and a large one is split across many tasks.
            rebalanced_df = df.hint("rebalance", table.partition).withColumn(
                "write", F.lit(self._write_id)
            )
            rebalanced_df.write.mode("append").partitionBy(
                table.partition, "write"
            ).parquet(self.store.path(table))
        else:
            df.write.parquet(f"{self.store.path(table)}/write={self._write_id}")
        return self.store._written(table, self._write_id)
