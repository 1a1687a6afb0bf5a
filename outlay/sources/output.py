"""Versioned output folders whose tables and exports are updated atomically by each load.

A load writes only to new ``<table>/load=<id>`` folders and commits by adding a small manifest that
lists each table's folders. Readers use the latest manifest, so partial loads are never visible,
retries cannot duplicate rows, and existing files are never modified.
Only one job may write to an output folder at a time.
"""

import json
import logging
from bisect import bisect
from collections import Counter, defaultdict
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from functools import reduce
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from outlay.errors import OutputFolderError
from outlay.session import apply_load_settings
from outlay.sources.files import SharedPath
from outlay.sources.formats import PARQUET, read_options, write_options

log = logging.getLogger(__name__)

_MANIFESTS = "_manifests"
_TABLE_COLUMN = "table"


@dataclass
class _TableMetadata:
    schema: dict[str, Any]
    partition_by: str | None
    format: str
    # Row count of each active folder, keyed by its path relative to the output folder.
    folders: dict[str, int] = field(default_factory=dict)

    def __str__(self) -> str:
        columns = StructType.fromJson(self.schema).simpleString()
        return f"{self.format} of {columns}, partitioned by {self.partition_by}"


class OutputFolder:
    """A snapshot of an output folder, taken when this object is created.

    ``notes`` persists small values between loads, such as a stream's last batch.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.version = self._newest_version()
        manifest = (
            json.loads(self._manifest(self.version).read_text()) if self.version else {}
        )
        self.notes: dict[str, Any] = manifest.get("notes", {})
        self._tables = {
            name: _TableMetadata(**entry)
            for name, entry in manifest.get("tables", {}).items()
        }

    def __contains__(self, table: str) -> bool:
        return table in self._tables

    def table(self, name: str) -> DataFrame:
        """Return the current rows of a table."""
        return self._read(name, self._entry(name).folders)

    def lines(self, name: str) -> DataFrame:
        """Read an export's files as lines of text; for JSON, each line is one document."""
        return self.spark.read.text(self.folders(name), lineSep="\n")

    def create_views(self) -> None:
        """Register each table as a temporary view with the same name."""
        for name in self._tables:
            self.table(name).createOrReplaceTempView(name)

    def row_count(self, name: str) -> int:
        """Return the row count recorded at write time, or 0 if the table does not exist."""
        return sum(self.folder_sizes(name).values()) if name in self else 0

    def row_counts(self) -> dict[str, int]:
        """Return row counts keyed by table name."""
        return {name: self.row_count(name) for name in sorted(self._tables)}

    def folders(self, name: str) -> list[str]:
        """Return the paths of a table's active folders; an export has exactly one."""
        return [f"{self.path}/{folder}" for folder in self._entry(name).folders]

    def folder_sizes(self, name: str) -> dict[str, int]:
        """Return a table's row count per folder, keyed by path relative to the output folder."""
        return dict(self._entry(name).folders)

    def unused_folders(self) -> list[str]:
        """List folders of replaced tables and incomplete loads, safe to delete when no job runs."""
        referenced = {
            folder.partition(f"/{_TABLE_COLUMN}=")[0]
            for metadata in self._tables.values()
            for folder in metadata.folders
        }
        load_folders = SharedPath(self.spark, self.path).matches("*/load=*")
        return [
            f"{self.path}/{folder}"
            for folder in load_folders
            if folder not in referenced
        ]

    def _manifest(self, version: int) -> SharedPath:
        return SharedPath(self.spark, f"{self.path}/{_MANIFESTS}/{version:010d}.json")

    def _newest_version(self) -> int:
        """Find the latest version by exponential search.

        Versions are contiguous, so there is no need to list every manifest.
        """
        upper_bound = 1
        while self._manifest(upper_bound).exists():
            upper_bound *= 2
        candidates = range(upper_bound // 2 + 1, upper_bound)
        return upper_bound // 2 + bisect(
            candidates, False, key=lambda v: not self._manifest(v).exists()
        )

    def _entry(self, name: str) -> _TableMetadata:
        if name not in self:
            raise OutputFolderError(f"{self.path} has no published table {name!r}")
        return self._tables[name]

    def _read(self, name: str, folders: Collection[str]) -> DataFrame:
        metadata = self._entry(name)
        schema = StructType.fromJson(metadata.schema)
        if not folders:
            return self.spark.createDataFrame([], schema).limit(0)
        options = read_options(metadata.format)
        if metadata.partition_by:
            options["basePath"] = f"{self.path}/{name}"
        paths = [f"{self.path}/{folder}" for folder in folders]
        df = self.spark.read.load(paths, metadata.format, schema, **options)
        return df.select(*schema.names) if metadata.partition_by else df


class Load(OutputFolder):
    """The next version of an output folder. Its writes are visible only to itself until published.

    ``rows_added`` counts the rows this load has added to each table.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.version += 1
        self.rows_added: Counter[str] = Counter()
        self._folders_added: dict[str, list[str]] = defaultdict(list)
        # Appends buffered by ``written_once``, as (DataFrame, row count) pairs per table.
        self._held_back: dict[str, list[tuple[DataFrame, int]]] = {}

    def table(self, name: str) -> DataFrame:
        """Return the current rows of a table, including buffered appends."""
        buffered_dfs = (df for df, _ in self._held_back.get(name, []))
        return reduce(DataFrame.unionByName, buffered_dfs, super().table(name))

    def row_count(self, name: str) -> int:
        """Return the row count including buffered appends, or 0 if the table does not exist."""
        return super().row_count(name) + sum(
            count for _, count in self._held_back.get(name, [])
        )

    @contextmanager
    def written_once(self, name: str) -> Iterator[None]:
        """Buffer appends to a table and flush those that remain when the context exits.

        Steps that each replace the whole table then need only one write. Until the flush,
        buffered rows are visible only through ``table`` and ``row_count``.
        """
        buffered_appends = self._held_back[name] = []
        try:
            yield
        finally:
            del self._held_back[name]
        for df, _ in buffered_appends:
            self._add(
                name, *self._write(name, df), even_if_empty=not self.folders(name)
            )

    def added(self, name: str) -> DataFrame:
        """Return the rows this load has added to a table."""
        return self._read(name, self._folders_added[name])

    def replace(
        self,
        name: str,
        df: DataFrame,
        partition_by: str | None = None,
        format: str = PARQUET,
    ) -> DataFrame:
        """Overwrite a table with ``df`` and return the rows as written."""
        self.forget(name)
        return self.append(name, df, partition_by, format)

    def append(
        self,
        name: str,
        df: DataFrame,
        partition_by: str | None = None,
        format: str = PARQUET,
    ) -> DataFrame:
        """Append rows to a table, creating it if needed, and return the added rows as written."""
        is_new = name not in self
        self._declare(name, df.schema, partition_by, format)
        if name in self._held_back:
            self._held_back[name].append((df, df.count()))
            return df
        return self._add(name, *self._write(name, df), even_if_empty=is_new)

    def rewrite(
        self,
        name: str,
        folders: Collection[str],
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Apply ``transform`` to the rows in ``folders`` and replace them with one new folder."""
        df = self._read(name, folders)
        new_folder, row_count = self._write(name, transform(df).select(*df.columns))
        counts = self.folder_sizes(name) | {new_folder: row_count}
        self._entry(name).folders = {
            path: counts[path] for path in counts if path not in folders
        }

    def route(
        self, df: DataFrame, destination: Column, tables: Mapping[str, Sequence[str]]
    ) -> dict[str, DataFrame]:
        """Append each row to the table named by ``destination``, in a single pass over ``df``.

        ``tables`` maps table names to their columns. Returns the rows added to each table.
        """
        for name, columns in tables.items():
            self._declare(name, StructType([df.schema[column] for column in columns]))
        folder = self._new_folder(next(iter(tables)))
        observation = Observation()
        counts = [
            F.count_if(F.col(_TABLE_COLUMN) == name).alias(name) for name in tables
        ]
        observed = df.withColumn(_TABLE_COLUMN, destination).observe(
            observation, *counts
        )
        observed.write.parquet(f"{self.path}/{folder}", partitionBy=_TABLE_COLUMN)
        return {
            name: self._add(name, f"{folder}/{_TABLE_COLUMN}={name}", row_count)
            for name, row_count in observation.get.items()
        }

    def forget(self, *names: str) -> None:
        """Drop tables from this version; earlier versions keep their files."""
        for name in names:
            for table_state in (self._tables, self._folders_added, self.rows_added):
                table_state.pop(name, None)
            self._held_back.get(name, []).clear()

    def publish(self) -> None:
        """Commit this load atomically by writing its manifest."""
        manifest = {
            "version": self.version,
            "notes": self.notes,
            "tables": {
                name: asdict(metadata) for name, metadata in self._tables.items()
            },
        }
        path = self._manifest(self.version)
        if not path.create(json.dumps(manifest, indent=1, sort_keys=True)):
            raise OutputFolderError(
                f"{path} was published by another job; run this one again"
            )
        log.info(
            "Published version %d of %s: %s", self.version, self.path, self.row_counts()
        )

    def _write(self, name: str, df: DataFrame) -> tuple[str, int]:
        metadata = self._entry(name)
        folder = self._new_folder(name)
        if metadata.partition_by:
            # Coalesce small partitions and split skewed ones to produce evenly sized files.
            df = df.hint("rebalance", metadata.partition_by)
        observation = Observation()
        df.observe(observation, F.count("*").alias("rows")).write.save(
            f"{self.path}/{folder}",
            metadata.format,
            partitionBy=metadata.partition_by,
            **write_options(metadata.format),
        )
        return folder, observation.get["rows"]

    def _new_folder(self, name: str) -> str:
        return f"{name}/load={self.version:06d}-{uuid4().hex[:8]}"

    def _declare(
        self,
        name: str,
        schema: StructType,
        partition_by: str | None = None,
        format: str = PARQUET,
    ) -> None:
        incoming = _TableMetadata(schema.jsonValue(), partition_by, format)
        declared = self._tables.setdefault(name, incoming)
        if str(incoming) != str(declared):
            raise OutputFolderError(f"{name} is {declared}; cannot append {incoming}")

    def _add(
        self, name: str, folder: str, row_count: int, even_if_empty: bool = False
    ) -> DataFrame:
        new_folders = {folder: row_count} if row_count or even_if_empty else {}
        self._tables[name].folders |= new_folders
        self._folders_added[name].extend(new_folders)
        self.rows_added[name] += row_count
        return self._read(name, new_folders)


@contextmanager
def new_load(spark: SparkSession, path: str) -> Iterator[Load]:
    """Start a load and publish it when the context exits, unless an exception is raised."""
    load = Load(spark, path)
    with apply_load_settings(spark):
        yield load
    load.publish()
