"""A file-based warehouse with atomic multi-table commits, using the write-audit-publish pattern.

Spark writes each table to a new folder. A release is committed by atomically renaming its manifest, a
small file that lists the folders of every table. Readers therefore never see a partial release, and a
failed job needs no rollback. Data is never overwritten or deleted.

A warehouse supports a single writer and any number of concurrent readers.
"""

import json
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from functools import partial
from itertools import count
from urllib.parse import quote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit
from pyspark.sql.types import StructType

from rxgap.operators.joins import lookup_join, null_safe_semi_join
from rxgap.operators.reshape import enforce_schema, create_small_df
from rxgap.session import run_actions_concurrently
from rxgap.sources.csv_files import read_written_csv, write_csv
from rxgap.sources.files import Folder

# Compact a table's trailing folders once there are at least this many and the first is no larger than the rest combined.
FOLDERS_PER_MERGE = 8

# Metadata columns written only by upserts: the change sequence number and the tombstone flag.
_CHANGE = "_change"
_REMOVED = "_removed"

_DISCARDED = "_discarded"


@dataclass(frozen=True)
class StoredTable:
    """The manifest entry for one table. If ``key`` is set, later folders supersede earlier rows with the same key."""

    columns: dict
    folders: list[str]
    format: str = "parquet"
    rows_written: int = 0
    key: list[str] = field(default_factory=list)

    @property
    def schema(self) -> StructType:
        """The table's declared schema."""
        return StructType.fromJson(self.columns)


class Snapshot:
    """An immutable view of one release, unaffected by later commits.

    Tracks the release's ``tables`` and ``views``, the paths of ``attachments`` such as reports, and
    the last batch ID committed by each streaming job.
    """

    def __init__(self, spark: SparkSession, number: int, manifest: Mapping):
        self.spark = spark
        self.number = number
        self.tables = {
            name: StoredTable(**entry)
            for name, entry in manifest.get("tables", {}).items()
        }
        self.views: list[str] = manifest.get("views", [])
        self.attachments: dict[str, str] = manifest.get("attachments", {})
        self.stream_batches: dict[str, int] = manifest.get("stream_batches", {})

    def read(self, name: str, keys: DataFrame | None = None) -> DataFrame:
        """Read a table. Columns of a CSV table are returned as raw strings.

        Pass materialized ``keys``, with a subset of the key columns, to get only matching rows without shuffling the rest.
        """
        if name not in self.tables:
            raise LookupError(f"no table named {name!r} is published")
        table = self.tables[name]
        if not table.folders:
            return create_small_df(self.spark, [], table.schema)
        if table.key:
            return (
                self._newest_changes(table, 0, keys)
                .filter(isnull(_REMOVED))
                .select(*table.schema.names)
            )
        if table.format == "csv":
            df = read_written_csv(self.spark, table.folders, table.schema.names)
        else:
            df = self.spark.read.schema(table.schema).parquet(*table.folders)
        return df if keys is None else null_safe_semi_join(df, keys)

    def _newest_changes(
        self, table: StoredTable, start: int, keys: DataFrame | None = None
    ) -> DataFrame:
        """Return the latest rows and tombstones per key from the folders at index ``start`` onward."""
        reader = self.spark.read.schema(
            table.schema.add(_CHANGE, "integer").add(_REMOVED, "boolean")
        )
        df, deltas = (
            reader.parquet(*table.folders[offset:]) for offset in (start, start + 1)
        )
        if keys is not None:
            df = null_safe_semi_join(df, keys)
            deltas = null_safe_semi_join(deltas, keys)
        latest_versions = deltas.groupBy(*table.key).agg(
            F.max(_CHANGE).alias("_newest")
        )
        df = lookup_join(df, latest_versions, table.key, match_nulls=True)
        return df.filter(isnull("_newest") | (col(_CHANGE) == col("_newest"))).drop(
            "_newest"
        )


class Release(Snapshot):
    """An uncommitted release. It reads its own writes, which are invisible to other readers until published."""

    def __init__(
        self,
        spark: SparkSession,
        root: Folder,
        number: int,
        manifest: Mapping,
        run_id: str | None,
    ):
        super().__init__(spark, number, manifest)
        self._root = root
        attempt_folders = (
            f"_drafts/{number}-{quote(run_id, safe='')}/{attempt}"
            for attempt in count()
        )
        self._drafts = run_id and next(
            folder
            for folder in attempt_folders
            if not root.exists(f"{folder}/{_DISCARDED}")
        )

    def ensure(
        self, name: str, schema: StructType, keys: DataFrame | None = None
    ) -> DataFrame:
        """Read a table, creating an empty one if it does not exist."""
        self.tables.setdefault(name, StoredTable(schema.jsonValue(), []))
        return self.read(name, keys)

    def replace(
        self,
        name: str,
        df: DataFrame,
        schema: StructType | None = None,
        format: str = "parquet",
    ) -> DataFrame:
        """Replace a table's contents with ``df``, enforcing ``schema`` if given, and return the written table."""
        folder, row_count = self._write(
            name, enforce_schema(df, schema) if schema else df, format
        )
        table = StoredTable(
            (schema or df.schema.toNullable()).jsonValue(), [folder], format, row_count
        )
        self.tables[name] = table
        if self._drafts and not self._root.exists(self._draft(name)):
            self._root.publish_text(self._draft(name), json.dumps(asdict(table)))
        return self.read(name)

    def replace_all(
        self,
        dataframes: Mapping[str, DataFrame],
        schemas: Mapping[str, StructType] | None = None,
        format: str = "parquet",
    ) -> dict[str, DataFrame]:
        """Replace several tables concurrently."""
        writes = {
            name: partial(self.replace, name, df, (schemas or {}).get(name), format)
            for name, df in dataframes.items()
        }
        return run_actions_concurrently(self.spark, writes)

    def together(self, *writes: Callable[[], object]) -> list:
        """Run writes to different tables concurrently and return their results in order."""
        return list(
            run_actions_concurrently(self.spark, dict(enumerate(writes))).values()
        )

    def resume(self, name: str) -> bool:
        """Reuse a table completed by an interrupted attempt of this run. Return whether one was found."""
        if not self._drafts or not self._root.exists(self._draft(name)):
            return False
        self.tables[name] = StoredTable(
            **json.loads(self._root.read_text(self._draft(name)))
        )
        return True

    def discard_drafts(self) -> None:
        """Prevent retries of this run from resuming any table written so far."""
        if self._drafts:
            self._root.write_text(f"{self._drafts}/{_DISCARDED}", "")

    def adopt(self, name: str, path: str) -> None:
        """Register external Parquet files as a table without copying or modifying them."""
        self.tables[name] = StoredTable(
            self.spark.read.parquet(path).schema.jsonValue(), [path]
        )

    def project(self, name: str, source: str, schema: StructType) -> None:
        """Register a column projection of ``source`` as a separate table backed by the same files."""
        self.tables[name] = replace(self.tables[source], columns=schema.jsonValue())

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append rows by column name, enforcing the table's schema, and return the written rows."""
        table = self._extendable(name, df, key=[])
        folder = self._extend(name, enforce_schema(df, table.schema), key=[])
        return self.spark.read.schema(table.schema).parquet(folder)

    def upsert(
        self,
        name: str,
        df: DataFrame,
        key: Sequence[str],
        remove: DataFrame | None = None,
    ) -> None:
        """Delete all existing rows whose key appears in ``df`` or ``remove``, and insert the rows of ``df``.

        Only the changes are written, so the cost scales with their size rather than the table's.
        """
        table = self._extendable(name, df, list(key))
        if not table.folders:
            self.replace(name, df, table.schema)
            return
        changes = enforce_schema(df, table.schema)
        if remove is not None:
            tombstones = remove.select(*key, lit(True).alias(_REMOVED))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        self._extend(
            name, changes.withColumn(_CHANGE, lit(len(table.folders))), list(key)
        )

    def compact(self, name: str) -> None:
        """Rewrite a table, including its appends and upserts, into a single new folder."""
        self.replace(name, self.read(name), self.tables[name].schema)

    def new_folder(self, name: str) -> str:
        """Return a unique warehouse path for this release's version of ``name``."""
        return self._root.path(f"{name}/{self.number:06d}-{uuid.uuid4().hex[:12]}")

    def manifest(self) -> str:
        """Serialize this release's manifest to JSON."""
        tables = {name: asdict(table) for name, table in sorted(self.tables.items())}
        metadata = {
            "views": self.views,
            "attachments": self.attachments,
            "stream_batches": self.stream_batches,
        }
        return json.dumps({"tables": tables, **metadata})

    def _extendable(self, name: str, df: DataFrame, key: list[str]) -> StoredTable:
        """Return the table entry, creating it with the schema of ``df`` if new or compacting it if its key changed."""
        table = self.tables.setdefault(
            name, StoredTable(df.schema.toNullable().jsonValue(), [])
        )
        if table.format != "parquet":
            raise ValueError(
                f"{name} is stored as {table.format} and can only be replaced"
            )
        if len(table.folders) > 1 and table.key != key:
            self.compact(name)
        return self.tables[name]

    def _extend(self, name: str, df: DataFrame, key: list[str]) -> str:
        table = self.tables[name]
        folder, row_count = self._write(name, df, table.format)
        self.tables[name] = replace(
            table,
            folders=[*table.folders, folder],
            rows_written=table.rows_written + row_count,
            key=key,
        )
        self._merge_latest(name)
        return folder

    def _merge_latest(self, name: str) -> None:
        """Run size-tiered compaction, starting from the first folder no larger than all later ones combined.

        This keeps both the folder count and write amplification logarithmic in the table size.
        """
        table = self.tables[name]
        if len(table.folders) < FOLDERS_PER_MERGE:
            return
        sizes = [Folder(self.spark, folder).size() for folder in table.folders]
        candidate_starts = range(len(sizes) - FOLDERS_PER_MERGE + 1)
        start = next(
            (
                start
                for start in candidate_starts
                if sizes[start] <= sum(sizes[start + 1 :])
            ),
            None,
        )
        if start == 0:
            self.compact(name)
        elif start:
            deltas = self.spark.read.schema(table.schema).parquet(
                *table.folders[start:]
            )
            merged = (
                self._newest_changes(table, start).withColumn(_CHANGE, lit(start))
                if table.key
                else deltas
            )
            folder, row_count = self._write(
                name, merged.hint("rebalance"), table.format
            )
            rows_written = table.rows_written - deltas.count() + row_count
            self.tables[name] = replace(
                table,
                folders=[*table.folders[:start], folder],
                rows_written=rows_written,
            )

    def _write(self, name: str, df: DataFrame, format: str) -> tuple[str, int]:
        folder = self.new_folder(name)
        observation = Observation()
        observed_df = df.observe(observation, F.count("*").alias("rows"))
        if format == "csv":
            write_csv(observed_df, folder)
        else:
            observed_df.write.parquet(folder)
        return folder, observation.get["rows"]

    def _draft(self, name: str) -> str:
        return f"{self._drafts}/{name}.json"


class Warehouse:
    """A collection of versioned tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = Folder(spark, str(root))

    def snapshot(self) -> Snapshot:
        """Return a snapshot of the latest release. Use one snapshot for consistent reads across tables."""
        number = self._latest_number()
        return Snapshot(self.spark, number, self._manifest(number))

    def read(self, name: str) -> DataFrame:
        """Read a table from the latest release."""
        return self.snapshot().read(name)

    @contextmanager
    def release(self, run_id: str | None = None) -> Iterator[Release]:
        """Open the next release for writing and publish it if the block exits without an error.

        Attempts with the same ``run_id`` can ``resume`` each other's tables until one is published.
        """
        number = self._latest_number()
        release = Release(
            self.spark, self.root, number + 1, self._manifest(number), run_id
        )
        yield release
        self.root.publish_text(_manifest_name(release.number), release.manifest())

    def unused_folders(self, keep: int = 2) -> list[str]:
        """List the data folders not referenced by the last ``keep`` releases, for a retention job to delete."""
        latest, referenced = self._latest_number(), set()
        for number in range(max(1, latest - keep + 1), latest + 1):
            snapshot = Snapshot(self.spark, number, self._manifest(number))
            referenced.update(
                snapshot.attachments.values(),
                *(table.folders for table in snapshot.tables.values()),
            )
        unpublished = self.root.find(f"[^_]*/{latest + 1:06d}-*")
        return sorted(
            set(self.root.find("[^_]*/[0-9]*-*")) - referenced - set(unpublished)
        )

    def _manifest(self, number: int) -> dict:
        return json.loads(self.root.read_text(_manifest_name(number))) if number else {}

    def _latest_number(self) -> int:
        """Find the latest release number by exponential search. Numbers are contiguous, so no listing is needed."""
        number, step = 0, 1
        while step:
            if self.root.exists(_manifest_name(number + step)):
                number, step = number + step, step * 2
            else:
                step //= 2
        return number


def _manifest_name(number: int) -> str:
    return f"_releases/{number:09d}.json"
