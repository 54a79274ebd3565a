"""Parquet tables with atomic multi-table commits.

Spark writes every change into a new folder, ``<root>/<table>/write_id=<version>-<random>``. A
versioned JSON manifest in ``<root>/_commits`` then lists the folders that make up each table.
Readers use the latest manifest, so an interrupted job leaves the previous snapshot intact, and
nothing is ever overwritten or deleted. A warehouse supports only one writer job at a time.
"""

import copy
import dataclasses
import hashlib
import json
import threading
import uuid
from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from dataclasses import asdict, dataclass, field
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, substring_index
from pyspark.sql.types import BooleanType, StringType, StructType

from tierwise.session import map_concurrently
from tierwise.sources.files import WRITE_OPTIONS, SharedPath
from tierwise.sources.layouts import Export, Platform
from tierwise.sources.schemas import EXPORT_TABLES, PLATFORM_TABLES
from tierwise.sources.scratch import new_scratch_path

COMMITS_DIR = "_commits"
DRAFTS_DIR = "_drafts"
WRITE_ID_COLUMN = "write_id"
TOMBSTONE_COLUMN = "_removed"

# Every upsert adds read overhead, so a table is compacted once it exceeds this many.
MAX_UPSERTS = 24


@dataclass(frozen=True)
class TableChange:
    """A pending write to a table. Create it with one of the four factory functions below."""

    mode: Literal["append", "replace", "upsert", "replace_partitions"]
    table: str
    rows: DataFrame
    key: Sequence[str] = ()
    partition_by: str | None = None
    removing: DataFrame | None = None
    deduplicated: bool | None = None
    file_format: str = "parquet"


def append(
    table: str,
    df: DataFrame,
    deduplicated: bool | None = None,
    partition_by: str | None = None,
) -> TableChange:
    """Build a change that appends ``df`` to an optionally partitioned table.

    ``deduplicated`` indicates whether every row has a new primary key. If it is ``None``, the rows
    must preserve any uniqueness guarantee that the table already has.
    """
    return TableChange(
        "append", table, df, partition_by=partition_by, deduplicated=deduplicated
    )


def replace(
    table: str, df: DataFrame, deduplicated: bool = False, file_format: str = "parquet"
) -> TableChange:
    """Build a change that replaces the entire table with ``df``.

    ``deduplicated`` guarantees readers unique primary keys; later changes must preserve this.
    """
    return TableChange(
        "replace", table, df, deduplicated=deduplicated, file_format=file_format
    )


def upsert(
    table: str,
    df: DataFrame,
    key: Sequence[str],
    removing: DataFrame | None = None,
    deduplicated: bool | None = None,
) -> TableChange:
    """Build a change that upserts ``df`` by ``key`` and deletes stored rows matching ``removing``.

    Upserts are merge-on-read: only changed rows are written, and readers skip superseded versions.
    """
    return TableChange(
        "upsert", table, df, key=key, removing=removing, deduplicated=deduplicated
    )


def replace_partitions(table: str, df: DataFrame, partition_column: str) -> TableChange:
    """Build a dynamic partition overwrite, which replaces only the partitions present in ``df``."""
    return TableChange("replace_partitions", table, df, partition_by=partition_column)


@dataclass(frozen=True)
class _Listing:
    """A table's manifest entry. Rows in the ``upserts`` folders supersede older rows by ``key``."""

    schema: dict
    folders: list[str] = field(default_factory=list)
    upserts: list[str] = field(default_factory=list)
    key: list[str] = field(default_factory=list)
    partition_by: str | None = None
    extends_export: bool = False
    deduplicated: bool = False
    file_format: str = "parquet"

    @classmethod
    def new(
        cls, change: TableChange, folders: list[str], extends_export: bool = False
    ) -> "_Listing":
        return cls(
            change.rows.schema.jsonValue(),
            folders,
            partition_by=change.partition_by,
            extends_export=extends_export,
            deduplicated=bool(change.deduplicated) and not extends_export,
            file_format=change.file_format,
        )

    def after(self, change: TableChange, new_folders: list[str]) -> "_Listing":
        if change.mode == "replace":
            return _Listing.new(change, new_folders)
        expected_schema = StructType.fromJson(self.schema).simpleString()
        if expected_schema != change.rows.schema.simpleString():
            raise ValueError(
                f"Rows for {change.table} must have the columns {expected_schema}"
            )
        if change.partition_by != self.partition_by:
            raise ValueError(f"{change.table} is partitioned by {self.partition_by}")
        if change.file_format != self.file_format:
            raise ValueError(f"{change.table} is stored as {self.file_format}")
        if self.key and change.key and list(change.key) != self.key:
            raise ValueError(f"{change.table} has the key {self.key}")

        retained = self.folders
        if change.mode == "replace_partitions":
            replaced = {folder.rpartition("/")[2] for folder in new_folders}
            retained = [
                folder
                for folder in retained
                if folder.rpartition("/")[2] not in replaced
            ]
        needs_merge = change.mode == "upsert" and (retained or self.extends_export)
        return dataclasses.replace(
            self,
            folders=retained + new_folders,
            upserts=self.upserts + new_folders if needs_merge else self.upserts,
            key=list(change.key or self.key),
            deduplicated=self.deduplicated and change.deduplicated is not False,
        )


class Warehouse:
    """A snapshot of the tables under ``root``, as of this instance's creation or last commit.

    ``root`` defaults to a new folder in the shared checkpoint directory. A new warehouse may use
    an ``export`` as its initial state: those files are read in place, never copied or modified,
    and the warehouse stores only the changes on top of them.
    """

    def __init__(
        self, spark: SparkSession, root: str | None = None, export: str | None = None
    ):
        self.spark = spark
        self.root = SharedPath(spark, str(root or new_scratch_path(spark, "output")))
        self._export = SharedPath(spark, str(export)).qualified() if export else None
        self._listings: dict[str, _Listing] = {}
        self._drafted_from: int | None = None
        self._follow(COMMITS_DIR)
        self._base = (
            Export.read(spark, self._export).as_platform() if self._export else None
        )

    def __contains__(self, table: str) -> bool:
        return table in self._listings or self._in_export(table)

    @property
    def table_names(self) -> list[str]:
        """The names of tables written to this warehouse or inherited from its base export."""
        return sorted({*self._listings, *(PLATFORM_TABLES if self._base else ())})

    def read(
        self,
        table: str,
        narrow: Callable[[DataFrame], DataFrame] = lambda df: df,
        partitions: Collection[object] | None = None,
    ) -> DataFrame:
        """Read a table's current snapshot. Later commits do not affect the returned DataFrame.

        ``narrow`` filters rows by key before upserts are merged, so that excluded rows cost only
        a scan. If ``partitions`` is given, all other partitions are pruned.
        """
        if table not in self:
            raise KeyError(f"{self.root} has no table {table!r}")
        listing = self._listings.get(table)
        if listing is None:
            return narrow(self._base[table])
        folders = listing.folders
        if partitions is not None:
            requested = set(map(str, partitions))
            folders = [
                folder for folder in folders if folder.rpartition("=")[2] in requested
            ]
        df = self._scan(table, listing, folders)
        if listing.key:
            df = df.where(col(TOMBSTONE_COLUMN).isNull())
        if listing.extends_export:
            export_df = self._base[table].withColumn(WRITE_ID_COLUMN, lit("0-export"))
            df = df.unionByName(export_df, allowMissingColumns=True)
        df = narrow(df)
        if listing.upserts:
            upserts_df = narrow(self._scan(table, listing, listing.upserts))
            version = substring_index(WRITE_ID_COLUMN, "-", 1).cast("long")
            latest_versions = upserts_df.groupBy(*listing.key).agg(
                F.max(version).alias("_newest")
            )
            is_current = col("_newest").isNull() | (version >= col("_newest"))
            df = (
                df.join(latest_versions, listing.key, "left")
                .where(is_current)
                .select(*df.columns)
            )
        return df.drop(WRITE_ID_COLUMN, TOMBSTONE_COLUMN)

    def platform(self) -> Platform:
        """Return this warehouse's tables as a :class:`Platform`."""
        deduplicated = [
            name for name, listing in self._listings.items() if listing.deduplicated
        ]
        return Platform(self.table_names, self.read, deduplicated)

    def has_batch(self, stream_name: str, batch_id: int) -> bool:
        """Return whether a stream's micro-batch has already been committed."""
        return batch_id <= self._batches.get(stream_name, -1)

    def commit(
        self, changes: Iterable[TableChange], batch: tuple[str, int] | None = None
    ) -> None:
        """Write the changes and commit them atomically, recording the stream ``batch`` if given."""
        changes = list(changes)
        written_folders = map_concurrently(self.spark, self._write, changes)
        with self._publishing:
            listings = dict(self._listings)
            for change, folders in zip(changes, written_folders):
                previous_listing = listings.get(change.table) or _Listing.new(
                    change, [], extends_export=self._in_export(change.table)
                )
                listings[change.table] = previous_listing.after(change, folders)
            self._publish(listings, self._batches | dict([batch] if batch else []))
        self.compact(
            name for name in listings if len(listings[name].upserts) > MAX_UPSERTS
        )

    def compact(self, tables: Iterable[str]) -> None:
        """Compact each table into a single folder, or one folder per partition."""
        if changes := [
            self.rewrite(name, self.read(name).hint("rebalance")) for name in tables
        ]:
            self.commit(changes)

    def rewrite(self, table: str, df: DataFrame) -> TableChange:
        """Build a full replacement that preserves the table's layout and uniqueness guarantee."""
        listing = self._listings.get(table, _Listing(schema={}))
        change = replace(table, df, listing.deduplicated, listing.file_format)
        return dataclasses.replace(change, partition_by=listing.partition_by)

    def draft(self, *job_inputs: object, without: Collection[str] = ()) -> "Warehouse":
        """Return a staging copy in which a long job's commits are isolated until :meth:`publish`.

        It starts with no recorded batches and excludes the tables in ``without``. A restart with
        the same ``job_inputs`` resumes from the interrupted job's last commit. Once the draft is
        published, the next run starts a new one.
        """
        draft = copy.copy(self)
        draft._drafted_from = self.version
        draft._listings = {
            name: self._listings[name] for name in self._listings.keys() - without
        }
        digest = hashlib.sha256(
            repr((job_inputs, sorted(without))).encode()
        ).hexdigest()[:16]
        draft._follow(f"{DRAFTS_DIR}/{self.version}-{digest}")
        return draft

    def publish(self, draft: "Warehouse") -> None:
        """Atomically replace this warehouse's tables with those of ``draft``."""
        with self._publishing:
            if draft._drafted_from != self.version:
                raise ValueError(f"{self.root} has changed since the draft was begun")
            self._publish(draft._listings, self._batches)

    def superseded(self) -> list[tuple[str, SharedPath]]:
        """Return the table folders not referenced by the current snapshot or a resumable draft."""
        referenced = set()
        for snapshot in (self, *self._resumable_drafts()):
            for table, listing in snapshot._listings.items():
                referenced.update((table, folder) for folder in listing.folders)
        parent_folders = {
            (table, folder.partition("/")[0]) for table, folder in referenced
        } - referenced
        all_folders = {
            (table, folder)
            for table in (self.root.names() if self.version else ())
            for folder in (self.root / table).names()
            if folder.startswith(f"{WRITE_ID_COLUMN}=")
        }
        for table, folder in parent_folders:
            partitions = (
                name for name in (self.root / table / folder).names() if "=" in name
            )
            all_folders.update((table, f"{folder}/{name}") for name in partitions)
        unreferenced = sorted(all_folders - parent_folders - referenced)
        return [(table, self.root / table / folder) for table, folder in unreferenced]

    def _resumable_drafts(self) -> Iterator["Warehouse"]:
        for name in (
            (self.root / DRAFTS_DIR).names()
            if (self.root / DRAFTS_DIR).exists()
            else ()
        ):
            if name.startswith(f"{self.version}-"):
                draft = copy.copy(self)
                draft._follow(f"{DRAFTS_DIR}/{name}")
                yield draft

    def _follow(self, log_dir: str) -> None:
        """Switch to the commit log in ``log_dir`` and load its latest snapshot, if any."""
        self._log, self._publishing, self._batches = (
            self.root / log_dir,
            threading.Lock(),
            {},
        )
        self.version = self._newest_version()
        if self.version:
            manifest = json.loads(self._commit_file(self.version).read_text())
            self._export, self._batches = manifest["export"], manifest["batches"]
            self._listings = {
                name: _Listing(**entry) for name, entry in manifest["tables"].items()
            }

    def _in_export(self, table: str) -> bool:
        return self._base is not None and (
            table in PLATFORM_TABLES or table in EXPORT_TABLES
        )

    def _scan(self, table: str, listing: _Listing, folders: list[str]) -> DataFrame:
        schema = StructType.fromJson(listing.schema)
        schema = schema.add(TOMBSTONE_COLUMN, BooleanType()).add(
            WRITE_ID_COLUMN, StringType()
        )
        if not folders:
            nulls = (
                lit(None).cast(column.dataType).alias(column.name) for column in schema
            )
            return self.spark.range(0).select(*nulls)
        table_path = self.root / table
        reader = self.spark.read.schema(schema).option("basePath", str(table_path))
        paths = [str(table_path / folder) for folder in folders]
        return reader.load(paths, listing.file_format).select(*schema.names)

    def _write(self, change: TableChange) -> list[str]:
        # A full replacement resets the table's history, so it sorts before every later write.
        base_version = (
            self.version if self._drafted_from is None else self._drafted_from
        )
        write_version = 0 if change.mode == "replace" else base_version + 1
        folder = f"{WRITE_ID_COLUMN}={write_version}-{uuid.uuid4().hex}"
        path = self.root / change.table / folder
        df = change.rows
        partition_column = change.partition_by
        if change.removing is not None:
            tombstones = change.removing.select(
                *change.key, lit(True).alias(TOMBSTONE_COLUMN)
            )
            df = df.unionByName(tombstones, allowMissingColumns=True)
        if partition_column is None:
            options = WRITE_OPTIONS.get(change.file_format, {})
            df.write.options(**options).save(str(path), change.file_format)
            return [folder]
        writer = df.hint("rebalance", partition_column).write.options(
            **WRITE_OPTIONS["parquet"]
        )
        writer.partitionBy(partition_column).parquet(str(path))
        return [
            f"{folder}/{name}"
            for name in path.names()
            if name.startswith(f"{partition_column}=")
        ]

    def _publish(self, listings: dict[str, _Listing], batches: dict[str, int]) -> None:
        tables = {name: asdict(listing) for name, listing in listings.items()}
        manifest = {"export": self._export, "tables": tables, "batches": batches}
        self._commit_file(self.version + 1).publish_text(json.dumps(manifest))
        self.version, self._listings, self._batches = (
            self.version + 1,
            listings,
            batches,
        )

    def _commit_file(self, version: int) -> SharedPath:
        return self._log / f"{version:010d}.json"

    def _newest_version(self) -> int:
        """Find the latest version. Versions have no gaps, so exponential search avoids listing."""
        version, step = 0, 1
        while step:
            if self._commit_file(version + step).exists():
                version, step = version + step, step * 2
            else:
                step //= 2
        return version
