"""Table collections for the export and platform layouts, and views that convert between them."""

import threading
from collections.abc import Callable, Iterable, Mapping
from functools import cache, partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tierwise.sources.schemas import (
    DETAILS,
    EXPORT_TABLES,
    LOOKUP_COLUMNS,
    LOOKUP_KINDS,
    LOOKUPS,
    PLATFORM_TABLES,
    POSTS,
    VALIDATED_TABLES,
    ContentDetail,
    Table,
)
from tierwise.sources.scratch import materialize


class Tables:
    """A collection of tables accessed by name, as ``tables["users"]`` or ``tables.users``.

    Each table is opened lazily and only once, so all queries on a collection read the same files.
    """

    def __init__(self, names: Iterable[str], open_table: Callable[[str], DataFrame]):
        self.names = sorted(names)
        self._open_table = cache(open_table)
        self._opening = threading.Lock()

    def __getitem__(self, name: str) -> DataFrame:
        with self._opening:
            return self._open_table(name)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self[name]


class Export(Tables):
    """The twelve raw tables."""

    @classmethod
    def read(
        cls,
        spark: SparkSession,
        directory: str,
        table_defs: Mapping[str, Table] = EXPORT_TABLES,
    ) -> "Export":
        """Read ``<directory>/<table>.parquet`` with the declared schemas, without inference."""
        return cls(
            table_defs,
            lambda name: read_with_schema(spark, directory, table_defs[name]),
        )

    def as_platform(self) -> "Platform":
        """Return views of these tables in the platform layout, using only filters and projections."""
        return Platform(
            PLATFORM_TABLES, partial(_build_platform_view, self), view_of=self
        )


class Platform(Tables):
    """The sixteen normalised tables.

    The tables named in ``deduplicated`` had duplicates removed on load, which saves downstream
    jobs a shuffle. Enable ``store_shared`` when running many reports: see :meth:`shared`.
    """

    def __init__(
        self,
        names: Iterable[str],
        open_table: Callable[[str], DataFrame],
        deduplicated: Iterable[str] = (),
        store_shared: bool = False,
        view_of: Export | None = None,
    ):
        super().__init__(names, open_table)
        self.deduplicated = frozenset(deduplicated)
        self._store_shared = store_shared
        self._view_of = view_of
        self._stored: dict[Callable, DataFrame] = {}
        self._storing: dict[Callable, threading.Lock] = {}

    def once_each(self, table: str, df: DataFrame | None = None) -> DataFrame:
        """Deduplicate a table, or a ``df`` derived from it, by primary key."""
        df = self[table] if df is None else df
        primary_key = PLATFORM_TABLES[table].key
        return df if table in self.deduplicated else df.dropDuplicates(primary_key)

    def posts_with(
        self, detail: ContentDetail, filter_posts: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Return the posts that pass ``filter_posts`` and have ``detail``, including its columns.

        An export stores posts and details in one table, which is scanned once to avoid a self-join.
        """
        if self._view_of is None:
            return filter_posts(self.posts).join(self[detail.table.name], "post_id")
        posts_with_detail = self._view_of.posts.where(
            col(detail.struct.name).isNotNull()
        )
        return filter_posts(
            posts_with_detail.select(*POSTS.columns, f"{detail.struct.name}.*")
        )

    def shared(self, build: Callable[["Platform"], DataFrame]) -> DataFrame:
        """Return an aggregate shared by reports, materialized once if ``store_shared`` is set."""
        if not self._store_shared:
            return build(self)
        with self._storing.setdefault(build, threading.Lock()):
            if build not in self._stored:
                self._stored[build] = materialize(build(self))
            return self._stored[build]

    def for_many_reports(self) -> "Platform":
        """Return a ``Platform`` over the same tables with ``store_shared`` enabled."""
        return Platform(
            self.names, self.__getitem__, self.deduplicated, True, self._view_of
        )

    def as_export(self) -> Export:
        """Return views of these tables in the export layout."""
        return Export(VALIDATED_TABLES, partial(_build_export_view, self))


def get_export_path(directory: str, table: str) -> str:
    """Return the path of an export table, which may be a Parquet file or directory."""
    return f"{directory.rstrip('/')}/{table}.parquet"


def read_with_schema(spark: SparkSession, directory: str, table: Table) -> DataFrame:
    """Read a Parquet table from ``directory`` using its declared schema."""
    return spark.read.schema(table.schema).parquet(
        get_export_path(directory, table.name)
    )


def get_platform_table_names(export_table: str) -> list[str]:
    """Return the names of the platform tables derived from an export table."""
    if export_table == LOOKUPS.name:
        return [table.name for table in LOOKUP_KINDS.values()]
    if export_table == POSTS.name:
        return [POSTS.name, *(detail.table.name for detail in DETAILS)]
    return [export_table]


def _build_platform_view(export: Export, name: str) -> DataFrame:
    for kind, table in LOOKUP_KINDS.items():
        if name == table.name:
            lookup_df = export.lookups.where(col("kind") == kind)
            return lookup_df.select(*LOOKUP_COLUMNS).toDF(*table.columns)
    for detail in DETAILS:
        if name == detail.table.name:
            struct = detail.struct.name
            return export.posts.where(col(struct).isNotNull()).select(
                "post_id", f"{struct}.*"
            )
    return export.posts.select(*POSTS.columns) if name == POSTS.name else export[name]


def _build_export_view(platform: Platform, name: str) -> DataFrame:
    if name == LOOKUPS.name:
        lookup_dfs = (
            platform[table.name].toDF(*LOOKUP_COLUMNS).withColumn("kind", lit(kind))
            for kind, table in LOOKUP_KINDS.items()
        )
        return reduce(DataFrame.unionByName, lookup_dfs).select(*LOOKUPS.columns)
    df = platform[name]
    if name == POSTS.name:
        for detail in DETAILS:
            detail_struct = F.struct(*detail.table.columns[1:]).alias(
                detail.struct.name
            )
            details = platform[detail.table.name].select("post_id", detail_struct)
            df = df.join(details, "post_id", "left")
    return df
