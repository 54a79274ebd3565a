"""Open a job's input tables from any supported source.

A source is an export directory, a warehouse directory, a mapping from export table names to
DataFrames (e.g. for metastore tables), or an existing ``Export`` or ``Platform``.
"""

import uuid
from collections.abc import Mapping
from os import PathLike

from pyspark.sql import DataFrame, SparkSession

from tierwise.sources.files import SharedPath
from tierwise.sources.layouts import Export, Platform, get_export_path, read_with_schema
from tierwise.sources.schemas import EXPORT_TABLES, Table
from tierwise.sources.warehouse import Warehouse

Source = str | PathLike | Mapping[str, DataFrame] | Export | Platform


def open_tables(
    spark: SparkSession, source: Source, table_defs: Mapping[str, Table] = EXPORT_TABLES
) -> Export | Platform:
    """Open the source's tables in their stored layout, reading export files with ``table_defs``."""
    if isinstance(source, Export | Platform):
        return source
    if isinstance(source, Mapping):
        return Export(source, source.__getitem__)
    warehouse = Warehouse(spark, source)
    return (
        warehouse.platform()
        if warehouse.version
        else Export.read(spark, str(source), table_defs)
    )


def open_platform(spark: SparkSession, source: Source) -> Platform:
    """Open the source's tables in the normalised platform layout."""
    tables = open_tables(spark, source)
    return tables if isinstance(tables, Platform) else tables.as_platform()


def open_export(
    spark: SparkSession, source: Source, table_defs: Mapping[str, Table] = EXPORT_TABLES
) -> Export:
    """Open the source's tables in the raw export layout."""
    tables = open_tables(spark, source, table_defs)
    return tables if isinstance(tables, Export) else tables.as_export()


def open_tables_or_empty(
    spark: SparkSession, source: Source, table_defs: Mapping[str, Table]
) -> dict[str, DataFrame]:
    """Open the tables in ``table_defs``, using an empty DataFrame for any the source lacks."""

    def open_table(table: Table) -> DataFrame:
        if isinstance(source, str | PathLike):
            if SharedPath(spark, get_export_path(str(source), table.name)).exists():
                return read_with_schema(spark, str(source), table)
        elif table.name in (export := open_export(spark, source)).names:
            return table.conform(export[table.name])
        return spark.createDataFrame([], table.schema).limit(0)

    if (
        isinstance(source, str | PathLike)
        and not SharedPath(spark, str(source)).exists()
    ):
        raise FileNotFoundError(source)
    return {name: open_table(table) for name, table in table_defs.items()}


def open_requests(
    spark: SparkSession, source: Source, requests: Source | None = None
) -> DataFrame:
    """Open the requests table from ``requests`` if given, otherwise from ``source``."""
    try:
        return open_tables(spark, source if requests is None else requests).requests
    except KeyError as exc:
        raise ValueError(
            "This source holds no requests; name the export that does"
        ) from exc


def scan_table(spark: SparkSession, source: Source, table: str = "users") -> DataFrame:
    """Read a full table from either layout, or a stored result, by name."""
    tables = open_tables(spark, source)
    if table not in tables.names:
        tables = (
            tables.as_platform() if isinstance(tables, Export) else tables.as_export()
        )
    return tables[table]


def get_source_fingerprint(spark: SparkSession, source: Source) -> tuple:
    """Return a fingerprint that lets a restarted job detect possible changes to source tables."""
    if not isinstance(source, str | PathLike):
        return (uuid.uuid4(),)
    warehouse = Warehouse(spark, source)
    export_paths = (
        SharedPath(spark, get_export_path(str(source), name)) for name in EXPORT_TABLES
    )
    file_stats = [path.stamp() for path in export_paths if path.exists()]
    return warehouse.root.qualified(), warehouse.version, file_stats
