"""Warehouse maintenance jobs."""

from pyspark.sql import DataFrame, SparkSession

from tierwise.operators.counting import row_counts
from tierwise.sources.warehouse import Warehouse


def compact_tables(
    spark: SparkSession, output_dir: str, tables: tuple[str, ...]
) -> DataFrame:
    """Compact tables fragmented by many small commits, and return their row counts."""
    warehouse = Warehouse(spark, output_dir)
    warehouse.compact(tables)
    return row_counts(
        {name: warehouse.read(name) for name in tables}, "table_name", "row_count"
    )


def superseded_folders(spark: SparkSession, output_dir: str) -> DataFrame:
    """List the warehouse folders that are no longer referenced by any table, with their sizes.

    They hold old table versions, including erased data, and output from interrupted jobs. No job
    deletes them, since a reader may still be using them. Delete them manually, using a list taken
    while no job was writing. Folders that an interrupted job can still resume from are excluded.
    """
    folders = Warehouse(spark, output_dir).superseded()
    rows = [(table, path.qualified(), path.stamp()[1]) for table, path in folders]
    return spark.createDataFrame(rows, "table_name string, folder string, n_bytes long")
