"""Helpers for comparing Spark results with reference SQL queries run in DuckDB."""

import math
import os
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tierwise.sources.schemas import EXPORT_TABLES

_SPARK_TYPE_NAMES = {
    "integer": "int",
    "varchar": "string",
    "timestamp": "timestamp_ntz",
    "bigint[]": "array<bigint>",
    "varchar[]": "array<string>",
}


def sample_export_path(scale: str) -> str:
    """Return the directory of the generated export for a scale factor: sf0.001, sf0.01 or sf0.1."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def connect_duckdb(export_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each export table."""
    connection = duckdb.connect()
    for name in EXPORT_TABLES:
        path = Path(export_dir) / f"{name}.parquet"
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(name)
    return connection


def create_dataframe(
    spark: SparkSession, rows: Iterable[tuple], schema_ddl: str
) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema such as ``"id long, name string"``."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, optionally selecting only the given columns."""
    selected_df = df.select(*columns) if columns else df
    return sorted(map(tuple, selected_df.collect()), key=_nulls_first_key)


def assert_matches_sql(
    df: DataFrame, sql: str, export_dir: str, in_order: bool = True
) -> None:
    """Assert that ``df`` has the same column names, types and rows as the DuckDB query result.

    Row order is checked only if ``in_order`` is true and a line of the query starts with ORDER BY.
    """
    expected = connect_duckdb(export_dir).sql(sql)
    type_names = (str(sql_type).lower() for sql_type in expected.types)
    spark_types = [_SPARK_TYPE_NAMES.get(name, name) for name in type_names]
    assert df.dtypes == list(zip(expected.columns, spark_types))

    got, wanted = [tuple(row) for row in df.collect()], expected.fetchall()
    if not (in_order and "\nORDER BY" in sql):
        got, wanted = sorted(got, key=_nulls_first_key), sorted(
            wanted, key=_nulls_first_key
        )
    assert len(got) == len(wanted), export_dir
    mismatches = [
        pair for pair in zip(got, wanted) if not all(map(_values_equal, *pair))
    ]
    assert mismatches[:5] == [], export_dir


def _nulls_first_key(row: tuple) -> tuple:
    return tuple((value is not None, value) for value in row)


def _values_equal(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-10)
    return got == wanted
