"""Read and write the tab-separated text format commonly used by database bulk loaders.

There is one row per line and no header. ``\\N`` is null, booleans are 0 or 1, and backslashes,
tabs and line breaks within a value are escaped with a backslash. Unlike quoted CSV, this format
distinguishes empty strings from nulls, preserves every character, and is splittable across tasks.
"""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    get,
    lit,
    nullif,
    regexp_replace,
    replace,
    size,
    split,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DateType,
    StringType,
    StructField,
    TimestampNTZType,
)

from tierwise.sources.schemas import Field, Table

SEPARATOR = "\t"
NULL_MARKER = "\\N"
UNREADABLE = "unreadable"

_ESCAPES = {"\t": "\\t", "\n": "\\n", "\r": "\\r"}

# Stricter than Spark's casts, which accept a bare year as a date or "yes" as a boolean.
_DATE = r"[+-]?\d{4,}-\d\d-\d\d"
_TYPE_PATTERNS = {
    BooleanType(): "[01]",
    DateType(): _DATE,
    TimestampNTZType(): _DATE + r"( \d\d:\d\d:\d\d(\.\d+)?)?",
}


def write_delimited(df: DataFrame, path: str) -> None:
    """Write a DataFrame with no nested columns as tab-separated files in a new directory."""
    fields = (
        coalesce(_serialize_column(field), lit(NULL_MARKER)) for field in df.schema
    )
    df.select(concat_ws(SEPARATOR, *fields)).write.text(str(path))


def read_delimited(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Read tab-separated files using the table's declared schema.

    Malformed lines are kept: those with the wrong field count or an unparseable value get a
    ``reason`` and their raw text in ``line``. Both columns are null for well-formed rows.
    """
    lines = spark.read.text(str(path)).select(
        "value", split("value", SEPARATOR).alias("fields")
    )
    raw_values = [
        nullif(get("fields", index), lit(NULL_MARKER))
        for index in range(len(table.fields))
    ]
    parsed_values = [
        _parse_column(text, field) for text, field in zip(raw_values, table.fields)
    ]

    reason = when(size("fields") != len(table.fields), f"{UNREADABLE}:field_count")
    for field, text, value in zip(table.fields, raw_values, parsed_values):
        if field.type != StringType():
            reason = reason.when(
                text.isNotNull() & value.isNull(), f"{UNREADABLE}:{field.name}"
            )
    return lines.select(
        *(value.alias(name) for value, name in zip(parsed_values, table.columns)),
        reason.alias("reason"),
        when(reason.isNotNull(), col("value")).alias("line"),
    )


def _serialize_column(field: StructField) -> Column:
    value = col(field.name)
    if field.dataType == BooleanType():
        return value.cast("int").cast("string")
    if field.dataType != StringType():
        return value.cast("string")
    for character, escape in {"\\": "\\\\", **_ESCAPES}.items():
        value = replace(value, lit(character), lit(escape))
    return value


def _parse_column(text: Column, field: Field) -> Column:
    if field.type == StringType():
        return when(text.contains("\\"), _unescape(text)).otherwise(text)
    if field.type in _TYPE_PATTERNS:
        text = when(text.rlike(rf"\A{_TYPE_PATTERNS[field.type]}\z"), text)
    return text.try_cast(field.type)


def _unescape(text: Column) -> Column:
    """Decode escapes preceded by an even number of backslashes, then collapse backslash pairs."""
    for character, escape in _ESCAPES.items():
        text = regexp_replace(
            text, rf"(?<!\\)((?:\\\\)*+){re.escape(escape)}", f"$1{character}"
        )
    return replace(text, lit("\\\\"), lit("\\"))
