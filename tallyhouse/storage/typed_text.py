"""Portable CSV and JSON outputs that can be read back with their exact column types.

Each is a directory of part files, written in parallel, with the Spark schema in ``_schema.json``.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StructField, StructType

from tallyhouse.functions.text import column_named
from tallyhouse.storage.files import SharedPath

# RFC 4180 quoting with text left untouched. Spark's defaults escape with a backslash, trim spaces
# and rewrite line breaks inside fields.
_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Compressed files and CSV files with quoted line breaks are not splittable on read, so limit the
# size of each part file.
_RECORDS_PER_PART = 2_000_000
_NESTED = (ArrayType, MapType, StructType)


def write_csv(df: DataFrame, path: str, compression: str | None = None) -> None:
    """Write or overwrite CSV. Nested types become JSON; nulls and empty strings are both empty."""
    SharedPath(df.sparkSession, path).check_replaceable()
    encoded_df = df.select(*(_encode(field).alias(field.name) for field in df.schema))
    # Without quoteAll, a lone carriage return is unquoted and most readers end the record there.
    has_strings = any(dtype == "string" for _, dtype in df.dtypes)
    writer = encoded_df.write.options(
        **_CSV_DIALECT, maxRecordsPerFile=_RECORDS_PER_PART
    )
    writer.csv(path, mode="overwrite", quoteAll=has_strings, compression=compression)
    _schema_file(df.sparkSession, path).write_text(df.schema.json())


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read an output of ``write_csv`` using its stored schema."""
    schema = _read_schema(spark, path)
    raw_schema = StructType()
    for name in schema.names:
        raw_schema.add(name, "string")
    df = spark.read.options(**_CSV_DIALECT).csv(
        path, raw_schema, multiLine=True, mode="FAILFAST"
    )
    return df.select(*(_decode(field).alias(field.name) for field in schema))


def write_json(df: DataFrame, path: str, compression: str | None = None) -> None:
    """Write or overwrite a JSON Lines output, preserving null fields."""
    SharedPath(df.sparkSession, path).check_replaceable()
    writer = df.write.options(maxRecordsPerFile=_RECORDS_PER_PART)
    writer.json(path, mode="overwrite", ignoreNullFields=False, compression=compression)
    _schema_file(df.sparkSession, path).write_text(df.schema.json())


def read_json(spark: SparkSession, *paths: str) -> DataFrame:
    """Read one or more outputs of ``write_json`` that have the same schema."""
    return spark.read.json(list(paths), _read_schema(spark, paths[0]), mode="FAILFAST")


def _encode(field: StructField) -> Column:
    value = column_named(field.name)
    if isinstance(field.dataType, _NESTED):
        return F.to_json(value)
    return (
        F.hex(value) if isinstance(field.dataType, BinaryType) else value.cast("string")
    )


def _decode(field: StructField) -> Column:
    text = F.nullif(column_named(field.name), F.lit(""))
    if isinstance(field.dataType, _NESTED):
        return F.from_json(text, field.dataType)
    return (
        F.unhex(text)
        if isinstance(field.dataType, BinaryType)
        else text.cast(field.dataType)
    )


def _schema_file(spark: SparkSession, path: str) -> SharedPath:
    return SharedPath(spark, f"{path}/_schema.json")


def _read_schema(spark: SparkSession, path: str) -> StructType:
    return StructType.fromJson(json.loads(_schema_file(spark, path).read_text()))
