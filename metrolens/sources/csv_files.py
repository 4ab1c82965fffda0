"""Lossless reading and writing of CSV files with a header row.

An unquoted empty field is null and a quoted one is an empty string. Commas, quotes, newlines and surrounding whitespace
are preserved.
"""

from __future__ import annotations

import csv

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from metrolens.functions.times import ISO_SECONDS
from metrolens.sources.filesystem import escape_glob

TIMETABLE_FIELDS = (
    "route_id STRING, route_name STRING, terminal STRING, scheduled_arrival_time STRING"
)
ZONE_PROFILE_FIELDS = (
    "zone STRING, zone_name STRING, population INT, number_of_schools INT"
)

_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "timestampFormat": ISO_SECONDS,
    "timeZone": "UTC",
}
_WRITE_OPTIONS = {
    **_CSV_OPTIONS,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# With the default nullValue (the empty string), quoted empty fields would also be read as null.
_READ_OPTIONS = {**_CSV_OPTIONS, "multiLine": "true", "nullValue": "\uffffnull\uffff"}


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV files to a new directory. Fails if the path exists, so reports are never overwritten."""
    df.write.options(**_WRITE_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV file or directory whose column order matches the schema."""
    return spark.read.options(**_READ_OPTIONS).csv(escape_glob(path), schema=schema)


def read_timetable(spark: SparkSession, path: str) -> DataFrame:
    """Read the timetable CSV into ``line_no`` and the ``TIMETABLE_FIELDS`` columns."""
    return _read_lines(spark, path, TIMETABLE_FIELDS)


def read_zone_profile(spark: SparkSession, path: str) -> DataFrame:
    """Read the zone profile CSV into ``line_no`` and the ``ZONE_PROFILE_FIELDS`` columns."""
    return _read_lines(spark, path, ZONE_PROFILE_FIELDS)


def _read_lines(spark: SparkSession, path: str, fields_ddl: str) -> DataFrame:
    """Select and cast columns by header name. Rows are numbered from 1 unless the file has a ``line_no`` column."""
    header = spark.read.text(escape_glob(path)).first()
    if header is None:
        raise ValueError(f"{path} has no header")
    column_names = next(csv.reader([header.value]))
    raw_df = read_csv(
        spark,
        path,
        StructType([StructField(name, StringType()) for name in column_names]),
    )
    if "line_no" not in raw_df.columns:
        if len(raw_df.inputFiles()) > 1:
            raise ValueError(
                f"{path} holds several files, so it needs a line_no column to order their lines"
            )
        raw_df = raw_df.withColumn("line_no", F.monotonically_increasing_id() + 1)
    schema = StructType.fromDDL(f"line_no BIGINT, {fields_ddl}")
    return raw_df.select(
        *(
            F.col(field.name).try_cast(field.dataType).alias(field.name)
            for field in schema
        )
    )
