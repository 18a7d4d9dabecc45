"""Landed tables and their declared schemas.

Every landed table is read with an explicit schema, so a file whose types
drift fails loudly instead of silently changing a column's meaning.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ARCHIVE_SCHEMA = T.StructType([
    T.StructField("record_id", T.LongType()),
    T.StructField("file_year", T.IntegerType()),
    T.StructField("incident_id", T.StringType()),
    T.StructField("incident_date", T.StringType()),
    T.StructField("incident_reported_date", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("stat", T.IntegerType()),
    T.StructField("stat_desc", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("zip", T.StringType()),
    T.StructField("x_coordinate", T.DoubleType()),
    T.StructField("y_coordinate", T.DoubleType()),
    T.StructField("reporting_district", T.StringType()),
    T.StructField("source_seq", T.StringType()),
    T.StructField("gang_related", T.StringType()),
    T.StructField("deleted", T.StringType()),
])

SNAPSHOT_SCHEMA = T.StructType([
    T.StructField("snapshot_line", T.LongType()),
    T.StructField("snapshot_date", T.DateType()),
    T.StructField("incident_id", T.StringType()),
    T.StructField("incident_date", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("stat", T.IntegerType()),
    T.StructField("stat_desc", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("zip", T.StringType()),
    T.StructField("gang_related", T.StringType()),
    T.StructField("deleted", T.StringType()),
])

GEOCODE_SCHEMA = T.StructType([
    T.StructField("address", T.StringType()),
    T.StructField("requested_at", T.TimestampNTZType()),
    T.StructField("body", T.StringType()),
])

# The postal-code directory: 16 columns in this order.
ZIP_DIRECTORY_SCHEMA = T.StructType([
    T.StructField("zip", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("primary_city", T.StringType()),
    T.StructField("acceptable_cities", T.StringType()),
    T.StructField("unacceptable_cities", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("county", T.StringType()),
    T.StructField("timezone", T.StringType()),
    T.StructField("area_codes", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("world_region", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("decommissioned", T.IntegerType()),
    T.StructField("estimated_population", T.IntegerType()),
    T.StructField("notes", T.StringType()),
])

POINT = T.StructType([T.StructField("lng", T.DoubleType()), T.StructField("lat", T.DoubleType())])

ZIP_POLYGON_SCHEMA = T.StructType([
    T.StructField("geoid", T.StringType()),
    T.StructField("rings", T.ArrayType(T.ArrayType(POINT))),
])

ARCHIVE_HEADER_SCHEMA = T.StructType([
    T.StructField("file_year", T.IntegerType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("header", T.StringType()),
    T.StructField("encoding", T.StringType()),
])

SCHEMAS = {
    "incident_archive": ARCHIVE_SCHEMA,
    "incident_snapshot": SNAPSHOT_SCHEMA,
    "geocode_responses": GEOCODE_SCHEMA,
    "zip_directory": ZIP_DIRECTORY_SCHEMA,
    "zip_polygons": ZIP_POLYGON_SCHEMA,
    "archive_headers": ARCHIVE_HEADER_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a landed Parquet table with its declared schema."""
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan that yields fewer splits than there are cores.

    Parsing the archive's text is CPU-heavy. A large input already arrives
    in many splits and is returned unchanged (no shuffle); a small file with
    a single row group would otherwise be parsed by one task.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() * 2 <= cores:
        return df.repartition(cores)
    return df


def archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "incident_archive"))


def snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "incident_snapshot"))


def zip_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "zip_directory")


def zip_polygons(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "zip_polygons")


def geocode_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "geocode_responses")


def archive_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "archive_headers")
