"""Landing of the daily CSV files as a stream of typed lines.

A file's name is its date (``20171105.csv``, possibly compressed); its columns
are those of the snapshot table without the date. Records that lack fields or
have no whole number where one belongs are put aside with their text and file
name, so that they can be repaired, and the stream goes on.

Both tables are layered and keyed, so a file that is delivered again, a batch
that is retried and a stream that starts anew add nothing twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from blotter.sources.csv_files import EXACT_TEXT
from blotter.sources.layered import LayeredTable
from blotter.sources.tables import SNAPSHOT_SCHEMA

FILE_COLUMNS = [c for c in SNAPSHOT_SCHEMA.fieldNames() if c != "snapshot_date"]
_RAW = "_record"
LINE_SCHEMA = ", ".join(f"{c.name} {c.dataType.simpleString()}" for c in SNAPSHOT_SCHEMA)
DAMAGED_SCHEMA = "file string, record string, copies bigint, snapshot_date date, snapshot_line bigint"
LANDED_COLUMNS = ["snapshot_date", "snapshot_line", "accepted"] + [c for c in FILE_COLUMNS if c != "snapshot_line"]


def read_daily_csv_stream(spark: SparkSession, folder: str, files_per_trigger: int | None = None) -> DataFrame:
    """Records of new daily files as text columns, with ``file``, and ``_record`` where fields are missing or too many."""
    schema = StructType([StructField(c, StringType()) for c in [*FILE_COLUMNS, _RAW]])
    reader = spark.readStream.schema(schema).options(**EXACT_TEXT).options(
        nullValue="", mode="PERMISSIVE", columnNameOfCorruptRecord=_RAW, pathGlobFilter="*.csv*")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.csv(folder).withColumn("file", F.col("_metadata.file_name"))


def _whole(c: str, kind: str) -> Column:
    return F.when(F.col(c).rlike(r"^[+-]?[0-9]+$"), F.col(c).try_cast(kind))


def checked_records(records: DataFrame) -> DataFrame:
    """Typed columns of each record, empty text as NULL, and ``damaged``; ``_record`` is then the record's text."""
    day = F.to_date(F.regexp_extract("file", r"^(\d{8})\.csv", 1), "yyyyMMdd")
    text = {c: F.nullif(F.col(c), F.lit("")) for c in FILE_COLUMNS}
    whole = {c.name: _whole(c.name, c.dataType.simpleString()) for c in SNAPSHOT_SCHEMA if c.name in ("snapshot_line", "stat")}
    damaged = (F.col(_RAW).isNotNull() | whole["snapshot_line"].isNull()
               | (text["stat"].isNotNull() & whole["stat"].isNull()))
    # A record with all its fields is told by them; the reader keeps the text only of others.
    told = F.coalesce(_RAW, F.concat_ws(",", *(F.concat(F.lit('"'), F.replace(F.coalesce(c, F.lit("")), F.lit('"'), F.lit('""')), F.lit('"'))
                                                for c in FILE_COLUMNS)))
    return records.select("file", F.when(damaged, told).alias("record"), damaged.alias("damaged"), day.alias("snapshot_date"),
                          *((whole.get(c, text[c])).alias(c) for c in FILE_COLUMNS))


def line_table(spark: SparkSession, folder: str) -> LayeredTable:
    """Accepted lines."""
    return LayeredTable(spark, f"{folder}/lines", LINE_SCHEMA, ["snapshot_date", "snapshot_line"], [])


def damaged_table(spark: SparkSession, folder: str) -> LayeredTable:
    """Damaged records by file and text, with the number of equal ones in the file."""
    return LayeredTable(spark, f"{folder}/damaged", DAMAGED_SCHEMA, ["file", "record"], ["copies"])


def land_daily_stream(spark: SparkSession, files: str, tables: str, checkpoint: str,
                      files_per_trigger: int | None = None) -> StreamingQuery:
    """Start landing the new files of ``files`` into the two tables under ``tables``; ends when there are no more."""
    def land(batch: DataFrame, batch_id: int) -> None:
        records = checked_records(batch).persist()
        line_table(spark, tables).upsert(records.where(~F.col("damaged")))
        damaged_table(spark, tables).upsert(
            records.where("damaged").groupBy("file", "record", "snapshot_date", "snapshot_line").agg(F.count("*").alias("copies")))
        records.unpersist()

    return (read_daily_csv_stream(spark, files, files_per_trigger).writeStream.foreachBatch(land)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def landed_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Every line that was delivered: accepted ones with their values, damaged ones with date and number alone.

    A damaged record that came again in order is not listed as damaged.
    """
    lines = line_table(spark, tables).read()
    damaged = damaged_table(spark, tables).read().join(lines, ["snapshot_date", "snapshot_line"], "left_anti")
    damaged = damaged.withColumn("copies", F.explode(F.sequence(F.lit(1), "copies")))
    return lines.withColumn("accepted", F.lit(True)).select(*LANDED_COLUMNS).unionByName(
        damaged.select("snapshot_date", "snapshot_line", F.lit(False).alias("accepted")), allowMissingColumns=True)
