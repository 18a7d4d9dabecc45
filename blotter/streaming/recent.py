"""Structured Streaming jobs over the daily 30-day snapshot files.

Each daily file re-delivers every incident of the 30 days before its date.
Two jobs consume the landing folder as a file stream:

* the recent-incident sync keeps, per incident id, the gated line with the
  largest (snapshot_date, snapshot_line). Each micro-batch is reduced to one
  row per id and handed to the table, which keeps the later row. The stream
  holds no state of its own, however many ids there have been, and replayed
  files, restarts and out-of-order dates all converge to the same table;
* the quality stream keeps per (snapshot_date, incident_id) line counters in
  state; the per-date report, including "first seen" incidents, is a batch
  query over the resulting keyed table and so does not depend on the order
  files arrive in.

Both sinks are layered keyed tables written by ``foreachBatch``: a micro-batch
adds its own rows and the later row of a key wins, so a batch that is retried,
or that a stream with a lost checkpoint delivers again, changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from blotter.functions.dates import with_incident_timestamp
from blotter.functions.text import normalize_text
from blotter.sources.layered import LayeredTable
from blotter.sources.tables import SNAPSHOT_SCHEMA

RECENT_COLUMNS = ["id", "date", "category", "stat", "street", "city", "zip", "lat", "lng"]
RECENT_TEXT = ["incident_id", "incident_date", "category", "stat_desc", "address", "city", "zip", "gang_related",
               "deleted"]


def read_snapshot_stream(spark: SparkSession, landing: str, files_per_trigger: int | None = None) -> DataFrame:
    """The landing folder of daily snapshot files as a stream with the declared schema."""
    reader = spark.readStream.schema(SNAPSHOT_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(landing)


# ---------------------------------------------------------------------------
# Recent-incident sync.

RECENT_STATE_SCHEMA = (
    "id string, date timestamp_ntz, category string, stat int, street string, city string, zip string, "
    "lat double, lng double, snapshot_date date, snapshot_line bigint"
)


def latest_deliveries(snapshot: DataFrame) -> DataFrame:
    """Per incident id, the gated line with the largest (snapshot_date, snapshot_line)."""
    text = snapshot.withColumns({c: normalize_text(c) for c in RECENT_TEXT})
    gated = text.where(F.col("city").isNotNull() & (F.col("city") != ""))
    dated = with_incident_timestamp(gated, "incident_date", out="_ts", iso_fallback=True)
    value = F.struct(
        F.col("_ts").alias("date"), "category", "stat", F.col("address").alias("street"), "city", "zip",
        "snapshot_date", "snapshot_line",
    )
    order = F.struct("snapshot_date", "snapshot_line")
    agg = dated.groupBy(F.col("incident_id").alias("id")).agg(F.max_by(value, order).alias("v"))
    return agg.select(
        "id", "v.date", "v.category", "v.stat", "v.street", "v.city", "v.zip",
        F.lit(None).cast("double").alias("lat"), F.lit(None).cast("double").alias("lng"),
        "v.snapshot_date", "v.snapshot_line",
    )


def recent_table(spark: SparkSession, table: str) -> LayeredTable:
    return LayeredTable(spark, table, RECENT_STATE_SCHEMA, ["id"], ["snapshot_date", "snapshot_line"])


def sync_recent_stream(spark: SparkSession, landing: str, table: str, checkpoint: str,
                       files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start the sync of new snapshot files into the recent-incident table."""
    lines = read_snapshot_stream(spark, landing, files_per_trigger)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        recent_table(spark, table).upsert(latest_deliveries(batch))

    writer = lines.writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def recent_incidents(spark: SparkSession, table: str) -> DataFrame:
    """The current recent-incident table, one row per incident id."""
    return recent_table(spark, table).read().select(*RECENT_COLUMNS)


# ---------------------------------------------------------------------------
# Snapshot quality counters.

PAIR_STATE_SCHEMA = "snapshot_date date, incident_id string, lines bigint, rejected bigint"


def line_counters(snapshot: DataFrame) -> DataFrame:
    """Lines and city-less lines per (snapshot_date, incident_id)."""
    missing_city = F.col("city").isNull() | (F.col("city") == "")
    return snapshot.groupBy("snapshot_date", "incident_id").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(missing_city).alias("rejected")
    )


def counter_table(spark: SparkSession, table: str) -> LayeredTable:
    return LayeredTable(spark, table, PAIR_STATE_SCHEMA, ["snapshot_date", "incident_id"], ["lines"])


def snapshot_quality_stream_query(spark: SparkSession, landing: str, table: str, checkpoint: str,
                                  files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the stream keeping per (date, incident) counters in a keyed table."""
    counters = line_counters(read_snapshot_stream(spark, landing, files_per_trigger))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        counter_table(spark, table).upsert(batch)

    return (
        counters.writeStream.outputMode("update").foreachBatch(upsert)
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )


def quality_report(pairs: DataFrame) -> DataFrame:
    """Per snapshot date: lines, rejected lines, incidents and incidents seen for the first time."""
    first = pairs.groupBy("incident_id").agg(F.min("snapshot_date").alias("_first"))
    joined = pairs.join(first, "incident_id")
    return joined.groupBy("snapshot_date").agg(
        F.sum("lines").cast("long").alias("rows"),
        F.sum("rejected").cast("long").alias("rejected"),
        F.count(F.lit(1)).alias("incidents"),
        F.count_if(F.col("snapshot_date") == F.col("_first")).alias("new_incidents"),
    )


def snapshot_quality(spark: SparkSession, table: str) -> DataFrame:
    return quality_report(counter_table(spark, table).read())
