"""Intermediate tables of one job, and a filter that spares rows a shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.session import fresh_dir


#: Rows that go to a Python worker at a time while a table is written: rows here hold whole texts or sets.
BATCH_ROWS = 1000
_BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


def short_batches(spark: SparkSession) -> None:
    """From now on, send at most ``BATCH_ROWS`` rows at a time to Python workers; they keep the memory they once used."""
    if not 0 < int(spark.conf.get(_BATCH_SETTING)) <= BATCH_ROWS:
        spark.conf.set(_BATCH_SETTING, str(BATCH_ROWS))


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the run folder and read it back.

    Later steps then start from files that every executor can read, so a lost
    executor costs only its own tasks, and each step is computed once.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, "llm", name)
    usual = spark.conf.get(_BATCH_SETTING)
    short_batches(spark)
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_BATCH_SETTING, usual)
    return spark.read.schema(df.schema).parquet(path)


#: Size of the filter below: 8 MB, whatever the number of keys.
FILTER_BITS = 1 << 26


def possibly_among(rows: DataFrame, key: Column, keys: DataFrame, kept_key: Column) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those whose key may be in ``keys``, and those whose key surely is not.

    A bitmap of key hashes goes to every task, so long texts need not be
    shuffled to find the few that a small table refers to. The first part must
    still be joined with ``keys``: hashes collide, more often the more keys
    there are.
    """
    def bit(of: Column) -> Column:
        return F.pmod(F.xxhash64(of), F.lit(FILTER_BITS)) + 1

    bitmaps = written(keys.select(bit(kept_key).alias("bit")).groupBy(F.bitmap_bucket_number("bit").alias("_bucket"))
                      .agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("_bitmap")), "filter")
    place = F.bitmap_bit_position(bit(key))
    byte = F.conv(F.hex(F.substring("_bitmap", (place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    is_set = F.coalesce(F.call_function("getbit", byte, (place % 8).cast("int")) == 1, F.lit(False))
    # FILTER_BITS / 32768 rows of 4 KB at most.
    marked = rows.join(F.broadcast(bitmaps), F.bitmap_bucket_number(bit(key)) == F.col("_bucket"), "left")
    return tuple(marked.where(side).select(*(rows[c] for c in rows.columns)) for side in (is_set, ~is_set))


def without(rows: DataFrame, key: Column, dropped: DataFrame, dropped_key: Column) -> DataFrame:
    """``rows`` whose key is not in ``dropped``; a null key counts as a value. Only rows that may go are shuffled."""
    dropped = written(dropped.select(dropped_key.alias("_dropped")).distinct(), "dropped")
    maybe, never = possibly_among(rows, key, dropped, F.col("_dropped"))
    return never.unionByName(maybe.join(dropped, key.eqNullSafe(F.col("_dropped")), "left_anti"))
