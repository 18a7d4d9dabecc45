"""Landed CSV files: yearly archive files and daily snapshot files.

Archive files are named ``<year>.csv`` or ``<year>.csv.gz`` (a file or a
folder of parts); their header lines change between year ranges (column
order and set), may be quoted or upper case and may start with a byte-order
mark. Reading all files in one scan would match columns by position and
silently swap values, so files are grouped by their header: each group is
one scan whose columns are taken by name, cast to the declared types, and
the groups are combined with ``unionByName``. The file year comes from the
file name, not from the data.

Daily snapshot files are named ``<YYYYMMDD>.csv`` (or ``.csv.gz``); the date
in the name becomes ``snapshot_date``.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.sources.tables import ARCHIVE_SCHEMA, SNAPSHOT_SCHEMA

# Header names that differ from the declared column names.
HEADER_ALIASES = {"seq": "source_seq"}

_YEAR_FILE = re.compile(r"^(\d{4})\.csv(\.gz)?$")
_DAY_FILE = re.compile(r"^(\d{8})\.csv(\.gz)?$")


#: Options under which written text comes back unchanged: padding, empty text, NULL, quotes and line breaks.
EXACT_TEXT = {"header": True, "escape": '"', "multiLine": True, "ignoreLeadingWhiteSpace": False,
              "ignoreTrailingWhiteSpace": False, "nullValue": "\\N"}


def header_name(raw: str) -> str:
    """A header cell as a column name: no byte-order mark or quotes, trimmed, lower case."""
    return raw.replace("\ufeff", "").replace('"', "").strip().lower()


def _list(spark: SparkSession, folder: str) -> list[str]:
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(folder)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(root))


def _typed(df: DataFrame, schema: T.StructType, keep: set[str]) -> DataFrame:
    """Columns of ``schema`` present in ``df`` by (normalized) name, cast to their declared types."""
    names = {}
    for c in df.columns:
        name = header_name(c)
        names[HEADER_ALIASES.get(name, name)] = c
    cols = []
    for field in schema.fields:
        if field.name in keep:
            continue
        if field.name in names:
            cols.append(F.col(f"`{names[field.name]}`").cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols, "_source")


def _scan_grouped(spark: SparkSession, paths: list[str], schema: T.StructType, keep: set[str],
                  encodings: dict[str, str]) -> DataFrame | None:
    """One scan per distinct (header, encoding); text columns by name, typed; ``_source`` is the file path."""
    groups: dict[tuple, list[str]] = {}
    for p in paths:
        enc = encodings.get(p, "UTF-8")
        header = tuple(header_name(c) for c in spark.read.option("header", True).option("encoding", enc).csv(p).columns)
        groups.setdefault((header, enc), []).append(p)
    frames = []
    for (_, enc), group in groups.items():
        raw = spark.read.option("header", True).option("encoding", enc).option("escape", '"').option(
            "multiLine", False).csv(group)
        raw = raw.withColumn("_source", F.col("_metadata.file_path"))
        frames.append(_typed(raw, schema, keep))
    if not frames:
        return None
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def scan_yearly_archive(spark: SparkSession, folder: str, y1: int = 2005, y2: int = 2017,
                        encodings: dict[int, str] | None = None) -> DataFrame:
    """Archive files of years y1 <= year < y2 with the declared archive schema.

    ``record_id`` numbers the lines in file order within the scan (unique,
    larger is later within one file) and ``file_year`` is the year in the
    file's name.
    """
    encodings = encodings or {}
    paths, enc = [], {}
    for name in _list(spark, folder):
        m = _YEAR_FILE.match(name)
        if m and y1 <= int(m.group(1)) < y2:
            path = f"{folder.rstrip('/')}/{name}"
            paths.append(path)
            if int(m.group(1)) in encodings:
                enc[path] = encodings[int(m.group(1))]
    df = _scan_grouped(spark, paths, ARCHIVE_SCHEMA, {"record_id", "file_year"}, enc)
    if df is None:
        return spark.createDataFrame([], ARCHIVE_SCHEMA)
    year = F.regexp_extract("_source", r"/(\d{4})\.csv(\.gz)?(/[^/]*)?$", 1).cast("int")
    return df.withColumns({"file_year": year, "record_id": F.monotonically_increasing_id()}).select(
        *ARCHIVE_SCHEMA.fieldNames()
    )


def scan_daily_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Daily snapshot files with the declared snapshot schema; the name's date is ``snapshot_date``."""
    paths = [f"{folder.rstrip('/')}/{n}" for n in _list(spark, folder) if _DAY_FILE.match(n)]
    df = _scan_grouped(spark, paths, SNAPSHOT_SCHEMA, {"snapshot_line", "snapshot_date"}, {})
    if df is None:
        return spark.createDataFrame([], SNAPSHOT_SCHEMA)
    day = F.to_date(F.regexp_extract("_source", r"/(\d{8})\.csv(\.gz)?(/[^/]*)?$", 1), "yyyyMMdd")
    return df.withColumns({"snapshot_date": day, "snapshot_line": F.monotonically_increasing_id()}).select(
        *SNAPSHOT_SCHEMA.fieldNames()
    )
