"""Written stage tables shared by the jobs of one application.

Several jobs start from the same derived tables (clean incidents, the feature
table, the daily series). Each such table is computed once per application
and state of the input folder (files landed or replaced later make a new
state), written as Parquet under the shared checkpoint folder, and
read back by later jobs. Reading a written table also cuts the lineage, so a
lost executor recomputes from the stage files rather than from the raw scan.

Results that take long, such as tuned models, outlive the application:
``written_once`` finds what an earlier run finished and does only the rest.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.session import checkpoint_root, fresh_dir

_WRITTEN: dict[tuple[str, ...], str] = {}


def input_state(spark: SparkSession, data_dir: str) -> str:
    """A digest of the paths, sizes and modification times of the folder's Parquet files."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", "*.parquet")
             .load(data_dir).select("path", "length", "modificationTime"))
    count, digest = files.agg(F.count("*"), F.sum(F.xxhash64(*files.columns).cast("decimal(38,0)"))).first()
    return f"{count}:{digest}"


def _key(spark: SparkSession, data_dir: str, name: str) -> tuple[str, ...]:
    return spark.sparkContext.applicationId, data_dir.rstrip("/"), input_state(spark, data_dir), name


def stage(
    spark: SparkSession,
    data_dir: str,
    name: str,
    build: Callable[[], DataFrame],
    partition_by: list[str] | None = None,
) -> DataFrame:
    """Return the stage table ``name`` for ``data_dir``, writing it on first use."""
    key = _key(spark, data_dir, name)
    path = _WRITTEN.get(key)
    if path is None:
        path = fresh_dir(spark, "stages", name)
        writer = build().write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        _WRITTEN[key] = path
    return spark.read.parquet(path)


def stage_path(spark: SparkSession, data_dir: str, name: str) -> str | None:
    """Where a stage was written in this application, if it was."""
    return _WRITTEN.get(_key(spark, data_dir, name))


def lasting_folder(spark: SparkSession, data_dir: str, name: str) -> str:
    """A folder for results of ``data_dir`` as it is now, the same for every application that shares the checkpoint folder."""
    state = f"{data_dir.rstrip('/')}:{input_state(spark, data_dir)}"
    return f"{checkpoint_root(spark)}/blotter/lasting/{uuid.uuid5(uuid.NAMESPACE_URL, state).hex}/{name}"


def written_once(spark: SparkSession, folder: str, write: Callable[[str], None]) -> str:
    """A path under ``folder`` that ``write`` filled to its end, now or before.

    Each attempt gets a path of its own and a mark when it is done, so what a
    stopped run left behind is never taken for a result.
    """
    def target(path: str):
        return spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)

    root = target(folder)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    for attempt in sorted(str(s.getPath().getName()) for s in fs.listStatus(root)) if fs.exists(root) else []:
        if fs.exists(target(f"{folder}/{attempt}/_DONE")):
            return f"{folder}/{attempt}"
    path = f"{folder}/{uuid.uuid4().hex[:12]}"
    write(path)
    fs.create(target(f"{path}/_DONE"), False).close()
    return path
