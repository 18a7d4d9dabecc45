"""Session helpers and the shared working folder.

Jobs that write intermediate or final tables put them under the folder the
cluster names in ``spark.checkpoint.dir`` (a shared file system on a cluster).
Only a local session with no such setting gets a private folder made here.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_RUN_IDS: dict[str, str] = {}
_LOCAL_ROOTS: dict[str, str] = {}


def build_session(master: str = "local[*]", shuffle_partitions: int | None = None, app: str = "blotter",
                  driver_memory: str = "16g") -> SparkSession:
    """A session configured for these jobs (UTC wall clock, AQE on, UI off).

    Without ``shuffle_partitions``, the cluster's own setting stays.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", driver_memory)
        .config("spark.ui.showConsoleProgress", "false")
    )
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for written stages: ``spark.checkpoint.dir``.

    A local session without the setting gets a fresh private folder, the same
    for every job of the application.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for this cluster")
        app_id = spark.sparkContext.applicationId
        root = _LOCAL_ROOTS.get(app_id) or _LOCAL_ROOTS.setdefault(app_id, tempfile.mkdtemp(prefix="blotter-"))
    return root


def run_dir(spark: SparkSession, *parts: str) -> str:
    """A folder for this application's outputs: <checkpoint>/blotter/<run>/<parts>.

    The run id is unique per Spark application, so concurrent or repeated
    applications never overwrite each other's stages.
    """
    app_id = spark.sparkContext.applicationId
    run = _RUN_IDS.setdefault(app_id, f"{app_id}-{uuid.uuid4().hex[:8]}")
    return os.path.join(checkpoint_root(spark), "blotter", run, *parts)


def fresh_dir(spark: SparkSession, *parts: str) -> str:
    """A new, not yet existing folder under the run folder."""
    return run_dir(spark, *parts, uuid.uuid4().hex[:12])
