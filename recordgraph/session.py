"""Spark session and shared-folder helpers."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "recordgraph",
                  shuffle_partitions: int | None = None, conf: dict | None = None) -> SparkSession:
    """Create or reuse a session configured for the mapping jobs.

    Adaptive execution stays on so that shuffle partitions are coalesced and
    skewed joins split at run time; the web UI is off.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.ui.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    }
    if master and master.startswith("local"):
        # In local mode the driver JVM runs every task, so it needs the heap.
        settings["spark.driver.memory"] = "8g"
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """Root folder that every executor can reach, for checkpoints and scratch tables.

    It is the session's ``spark.checkpoint.dir``. When that is unset, a local
    session gets a fresh local folder, recorded in the session so that later
    calls agree; on a cluster it is an error.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(f"set {CHECKPOINT_CONF} to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="recordgraph-")
        spark.conf.set(CHECKPOINT_CONF, root)
    spark.sparkContext.setCheckpointDir(os.path.join(root, "rdd-checkpoints") if "://" not in root
                                        else root.rstrip("/") + "/rdd-checkpoints")
    return root


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """A path that does not exist yet, under the shared folder."""
    root = shared_dir(spark)
    return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


_SHIPPED: set[str] = set()


def ship_code(spark: SparkSession) -> None:
    """Make this package importable by Python workers, once per Spark context.

    Python UDFs, RDD functions and Python data sources refer to functions of
    this package by module name. When the package is not installed on the
    executors, a zip of it is added to the context with ``addPyFile``.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    import zipfile

    package_dir = os.path.dirname(os.path.abspath(__file__))
    folder = tempfile.mkdtemp(prefix="recordgraph-code-")
    archive = os.path.join(folder, "recordgraph.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _dirs, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.join("recordgraph", os.path.relpath(full, package_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(app)
