"""Session helpers: a configured local session and the shared work folder."""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC timestamps, adaptive execution, Arrow
# transfer for the few Python kernels, and no web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Item keys and company names are compared exactly: 'balancesheet_23' and
    # 'BalanceSheet_23' are different items and become different columns.
    "spark.sql.caseSensitive": "true",
}

# Settings a job needs on any session it is handed, cluster sessions included.
JOB_CONF = {
    "spark.sql.caseSensitive": "true",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "ledgerlens") -> SparkSession:
    """A local session for development and tests, configured like a cluster job."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.driver.memory", "8g")
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder the cluster names in spark.checkpoint.dir.

    On a cluster the folder must be set by the deployment (a shared file system
    every executor can reach). Only a local-mode session without one gets a fresh
    temporary folder, because there the driver's disk is the only disk.
    """
    for key, value in JOB_CONF.items():
        spark.conf.set(key, value)
    ship_package(spark)
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return sc.getCheckpointDir() or current
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    folder = tempfile.mkdtemp(prefix="ledgerlens-ckpt-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the Python workers of the application.

    The Python kernels (training, scoring, attribution) run in executor-side
    Python processes; the package is zipped once per application and added
    with ``addPyFile``, so it works whether or not it is installed there.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    staging = tempfile.mkdtemp(prefix="ledgerlens-pkg-")
    archive = shutil.make_archive(os.path.join(staging, "ledgerlens"), "zip",
                                  root_dir=os.path.dirname(package_dir), base_dir=os.path.basename(package_dir))
    sc.addPyFile(archive)
    _SHIPPED.add(app)


def work_dir(spark: SparkSession, name: str) -> str:
    """A sub-folder of the shared work area for tables a job writes.

    Lives beside the checkpoint folder so it is shared across executors.
    """
    base = ensure_checkpoint_dir(spark)
    if base.startswith("file:"):
        base = base[len("file:"):]
    root = os.path.join(os.path.dirname(base.rstrip("/")), "ledgerlens-work")
    return os.path.join(root, name)


def checkpointed(df):
    """Write ``df`` to the shared work area and return it read back.

    Its plan runs once, and later passes read only the columns they need.
    """
    path = work_dir(df.sparkSession, f"table-{uuid.uuid4().hex[:12]}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
