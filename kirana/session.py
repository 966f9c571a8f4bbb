"""Spark session settings and the shared work folder for written results."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

from kirana.sources.paths import make_folder

# Settings the jobs are written for: adaptive execution re-plans joins and
# shuffle sizes at run time, skew-join splitting protects the hot-customer
# partitions, UTC keeps timestamps zone-free, RocksDB keeps large streaming
# state off the JVM heap, and checkpoint files a job wrote are removed once
# nothing refers to them any more.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "kirana",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or fetch) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs write checkpoints, streaming state and result tables below it so
    that a lost executor never takes data with it.  Without the setting, the
    folder holding the SparkContext's checkpoint directory is used; a local
    session with neither gets a fresh temporary folder, and a cluster session
    must set one.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not configured and spark.sparkContext.getCheckpointDir():
        configured = spark.sparkContext.getCheckpointDir().rstrip("/").rsplit("/", 1)[0]
    if not configured:
        if not _is_local(spark):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every "
                "executor can reach (HDFS, S3, ...)")
        configured = tempfile.mkdtemp(prefix="kirana-")  # found again as the context's checkpoint folder
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(configured)
    return configured.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new folder for one run of one job, below :func:`shared_dir`."""
    base = shared_dir(spark)
    path = f"{base}/kirana/{name}-{uuid.uuid4().hex[:12]}"
    make_folder(spark, path)
    return path


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (once per session).

    Jobs that run Python on executors (``mapInArrow``) need it there; the
    driver zips the package and hands it out with ``addPyFile``, as
    ``--py-files`` would on submission.
    """
    sc = spark.sparkContext
    if getattr(sc, "_kirana_shipped", False):
        return
    import zipfile
    root = os.path.dirname(os.path.abspath(__file__))
    target = os.path.join(tempfile.mkdtemp(prefix="kirana-code-"), "kirana.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(root):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(root)))
    sc.addPyFile(target)
    sc._kirana_shipped = True
