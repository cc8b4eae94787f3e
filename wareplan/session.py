"""Spark session settings and the shared work folder.

The settings here are the ones every job in the package relies on: ANSI
arithmetic is left on (every division goes through ``try_divide``), adaptive
execution re-plans joins and shuffle partition counts at run time, and the
session time zone is pinned so dates never shift.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    # Large inputs: fewer, larger scan splits; shuffle partitions coalesced to
    # about 128 MB by adaptive execution, and skewed partitions split.
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int | None = None, app: str = "wareplan",
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the package's settings.

    ``shuffle_partitions`` defaults to three times the session's default
    parallelism (its total executor cores), so every core has work in the
    largest shuffles; adaptive execution coalesces what is not needed. A
    value already chosen for the session is kept.
    """
    builder = SparkSession.builder.master(master).appName(app)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    key = "spark.sql.shuffle.partitions"
    chosen = key in conf or spark.sparkContext.getConf().contains(key) or spark.conf.get(key) != "200"
    if not chosen:
        # Nobody chose a value (Spark's built-in 200 is still in place), so size it to the cluster.
        spark.conf.set(key, str(3 * spark.sparkContext.defaultParallelism))
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be a folder every executor can reach. Only a
    local-mode session without the setting gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        try:
            configured = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            configured = None
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="wareplan-checkpoint-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def work_path(spark: SparkSession, *parts: str, unique: bool = False) -> str:
    """A path under the shared work folder, optionally made unique per call."""
    root = checkpoint_dir(spark)
    tail = list(parts)
    if unique:
        tail.append(uuid.uuid4().hex)
    return "/".join([root.rstrip("/")] + tail)
