"""Session and storage helpers.

Jobs that write results, save models or run streams keep their files under
one shared folder: the one the cluster names in ``spark.checkpoint.dir``.
Only when that setting is missing and Spark runs in local mode does the
library create a private scratch folder; on a cluster the setting is required,
because a machine-local folder is not visible to other executors.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "planetsift") -> SparkSession:
    """A local session configured the way the jobs expect (tests, small runs)."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints, outputs and saved models:
    ``spark.checkpoint.dir`` as the cluster sets it."""
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    path = tempfile.mkdtemp(prefix="planetsift-")
    sc.setCheckpointDir(path)
    return sc.getCheckpointDir() or path


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    base = shared_dir(spark)
    return f"{base}/planetsift-runs/{job}-{uuid.uuid4().hex[:12]}"


def stream_dir(spark: SparkSession, job: str, source: str) -> str:
    """The folder of a stream job over ``source``: the same on each call, so that a
    job that was stopped goes on from its checkpoint."""
    name = hashlib.sha256(source.encode()).hexdigest()[:16]
    return f"{shared_dir(spark)}/planetsift-streams/{job}-{name}"
