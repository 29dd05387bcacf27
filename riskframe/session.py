"""Session settings and the shared working folder.

Jobs that persist intermediate results use the cluster's reliable checkpoint
folder, named by ``spark.checkpoint.dir``. Only a local session without that
setting (tests, a laptop) gets a fresh folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "riskframe") -> SparkSession:
    """A session with the settings the library assumes: UTC, ANSI, AQE, no UI."""
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.ansi.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The reliable checkpoint folder, registered with the SparkContext.

    Uses ``spark.checkpoint.dir`` (which Spark applies when the context
    starts) or a folder set earlier with ``setCheckpointDir``. When neither
    exists and the session runs in local mode, a fresh temporary folder is
    registered. A cluster session without the setting is an error: a
    machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    root = sc.getConf().get(CHECKPOINT_CONF, None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_CONF} to a shared folder; riskframe persists job state there"
            )
        root = tempfile.mkdtemp(prefix="riskframe-checkpoint-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir()


def fresh_work_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the checkpoint root for one run's tables."""
    return os.path.join(checkpoint_root(spark), "riskframe-runs", f"{label}-{uuid.uuid4().hex}")
