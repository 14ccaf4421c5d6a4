"""Session settings and the shared folder that jobs write into.

Jobs that store tables or cut lineage write below the cluster's shared
checkpoint folder (``spark.checkpoint.dir``), never below a machine-local
temporary folder: on a cluster every executor must see the same files.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``.

    On a cluster the session must name one: a default would be machine-local.
    A local-mode session (driver and executors in one process) without one
    gets a fresh scratch folder, set as its checkpoint folder.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path and spark.sparkContext.master.startswith("local"):
        path = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        spark.sparkContext.setCheckpointDir(path)
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return path.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder below the shared folder for one run's tables."""
    return f"{shared_dir(spark)}/scorelake/{label}-{uuid.uuid4().hex[:12]}"


def session_settings(shuffle_partitions: int = 8) -> dict[str, str]:
    """Settings the jobs are written for.

    AQE re-plans joins from runtime sizes, coalesces small shuffle partitions and
    splits skewed ones; timestamps are handled in UTC.  On a cluster raise
    ``spark.sql.shuffle.partitions`` to about 2-3x the executor cores (AQE
    coalesces the excess) and keep ``spark.sql.files.maxPartitionBytes`` near
    128 MB so that scan tasks fit executor memory.
    """
    return {
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }


def local_session(cores: int = 8, checkpoint_dir: str | None = None) -> SparkSession:
    """A local session for development and tests.

    ``checkpoint_dir`` only takes effect when this call creates the session.
    """
    builder = SparkSession.builder.master(f"local[{cores}]").appName("scorelake")
    for key, value in session_settings(cores).items():
        builder = builder.config(key, value)
    builder = builder.config("spark.driver.memory", "8g")
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark
