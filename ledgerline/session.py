"""Session helpers.

The caller owns the SparkSession; these helpers only build one for command-line
use and tests, and locate the shared folder that jobs write durable
intermediate tables, streaming checkpoints and sinks into.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", app_name: str = "ledgerline",
                  shuffle_partitions: int | None = None, **conf: str) -> SparkSession:
    """Build (or reuse) a session with the settings the jobs are tuned for.

    Adaptive query execution coalesces small shuffle partitions and splits
    skewed ones at run time, so ``spark.sql.shuffle.partitions`` is only an
    upper bound; on a cluster set it to a few times the total core count and
    pass e.g. ``**{"spark.sql.files.maxPartitionBytes": "512m"}`` for scans of
    very large tables.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be a location every executor can reach (HDFS, S3,
    ...), so it is read from the session and never invented. Only a local-mode
    session without the setting gets a fresh private temporary folder, which is
    then set as the context's checkpoint folder so later calls agree.
    """
    path = spark.conf.get(_CHECKPOINT_KEY, None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if path:
        return path.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a shared folder; jobs keep tables, "
            "checkpoints and sinks there")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerline-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_work_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, never reused path under the shared folder for one job run."""
    return f"{shared_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
