"""Session helpers: a local session for tests and tools, and the shared scratch folder.

On a cluster the session comes from the platform; jobs only read its settings.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def local_session(
    cores: int = 8, shuffle_partitions: int = 8, app: str = "gmpflow", checkpoint_dir: str | None = None
) -> SparkSession:
    """A local session with adaptive execution on and the web UI off."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "16g")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for one run's written tables, under the cluster's shared folder.

    The root is ``spark.checkpoint.dir`` (the shared folder the cluster names). Only a
    local session without that setting, as in tests, gets a folder under the system
    temp directory; on a cluster the setting is required, because a machine-local
    folder is not visible to other executors and dies with them.
    Each call returns a new sub-folder, so runs never overwrite each other.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that write")
        import tempfile

        root = tempfile.mkdtemp(prefix="gmpflow-ckpt-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    root = root.rstrip("/")
    return f"{root}/{purpose}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and continue from the written copy.

    Used at stage boundaries of long jobs: later plans start from the written rows
    instead of re-deriving (and re-planning) the whole lineage, and a lost executor
    costs a re-read, not a recomputation from the raw payloads.
    """
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        shared_dir(spark, "checkpoints")
    return df.checkpoint(eager=True)
