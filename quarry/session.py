"""Session helpers: building a session and finding shared scratch space.

Iterative jobs cut their lineage with reliable checkpoints, and streaming
jobs keep their progress in a checkpoint folder.  Both live under the
folder the cluster names in ``spark.checkpoint.dir``; a local session
without that setting gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(
    master: str = "local[*]",
    shuffle_partitions: int = 8,
    app_name: str = "quarry",
    checkpoint_dir: str | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session configured the way the jobs expect.

    AQE is on so that joins against small sides become broadcast joins only
    after their real size has been measured, skewed join partitions are
    split, and shuffle partitions are coalesced to the advisory size in
    bytes rather than to the core count.  Time is UTC.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.parallelismFirst", "false")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    checkpoint_root(spark)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of this session.

    Uses ``spark.checkpoint.dir`` or the context's checkpoint folder.  Only
    a local-mode session may fall back to a fresh temporary folder; on a
    cluster the setting must name shared storage.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; name a folder on shared storage"
            )
        configured = tempfile.mkdtemp(prefix="quarry-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as a reliable checkpoint and return the checkpointed frame.

    The rows are computed once (persisted while the checkpoint files are
    written to the shared checkpoint folder), then the in-memory copy is
    released.  Loops call this every few rounds so plans stay small and a
    lost executor costs at most the rounds since the last cut.
    """
    checkpoint_root(df.sparkSession)
    kept = df.persist()
    cut = kept.checkpoint(eager=True)
    kept.unpersist()
    return cut


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one job run."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/quarry-runs/{name}-{uuid.uuid4().hex}"


def save_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new parquet folder and return the written table, so that it is computed once."""
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def table_path(tables_dir: str, name: str) -> str:
    """Path of one parquet table inside a folder of tables."""
    return os.path.join(tables_dir, f"{name}.parquet")
