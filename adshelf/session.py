"""Session settings and the shared work folder.

Jobs that write (stores, quarantine tables, staged merges, exports) put their files
under the folder the cluster names in ``spark.checkpoint.dir``. That folder is
shared by every executor, so a lost executor never takes written state with it.
Only a local-mode session without that setting gets a fresh temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "adshelf") -> SparkSession:
    """A session with the settings the jobs are tuned for.

    Adaptive execution re-plans joins and coalesces small shuffle partitions at run
    time; skew-join splitting protects against one advertiser holding a large share
    of the rows. Session time is UTC so that event days do not move with the host.
    A small file-open cost lets Spark split a small input by Parquet row groups
    across all cores; on large inputs the split size is bounded by
    ``spark.sql.files.maxPartitionBytes`` as usual.
    """
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .config("spark.sql.files.openCostInBytes", str(512 * 1024))
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    Reads ``spark.checkpoint.dir`` (or a directory set on the context). When neither
    is set and the session runs in local mode, a fresh folder is made and registered;
    a cluster session without the setting is an error, because a machine-local
    folder would be lost with its executor.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="adshelf-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def unique_path(folder: str, name: str) -> str:
    """A fresh path for one output inside ``folder``: outputs are never written
    over, so nothing a previous run left behind is removed."""
    return f"{folder.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/adshelf/{job}-{uuid.uuid4().hex[:12]}"
