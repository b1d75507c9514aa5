"""Session helpers: the UTC clock convention and the shared storage root.

Every job in this package writes its tables below one shared folder.  On a
cluster that folder is the one named by ``spark.checkpoint.dir``, which must be
storage that every executor can reach (HDFS, S3, ABFS, ...).  Only a local
session without that setting gets a fresh private folder, so tests and a laptop
run work without configuration.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are planned for.  Adaptive execution coalesces small
# shuffle partitions, splits skewed join partitions (a hot employer or the NULL
# member id) and turns joins with a small measured side into broadcasts; the
# advisory size keeps post-shuffle partitions near 256 MB.  Size
# spark.sql.shuffle.partitions to the data (roughly shuffle bytes / 256 MB)
# when building a session for a cluster.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.sources.partitionOverwriteMode": "static",
}

HASH_JOIN_LIMIT = "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold"


def build_session(master: str | None = None, app_name: str = "benefitlake", **conf: str) -> SparkSession:
    """Create (or get) a session with the settings the jobs are tuned for."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, "spark.ui.enabled": "false", **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def ensure_utc(spark: SparkSession) -> None:
    """Jobs read and report instants in UTC, whatever the caller's session zone."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def join_by_hash(spark: SparkSession) -> None:
    """Let shuffled joins hash the smaller side instead of sorting both, where no part of it is larger than a usual partition.

    A task then holds its part of the members, not of all contributions. A limit that the caller has set stays.
    """
    if spark.conf.get(HASH_JOIN_LIMIT).rstrip("bB") == "0":
        spark.conf.set(HASH_JOIN_LIMIT, spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes"))


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by the session, creating a private one only locally."""
    sc = spark.sparkContext
    named = sc.getConf().get("spark.checkpoint.dir") or spark.conf.get("spark.checkpoint.dir", None)
    if named:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(named)
        return named.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; on a cluster it must name shared storage "
            "reachable by every executor"
        )
    folder = tempfile.mkdtemp(prefix="benefitlake-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def new_warehouse_root(spark: SparkSession, label: str) -> str:
    """A fresh folder for one run of a job, below the shared root."""
    return f"{checkpoint_root(spark)}/benefitlake/{label}-{uuid.uuid4().hex[:12]}"
