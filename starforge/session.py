"""Session settings and shared storage locations.

Jobs that store tables need a folder every executor can reach.  The location
is read from the session, in this order:

1. ``starforge.warehouse.dir`` - set it to the warehouse location of your cluster;
2. the checkpoint folder of the cluster (``spark.checkpoint.dir`` or the one set
   on the SparkContext), under ``starforge-warehouse``;
3. ``spark.sql.warehouse.dir``, the folder Spark itself uses for managed tables.

Lineage is cut with ``DataFrame.checkpoint()`` into the checkpoint folder the
session names; :func:`ensure_checkpoint_dir` sets one only when none is set.
"""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import SparkSession

BROADCAST_BYTES = 64 * 1024 * 1024  # a join side up to this size is sent to every executor
WAREHOUSE_CONF = "starforge.warehouse.dir"


def create_session(app_name: str = "starforge", master: str | None = None,
                   shuffle_partitions: int | None = None) -> SparkSession:
    """Build a session with the settings the library is tuned for.

    AQE re-plans joins and coalesces small shuffle partitions at run time and
    splits skewed join partitions.  ANSI mode stays as Spark sets it; the
    library uses ``try_*`` functions where a NULL is wanted instead of an error.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.autoBroadcastJoinThreshold", str(BROADCAST_BYTES))
        .config("spark.sql.adaptive.autoBroadcastJoinThreshold", str(BROADCAST_BYTES))
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def _conf(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    if value:
        return value
    value = spark.sparkContext.getConf().get(key, None)
    return value or None


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The checkpoint folder the session names, if any."""
    found = spark.sparkContext.getCheckpointDir()
    if found:
        return found
    return _conf(spark, "spark.checkpoint.dir")


def ensure_checkpoint_dir(spark: SparkSession, fallback: str | None = None) -> str:
    """Return the session's checkpoint folder, setting ``fallback`` only when none is set."""
    found = checkpoint_dir(spark)
    if found:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(found)
        return spark.sparkContext.getCheckpointDir() or found
    if fallback is None:
        fallback = warehouse_root(spark).rstrip("/") + "/_checkpoints"
    spark.sparkContext.setCheckpointDir(fallback)
    return spark.sparkContext.getCheckpointDir() or fallback


def warehouse_root(spark: SparkSession) -> str:
    """Shared folder under which the jobs store their tables."""
    explicit = _conf(spark, WAREHOUSE_CONF)
    if explicit:
        return explicit.rstrip("/")
    ckpt = checkpoint_dir(spark)
    if ckpt:
        return ckpt.rstrip("/") + "/starforge-warehouse"
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def source_tag(source_dir: str) -> str:
    """Short stable tag naming a source folder, so stored tables of different inputs stay apart."""
    base = re.sub(r"[^0-9a-zA-Z]+", "_", source_dir.rstrip("/").rsplit("/", 1)[-1]).strip("_").lower()
    digest = hashlib.sha1(source_dir.encode("utf-8")).hexdigest()[:8]
    return f"{base or 'src'}_{digest}"


def job_location(spark: SparkSession, job: str, source_dir: str) -> str:
    """Folder for the stored tables of one job run over one source folder."""
    return f"{warehouse_root(spark)}/{job}/{source_tag(source_dir)}"


def job_database(job: str, source_dir: str) -> str:
    """Catalog database name for one job over one source folder."""
    return f"sf_{job}_{source_tag(source_dir)}"
