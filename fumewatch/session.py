"""Session helpers: building a session and the reliable checkpoint folder.

Lineage is cut with ``DataFrame.checkpoint()``, which writes to the folder
named by ``spark.checkpoint.dir`` - a shared, fault-tolerant location on a
cluster.  The setting is read from the session; a private folder is created
only for a local session that has none (tests, single-machine runs).
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "fumewatch") -> SparkSession:
    """A session with adaptive execution, UTC time and no web UI."""
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's reliable checkpoint folder.

    Uses ``spark.checkpoint.dir`` (or the context's checkpoint folder).  A
    local session without one gets a fresh private folder; a cluster session
    without one is an error, as a machine-local folder would not survive the
    loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running ordered scans")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="fumewatch-checkpoint-"))
    return sc.getCheckpointDir()


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept as a Parquet table in the checkpoint folder, for results that several steps read."""
    path = f"{checkpoint_dir(df.sparkSession)}/stored-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
