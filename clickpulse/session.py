"""Session settings the jobs rely on, and where jobs may write scratch data."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Event times are UTC by definition; minute, hour and day buckets and the
# ISO text the jobs write are all computed in the session time zone.
UTC_CONF = {"spark.sql.session.timeZone": "UTC"}


def use_utc(spark: SparkSession) -> None:
    """Make the session compute calendar fields in UTC."""
    for key, value in UTC_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Jobs that must cut lineage or keep a streaming checkpoint put their data
    below it.  It is taken from ``spark.checkpoint.dir`` or from
    ``SparkContext.setCheckpointDir``; nothing machine-local is invented here.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        # In local mode every task runs on this machine, so a local folder
        # is shared by all of them.
        import tempfile

        root = tempfile.mkdtemp(prefix="clickpulse-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "no checkpoint folder: set spark.checkpoint.dir (or call "
            "SparkContext.setCheckpointDir) to a folder every executor can reach"
        )
    return root.rstrip("/")


def scratch_path(spark: SparkSession, job: str) -> str:
    """A fresh folder below the checkpoint root for one run of ``job``."""
    return f"{checkpoint_root(spark)}/clickpulse/{job}/{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession, path: str) -> None:
    """Point RDD/DataFrame checkpoints at ``path`` when none is configured."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` stored in the checkpoint folder, for results that several later steps read."""
    ensure_checkpoint_dir(df.sparkSession, checkpoint_root(df.sparkSession))
    return df.checkpoint()
