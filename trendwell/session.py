"""Spark session settings that the jobs are tuned for."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every job relies on: UTC so that hour numbers and day boundaries are the
# same everywhere, AQE for run-time coalescing and skew splitting, and messages may
# repeat a key (the last one counts).
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def build_session(master: str | None = None, shuffle_partitions: int | None = None,
                  app_name: str = "trendwell", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the required settings.

    On a cluster, leave ``master`` None and let spark-submit decide; size
    ``shuffle_partitions`` so that one partition of the largest shuffle fits in an
    executor's memory.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(REQUIRED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    for key, value in REQUIRED_CONF.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; jobs never invent a local one."""
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return path


def reliable_checkpoint(df):
    """Checkpoint ``df`` into the shared checkpoint folder, cutting its lineage.

    The SparkContext's checkpoint directory is taken from ``spark.checkpoint.dir``
    when it is not set yet; without either, this fails rather than fall back to a
    machine-local folder.
    """
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(checkpoint_dir(df.sparkSession))
    return df.checkpoint(eager=True)
