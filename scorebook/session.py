"""Spark session settings and the storage locations the jobs write to.

Jobs never pick machine-local scratch space. Output tables go under one root
folder, read from the session (``spark.scorebook.outputDir``) or, when that is
unset, under the session's SQL warehouse folder, which all machines of a
cluster must share, whatever its name. Lineage is cut with ``checkpoint()`` into the folder the
cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import hashlib
import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "spark.scorebook.outputDir"

# Settings the jobs are designed around: adaptive execution re-plans joins
# from measured sizes (a join side becomes a broadcast only when its measured
# size is under the threshold), splits skewed shuffle partitions and merges
# small ones. Arrow batches are capped in bytes because stored pages can be
# large.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "32MB",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "2000",
    "spark.sql.execution.arrow.maxBytesPerBatch": "64MB",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Checkpoint files a job wrote are removed once nothing refers to them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "scorebook",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings above."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def output_root(spark: SparkSession) -> str:
    """Root folder of every table the jobs write."""
    root = spark.conf.get(OUTPUT_DIR_CONF, None)
    if not root:
        root = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/scorebook"
    return root.rstrip("/")


def dataset_dir(spark: SparkSession, data_dir: str) -> str:
    """Output folder for the jobs run over one input folder.

    Runs over different inputs never share output tables: the folder name
    carries the input folder's name and a short digest of its full path.
    """
    path = data_dir.rstrip("/")
    digest = hashlib.sha1(path.encode("utf-8")).hexdigest()[:10]
    return f"{output_root(spark)}/{os.path.basename(path) or 'data'}-{digest}"


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder; set under the output root only if unset."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    target = configured or f"{output_root(spark)}/_checkpoints"
    spark.sparkContext.setCheckpointDir(target)
    return spark.sparkContext.getCheckpointDir()


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` into the checkpoint folder and continue from there.

    An eager checkpoint runs one job to count the rows and a second one to
    write them; persisting first lets the second job read the first one's
    result instead of recomputing the plan. The cache is dropped once the
    checkpoint files exist.
    """
    checkpoint_dir(df.sparkSession)
    df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return df.checkpoint(eager=True)
    finally:
        df.unpersist()
