"""Spark session settings and the shared folder that jobs write to."""

from __future__ import annotations

import contextlib
import tempfile
import uuid
from collections.abc import Iterator

from pyspark.sql import SparkSession

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
LISTING_TASKS_PER_CORE = 3

# Settings every job relies on: UTC session time (timestamps carry no zone),
# adaptive execution for runtime join and skew decisions, and a RocksDB state
# store so that streaming state can outgrow executor memory. Scan splits and
# the adaptive target for shuffle partitions are 256 MB, so a large shuffle
# partition count set for the biggest stage is coalesced where data is small.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    STATE_STORE:
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "rebate-analytics",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect.

    On a cluster, leave ``master`` unset so that spark-submit decides, and size
    ``shuffle_partitions`` for the largest shuffle (payout lines: about 256 MB
    per partition, so several thousand at 100 TB); adaptive execution
    coalesces the smaller shuffles.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


@contextlib.contextmanager
def state_in_rocksdb(spark: SparkSession) -> Iterator[None]:
    """Streaming queries started within keep their state in RocksDB, whatever the session is set to.

    Spark's default store can't hold keyed state of several kinds. A query
    copies the session's settings when it starts, so they are restored afterwards.
    """
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, DEFAULT_CONF[STATE_STORE])
    try:
        yield
    finally:
        spark.conf.set(STATE_STORE, before)


@contextlib.contextmanager
def folders_listed_together(spark: SparkSession) -> Iterator[None]:
    """Tables with many partitions read within have their folders listed by a few tasks per core, not by one task each.

    No more folders are listed at once than there are cores, and starting a task costs more than listing a
    folder. Spark lists the folders when it is told to read them, so the setting is restored afterwards.
    """
    before = spark.conf.get(LISTING_TASKS)
    spark.conf.set(LISTING_TASKS, str(min(int(before), LISTING_TASKS_PER_CORE * spark.sparkContext.defaultParallelism)))
    try:
        yield
    finally:
        spark.conf.set(LISTING_TASKS, before)


def _checkpoint_dir(spark: SparkSession) -> str | None:
    conf_value = spark.conf.get("spark.checkpoint.dir", None)
    if conf_value:
        return conf_value
    return spark.sparkContext.getCheckpointDir()


def work_dir(spark: SparkSession) -> str:
    """The shared folder for materialized intermediates and job outputs.

    It is the cluster's ``spark.checkpoint.dir``. Only a local-mode session
    without one (a laptop or a test) gets a fresh private folder; a cluster
    session without one is an error, because a machine-local folder would not
    be visible to the other executors.
    """
    found = _checkpoint_dir(spark)
    if found:
        return found.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that write")
    local = tempfile.mkdtemp(prefix="rebate-work-")
    spark.sparkContext.setCheckpointDir(local)
    return _checkpoint_dir(spark).rstrip("/")


def fresh_path(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the work dir for one run of one job."""
    return f"{work_dir(spark)}/{purpose}/{uuid.uuid4().hex}"


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the running job created itself (a staging folder).

    Only call this with a path made by ``fresh_path`` in the same run.
    """
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(hpath, True)
