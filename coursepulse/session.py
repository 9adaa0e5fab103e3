"""Session helpers: a tuned builder and the shared checkpoint folder."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution (runtime coalescing and skew
# splitting of shuffles), UTC session time, Arrow transfer for pandas UDFs.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "coursepulse",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Return a session with the recommended settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def at_once(spark: SparkSession, *jobs: Callable) -> list:
    """What the functions return, each called in a thread of its own.

    Iterative learners run hundreds of short Spark jobs one after the other, which leave most
    cores idle. Several learners together fill them.
    """
    with ThreadPoolExecutor(max(1, len(jobs))) as pool:
        return [done.result() for done in [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]]


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs cut lineage and keep streaming progress there, so the folder must be
    on storage every executor can reach. It is read from the session and never
    invented here.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir.rstrip("/")
    ctx_dir = spark.sparkContext.getCheckpointDir()
    if ctx_dir:
        return ctx_dir.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        # A single-machine session has no shared storage to name; its own
        # folder is as shared as it gets.
        local_dir = tempfile.mkdtemp(prefix="coursepulse-checkpoints-")
        spark.sparkContext.setCheckpointDir(local_dir)
        return spark.sparkContext.getCheckpointDir() or local_dir
    raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder below the shared checkpoint folder."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make DataFrame.checkpoint() write to the shared folder."""
    path = shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path


def _hadoop_path(spark: SparkSession, path: str):
    """The path and its file system, which may be any that Spark can reach."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where, where.getFileSystem(spark._jsc.hadoopConfiguration())


def has_path(spark: SparkSession, path: str) -> bool:
    where, store = _hadoop_path(spark, path)
    return store.exists(where)


def finished_folders(spark: SparkSession, path: str) -> list[int]:
    """Numbers that name the folders below ``path`` whose write has finished."""
    where, store = _hadoop_path(spark, f"{path}/*/_SUCCESS")
    return [int(found.getPath().getParent().getName()) for found in store.globStatus(where) or []]


def delete_path(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller has written itself."""
    where, store = _hadoop_path(spark, path)
    store.delete(where, True)
