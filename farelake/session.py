"""Where jobs keep their outputs and state.

Jobs write tables, ledgers and streaming checkpoints under the shared folder
that the cluster names in ``spark.checkpoint.dir``.  A local session without
that setting gets a fresh folder of its own; on a cluster the setting is
required, because a machine-local folder is not visible to other executors.
"""

from __future__ import annotations

import atexit
import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The shared folder for job state, from ``spark.checkpoint.dir``."""
    root = spark.conf.get(CHECKPOINT_DIR_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local") or master.startswith("local-cluster"):
            raise RuntimeError(
                f"{CHECKPOINT_DIR_CONF} is not set; jobs need a folder that every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="farelake-")
        spark.conf.set(CHECKPOINT_DIR_CONF, root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_together(*jobs: Callable) -> list:
    """Run jobs that don't need each other at the same time, and return their
    results.  Small jobs leave most of a cluster idle."""
    with ThreadPoolExecutor(len(jobs)) as pool:
        return [done.result() for done in [pool.submit(job) for job in jobs]]


def delete_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder on whatever file system its path names."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)


# Folders made by this process that nothing needs after it ends.
_SCRATCH: dict[str, SparkSession] = {}


def _delete_scratch() -> None:
    for path, spark in list(_SCRATCH.items()):
        if spark.sparkContext._jsc is not None:
            delete_folder(spark, path)
        _SCRATCH.pop(path, None)


atexit.register(_delete_scratch)


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A folder under the shared root that no earlier run has used.  It is
    removed when this process ends, unless the session was stopped first."""
    path = f"{shared_root(spark)}/farelake-runs/{name}-{uuid.uuid4().hex[:12]}"
    _SCRATCH[path] = spark
    return path


class RunTables:
    """Intermediate Parquet tables of one run in the shared folder.

    A table written and read again cuts the plan's lineage, is computed once
    however often it is used, and survives the loss of an executor."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.folder = new_run_dir(spark, name)
        self._count = 0

    def save(self, df: DataFrame) -> DataFrame:
        self._count += 1
        path = f"{self.folder}/{self._count:03d}"
        df.write.parquet(path)
        saved = self.spark.read.schema(df.schema).parquet(path)
        saved._saved_at = path
        return saved

    def drop(self, *tables: DataFrame) -> None:
        """Remove tables that this object saved and no later step reads."""
        for table in tables:
            delete_folder(self.spark, table._saved_at)
