"""Where jobs keep their datasets, snapshots, models and stream checkpoints.

Jobs write below the shared folder that the cluster names in
``spark.checkpoint.dir``, so every executor sees the same files and a lost
executor's work can be redone from them. Only a local session without that
setting gets a fresh temporary folder, which is then registered as its
checkpoint folder.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_own_folders: set[str] = set()


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up for local sessions that lack one."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    root = tempfile.mkdtemp(prefix="venuescope-checkpoints-")
    sc.setCheckpointDir(root)
    return root


def own_folder(spark: SparkSession, path: str) -> str:
    """Note that this process is about to make a folder, so that ``remove_own_folder`` may remove it.

    A folder that exists already is another's.
    """
    folder, system = _on_storage(spark, path)
    if not system.exists(folder):
        _own_folders.add(path)
    return path


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that this process made; any other is left alone."""
    if path in _own_folders:
        folder, system = _on_storage(spark, path)
        system.delete(folder, True)
        _own_folders.remove(path)


def _on_storage(spark: SparkSession, path: str):
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder, folder.getFileSystem(spark._jsc.hadoopConfiguration())


def data_root(spark: SparkSession, source_dir: str) -> str:
    """A stable folder for the outputs derived from one input folder, which may be an address such as ``s3a://...``."""
    has_scheme = ":" in source_dir.partition("/")[0]
    key = hashlib.md5((source_dir if has_scheme else os.path.abspath(source_dir)).encode()).hexdigest()[:12]
    base = checkpoint_root(spark)
    return base.rstrip("/") + f"/venuescope-data/{key}"


def stored(rows: DataFrame, name: str) -> DataFrame:
    """Write rows to a new folder below the checkpoint folder and read them back, so that they are computed only once."""
    path = f"{checkpoint_root(rows.sparkSession).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    rows.write.option("compression", "zstd").parquet(path)
    return rows.sparkSession.read.parquet(path)
