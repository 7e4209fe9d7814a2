"""Folder operations on the cluster file system, and scratch space under the checkpoint directory.

All paths go through Hadoop's FileSystem API so the same code works on local
disk, HDFS and object stores. Renames are used for promotion; on stores where a
rename is a copy, the old output stays in place until the new one is complete.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def rename(spark: SparkSession, src: str, dst: str) -> None:
    fs, p = _fs(spark, src)
    _, q = _fs(spark, dst)
    parent = q.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    if not fs.rename(p, q):
        raise OSError(f"could not rename {src} to {dst}")


def delete_own(spark: SparkSession, path: str) -> None:
    """Delete a folder this run created itself (staging or scratch output)."""
    fs, p = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def size_bytes(spark: SparkSession, path: str) -> int:
    """Total length of the files below ``path``."""
    fs, p = _fs(spark, path)
    return int(fs.getContentSummary(p).getLength())


def list_files(spark: SparkSession, path: str, suffix: str = "") -> list[str]:
    """Names of the plain files directly inside ``path`` ending with ``suffix``."""
    fs, p = _fs(spark, path)
    return sorted(
        s.getPath().getName() for s in fs.listStatus(p) if s.isFile() and s.getPath().getName().endswith(suffix)
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the session names for checkpoints; fails when none is set."""
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("no checkpoint directory is set (spark.checkpoint.dir)")
    return root.rstrip("/")


def scratch(spark: SparkSession, label: str) -> str:
    """A new, unused folder path for this run's own output under the checkpoint directory."""
    return f"{checkpoint_root(spark)}/sheetflow-{label}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the checkpoint directory, computing its lineage only once."""
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    out = cached.checkpoint()
    cached.unpersist()
    return out


def list_dirs(spark: SparkSession, path: str, prefix: str = "") -> list[str]:
    """Names of the folders directly inside ``path`` starting with ``prefix``."""
    fs, p = _fs(spark, path)
    return sorted(
        s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory() and s.getPath().getName().startswith(prefix)
    )
