"""Where jobs keep intermediate state, and how they find finished work.

State goes under the session's ``spark.checkpoint.dir``, the shared folder
the cluster names for reliable checkpoints (see ``checkpoint_root`` for a
session that names none). A
finished write is recognised by Spark's ``_SUCCESS`` marker, so a job that
died mid-write leaves a folder that is simply not trusted. Nothing is ever
deleted: each attempt writes a fresh folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only when the session names none, a folder under the session's table
    warehouse (``spark.sql.warehouse.dir``, shared storage on a cluster) is
    registered as the checkpoint folder, so ``Dataset.checkpoint`` works too.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
        sc.setCheckpointDir(root)
    elif not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def finished(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a completed Spark write."""
    return exists(spark, path.rstrip("/") + "/_SUCCESS")


def list_children(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def fresh_path(parent: str, stem: str) -> str:
    """A folder name no earlier attempt can have used."""
    return f"{parent.rstrip('/')}/{stem}-{uuid.uuid4().hex[:12]}"


def persist(df: DataFrame, parent: str, stem: str) -> DataFrame:
    """Write ``df`` as Parquet into a fresh folder and read it back.

    The read-back frame has no lineage, so later rounds or stages do not
    recompute (or re-plan) what came before, and a lost executor costs only
    the current stage.
    """
    path = fresh_path(parent, stem)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
