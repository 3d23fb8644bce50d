"""Session helpers: the shared folder jobs write layers and checkpoints to."""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

WORKSPACE_CONF = "stayline.workspace.dir"


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only a local-mode session without either gets a fresh private folder; a
    cluster session must name a shared one.
    """
    sc = spark.sparkContext
    conf = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if conf:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(conf)
        return conf
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    path = tempfile.mkdtemp(prefix="stayline-ckpt-")
    sc.setCheckpointDir(path)
    return path


def workspace(spark: SparkSession) -> str:
    """Root folder for written layers, tables and model bundles.

    ``stayline.workspace.dir`` if set, else a ``stayline`` folder under the
    shared checkpoint folder.
    """
    root = spark.conf.get(WORKSPACE_CONF, None)
    if not root:
        base = checkpoint_dir(spark)
        root = base.rstrip("/") + "/stayline"
        spark.conf.set(WORKSPACE_CONF, root)
    return root


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder name under the workspace for one run's output."""
    return f"{workspace(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS or object store)."""
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark._jsc.hadoopConfiguration()).exists(p))


def state_root(spark: SparkSession, data_dir: str, name: str) -> str:
    """Workspace folder for a job's tables, one per folder of source extracts."""
    tag = hashlib.sha1(os.path.abspath(data_dir).encode()).hexdigest()[:12]
    return f"{workspace(spark)}/{name}/{tag}"


def stored(df, name: str):
    """``df`` written as Parquet to a new folder of the workspace and read back (lineage cut).

    Takes less disk than a checkpoint, and later stages read only the columns they need.
    """
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def checkpointed(df):
    """``df`` written to the shared checkpoint folder and read back (lineage cut).

    Used for small layers that a job reads several times: later stages start
    from the written files instead of recomputing the layer, and a lost
    executor costs a re-read, not a recomputation from the raw extracts.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
