"""Session helpers: a work folder for lineage cuts and written intermediate tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set (it has to be a shared file system that every
    executor can reach).  In local mode, when it is unset, a fresh temporary
    folder is created and registered, so tests and single-machine runs work.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        if jdir.isDefined():
            root = jdir.get()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder "
                "(HDFS, S3, ...) before running jobs that write intermediate tables"
            )
        root = tempfile.mkdtemp(prefix="rivulet-ckpt-")
        spark.conf.set("spark.checkpoint.dir", root)
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    if not jdir.isDefined():
        spark.sparkContext.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, label: str) -> str:
    """A new, unique (not yet existing) folder path under the checkpoint root for one run of one job."""
    root = checkpoint_root(spark)
    return f"{root.rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"
