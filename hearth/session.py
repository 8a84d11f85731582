"""Where jobs may write: locations under the cluster's shared checkpoint folder.

Jobs that must persist a table (the incremental model load, snapshots,
streaming checkpoints) write below the folder named by
``spark.checkpoint.dir``, which on a cluster is shared storage every
executor can reach.  The library never invents a machine-local folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder of ``spark.checkpoint.dir``; raises when none is configured."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        # A folder given to setCheckpointDir on a running context.
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; configure a shared folder for job outputs"
        )
    return root.rstrip("/")


def new_location(spark: SparkSession, kind: str) -> str:
    """A folder name under the shared root that no earlier run has used."""
    return f"{shared_root(spark)}/hearth/{kind}-{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))
