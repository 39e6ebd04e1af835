"""Where jobs write their tables: under the cluster's checkpoint folder.

Jobs that publish folders, store versions or stream checkpoints put them in a
fresh run folder below ``spark.checkpoint.dir``, the shared folder a cluster
names for durable intermediate data.  Only a local session without that
setting gets a scratch folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_CONF_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Reads ``spark.checkpoint.dir`` (runtime or context configuration, then the
    context's checkpoint directory).  A local session without one gets a new
    scratch folder, registered as its checkpoint directory; on a cluster the
    setting is required, since machine-local folders do not survive the loss
    of an executor.
    """
    sc = spark.sparkContext
    root = spark.conf.get(_CONF_KEY, None) or sc.getConf().get(_CONF_KEY, None)
    if not root:
        root = sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {_CONF_KEY} to a shared folder; jobs write their tables below it"
        )
    root = tempfile.mkdtemp(prefix="hitmeter-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir().rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` below the checkpoint root."""
    return f"{checkpoint_root(spark)}/hitmeter/{job}/{uuid.uuid4().hex}"


def make_folder(spark: SparkSession, path: str) -> str:
    """Create ``path`` (and parents) on its file system; return it."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(p)
    return path
