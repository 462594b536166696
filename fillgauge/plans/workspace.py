"""Where jobs write what they produce when the caller names no location.

The root is the session's ``spark.checkpoint.dir``, the shared folder a
cluster names for durable intermediate data.  Only a local session without
one gets a folder under its SQL warehouse instead.
"""

from __future__ import annotations

import os
import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; under the warehouse in a local session without one."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all machines share, "
                         "or name an output folder")
    return os.path.join(spark.conf.get("spark.sql.warehouse.dir"), "_checkpoints")


def job_dir(spark: SparkSession, job: str, stable_key: str | None = None) -> str:
    """A folder for one job's output.

    With ``stable_key`` the folder is the same on every call with that key,
    for jobs that go on from what an earlier call left; otherwise it is new
    for each call, so results of earlier calls stay readable.
    """
    if stable_key is not None:
        tag = uuid.uuid5(uuid.NAMESPACE_URL, stable_key).hex[:12]
    else:
        stamp = datetime.now(timezone.utc).strftime("%Y%m%d%H%M%S")
        tag = f"{stamp}-{uuid.uuid4().hex[:8]}"
    return os.path.join(checkpoint_root(spark), "fillgauge", job, tag)


def exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists in whatever store it names."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def numbered_folders(spark: SparkSession, folder: str, prefix: str) -> list[int]:
    """Numbers n of the folders ``<prefix>=n`` in ``folder``, ascending."""
    if not exists(spark, folder):
        return []
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [status.getPath().getName() for status in fs.listStatus(p)]
    return sorted(int(n.split("=", 1)[1]) for n in names if n.startswith(f"{prefix}="))
