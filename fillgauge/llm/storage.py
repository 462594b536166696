"""Intermediate results in the folder that all machines of a cluster share."""

from __future__ import annotations

import re
import tempfile

from pyspark.sql import DataFrame, SparkSession


def checkpoint_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder, ``spark.checkpoint.dir``, which all machines share.

    Only a session in one local process may leave it unset; it then gets a
    temporary folder.
    """
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not folder:
        if not re.match(r"local(\[|$)", context.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines share")
        folder = tempfile.mkdtemp(prefix="checkpoints-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(folder)
    return folder


def settled(df: DataFrame) -> DataFrame:
    """``df`` computed once and read back from the checkpoint folder, so a lost executor loses nothing."""
    checkpoint_folder(df.sparkSession)
    return df.checkpoint()


def shuffle_width(df: DataFrame) -> int:
    """The number of partitions this cluster shuffles into."""
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
