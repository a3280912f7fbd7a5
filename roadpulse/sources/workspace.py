"""The shared work folder of a session: checkpoints, landed files and outputs.

On a cluster the folder is the one named by ``spark.checkpoint.dir`` (a
shared file system every executor can reach). Only a local session without
that setting gets a fresh temporary folder, as in tests.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, setting a temporary one only in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a shared folder before running iterative jobs")
        current = tempfile.mkdtemp(prefix="roadpulse-checkpoints-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(current)
    return sc.getCheckpointDir() or current


def work_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, unused folder path under the shared work folder."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/roadpulse-{purpose}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write `df` to a fresh folder below the shared checkpoint folder and read it back.

    Later steps then start from files that every executor can read, so a lost executor
    costs no more than its own tasks, and a table used twice is computed once.
    """
    path = work_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
