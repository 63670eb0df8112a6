"""Shared work locations for intermediate tables, models and stream checkpoints.

Jobs that need somewhere to write (checkpoints, saved models, the folders of a
demo run) use a folder under the cluster's shared checkpoint directory, read
from the session (``spark.checkpoint.dir``). A machine-local temporary folder
would vanish with its executor, so one is only created for a local-mode session
that has no checkpoint directory configured.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint directory.

    Uses the directory already set on the context, else ``spark.checkpoint.dir``;
    a local-mode session with neither gets a fresh folder under the system
    temporary directory. A cluster session with neither is an error.
    """
    sc = spark.sparkContext
    loc = sc.getCheckpointDir()
    if not loc:
        conf = spark.conf.get("spark.checkpoint.dir", None)
        if not conf and sc.master.startswith("local"):
            conf = tempfile.mkdtemp(prefix="run-", dir=os.environ.get("TMPDIR", "/tmp"))
        if not conf:
            raise RuntimeError("no shared checkpoint directory: set spark.checkpoint.dir on the session")
        sc.setCheckpointDir(conf)
        loc = sc.getCheckpointDir()
    return loc.rstrip("/")


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Settings that hold inside the block; the session's own come back after it."""
    before = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


_CLEAN_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint directory and cut its lineage.

    The checkpoint replaces the shuffle files it was made from, so those are removed
    at once instead of filling the executors' disks until the driver collects garbage.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    with session_settings(spark, {_CLEAN_SHUFFLES: "true"}):
        return df.select("*").checkpoint(eager=True)


def path_exists(spark: SparkSession, location: str) -> bool:
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).exists(path)


def remove_work(spark: SparkSession, location: str) -> None:
    """Remove a folder that ``work_location`` gave to the calling job in this run."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(location)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def work_location(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint directory."""
    return f"{checkpoint_root(spark)}/wardlake/{job}/{uuid.uuid4().hex}"
