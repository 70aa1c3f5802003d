"""Session helpers: the shared working folder and a configured session.

Jobs that write tables, checkpoints or models put them under the folder the
cluster names in ``spark.checkpoint.dir`` (a location every executor can
reach). The folder is read from the session, never invented here.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from pathlib import Path

from pyspark.sql import SparkSession

SESSION_CONFIG = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "moodflow") -> SparkSession:
    """A session with the settings every job here assumes (UTC, AQE on)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in SESSION_CONFIG.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def prepare(spark: SparkSession) -> None:
    """Give a session what the jobs here need, where it is not set.

    Times are read as UTC. Python workers find this package where the driver
    does; on a cluster without a shared source tree, install it or ship it with
    ``--py-files``. A purely local session gets a checkpoint folder if it has none.
    """
    context = spark.sparkContext
    source = str(Path(__file__).resolve().parent.parent)
    paths = [path for path in context.environment.get("PYTHONPATH", "").split(os.pathsep) if path]
    if source not in paths:
        context.environment["PYTHONPATH"] = os.pathsep.join([source, *paths])
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    if not _checkpoint_dir(spark) and context.master.split("[")[0] == "local":
        context.setCheckpointDir(tempfile.mkdtemp(prefix="moodflow-"))


def _checkpoint_dir(spark: SparkSession) -> str | None:
    return spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide checkpoint folder configured for this session."""
    root = _checkpoint_dir(spark)
    if not root:
        raise RuntimeError(
            "no shared folder: set spark.checkpoint.dir (or call "
            "SparkContext.setCheckpointDir) to a location all executors can reach"
        )
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing folder under the shared root for one run of a job."""
    return f"{shared_root(spark)}/moodflow/{name}-{uuid.uuid4().hex[:12]}"


def path_stamp(spark: SparkSession, path: str) -> str:
    """Size and time of change of a file or folder, which tell whether its content is still the same."""
    name = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = name.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return f"{files.getContentSummary(name).getLength()}-{files.getFileStatus(name).getModificationTime()}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists in whatever store the path names."""
    name = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return name.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(name)
