"""Session settings and the shared work folder.

Jobs that write tables (loads, refreshes, streams, iterative graph jobs) put
them under one shared folder: the cluster's ``spark.checkpoint.dir``.  On a
cluster that folder is on shared storage, so written tables and checkpoints
survive the loss of any executor.  Only a ``local`` session, whose tasks all
run on this machine, may go without the setting; :func:`work_dir` then creates
a folder.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def work_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    If a ``local`` session names none, a fresh local folder is created and set
    as the context's checkpoint directory (the setting itself is fixed once the
    session runs).  On a cluster a missing setting is an error, since other
    machines cannot see a local folder.
    """
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise ValueError(f"set {CHECKPOINT_CONF} to a folder that every machine of the cluster can reach")
        configured = tempfile.mkdtemp(prefix="mapledger-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(configured)
    return configured.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new folder under the work folder for one run of a job."""
    return f"{work_dir(spark)}/mapledger/{name}/{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder under the work folder and read back: its
    rows are then fixed, and later jobs read them instead of computing them."""
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def unless_missing(read: Callable[[], DataFrame]) -> DataFrame | None:
    """What ``read`` returns, or None if its path does not exist.  Any other
    failure is raised: a folder that cannot be listed just now is not empty."""
    try:
        return read()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def stable_dir(spark: SparkSession, name: str, key: str) -> str:
    """A folder under the work folder that stays the same across runs with the
    same key, for jobs that resume (streams, resumable loads)."""
    return f"{work_dir(spark)}/mapledger/{name}/{uuid.uuid5(uuid.NAMESPACE_URL, key).hex}"


def local_session(cores: int = 8, shuffle_partitions: int | None = None, app: str = "mapledger") -> SparkSession:
    """A local session with the settings the jobs are tuned for: adaptive
    execution with partition coalescing and skew-join splitting, UTC session
    time, no web UI."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark
