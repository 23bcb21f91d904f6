"""Session settings and shared folders for jobs that cut lineage or keep state."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the operators are written for: UTC times, adaptive execution with
# skew-join splitting, and Arrow batches for the few pandas helpers.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "entityloom", **conf: str) -> SparkSession:
    """A session with the recommended settings; extra settings override them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and job state.

    Taken from ``spark.checkpoint.dir``. Only a local-mode session without the
    setting gets a fresh temporary folder, which is then also registered as
    the checkpoint folder; on a cluster the setting is required.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        path = tempfile.mkdtemp(prefix="entityloom-")
        spark.conf.set("spark.checkpoint.dir", path)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"


def job_dir(spark: SparkSession, job: str) -> str:
    """A stable folder for ``job`` state that outlives one run (stream checkpoints, logs)."""
    return f"{shared_dir(spark)}/{job}"


def local_path(path: str) -> str | None:
    """The local file path behind a ``file:`` or plain path, else None."""
    if path.startswith("file:"):
        return path[5:]
    if "://" in path:
        return None
    return os.path.abspath(path)


def cut(df):
    """``df`` materialised by a reliable checkpoint in the shared folder, with its lineage cut.

    Used where a plan would otherwise recompute the same input many times
    (graph walks, inputs read by several matches); a lost executor then
    re-reads the checkpoint instead of recomputing from the sources.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
