"""Session construction and the shared work folder.

Jobs that write tables (sinks, quarantines, checkpoints, stream state) put them
under the folder named by ``spark.checkpoint.dir``, which on a cluster is a shared
file system every executor can reach.  A session on one machine may leave it
unset and gets a folder in the local temp area; on a cluster that is an error.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "rankfold",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Return a session configured the way the jobs expect.

    UTC session time, AQE with skew-join splitting, and partition coalescing.  On a
    cluster leave ``master`` and ``shuffle_partitions`` unset so the deployment's
    settings win.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


_LOCAL_WORK: dict[str, str] = {}


def work_dir(spark: SparkSession) -> str:
    """The shared folder for tables the jobs write, from ``spark.checkpoint.dir``.

    When the session names none (a local test run) a folder is made once per Spark
    application in the local temp area and registered as the checkpoint folder;
    ``spark.checkpoint.dir`` itself cannot be changed on a running session.
    """
    sc = spark.sparkContext
    path = spark.conf.get(_CHECKPOINT_KEY, None) or sc.getConf().get(_CHECKPOINT_KEY, None)
    if not path:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError(f"set {_CHECKPOINT_KEY} to a folder that all executors share")
        app = sc.applicationId
        if app not in _LOCAL_WORK:
            _LOCAL_WORK[app] = tempfile.mkdtemp(prefix="rankfold-")
        path = _LOCAL_WORK[app]
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(path)
    return path.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared work folder."""
    return os.path.join(work_dir(spark), "runs", f"{job}-{uuid.uuid4().hex[:12]}")


def materialize(df, name: str):
    """Writes ``df`` once as a parquet table in a fresh run folder and reads it back.

    Used for inputs that a job reads many times: the rows are computed once, the
    lineage is cut (a lost executor costs a re-read, not a recomputation), and
    unlike an RDD checkpoint the input is not evaluated a second time for writing.
    """
    path = os.path.join(run_dir(df.sparkSession, name), "table")
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
