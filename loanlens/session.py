"""Spark session settings and the shared storage location of a run.

Jobs that store tables (marts, landing tables, failure rows, stream state)
write under the shared folder that the cluster names in
``spark.checkpoint.dir``. Only when no such folder is configured, as in a
local session, is a private folder created and registered.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are designed around; a cluster deployment sizes
# spark.sql.shuffle.partitions and spark.sql.files.maxPartitionBytes itself.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", app_name: str = "loanlens",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """A session with the recommended settings; shuffle partitions stay as configured unless given."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = {**RECOMMENDED_CONF, **(extra or {})}
    if shuffle_partitions is not None:
        conf.setdefault("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    A local session without one gets a private temporary folder; on a
    cluster a missing setting is an error, since a machine-local folder is
    not visible to the executors.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    try:
        context = spark.sparkContext
    except Exception:
        context = None  # a remote session exposes no SparkContext
    if context is not None and context.getCheckpointDir():
        return context.getCheckpointDir().rstrip("/")
    master = spark.conf.get("spark.master", "")
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach; "
                           "stored tables and stream progress are kept there")
    local = tempfile.mkdtemp(prefix="loanlens-")
    if context is not None:
        context.setCheckpointDir(local)
    spark.conf.set("spark.checkpoint.dir", local)
    return local


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, under the shared folder."""
    return f"{shared_dir(spark)}/loanlens/{job}/{uuid.uuid4().hex}"


def store_dir(spark: SparkSession, name: str) -> str:
    """The lasting folder of a table store, under the shared folder."""
    return f"{shared_dir(spark)}/loanlens/{name}"
