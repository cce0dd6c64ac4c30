"""Session helpers: settings the jobs rely on and the shared working folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job expects: UTC wall clock (instants are compared and printed in UTC) and
# adaptive execution, which coalesces small shuffle partitions, turns small join sides into
# broadcasts once their real size is known and splits skewed join partitions.
JOB_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings of ``JOB_SETTINGS`` to a running session and return it."""
    for key, value in JOB_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for written intermediate tables and zones.

    The cluster names it in ``spark.checkpoint.dir``; without that setting only a local master may
    go on, with a folder under the SQL warehouse. It is registered as the checkpoint folder so that
    ``DataFrame.checkpoint`` works too.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = warehouse.rstrip("/") + "/_trailstat_work"
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, *parts: str, fresh: bool = False) -> str:
    """A folder under the shared checkpoint root; ``fresh`` adds a unique run folder."""
    path = "/".join([checkpoint_root(spark), *parts])
    if fresh:
        path = f"{path}/run-{uuid.uuid4().hex}"
    return path


def job(fn):
    """Mark a job function of ``(spark, tables)``: the session gets ``JOB_SETTINGS`` first, so
    results never depend on the caller's time zone."""
    import functools

    @functools.wraps(fn)
    def run(spark: SparkSession, *args, **kwargs):
        configure(spark)
        return fn(spark, *args, **kwargs)

    return run
