"""Session settings the funnel jobs are written for."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Settings every funnel job relies on: UTC wall-clock times, adaptive
# execution (runtime broadcast of small join sides, skew-join splitting,
# partition coalescing) and no web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "funnelstar",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or fetch a session with the funnel defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """Shared folder for checkpoints and intermediate tables.

    Uses the folder the cluster names in ``spark.checkpoint.dir``. Only a
    local-mode session without that setting gets a fresh scratch folder, so a
    cluster never writes lineage cuts to one machine's disk.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running funnel jobs")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="funnelstar-ckpt-"))
    return sc.getCheckpointDir()


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's shuffle partition count, used where a job must fix one."""
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
