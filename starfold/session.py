"""Spark session defaults and the shared work folder used for durable intermediates."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the operators are tuned for: UTC wall-clock times, ANSI arithmetic and
# adaptive execution (runtime broadcast conversion, partition coalescing and
# skew-join splitting, which the hot comic and the bot reviewer rely on). Streams keep a row per
# review, so their state goes to RocksDB, on disk, instead of executor memory.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "starfold", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared folder the cluster names in ``spark.checkpoint.dir``.

    On a local-mode session without that setting a fresh scratch folder is created and
    registered, so single-machine use works out of the box. On a cluster the setting is
    required: a machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    configured = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    if sc.master.startswith("local"):
        path = tempfile.mkdtemp(prefix="starfold-ckpt-")
        sc.setCheckpointDir(path)
        # setCheckpointDir appends a per-application subfolder; use what it reports.
        return (sc.getCheckpointDir() or path).rstrip("/")
    raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")


def new_work_path(spark: SparkSession, label: str) -> str:
    """A fresh, unique location under the shared checkpoint folder for one output."""
    return f"{checkpoint_root(spark)}/starfold/{label}-{uuid.uuid4().hex}"
