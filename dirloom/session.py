"""Session settings the jobs rely on, and the shared folders they write to."""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job assumes: UTC wall clock for timestamp text, adaptive execution for
# skewed keys and small shuffles, Arrow for the few Python steps.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

OUTPUT_DIR_CONF = "dirloom.output.dir"
# Buckets of the element tables; raise it with the size of the fetch log.
ELEMENT_BUCKETS_CONF = "dirloom.elements.buckets"


def build_session(
    master: str | None = None,
    app_name: str = "dirloom",
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings above plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster, as named by ``spark.checkpoint.dir``.

    Jobs that cut lineage (iterative dedup) or keep stream state need it, on storage every
    executor can reach. Where the session names none, a local-mode session gets a fresh
    temporary folder (the machine is the whole cluster) and a cluster session gets a
    folder below the shared warehouse directory.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if sc.master.startswith("local"):
            configured = tempfile.mkdtemp(prefix="dirloom-checkpoints-")
        else:
            warehouse = spark.conf.get("spark.sql.warehouse.dir")
            configured = f"{warehouse.rstrip('/')}/_dirloom_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def output_root(spark: SparkSession) -> str:
    """Folder for job outputs: ``dirloom.output.dir`` if set, else below the checkpoint folder."""
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/dirloom-output"


def fresh_output_dir(spark: SparkSession, name: str) -> str:
    """A new, never-used folder for one job run below :func:`output_root`."""
    return f"{output_root(spark)}/{name}/{uuid.uuid4().hex}"


def stable_output_dir(spark: SparkSession, name: str, tables_dir: str) -> str:
    """The same folder below :func:`output_root` for every run of a job over the same tables."""
    tables = hashlib.sha256(tables_dir.rstrip("/").encode()).hexdigest()[:16]
    return f"{output_root(spark)}/{name}/{tables}"


def element_buckets(spark: SparkSession) -> int:
    """Number of ``page_id`` buckets of an element table: the setting, else the shuffle partitions."""
    return int(spark.conf.get(ELEMENT_BUCKETS_CONF, None) or spark.conf.get("spark.sql.shuffle.partitions"))
