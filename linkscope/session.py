"""Session setup and shared output locations."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "spark.linkscope.outputDir"


def build_session(master: str | None = None, app: str = "linkscope", **conf: str) -> SparkSession:
    """A session with the settings these jobs rely on.

    Adaptive execution re-plans joins and coalesces shuffle partitions at run
    time; the session time zone is UTC; the web UI is off.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
    }
    defaults.update(conf)
    for k, v in defaults.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    When none is set and Spark runs in local mode (tests, a laptop), a fresh
    local folder is created and registered; on a cluster an unset folder is an
    error, since a machine-local path would not be visible to executors.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(configured)
        return configured
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    local = tempfile.mkdtemp(prefix="linkscope-checkpoints-")
    spark.sparkContext.setCheckpointDir(local)
    return spark.sparkContext.getCheckpointDir() or local


def output_root(spark: SparkSession) -> str:
    """Folder for job outputs: ``spark.linkscope.outputDir`` or under the checkpoint folder."""
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    return configured or f"{checkpoint_root(spark).rstrip('/')}/outputs"


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing folder for one run of job ``name``."""
    return f"{output_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on any file system Spark can open."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def matching_files(spark: SparkSession, pattern: str) -> list[str]:
    """The files that a glob pattern names, on any file system Spark can open."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [status.getPath().toString() for status in fs.globStatus(hpath) or []]


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file at ``path``."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.create(hpath, True).close()
