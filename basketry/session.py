"""Session helpers: a tuned local session for development and the shared work folder.

On a cluster the work folder is the shared location the cluster names in ``spark.checkpoint.dir``;
every table or checkpoint this library writes for its own jobs lives below it, so it survives the
loss of any executor. Only a local session, where everything runs on one machine, may go without:
it then gets a temporary folder.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings that matter for these jobs at any scale: adaptive execution (coalescing small shuffle
# partitions, splitting skewed ones), UTC session time and no web UI.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def local_session(cores: int = 8, shuffle_partitions: int | None = None, **conf: str) -> SparkSession:
    """Build (or reuse) a local session with the recommended settings, for development."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName("basketry")
    settings = dict(RECOMMENDED_CONF)
    settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions or cores)
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A local session that has none gets a temporary one; a cluster's session must name it.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            # SparkContext appends a per-application folder; its parent is the configured one.
            configured = current.rsplit("/", 1)[0]
    if not configured and re.fullmatch(r"local(\[[^-]*\])?", spark.sparkContext.master):
        configured = tempfile.mkdtemp(prefix="basketry-")
        spark.sparkContext.setCheckpointDir(configured)
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder (for example a bucket path)"
        )
    return configured.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` write below the shared folder and return that folder."""
    root = shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{root}/rdd-checkpoints")
    return root


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder below the shared folder for one run of ``job`` (tables, stream progress)."""
    return f"{shared_dir(spark)}/basketry/{job}/{uuid.uuid4().hex}"
