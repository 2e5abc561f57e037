"""Session helpers: recommended settings and the shared output folder."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import SparkSession

#: Settings a job of this library expects. Adaptive execution coalesces the
#: many small shuffle partitions of model-sized tables and splits skewed join
#: partitions (one film or one word can hold a large share of all rows).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # checkpoints of a job's intermediate tables are removed once no DataFrame refers to them,
    # so the shared checkpoint folder does not grow with every run
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # stream state (kept versions per review, hourly windows held for late rows) lives on local
    # disk in RocksDB instead of executor memory; fixed for a stream once its checkpoint exists
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}

OUTPUT_CONF_KEY = "sentiforge.output.dir"


def build_session(master: str | None = None, app_name: str = "sentiforge",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Return a session with the recommended settings (used by the command line)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.ui.enabled", "false")
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The shared folder for written tables, models and stream checkpoints.

    Taken from ``sentiforge.output.dir`` when set, else from the cluster's
    ``spark.checkpoint.dir``. A job never falls back to a machine-local folder:
    on a cluster every executor must reach what is written here.
    """
    root = spark.conf.get(OUTPUT_CONF_KEY, None) or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "No shared output folder: set spark.checkpoint.dir (or sentiforge.output.dir) "
            "to a folder every executor can reach")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` write under the shared folder if the context has none."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_root(spark) + "/rdd-checkpoints")


def dataset_tag(data_dir: str) -> str:
    """A short stable name for an input folder, so outputs of different inputs never mix."""
    norm = os.path.normpath(data_dir)
    digest = hashlib.sha1(norm.encode("utf-8")).hexdigest()[:10]
    return f"{os.path.basename(norm) or 'data'}-{digest}"


def output_path(spark: SparkSession, data_dir: str, *parts: str) -> str:
    """Folder for one named output of a job that read ``data_dir``."""
    return "/".join([shared_root(spark), "sentiforge", dataset_tag(data_dir), *parts])
