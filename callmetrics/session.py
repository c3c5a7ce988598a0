"""Session settings and the shared folder for written tables.

Tables this library publishes, and checkpoints that cut long lineages, go
under the folder the cluster names in ``spark.checkpoint.dir``; that folder
is shared by every executor and survives the loss of any one of them. Only
in local mode, when the setting is absent, does the library create a folder
of its own.
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(
    master: str = "local[*]",
    app_name: str = "callmetrics",
    shuffle_partitions: int = 8,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """A session with adaptive execution on, the UI off and UTC time. For a
    cluster, pass the cluster's master and a shuffle partition count sized so
    one partition is 100-200 MB of shuffle data."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder from ``spark.checkpoint.dir``. When it is unset and
    Spark runs in local mode, a fresh folder is created and registered as the
    checkpoint folder; on a cluster an unset folder is an error, because a
    machine-local folder would be lost with its executor."""
    sc = spark.sparkContext
    current = sc.getConf().get(CHECKPOINT_CONF, None) or sc.getCheckpointDir()
    if current:
        return current.removeprefix("file:")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; set it to a folder shared by all executors"
        )
    folder = tempfile.mkdtemp(prefix="callmetrics-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().removeprefix("file:")


def output_root(spark: SparkSession, source_dir: str, purpose: str = "model") -> str:
    """A stable folder for tables derived from ``source_dir``: reruns over the
    same source replace their tables, other sources never clash."""
    place = source_dir if "://" in source_dir else os.path.abspath(source_dir)
    tag = hashlib.sha1(place.encode("utf-8")).hexdigest()[:12]
    return os.path.join(shared_dir(spark), "callmetrics", tag, purpose)
