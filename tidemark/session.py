"""Session construction and the shared output folder.

Jobs that persist intermediate results (streaming checkpoints, history
folders, quarantine tables) write under the folder the cluster names in
``spark.checkpoint.dir``. Each run takes a fresh subfolder, so reruns never
collide and nothing written by another run is touched.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(
    app_name: str = "tidemark",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session configured for the pipeline.

    Sets the session time zone to UTC (all event times are UTC) and turns on
    adaptive query execution so that shuffle partition counts, broadcast
    decisions and skewed joins are re-planned at run time.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.variant.allowDuplicateKeys": "true",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and written tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Raises when neither is set: a machine-local fallback would not survive
    the loss of an executor on a cluster.
    """
    value = spark.conf.get(CHECKPOINT_CONF, None)
    if not value:
        found = spark.sparkContext.getCheckpointDir()
        value = found if found else None
    if not value:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at a folder every executor can reach"
        )
    return value.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique subfolder of the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
