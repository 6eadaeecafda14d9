"""Session helpers: settings the jobs rely on, and where they keep files.

Nothing here changes a setting a cluster already made; the helpers only fill
in what is unset.
"""

from __future__ import annotations

import hashlib
import os
import re
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are tuned for.  Adaptive execution re-plans joins from
# measured sizes (so a side is broadcast only once its real size is known),
# coalesces small shuffle partitions and splits skewed ones.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, **conf) -> SparkSession:
    """Create (or get) a session with the recommended settings, the UI off."""
    builder = (
        SparkSession.builder.master(master)
        .appName("roadweave")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    )
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _conf(spark: SparkSession, key: str) -> str | None:
    try:
        value = spark.conf.get(key, None)
    except Exception:
        value = None
    return value or None


def warehouse_root(spark: SparkSession) -> str:
    """The shared folder Spark keeps managed tables in."""
    return _conf(spark, "spark.sql.warehouse.dir") or os.path.abspath("spark-warehouse")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the session names in ``spark.checkpoint.dir``.

    When that is unset, the context's own checkpoint folder counts.  With neither,
    a local session gets a folder inside the warehouse folder, and a session on a
    cluster gets an error, as machines would each write to their own disk.  The
    context then has a checkpoint directory, so that ``DataFrame.checkpoint`` works;
    one already set is not replaced.
    """
    sc = spark.sparkContext
    named = _conf(spark, "spark.checkpoint.dir") or sc.getCheckpointDir()
    if not named:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
        named = warehouse_root(spark).rstrip("/") + "/roadweave-checkpoints"
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(named)
    return named


def stage_root(spark: SparkSession, *parts: str) -> str:
    """Folder for stage tables of one input set.

    ``roadweave.stage.dir`` overrides the default, which sits in the shared
    checkpoint folder the session names (see :func:`checkpoint_root`).  The
    input location and mode are hashed into the path so that runs over
    different inputs never overwrite each other's stages, while a rerun over
    the same inputs replaces them.
    """
    base = _conf(spark, "roadweave.stage.dir") or (checkpoint_root(spark).rstrip("/") + "/roadweave-stages")
    if parts:
        digest = hashlib.sha1("\x00".join(parts).encode()).hexdigest()[:12]
        return f"{base.rstrip('/')}/{digest}"
    return base


def run_root(spark: SparkSession, *parts: str) -> str:
    """A new folder under :func:`stage_root` for the stage tables of one run.

    Frames that a run returns read its own tables, so later or parallel runs over
    the same inputs don't replace what they read.
    """
    return f"{stage_root(spark, *parts)}/run-{uuid.uuid4().hex[:12]}"
