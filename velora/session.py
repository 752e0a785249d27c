"""Spark session settings and the shared scratch folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(app: str = "velora", master: str | None = None, partitions: int | None = None) -> SparkSession:
    """A session with adaptive execution on and the UI off."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
    )
    if partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(partitions))
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, named by ``spark.checkpoint.dir``.

    When neither the setting nor a checkpoint folder is present on a local
    session, a fresh folder is made and used; on a cluster the setting is
    required, since a machine-local folder is not visible to every executor.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if not path:
        try:
            path = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            path = None
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        path = tempfile.mkdtemp(prefix="velora-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path)
    return path


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A folder under the shared folder that no earlier run has used."""
    return "/".join([shared_dir(spark).rstrip("/"), "velora", f"{name}-{uuid.uuid4().hex[:12]}"])
