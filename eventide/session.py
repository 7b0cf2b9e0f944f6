"""Session settings the jobs rely on, and where durable job state lives."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Scratch roots made for local-mode sessions that name no checkpoint folder, by application.
_LOCAL_ROOTS: dict[str, str] = {}

# Settings every job expects; a cluster's own values are kept where set.
JOB_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "eventide",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session with the job defaults; ``master`` only for local runs and tests."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**JOB_DEFAULTS, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Stream checkpoints, staged inputs and lineage cuts go below it, never to a
    machine-local folder. On a cluster it must be set; a local-mode session
    (one machine, so nothing to share) that names none gets a scratch folder
    of its own.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root
    sc = spark.sparkContext
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir is not set")
    if sc.applicationId not in _LOCAL_ROOTS:
        _LOCAL_ROOTS[sc.applicationId] = tempfile.mkdtemp(prefix="eventide-")
    return _LOCAL_ROOTS[sc.applicationId]


def job_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, below the checkpoint root."""
    return os.path.join(checkpoint_root(spark), "eventide", job, uuid.uuid4().hex)
