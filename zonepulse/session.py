"""Session settings the jobs rely on, and where jobs keep their own files."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC.

    Event times without an offset are UTC on the wire, and the hour and day
    buckets of every report are UTC, so all jobs run with a UTC session.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str | None]) -> Iterator[None]:
    """Change settings for a while; those given as null stay as they are.

    A streaming query started meanwhile keeps its own copy.
    """
    previous = {key: spark.conf.get(key, None) for key, value in settings.items() if value is not None}
    for key in previous:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    It is read from ``spark.checkpoint.dir`` (or the context's checkpoint
    directory).  Only a local-mode session without one gets a fresh private
    folder, as in tests; on a cluster the setting is required, because a
    machine-local folder would not survive the loss of an executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    if not root:
        root = sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="zonepulse-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def job_dir(spark: SparkSession, name: str) -> str:
    """A new folder under the shared root for one run of job ``name``."""
    return f"{shared_root(spark)}/zonepulse/{name}-{uuid.uuid4().hex[:12]}"
