"""Session settings the jobs rely on, and where jobs keep the files they write.

Event days are UTC calendar days, so every job pins the session time zone to UTC before it
builds a plan (time zones are bound into a plan when it is analysed).

Files a job writes for itself (snapshots, tables, stream checkpoints) go below the cluster's
shared checkpoint folder, ``spark.checkpoint.dir``, so that every executor sees them and a
lost executor loses nothing. Only a local-mode session without that setting gets a fresh
folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_LOCAL_ROOT: dict[int, str] = {}


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC (dates of events are UTC dates)."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_root(spark: SparkSession) -> str:
    """The shared folder for job outputs: ``spark.checkpoint.dir`` of the session.

    When it is unset (a local test session), one fresh folder is made and registered as the
    checkpoint folder. On a cluster an unset setting is an error: a machine-local folder is
    not visible to the executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    key = id(spark.sparkContext)
    if key not in _LOCAL_ROOT:
        _LOCAL_ROOT[key] = tempfile.mkdtemp(prefix="surveylake-")
        spark.sparkContext.setCheckpointDir(_LOCAL_ROOT[key])
    return _LOCAL_ROOT[key]


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused path below the shared folder for one run of one job."""
    return f"{shared_root(spark)}/surveylake/{name}-{uuid.uuid4().hex[:12]}"


def fresh_name(name: str) -> str:
    """A new catalog table name for one run of one job."""
    return f"{name}_{uuid.uuid4().hex[:12]}"


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Apply SQL settings for the actions run inside the block, then restore the old values."""
    old = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
