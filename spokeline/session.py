"""Session settings and the shared work folder.

Jobs that persist state (history, quarantines, indexes, stream progress) write below one shared
folder. On a cluster that is the folder named by ``spark.checkpoint.dir``; it must be visible to every
executor (HDFS, S3, ABFS, ...). Local folders are only acceptable in single-machine tests, which set
the option themselves before the session starts.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings the jobs rely on; applied to whatever session the caller passes in.
SESSION_SETTINGS = {
    # Wall-clock timestamps are TIMESTAMP_NTZ throughout; a fixed session zone keeps any
    # zoned conversion (for example in file listing times) deterministic.
    "spark.sql.session.timeZone": "UTC",
    # Objects with a repeated key are valid JSON; the last value counts.
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings every job assumes; returns the same session."""
    for key, value in SESSION_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder configured as ``spark.checkpoint.dir`` on this session."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:  # Spark Connect sessions have no SparkContext
            root = None
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can read and write"
        )
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/spokeline/{job}/{uuid.uuid4().hex}"


@contextmanager
def conf_override(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Session settings changed for the actions run inside the block, then restored."""
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
