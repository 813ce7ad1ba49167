"""Session settings and shared working folders.

All observation times are UTC instants, so every job pins the session time
zone to UTC before it builds a plan.  Jobs that write files (landing folders,
curated tables, stream checkpoints) place them under the cluster's shared
checkpoint folder, ``spark.checkpoint.dir``, so that a lost executor or a
restarted driver finds them again.
"""

from __future__ import annotations

import logging
import tempfile
import uuid

from pyspark.sql import SparkSession

from kelvinflow.sources import filesystem

log = logging.getLogger(__name__)


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC; all times in the data model are UTC.

    JSON payloads are read as their senders' parsers read them: of a repeated key, the last value counts.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder named by ``spark.checkpoint.dir``.

    When the session names none (a local session, as in tests), a fresh folder
    is created under the system temporary folder and registered, so that
    ``DataFrame.checkpoint`` and the jobs below work the same way.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    if not root:
        root = tempfile.mkdtemp(prefix="kelvinflow-")
        log.warning("spark.checkpoint.dir is unset; using local folder %s", root)
        spark.conf.set("spark.checkpoint.dir", root)
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, job: str) -> str:
    """Return a fresh, unique folder path for one run of ``job``.

    The folder lives under the shared checkpoint root, on whatever filesystem that names.
    """
    root = checkpoint_root(spark)
    path = f"{root}/kelvinflow/{job}-{uuid.uuid4().hex[:12]}"
    filesystem.make_dirs(spark, path)
    return path
