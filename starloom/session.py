"""Session settings and scratch locations.

Lineage is cut by writing Parquet into the folder the cluster names in
``spark.checkpoint.dir``.  That folder is shared storage on a cluster, so the
library only ever reads the setting; a private folder is chosen only for a local
session that left it unset.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"
_LOCAL_FOLDERS: dict[int, str] = {}


def _is_local(spark: SparkSession) -> bool:
    return (spark.conf.get("spark.master", "") or "").startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for lineage cuts, from the session's settings.

    A local session without the setting gets a fresh private folder; a cluster
    session without it is an error, as a machine-local folder would not be seen
    by other executors.
    """
    value = spark.conf.get(_CHECKPOINT_KEY, None)
    if value:
        return value.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            f"{_CHECKPOINT_KEY} is not set; point it at shared storage before running jobs"
        )
    value = _LOCAL_FOLDERS.get(id(spark))
    if value is None:
        value = tempfile.mkdtemp(prefix="starloom-ckpt-")
        _LOCAL_FOLDERS[id(spark)] = value
        try:
            spark.conf.set(_CHECKPOINT_KEY, value)
        except Exception:
            # Some deployments refuse runtime changes to core settings; the
            # folder is then remembered for this session object only.
            pass
    return value


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unused folder name below the checkpoint folder."""
    return f"{checkpoint_dir(spark)}/starloom/{label}-{uuid.uuid4().hex}"


def output_root(spark: SparkSession, label: str) -> str:
    """A new folder below the session's warehouse for a job's published output."""
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    return f"{warehouse}/starloom-runs/{label}-{uuid.uuid4().hex[:12]}"


def database_name(prefix: str, root: str) -> str:
    """A catalog-safe name for the tables below ``root``; a rerun on that root gets it again."""
    return f"{prefix}_{hashlib.sha256(root.rstrip('/').encode()).hexdigest()[:10]}"
