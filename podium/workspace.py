"""Where jobs keep checkpoints, sinks and intermediate tables.

The root is the shared folder the cluster names in ``spark.checkpoint.dir``. Only a local
session without that setting gets a fresh temporary folder, which is then registered as the
session's checkpoint directory; a cluster without it is an error, because a machine-local
folder is not visible to other executors.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession

_LOCAL_ROOTS: dict[int, str] = {}


def scratch_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    sc = spark.sparkContext
    if sc.master.startswith("local"):
        key = id(sc)
        if key not in _LOCAL_ROOTS:
            _LOCAL_ROOTS[key] = tempfile.mkdtemp(prefix="podium-")
            sc.setCheckpointDir(_LOCAL_ROOTS[key])
        return _LOCAL_ROOTS[key]
    raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")


def new_workspace(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder for one run of a job."""
    return f"{scratch_root(spark)}/podium/{name}-{uuid.uuid4().hex[:12]}"


def table_name(prefix: str, folder: str) -> str:
    """A catalog table name that belongs to one work folder: the same folder always gives the
    same name, so a resumed job finds its table again."""
    return f"{prefix}_{hashlib.sha1(folder.encode('utf-8')).hexdigest()[:16]}"
