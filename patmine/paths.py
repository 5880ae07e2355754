"""Where jobs put the tables they write when the caller names no folder.

Jobs that must write (a corpus, a prepared training text, a model) use a
folder under the cluster's shared checkpoint directory, read from the
session's ``spark.checkpoint.dir``.  Only a local-mode session without that
setting gets a fresh temporary folder of its own, as in tests.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared checkpoint directory of the session, set for local mode if missing."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="patmine-"))
    return sc.getCheckpointDir()


def job_dir(spark: SparkSession, *parts: str) -> str:
    """A stable folder for one job's output under the shared directory."""
    base = shared_dir(spark)
    return "/".join([base.rstrip("/"), "patmine", *parts])


def kept_dir(spark: SparkSession, *parts: str) -> str:
    """A folder that later sessions find too, for what need not be computed again.

    It lies right below the configured ``spark.checkpoint.dir``; the session's own
    checkpoint folder, used without that setting, is new in every session.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or shared_dir(spark)
    return "/".join([base.rstrip("/"), "patmine", *parts])


def fresh_dir(spark: SparkSession, *parts: str) -> str:
    """A new folder name under the shared directory, unique to this call.

    Query wrappers write here, so they never replace output of another run.
    """
    return job_dir(spark, *parts, uuid.uuid4().hex)


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a path is there.  Trouble in finding out is raised, not taken for a missing path."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target)


def written(spark: SparkSession, folder: str, mark: str = "_SUCCESS") -> list[str]:
    """Paths of the folders right below ``folder`` whose write came to its end, by name."""
    if not exists(spark, folder):
        return []
    target = spark._jvm.org.apache.hadoop.fs.Path(folder)
    found = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(target)
    return sorted(p for p in (x.getPath().toString() for x in found) if exists(spark, f"{p}/{mark}"))


def table_path(root: str, name: str) -> str:
    """Path of table ``name`` in a folder of Parquet tables."""
    return os.path.join(root, f"{name}.parquet") if "://" not in root else f"{root.rstrip('/')}/{name}.parquet"
