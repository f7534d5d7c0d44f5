"""Shared folders for checkpoints, resumable state and exported files.

Iterative jobs cut their lineage with reliable checkpoints, and jobs that
write tables put them under one shared folder.  On a cluster that folder is
the one named by ``spark.checkpoint.dir``; the library reads it from the
session and never invents a machine-local path there.  Only a local-mode
session without the setting gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_LOCAL_ROOTS: dict[int, str] = {}


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``.

    Falls back to the context's checkpoint folder.  In local mode with
    neither set, a temporary folder is made once per session; on a cluster
    a missing setting is an error, because a local folder would not be
    visible to other executors.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    if configured:
        root = configured.rstrip("/")
    elif sc.getCheckpointDir():
        root = sc.getCheckpointDir().rstrip("/")
    elif sc.master.startswith("local"):
        key = id(sc)
        if key not in _LOCAL_ROOTS:
            _LOCAL_ROOTS[key] = tempfile.mkdtemp(prefix="propgraph-")
        root = _LOCAL_ROOTS[key]
    else:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; iterative and writing jobs need "
            "a folder that every executor can reach"
        )
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(f"{root}/rdd")
    return root


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared root for one run of job ``name``."""
    return f"{checkpoint_root(spark)}/{name}/{uuid.uuid4().hex}"


def stable_dir(spark: SparkSession, name: str, key: str) -> str:
    """A folder that the same job over the same input finds again.

    Used for state that a stopped run resumes from; ``key`` identifies the
    input so that different inputs never share state.
    """
    import hashlib

    digest = hashlib.sha1(key.encode("utf-8")).hexdigest()[:16]
    return f"{checkpoint_root(spark)}/{name}/{digest}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Session settings for the duration of a block, restored after it."""
    previous = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def brief_shuffles(spark: SparkSession):
    """Delete the shuffle files of every query in a block as soon as it ends.

    Otherwise they stay until the driver collects its garbage, so a job of many
    steps or rounds holds the shuffles of all of them on disk.
    """
    return session_settings(spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"})


def delete_dir(spark: SparkSession, path: str) -> None:
    """Delete a folder from ``work_dir`` that this run made and nothing will read again."""
    fs, jpath = _fs(spark, path)
    fs.delete(jpath, True)


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty if it is missing)."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(jpath)]


def input_fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """A digest of the files under ``paths``: their names, sizes and modification times.

    Resumable jobs put it in their state key, so state saved for one version
    of the input is never resumed for another.  Only file metadata is read,
    the same listing a scan of those paths makes.
    """
    import hashlib

    digest = hashlib.sha1()
    for path in paths:
        fs, jpath = _fs(spark, path)
        if not fs.exists(jpath):
            digest.update(f"{path}:missing".encode("utf-8"))
            continue
        files = fs.listFiles(jpath, True)
        entries = []
        while files.hasNext():
            status = files.next()
            entries.append(f"{status.getPath().toString()}:{status.getLen()}:{status.getModificationTime()}")
        for entry in sorted(entries):
            digest.update(entry.encode("utf-8"))
    return digest.hexdigest()


def file_versions(spark: SparkSession, folder: str, file_glob: str) -> dict[str, str]:
    """Size and modification time of each file in ``folder`` that matches ``file_glob``, by name."""
    fs, jpath = _fs(spark, f"{folder}/{file_glob}")
    found = fs.globStatus(jpath) or []
    return {status.getPath().getName(): f"{status.getLen()}:{status.getModificationTime()}" for status in found}
