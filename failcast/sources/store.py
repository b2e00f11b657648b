"""Writing and reading stage outputs.

Stage outputs are Parquet tables under a shared work folder (the session's
``spark.checkpoint.dir`` unless a folder is given). A stage writes into a
fresh attempt folder and then publishes it by renaming, so a reader never
sees a half-written table and a restarted run can skip finished stages.
"""

from __future__ import annotations

import logging
import re
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger("failcast")

_DONE = "_STAGE_DONE"

#: Folders of a partitioned table that a task writes side by side; only rows of further ones are sorted first.
_OPEN_FOLDERS = "spark.sql.maxConcurrentOutputFileWriters", "8"
_writing, _writes = threading.Lock(), {"running": 0, "before": None}


def hadoop_fs(spark: SparkSession, path: str):
    """Hadoop file system, path object and JVM view for ``path`` (renames, markers, listings)."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath, jvm


def work_root(spark: SparkSession) -> str:
    """The shared folder for stage outputs and checkpoints.

    Taken from the session (``spark.checkpoint.dir`` or the context's
    checkpoint folder). Only when neither is set and Spark runs on this machine
    alone, a fresh local folder is made and registered as the checkpoint folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = tempfile.mkdtemp(prefix="failcast-")
        log.warning("spark.checkpoint.dir is unset; using local folder %s (local runs only)", root)
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder below the work root."""
    return f"{work_root(spark)}/failcast/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def passing_dir(spark: SparkSession, name: str) -> Iterator[str]:
    """A new folder below the work root that is removed at the end."""
    path = fresh_dir(spark, name)
    fs, jpath, _ = hadoop_fs(spark, path)
    fs.mkdirs(jpath)
    try:
        yield path
    finally:
        fs.delete(jpath, True)


def mounted_path(spark: SparkSession, path: str) -> str | None:
    """``path`` as plain file functions take it, in any task; None on a file system that is not mounted."""
    fs, jpath, _ = hadoop_fs(spark, path)
    return jpath.toUri().getPath() if fs.getUri().getScheme() == "file" else None


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath, _ = hadoop_fs(spark, path)
    return bool(fs.exists(jpath))


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a stage output was fully published."""
    return exists(spark, f"{path}/{_DONE}")


def _rename_into_place(spark: SparkSession, attempt: str, path: str) -> None:
    fs, target, jvm = hadoop_fs(spark, path)
    fs.create(jvm.org.apache.hadoop.fs.Path(f"{attempt}/{_DONE}"), True).close()
    if fs.exists(target):
        raise FileExistsError(f"{path} already exists; stage outputs are never replaced in place")
    if not fs.rename(jvm.org.apache.hadoop.fs.Path(attempt), target):
        raise OSError(f"could not publish {attempt} as {path}")
    # Where another run published between the check and the rename, some file systems move the attempt into its folder.
    nested = jvm.org.apache.hadoop.fs.Path(target, attempt.rsplit("/", 1)[-1])
    if fs.exists(nested):
        fs.delete(nested, True)
        raise FileExistsError(f"{path} was published by another run meanwhile")


@contextmanager
def _open_folders(spark: SparkSession) -> Iterator[None]:
    """Let tasks write a few folders without sorting their rows, until the last of the writes under way has ended."""
    name, value = _OPEN_FOLDERS
    with _writing:
        if not _writes["running"]:
            _writes["before"] = spark.conf.get(name, None)
            spark.conf.set(name, value)
        _writes["running"] += 1
    try:
        yield
    finally:
        with _writing:
            _writes["running"] -= 1
            if not _writes["running"]:
                spark.conf.unset(name) if _writes["before"] is None else spark.conf.set(name, _writes["before"])


def publish(spark: SparkSession, df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> None:
    """Write ``df`` to ``path`` atomically.

    The rows go to a sibling attempt folder first; once the write succeeded
    a marker file is added and the folder is renamed to ``path``. A reader
    therefore sees either nothing or the complete output. An existing
    ``path`` is never overwritten or removed.
    """
    attempt = f"{path}.attempt-{uuid.uuid4().hex[:12]}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        with _open_folders(spark):
            writer.partitionBy(*partition_by).parquet(attempt)
    else:
        writer.parquet(attempt)
    _rename_into_place(spark, attempt, path)


def publish_folder(spark: SparkSession, attempt: str, path: str) -> None:
    """Publish a folder that the caller filled itself (for example saved models) at ``path``."""
    _rename_into_place(spark, attempt, path)


def write_single_csv(spark: SparkSession, df: DataFrame, path: str) -> str:
    """Write ``df`` as one headed CSV file at ``path`` and return that path.

    Only the final prediction table goes through here: it has one row per
    required id, and the consumer wants exactly one file. The rows are
    gathered into one write task, not onto the driver.
    """
    fs, target, jvm = hadoop_fs(spark, path)
    attempt = f"{path}.attempt-{uuid.uuid4().hex[:12]}"
    df.coalesce(1).write.mode("errorifexists").option("header", "true").csv(attempt)
    parts = [s.getPath() for s in fs.listStatus(jvm.org.apache.hadoop.fs.Path(attempt)) if s.getPath().getName().startswith("part-")]
    if len(parts) != 1:
        raise OSError(f"expected one CSV part in {attempt}, found {len(parts)}")
    if fs.exists(target):
        raise FileExistsError(path)
    if not fs.rename(parts[0], target):
        raise OSError(f"could not move CSV into {path}")
    fs.delete(jvm.org.apache.hadoop.fs.Path(attempt), True)
    return path


__all__ = [
    "hadoop_fs",
    "work_root",
    "fresh_dir",
    "passing_dir",
    "mounted_path",
    "exists",
    "is_complete",
    "publish",
    "publish_folder",
    "write_single_csv",
]
