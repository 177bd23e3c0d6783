"""Paths and folders through Hadoop's FileSystem API, so HDFS, object stores and
local disks behave alike, plus the shared work folder of a session."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists at ``path``."""
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def list_subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly under ``path``; empty when it does not exist."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(hpath) if s.isDirectory())


def shared_work_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and intermediate tables.

    It is ``spark.checkpoint.dir`` when the session names one, else the
    folder given to ``SparkContext.setCheckpointDir``.  A cluster must name
    one; a local session without either gets a fresh folder under the system
    temporary directory.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir.rstrip("/")
    sc = spark.sparkContext
    if sc.getCheckpointDir():
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    import tempfile

    sc.setCheckpointDir(tempfile.mkdtemp(prefix="cinelytics-"))
    return sc.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, job: str, base: str | None = None) -> str:
    """A folder that no earlier run used, below ``base`` or the shared work folder."""
    root = (base or shared_work_dir(spark)).rstrip("/")
    return f"{root}/cinelytics/{job}/{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``DataFrame.checkpoint`` at the shared work folder when nothing is set yet."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(f"{shared_work_dir(spark)}/cinelytics/checkpoints")


def attempt_folder(root: str, prefix: str, number: int) -> str:
    """A new folder ``<root>/<prefix>=<number>.<attempt>`` for one write of item ``number``.

    Writers never replace a folder: a rerun writes a new attempt, and
    readers take the first committed attempt of each number.
    """
    return f"{root.rstrip('/')}/{prefix}={number:012d}.{uuid.uuid4().hex}"


def attempt_committed(spark: SparkSession, root: str, prefix: str, number: int) -> bool:
    """Whether a write of item ``number`` committed; other items' folders are not looked at."""
    fs, pattern = _fs_and_path(spark, f"{root.rstrip('/')}/{prefix}={number:012d}.*/_SUCCESS")
    return bool(fs.globStatus(pattern))


def committed_attempts(spark: SparkSession, root: str, prefix: str) -> dict[int, str]:
    """For each number, the path of its first attempt folder whose write committed (``_SUCCESS``)."""
    found: dict[int, str] = {}
    for name in list_subfolders(spark, root):
        if not name.startswith(prefix + "="):
            continue
        number = name[len(prefix) + 1:].split(".", 1)[0]
        if number.isdigit() and int(number) not in found and path_exists(spark, f"{root}/{name}/_SUCCESS"):
            found[int(number)] = f"{root.rstrip('/')}/{name}"
    return found
