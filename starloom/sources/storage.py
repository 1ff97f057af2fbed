"""Small file-system operations on any Hadoop-compatible path (local, HDFS,
object stores), through the session's Hadoop configuration.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty if it is missing)."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def has_data(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists and holds any entry that is not hidden."""
    return any(not n.startswith((".", "_")) for n in list_names(spark, path))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file in one create call, replacing an older one."""
    fs, p = _fs_and_path(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(p)
    try:
        return str(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def remove_scratch(spark: SparkSession, path: str) -> None:
    """Remove a scratch folder that the caller itself made in this run."""
    fs, p = _fs_and_path(spark, path)
    fs.delete(p, True)


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a folder that every executor can reach")
        # A local session runs in one process, so a folder of its own will do.
        import tempfile
        root = tempfile.mkdtemp(prefix="starloom-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the shared root for one job run."""
    return f"{shared_root(spark)}/starloom-work/{label}-{uuid.uuid4().hex[:12]}"
