"""Session-level settings the library relies on, and small file-system helpers.

Durable intermediate results live under the shared folder named by the
session's ``spark.checkpoint.dir`` (on a cluster: HDFS, S3, ABFS ...), never
under a machine-local temporary folder. File-system calls go through the
Hadoop ``FileSystem`` of the session so they work for every scheme Spark
can read.
"""

from __future__ import annotations

import hashlib
import json
import tempfile

from pyspark.sql import SparkSession


class CheckpointDirMissing(RuntimeError):
    """The session names no shared checkpoint folder."""


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder (``spark.checkpoint.dir``).

    The folder is read from the running context first, then from the
    configuration, and registered with the context so ``DataFrame.checkpoint``
    uses it. On a cluster a session without it is refused, since a local
    folder is not shared by the executors; only a local-mode session, whose
    executors share this machine, gets a fresh temporary folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get(
        "spark.checkpoint.dir", None
    )
    if not conf:
        if not sc.master.startswith("local"):
            raise CheckpointDirMissing(
                "set spark.checkpoint.dir to a folder shared by all executors"
            )
        conf = tempfile.mkdtemp(prefix="ledgerstar-checkpoints-")
    sc.setCheckpointDir(conf)
    return sc.getCheckpointDir() or conf


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, p = _hadoop_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def file_stamp(spark: SparkSession, path: str) -> list:
    """Length and modification time of every file under ``path``."""
    fs, p = _hadoop_path(spark, path)
    if not fs.exists(p):
        return [path, None]
    out = []
    it = fs.listFiles(p, True)
    while it.hasNext():
        st = it.next()
        out.append([st.getPath().toString(), st.getLen(), st.getModificationTime()])
    return sorted(out)


def fingerprint(*parts) -> str:
    """A short stable hash of JSON-serialisable parts."""
    blob = json.dumps(parts, sort_keys=True, default=str).encode()
    return hashlib.sha256(blob).hexdigest()[:16]


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create (or replace) a small text file written by this library."""
    fs, p = _hadoop_path(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, p = _hadoop_path(spark, path)
    if not fs.exists(p):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(p)
    try:
        data = jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
    return str(data)
