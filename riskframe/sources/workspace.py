"""Where jobs keep their outputs: models, run records, stream checkpoints.

Everything lives under the shared folder the cluster names in
``spark.checkpoint.dir``, so every executor and a restarted driver see it.
A local session without that setting gets a fresh folder of its own; a
cluster session without it is an error, since a machine-local folder would
not survive the loss of that machine.
"""

from __future__ import annotations

import tempfile
import time
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

WORKSPACE_NAME = "riskframe"


def checkpoint_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            root = current.rsplit("/", 1)[0]
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running riskframe jobs")
        root = tempfile.mkdtemp(prefix="riskframe-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable; it needs the context's folder set."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))


def workspace(spark: SparkSession, *parts: str) -> str:
    return "/".join([checkpoint_root(spark), WORKSPACE_NAME, *parts])


def fresh_folder(spark: SparkSession, job: str) -> str:
    """A new, unused folder for one run of ``job``."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return workspace(spark, job, f"{stamp}-{uuid.uuid4().hex[:12]}")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file (a marker or pointer) through Hadoop's filesystem API."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(conf)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(conf)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(conf).exists(p))


def reachable(spark: SparkSession, path: str) -> bool:
    """``exists``, but False for stores that this cluster has no client for."""
    try:
        return exists(spark, path)
    except Py4JJavaError as error:
        if error.java_exception.getClass().getSimpleName() != "UnsupportedFileSystemException":
            raise
        return False


def input_fingerprint(spark: SparkSession, *paths: str) -> str:
    """Short id of all files under ``paths`` (path, size, modification time), to reuse fitted results."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    parts = []
    for path in paths:
        p = jvm.org.apache.hadoop.fs.Path(path)
        fs = p.getFileSystem(conf)
        if not fs.exists(p):
            parts.append(f"{path}:missing")
            continue
        files = fs.listFiles(p, True)
        found = []
        while files.hasNext():
            f = files.next()
            found.append(f"{f.getPath().toString()}:{f.getLen()}:{f.getModificationTime()}")
        parts += sorted(found)
    return uuid.uuid5(uuid.NAMESPACE_URL, "|".join(parts)).hex[:16]
