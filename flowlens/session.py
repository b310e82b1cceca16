"""Session settings and the shared work folder that jobs write into.

Jobs write intermediate tables, fitted models and stream checkpoints under the
folder the cluster names in ``spark.checkpoint.dir``, so that every executor
sees them and a lost executor never takes a result with it. Each run writes
into folders of its own; nothing written earlier is overwritten or removed.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import time
import uuid

from pyspark.sql import SparkSession

COMPLETE_MARKER = "_COMPLETE"


def build_session(app_name: str = "flowlens", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create or get a session with the settings the jobs rely on.

    Adaptive execution re-plans joins and shuffle partition counts at run
    time and splits skewed join partitions; timestamps are handled in UTC.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Reads ``spark.checkpoint.dir`` (or the folder set on the SparkContext).
    When neither is set and Spark runs in local mode, a folder of this process
    is created and set; on a cluster an unset folder is an error, because a
    machine-local folder would lose data with its executor.
    """
    sc = spark.sparkContext
    # The setting names the shared folder itself; the SparkContext's own
    # checkpoint folder is a per-application folder inside it, so it is used
    # only when the setting is absent.
    folder = sc.getConf().get("spark.checkpoint.dir", None)
    if not folder:
        try:
            folder = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            folder = None
    if not folder:
        try:
            current = sc._jsc.sc().getCheckpointDir()
            if current.isDefined():
                folder = current.get()
        except Exception:
            folder = None
    if not folder:
        if not str(sc.master).startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every "
                "executor can reach before running flowlens jobs")
        folder = tempfile.mkdtemp(prefix="flowlens-checkpoints-")
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_run_id() -> str:
    """A unique, time-ordered name for one run's output folders."""
    return time.strftime("%Y%m%dT%H%M%S", time.gmtime()) + "-" + uuid.uuid4().hex[:10]


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _hadoop_fs(spark, path)
    return bool(fs.exists(hpath))


def mark_complete(spark: SparkSession, folder: str) -> None:
    """Write the marker that says every file of ``folder`` is in place."""
    fs, hpath = _hadoop_fs(spark, folder.rstrip("/") + "/" + COMPLETE_MARKER)
    fs.create(hpath, True).close()


def list_children(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries directly inside ``folder``; empty if it is absent."""
    fs, hpath = _hadoop_fs(spark, folder)
    if not fs.exists(hpath):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hpath))


def remove_own(spark: SparkSession, folder: str) -> None:
    """Remove a folder that the caller wrote earlier in the same run."""
    fs, hpath = _hadoop_fs(spark, folder)
    fs.delete(hpath, True)


def fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """A digest of the files under ``paths``: names, sizes and change times.

    Two runs over unchanged inputs get the same digest, so a saved result can
    be reused only while its inputs are the ones it was computed from.
    """
    digest = hashlib.sha1()
    for path in paths:
        fs, hpath = _hadoop_fs(spark, path)
        if not fs.exists(hpath):
            digest.update(f"{path}:absent".encode())
            continue
        files = fs.listFiles(hpath, True)
        entries = []
        while files.hasNext():
            status = files.next()
            entries.append(f"{status.getPath().toString()}:{status.getLen()}:"
                           f"{status.getModificationTime()}")
        for entry in sorted(entries):
            digest.update(entry.encode())
    return digest.hexdigest()


class Workspace:
    """Folders for one dataset's derived tables, models and checkpoints.

    The layout is ``<checkpoint root>/flowlens/<dataset>/<kind>/<name>/<run>``.
    A run folder is written once; readers take the newest complete one.
    """

    def __init__(self, spark: SparkSession, data_dir: str, root: str | None = None):
        self.spark = spark
        self.data_dir = data_dir.rstrip("/")
        base = os.path.basename(self.data_dir) or "data"
        key = hashlib.sha1(self.data_dir.encode()).hexdigest()[:10]
        self.root = f"{(root or checkpoint_root(spark))}/flowlens/{base}-{key}"

    def folder(self, kind: str, name: str) -> str:
        return f"{self.root}/{kind}/{name}"

    def fresh(self, kind: str, name: str) -> str:
        """A new, unused folder for this run's output."""
        return f"{self.folder(kind, name)}/{new_run_id()}"

    def latest_complete(self, kind: str, name: str, tag: str | None = None) -> str | None:
        """Newest run folder of ``kind/name`` that holds a completion marker.

        With ``tag``, only run folders whose ``tag`` file matches count.
        """
        parent = self.folder(kind, name)
        for child in reversed(list_children(self.spark, parent)):
            candidate = f"{parent}/{child}"
            if not path_exists(self.spark, f"{candidate}/{COMPLETE_MARKER}"):
                continue
            if tag is not None and read_tag(self.spark, candidate) != tag:
                continue
            return candidate
        return None


def write_tag(spark: SparkSession, folder: str, tag: str) -> None:
    """Store a short text tag (such as an input fingerprint) in ``folder``."""
    fs, hpath = _hadoop_fs(spark, folder.rstrip("/") + "/_TAG")
    stream = fs.create(hpath, True)
    stream.write(bytearray(tag.encode("utf-8")))
    stream.close()


def read_tag(spark: SparkSession, folder: str) -> str | None:
    fs, hpath = _hadoop_fs(spark, folder.rstrip("/") + "/_TAG")
    if not fs.exists(hpath):
        return None
    stream = fs.open(hpath)
    try:
        jvm = spark.sparkContext._jvm
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        line = reader.readLine()
        return None if line is None else str(line)
    finally:
        stream.close()
