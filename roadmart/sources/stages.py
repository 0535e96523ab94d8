"""Work folders and a stage store that survives interrupted runs.

Every staged result is written as Parquet under a folder named after a
fingerprint of its inputs, parameters and code. Spark's file committer
writes ``_SUCCESS`` only after the whole job has committed, so a stage is
reused only when that marker exists; partial output of a stopped run is
ignored and overwritten. The folders live under the cluster's shared
``spark.checkpoint.dir``, never on a machine-local disk.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import time
import uuid
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

_PACKAGE_DIR = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def work_root(spark: SparkSession) -> str:
    """The shared folder for staged results and lineage cuts.

    Read from ``spark.checkpoint.dir``, or from the folder given to ``setCheckpointDir``,
    so that a later session with the same setting finds the same stages. In local
    mode, when neither is set, a fresh scratch folder is created and used; on a
    cluster that is an error.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root and sc.getCheckpointDir():
        root = sc.getCheckpointDir().rpartition("/")[0]  # Spark adds a folder for each session
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="roadmart-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _hadoop_fs(spark, path)
    return bool(fs.exists(jpath))


def file_signature(spark: SparkSession, path: str) -> str:
    """Length and modification time of every file under a path."""
    fs, jpath = _hadoop_fs(spark, path)
    if not fs.exists(jpath):
        return f"{path}:missing"
    parts = []
    it = fs.listFiles(jpath, True)
    while it.hasNext():
        st = it.next()
        parts.append(f"{st.getPath().toString()}:{st.getLen()}:{st.getModificationTime()}")
    return "|".join(sorted(parts))


def code_version() -> str:
    """Hash of the source that builds marts, so staged results follow its changes."""
    h = hashlib.sha256()
    folders = [os.path.join(_PACKAGE_DIR, part) for part in ("functions", "operators", "plans", "sources")]
    for base, _dirs, files in sorted(entry for folder in folders for entry in os.walk(folder)):
        for name in sorted(files):
            if name.endswith(".py"):
                with open(os.path.join(base, name), "rb") as fh:
                    h.update(name.encode())
                    h.update(fh.read())
    return h.hexdigest()[:16]


def fingerprint(parts: Iterable[object]) -> str:
    h = hashlib.sha256()
    for p in parts:
        h.update(repr(p).encode())
        h.update(b"\x00")
    return h.hexdigest()[:20]


def new_run_folder(root: str, prefix: str = "run") -> str:
    """A folder name no earlier run has used."""
    return f"{root.rstrip('/')}/{prefix}-{time.time_ns()}-{uuid.uuid4().hex[:8]}"


def last_committed(spark: SparkSession, folder: str, marker: str = "_SUCCESS") -> str | None:
    """The subfolder whose ``marker`` file is the newest, if any has one."""
    fs, jpath = _hadoop_fs(spark, folder)
    if not fs.exists(jpath):
        return None
    done = []
    for st in fs.listStatus(jpath):
        p = st.getPath()
        mark = spark._jvm.org.apache.hadoop.fs.Path(p, marker)
        if st.isDirectory() and fs.exists(mark):
            done.append((fs.getFileStatus(mark).getModificationTime(), p.toString()))
    return max(done)[1] if done else None


class StageStore:
    """Fingerprinted, commit-guarded Parquet stages under one root folder.

    Each build writes a new attempt folder and nothing is ever deleted, so a
    stopped or concurrent run cannot damage a finished stage.
    """

    def __init__(self, spark: SparkSession, root: str, refresh: bool = False):
        self.spark = spark
        self.root = root.rstrip("/")
        self.refresh = refresh
        self.built: list[str] = []
        self.reused: list[str] = []
        self.seconds: dict[str, float] = {}

    def complete_attempt(self, name: str, fp: str) -> str | None:
        """The newest attempt of a stage whose write committed, if any."""
        return last_committed(self.spark, f"{self.root}/{name}/{fp}")

    def stage(self, name: str, fp: str, build: Callable[[], DataFrame], by: Sequence[str] = ()) -> DataFrame:
        """Reuse a completely written stage, or build, write and read it back.

        With ``by``, rows are stored in one folder for each combination of these columns.
        """
        path = None if self.refresh else self.complete_attempt(name, fp)
        if path is None:
            path = new_run_folder(f"{self.root}/{name}/{fp}", "attempt")
            start = time.perf_counter()
            # the newer page format keeps ascending keys and times as differences
            writer = build().write.mode("errorifexists").option("parquet.writer.version", "PARQUET_2_0")
            writer.partitionBy(*by).parquet(path, compression="zstd")
            self.seconds[name] = round(time.perf_counter() - start, 3)
            self.built.append(name)
        else:
            self.reused.append(name)
        # without rows there is no folder that would tell the columns
        reader = self.spark.read.schema(build().schema) if by else self.spark.read
        return reader.parquet(path)
