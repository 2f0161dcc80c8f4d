"""Session helpers: where a job may write, and a local session for tests."""

from __future__ import annotations

import hashlib
import importlib
import inspect
import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def _checkpoint_dir(spark: SparkSession) -> str | None:
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir
    return spark.sparkContext.getCheckpointDir()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must be present, since machine-local folders are
    not visible to other executors. Only a local master may fall back to a
    fresh temporary folder, which is then registered as the checkpoint dir.
    """
    found = _checkpoint_dir(spark)
    if found:
        return found.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder"
        )
    local = tempfile.mkdtemp(prefix="meridian-ckpt-")
    spark.sparkContext.setCheckpointDir(local)
    return _checkpoint_dir(spark).rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new folder for one run of one job, never reused by another run."""
    return f"{shared_dir(spark)}/meridian/{name}/{uuid.uuid4().hex}"


def input_fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """A short hash of the files under ``paths``: their names, sizes and modification times.

    Stored results keyed by it are reused while the inputs stay the same
    and rebuilt once any input file changes.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    parts = []
    for path in sorted(paths):
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        fs = hpath.getFileSystem(conf)
        files = fs.listFiles(hpath, True)
        while files.hasNext():
            st = files.next()
            parts.append(f"{st.getPath().toString()}|{st.getLen()}|{st.getModificationTime()}")
    return hashlib.sha1("\n".join(sorted(parts)).encode()).hexdigest()[:16]


def keyed_dir(spark: SparkSession, name: str, key: str) -> str:
    """A folder for a job's state that every run with the same ``key`` (for example a source folder) finds."""
    return f"{shared_dir(spark)}/meridian/{name}/{hashlib.sha1(key.encode()).hexdigest()[:16]}"


def stable_dir(spark: SparkSession, name: str, inputs: list[str], *modules: str) -> str:
    """A folder for a job's stored result that later runs find again, while inputs and code stay the same.

    ``modules`` are the modules that build the result; a change to their source leads to a new folder.
    """
    code = "".join(inspect.getsource(importlib.import_module(m)) for m in modules)
    return f"{shared_dir(spark)}/meridian/{name}/{input_fingerprint(spark, inputs)}-{hashlib.sha1(code.encode()).hexdigest()[:8]}"


def local_session(cores: int = 8, partitions: int = 8) -> SparkSession:
    """A local session with the settings the library is tested under."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("meridian")
        .config("spark.sql.shuffle.partitions", str(partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", os.environ.get("MERIDIAN_DRIVER_MEMORY", "8g"))
        .getOrCreate()
    )


def checkpointed(df):
    """Reliably checkpoint ``df`` into the shared checkpoint folder.

    Used before loops that reuse one small derived table many times: the
    lineage is cut, and a lost executor recomputes nothing before it.
    """
    spark = df.sparkSession
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir(spark))
    return df.checkpoint(eager=True)
