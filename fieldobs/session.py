"""Session helpers: a configured SparkSession, a shared working folder, and a size-checked broadcast."""

from __future__ import annotations

import io
import os
import tempfile
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Settings the jobs are tuned for: UTC timestamps, adaptive execution with skew splitting, and Arrow transfer for
# the few pandas steps.
RECOMMENDED_CONF = {
    "spark.driver.memory": "8g",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "fieldobs", **conf: str) -> SparkSession:
    """A session with :data:`RECOMMENDED_CONF` applied; ``conf`` overrides or adds settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and job output.

    It is read from ``spark.checkpoint.dir`` or the context's checkpoint folder. When neither is set, a local
    session gets a fresh folder; on a cluster, whose machines would not see each other's files, that is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = tempfile.mkdtemp(prefix="fieldobs-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared checkpoint folder for one run of a job."""
    return f"{checkpoint_root(spark)}/fieldobs/{name}-{uuid.uuid4().hex}"


def remove_work(spark: SparkSession, path: str) -> None:
    """Delete a folder that this run made at a :func:`work_path` and needs no more."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
STATE_CHANGELOG = "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"


def keep_state_on_disk(spark: SparkSession) -> None:
    """Let streams started from now on keep their state in RocksDB, unless the session names a state store itself.

    Keys that are remembered for good outgrow memory, where Spark's own default holds them. A stream that restarts goes on
    with the store it began with. A batch saves only what it changed, and the whole store is saved now and then beside it: to
    save whole stores took most of a batch's time.
    """
    if spark.sparkContext.getConf().get(STATE_CHANGELOG) is None:
        spark.conf.set(STATE_CHANGELOG, "true")
    if "RocksDB" not in spark.conf.get(STATE_STORE, "") and spark.sparkContext.getConf().get(STATE_STORE) is None:
        spark.conf.set(STATE_STORE, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked of the Hadoop file system that serves it (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def qualified_path(spark: SparkSession, path: str) -> str:
    """``path`` with its file system's scheme and authority, as Spark reports file paths."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    whole = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(hpath).toString()
    return jvm.org.apache.hadoop.fs.Path(whole).toUri().toString()


def broadcast_if_small(df: DataFrame, max_rows: int = 200_000) -> DataFrame:
    """Mark ``df`` for broadcast only after checking that it holds at most ``max_rows`` rows.

    Past the bound the frame is returned unmarked, so the join falls back to a shuffle join (with adaptive skew
    splitting) instead of shipping a large table to every executor. The count runs on the small side only.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


_SHIPPED: set[int] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers, once per Spark context.

    Steps that run Python on executors (grouped pandas functions, stateful stream functions) unpickle
    functions from this package there. When the package was not given at submit time (``--py-files``), it is
    zipped in memory, written to the shared checkpoint folder and distributed with ``addPyFile``.
    """
    sc = spark.sparkContext
    key = id(sc._jsc)
    if key in _SHIPPED:
        return
    submitted = spark.conf.get("spark.submit.pyFiles", "") or ""
    if "fieldobs" not in submitted:
        pkg_dir = os.path.dirname(os.path.abspath(__file__))
        buf = io.BytesIO()
        with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
            for root, _dirs, files in os.walk(pkg_dir):
                for f in files:
                    if f.endswith(".py"):
                        full = os.path.join(root, f)
                        zf.write(full, os.path.join("fieldobs", os.path.relpath(full, pkg_dir)))
        target = f"{work_path(spark, 'package')}/fieldobs.zip"
        jvm = sc._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(target)
        out = hpath.getFileSystem(sc._jsc.hadoopConfiguration()).create(hpath)
        try:
            out.write(bytearray(buf.getvalue()))
        finally:
            out.close()
        sc.addPyFile(target)
    _SHIPPED.add(key)
