"""Session helpers: the settings the jobs rely on and a shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job in this library assumes.  UTC keeps report days and
# hours independent of the machine the job runs on.  Live views keep every flight
# that they have seen, so their state belongs on disk, not in executors' memory.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "skyledger", extra: dict | None = None) -> SparkSession:
    """Build (or reuse) a session with the library's recommended settings."""
    b = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf["spark.ui.enabled"] = "false"
    conf["spark.ui.showConsoleProgress"] = "false"
    conf.setdefault("spark.driver.memory", "16g")
    conf.update(extra or {})
    for k, v in conf.items():
        b = b.config(k, v)
    spark = b.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC; report days and hours are UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint dir).  On
    a local master with no setting, a fresh private folder is created and set;
    on a cluster the setting is required, because a machine-local folder would
    not survive the loss of an executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root:
        if not _is_local(spark):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="skyledger-ckpt-")
    if spark.sparkContext._jsc.sc().getCheckpointDir().isEmpty():
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext._jsc.sc().getCheckpointDir().get()
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def share_package(spark: SparkSession) -> None:
    """Let Spark's Python workers import this package from the folder where the driver found it.

    On a cluster that has the package installed this changes nothing.
    """
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    known = spark.sparkContext.environment.get("PYTHONPATH", "")
    if root not in known.split(os.pathsep):
        spark.sparkContext.environment["PYTHONPATH"] = os.pathsep.join(filter(None, (root, known)))


def bound_batches(spark: SparkSession, size: int = 4 << 20) -> None:
    """Hand rows to Python workers in portions of about ``size`` bytes.

    The usual 10,000 rows of text, held by Spark and by each worker at once, take
    more memory than the work on them.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(size))


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system (local or distributed)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def numbered_folders(spark: SparkSession, path: str, name: str, finished: bool = False) -> list[int]:
    """The numbers N of all folders ``name=N`` in ``path``, rising; with ``finished`` just those that Spark wrote to the end."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    found = [f.getPath() for f in fs.listStatus(hpath) if f.isDirectory() and f.getPath().getName().startswith(f"{name}=")]
    return sorted(int(f.getName().split("=")[1]) for f in found if not finished or path_exists(spark, f"{f}/_SUCCESS"))


__all__ = ["bound_batches", "build_session", "ensure_utc", "checkpoint_root", "new_work_dir", "numbered_folders",
           "path_exists", "share_package"]
