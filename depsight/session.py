"""Session defaults and the shared working folder for written tables."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "depsight", extra: dict | None = None) -> SparkSession:
    """A session with the settings every job here assumes (UTC clock, AQE on)."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


#: Bytes of one Arrow batch of rows on its way to a Python worker.
BATCH_BYTES = "4m"
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BROADCAST_SETTING = "spark.sql.autoBroadcastJoinThreshold"


def bound_batches(spark: SparkSession) -> None:
    """Bound Arrow batches by their bytes; a session's own setting stays.

    Spark bounds them by rows alone unless told otherwise, and 10,000 long
    texts take hundreds of megabytes in every worker.
    """
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)


def shuffle_joins(spark: SparkSession) -> None:
    """Join tables where their rows are, and broadcast only what a job marks as small.

    Spark otherwise gathers every table that it takes for small on the driver.
    A study has dozens of joins, so that adds up, and sizes are estimates.
    """
    spark.conf.set(BROADCAST_SETTING, "-1")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a local master an unset folder is replaced by a fresh temporary one,
    because every task then runs on this machine. On a cluster the setting is
    required: a machine-local folder would not be visible to other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() if hasattr(sc, "getCheckpointDir") else None
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        configured = tempfile.mkdtemp(prefix="depsight-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


_RUN_IDS: dict[str, str] = {}


def run_folder(spark: SparkSession, name: str) -> str:
    """A folder for one named output of this session's run, under the shared root.

    Each session gets its own run id, so a job only ever replaces tables it
    wrote itself earlier in the same run.
    """
    app = spark.sparkContext.applicationId
    run = _RUN_IDS.setdefault(app, uuid.uuid4().hex[:12])
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/depsight-run-{run}/{name}"


#: Spark setting with the folder in which jobs keep what a later session goes on from.
STATE_SETTING = "spark.depsight.stateDir"


def state_folder(spark: SparkSession, name: str) -> str:
    """A folder that a restarted job finds again: below the configured state folder, if there is one.

    Stream progress, fetched metadata and numbered chunks live here. Without
    the setting they last as long as the session.
    """
    root = spark.conf.get(STATE_SETTING, None)
    return f"{root.rstrip('/')}/{name}" if root else run_folder(spark, name)


def is_local_path(path: str) -> bool:
    return "://" not in path or path.startswith("file:")


def local_part(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def exists(spark: SparkSession, path: str) -> bool:
    if is_local_path(path):
        return os.path.exists(local_part(path))
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (once per Spark context).

    Pandas UDFs are pickled by reference to their module, so executors need
    the package; it is zipped from the driver's copy and sent with
    ``addPyFile``, as for any job that ships its own code.
    """
    import zipfile

    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    out_dir = tempfile.mkdtemp(prefix="depsight-py-")
    zpath = os.path.join(out_dir, "depsight.zip")
    with zipfile.ZipFile(zpath, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(pkg_dir):
            for fname in files:
                if fname.endswith(".py") or fname.endswith(".sql"):
                    full = os.path.join(folder, fname)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    spark.sparkContext.addPyFile(zpath)
    _SHIPPED.add(app)
