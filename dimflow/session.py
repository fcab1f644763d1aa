"""Session helpers: a local session for tests and tools, and per-run folders.

Jobs that write (landing, exports, streams) need a folder that every executor
can reach.  They take it from the session's ``spark.checkpoint.dir``, which a
cluster points at shared storage; only a local session may leave it unset.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def local_session(
    master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "dimflow", driver_memory: str = "8g"
) -> SparkSession:
    """A session with the settings the library is tested with.

    Adaptive execution stays on: it coalesces small shuffle partitions,
    switches joins to broadcast once a side is measured small, and splits
    skewed join partitions.  In local mode every task runs in the driver's
    JVM, so ``driver_memory`` is the executors' memory too (it applies when
    this call starts the JVM).  Streaming state lives in RocksDB, on disk,
    so the dedupe's set of seen keys is not bounded by the heap.  The web UI
    stays off.
    """
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.driver.memory", driver_memory)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config(
            "spark.sql.streaming.stateStore.providerClass",
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        )
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )


def work_root(spark: SparkSession) -> str:
    """The shared folder for this session's checkpoints and job output.

    Reads ``spark.checkpoint.dir``.  Where it is unset, a local session uses a
    folder under the warehouse directory; on a cluster that folder may lie on
    one machine's disk, so the setting is required there.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_dimflow_checkpoints"
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, never reused folder under the work root for one job run."""
    return f"{work_root(spark)}/dimflow-runs/{label}-{uuid.uuid4().hex}"


_STAGED: set[str] = set()


def stage(df: DataFrame, label: str) -> tuple[DataFrame, str]:
    """Write ``df`` once as Parquet under the shared work folder and read it back.

    Cuts the lineage in one pass (a reliable ``checkpoint()`` of an uncached
    plan computes it twice) and survives lost executors, since the files sit
    on the shared storage the session's checkpoints use.  Returns the staged
    DataFrame and its folder, for :func:`unstage` once no reader needs it.
    """
    spark = df.sparkSession
    path = f"{work_root(spark)}/dimflow-staging/{label}-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path)
    _STAGED.add(path)
    return spark.read.parquet(path), path


def unstage(spark: SparkSession, path: str) -> None:
    """Remove a folder written by :func:`stage` in this process; other paths are left alone."""
    if path not in _STAGED:
        return
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)
    _STAGED.discard(path)
