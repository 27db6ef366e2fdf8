"""Session settings, the work folder and the checkpoint folder.

Jobs that store tables or models write under a work folder. On a cluster it is
a shared location, taken from the session setting `spark.churnlens.workDir`,
else from the SQL warehouse folder. Checkpoints go to the folder the session
names in `spark.checkpoint.dir`.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

WORK_DIR_CONF = "spark.churnlens.workDir"
SHUFFLE_CONF = "spark.sql.shuffle.partitions"
PARTITION_ROWS = 250_000  # of the joined subscriber tables, some 40 MB


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "churnlens",
                  checkpoint_dir: str | None = None, extra: dict | None = None) -> SparkSession:
    """A local session for tests, benchmarks and single-machine runs."""
    builder = (SparkSession.builder.master(f"local[{cores}]").appName(app)
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.driver.memory", "8g")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true"))
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def work_root(spark: SparkSession) -> str:
    """Shared folder under which jobs store their tables and models."""
    configured = spark.conf.get(WORK_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    return f"{warehouse.rstrip('/')}/churnlens"


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of `job` under the work folder."""
    return f"{work_root(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"


@contextmanager
def partitions_for(spark: SparkSession, rows: int) -> Iterator[None]:
    """Shuffles that start inside deal out `rows` rows so that a task's share stays bounded.

    Raises the session's number of shuffle partitions if it is too low, and puts it back afterwards.
    """
    before = spark.conf.get(SHUFFLE_CONF)
    spark.conf.set(SHUFFLE_CONF, str(max(int(before), math.ceil(rows / PARTITION_ROWS))))
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CONF, before)


def on_own_disks(path: str, master: str) -> bool:
    """Whether the path is a different folder on each machine of the cluster; a local session has only one machine."""
    return path.startswith("file:") and master != "local" and not master.startswith("local[")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The checkpoint folder of the session, set from its settings if needed.

    Uses the folder already set on the context, else `spark.checkpoint.dir`,
    else a folder under the shared work folder. Fails on a cluster whose work
    folder is only Spark's default on each machine's own disk.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get(
        "spark.checkpoint.dir", None)
    if not configured and not spark.conf.get(WORK_DIR_CONF, None) and on_own_disks(work_root(spark), sc.master):
        raise ValueError(f"executors do not share {work_root(spark)}: set spark.checkpoint.dir to a shared folder")
    target = configured or f"{work_root(spark)}/_checkpoints"
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir() or target
