"""Session helpers: a configured local session and the shared work folder."""

from __future__ import annotations

import tempfile
from contextlib import contextmanager
import uuid

from pyspark.sql import DataFrame, SparkSession


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "panelfeed") -> SparkSession:
    """A local session with adaptive execution on and the web UI off."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by the cluster's checkpoint setting.

    Reads ``spark.checkpoint.dir`` (or the folder already set on the context).
    Only a local session without one gets a fresh private folder, so tests and
    laptop runs work; a cluster session without the setting is an error,
    because executors cannot share a machine-local folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared checkpoint folder."""
    return f"{checkpoint_root(spark).rstrip('/')}/{job}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on any Hadoop file system the session can reach."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


#: Bytes of input that one task handles with ease, whatever its keys.
SMALL_INPUT = 64 * 1024 * 1024


def input_bytes(df: DataFrame) -> int:
    """Spark's estimate of the bytes that a plan reads, known without a job; very large if there is none."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def by_key(df: DataFrame, *keys: str, share: int = SMALL_INPUT // 8) -> DataFrame:
    """``df`` dealt by ``keys`` into one partition per ``share`` bytes of its input, so that a task's memory does not grow with it.

    An input of less than ``SMALL_INPUT`` bytes, or of unknown size, stays as it is.
    """
    size = input_bytes(df)
    return df.repartition(-(-size // share), *keys) if SMALL_INPUT <= size < 1 << 50 else df


@contextmanager
def shuffle_partitions(spark: SparkSession, n: int | None):
    """Use ``n`` shuffle partitions inside the block (for starting a stateful stream), then restore.

    A stateful stream fixes its number of state partitions in its checkpoint
    when it first starts; this sets it without changing the session for
    other work.
    """
    if not n:
        yield
        return
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(n))
    try:
        yield
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def default_state_partitions(spark: SparkSession, input_size: int = 0) -> int:
    """State partitions for a new stream: the cluster's default parallelism, or a multiple of it for a large stored input.

    About 100 are enough for any ``input_size`` in bytes: a replay's micro-batches stop growing at 100 files.
    """
    cores = max(spark.sparkContext.defaultParallelism, 1)
    return cores * max(-(-min(input_size // (SMALL_INPUT // 8), 100) // cores), 1)
