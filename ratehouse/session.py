"""Spark session setup and shared storage for checkpoints and intermediate results."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # File open overhead dominates for small date partitions, so spread them across tasks.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A single load overflows the default codegen cache, forcing streaming jobs to recompile.
    "spark.sql.codegen.cache.maxEntries": "1000",
}

# The defaults for these settings are sized for a cluster and only add overhead in local mode.
_PARALLELISM_SETTINGS = (
    "spark.sql.shuffle.partitions",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism",
)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session with the recommended settings. The library also works with any session."""
    builder = SparkSession.builder.appName("ratehouse")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()
    if is_single_process(spark):
        for name in _PARALLELISM_SETTINGS:
            if spark.conf.get(name, None) is None:
                spark.conf.set(name, spark.sparkContext.defaultParallelism)
    return spark


def is_single_process(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode, with all tasks in the driver JVM."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-process session may leave the setting out; it then gets a temporary folder, which
    is removed when the process ends.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not is_single_process(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="ratehouse-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def make_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def pin(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so the result survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_to_parquet(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet and read them back to get accurate size statistics.

    Use this instead of ``pin`` in loops. A checkpoint inherits its plan's size estimate, and each
    join multiplies those estimates. Their digit count grows exponentially across iterations,
    until query planning takes longer than execution.
    """
    spark = rows.sparkSession
    path = make_scratch_path(spark, "pass")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def run_concurrently(
    spark: SparkSession, steps: Iterable[Callable[[], object]]
) -> list:
    """Run independent steps concurrently, wait for all, and return the results in input order."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily set a Spark config value, unless the user has already set it."""
    if spark.conf.get(name, None) is not None:
        yield
        return
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.unset(name)
