"""Session settings, shared scratch space and concurrent Spark actions."""

import contextvars
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfline.sources.files import ScratchFolder

# Default Spark settings that the jobs rely on. Values already set on the session take precedence.
SETTINGS = {
    # Optimize skewed joins even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Legacy INT96 timestamps have no statistics, which prevents data skipping on time filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Shop pages compress about 20x, so 1 MB of Parquet is enough to justify a task.
    "spark.sql.files.openCostInBytes": "1m",
}
# As Python objects, documents take several times the size of their Arrow batch (default max 64 MB).
SMALL_BATCH_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": "2m"}

_scratch_folder = contextvars.ContextVar("scratch_folder", default=None)


def build_session(
    master: str | None = None, settings: dict | None = None
) -> SparkSession:
    """Build a SparkSession for running jobs. On a cluster, leave ``master`` to ``spark-submit``."""
    builder = SparkSession.builder.appName("shelfline").config(
        map={
            "spark.sql.session.timeZone": "UTC",
            # Recording each column's Python call site makes plans much slower to build.
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            # A micro-batch runs more stages than fit in the default codegen cache.
            "spark.sql.codegen.cache.maxEntries": "2000",
            **(settings or {}),
        }
    )
    spark = apply_default_settings(
        (builder.master(master) if master else builder).getOrCreate()
    )
    if _is_local(spark):
        apply_default_settings(
            spark,
            {
                "spark.sql.shuffle.partitions": str(
                    spark.sparkContext.defaultParallelism
                )
            },
        )
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def apply_default_settings(
    spark: SparkSession, settings: dict[str, str] = SETTINGS
) -> SparkSession:
    """Apply any ``settings`` that are not already set on the session."""
    for name, value in settings.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


def map_in_small_batches(
    rows: DataFrame, func: Callable, schema: StructType | str
) -> DataFrame:
    """Run ``mapInArrow`` on wide rows, bounding worker memory regardless of partition size."""
    apply_default_settings(rows.sparkSession, SMALL_BATCH_SETTINGS)
    return rows.mapInArrow(func, schema)


def parallelism(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions.

    Use it for stages whose output far exceeds their input, where Spark would plan too few tasks.
    """
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_scan_size_bytes(rows: DataFrame) -> int:
    """Return the size of a scan's input files, taken from the optimized plan's statistics."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. Only local mode falls back to a temporary one."""
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root is None:
        if not _is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="shelfline-"))
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def new_shared_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique directory path that is accessible to all executors."""
    return f"{get_checkpoint_root(spark)}/shelfline-{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, **options) -> DataFrame:
    """Write ``rows`` to shared scratch space as Parquet and read them back.

    This truncates the lineage and survives executor loss. Unlike caching, it supports column
    pruning and gives the optimizer accurate size statistics. ``options`` go to the Parquet writer.
    """
    spark = rows.sparkSession
    scope = _scratch_folder.get()
    folder = ScratchFolder(spark, scope or get_checkpoint_root(spark))
    rows.write.options(**options).parquet(folder.name)
    if not scope:
        folder.remove_at_exit()
    return spark.read.schema(rows.schema).parquet(folder.name)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete data materialized in the block on exit, so long-running jobs don't leak storage."""
    folder = ScratchFolder(spark, get_checkpoint_root(spark))
    token = _scratch_folder.set(folder.name)
    try:
        yield
    finally:
        _scratch_folder.reset(token)
        folder.remove()


def materialize_with_cleanup(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build_df`` and delete any intermediate data it materialized."""
    outer_context = contextvars.copy_context()
    with scratch_scope(spark):
        return outer_context.run(materialize, build_df())


def run_concurrently(spark: SparkSession, *actions: Callable) -> list:
    """Run independent actions concurrently, so straggler tasks don't leave the cluster idle."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(
                contextvars.copy_context().run, inheritable_thread_target(spark)(action)
            )
            for action in actions
        ]
        return [future.result() for future in futures]
