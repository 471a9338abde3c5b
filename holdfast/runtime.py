"""Size limits, checkpointing and other utilities that depend on the Spark session."""

import atexit
import math
import shutil
import tempfile
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Result = TypeVar("Result")

CHECKPOINT_SETTING = "spark.checkpoint.dir"
ROWS_PER_TASK_SETTING = "spark.holdfast.rowsPerTask"
BROADCAST_BYTES_SETTING = "spark.holdfast.broadcastBytes"
CONCURRENT_ACTIONS = 8

# Tuning settings that can only be set at session startup. They do not affect results.
SESSION_SETTINGS = {
    # Prevent checkpoint files from accumulating in long-running jobs.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A run generates more classes than the default codegen cache of 100 holds, and the next run reuses them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every column expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def rows_per_task(spark: SparkSession) -> int:
    """Return the maximum group size, in rows, for a single task. Larger groups are split."""
    return int(spark.conf.get(ROWS_PER_TASK_SETTING, "250000"))


def broadcast_bytes(spark: SparkSession) -> int:
    """Return the broadcast threshold for lookup tables, in bytes."""
    return int(spark.conf.get(BROADCAST_BYTES_SETTING, str(32 * 2**20)))


def task_count(spark: SparkSession, requested: float) -> int:
    """Return the partition count for compute-heavy work on small data, which Spark would coalesce into few tasks.

    ``requested`` is capped at the shuffle partition count, then raised to at least the default parallelism.
    """
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(
        spark.sparkContext.defaultParallelism,
        min(math.ceil(requested), shuffle_partitions),
    )


def get_shared_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, which is shared by all cluster nodes and survives executor loss.

    A local session with none configured gets a temporary directory that is removed when the process exits.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="holdfast-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory, so that the result survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_with_aggregates(
    rows: DataFrame, *aggregates: Column
) -> tuple[DataFrame, list]:
    """Checkpoint ``rows`` with :func:`materialize` and compute global aggregates in the same pass.

    The ``aggregates`` must be numeric or boolean. They are computed by the tasks that write the checkpoint,
    and each task is counted once even if it is retried.
    """
    # An ``Observation`` would make the session unserializable, along with any MLlib models that reference it.
    observed = rows.observe(
        "totals",
        *(aggregate.alias(f"total_{i}") for i, aggregate in enumerate(aggregates)),
    )
    checkpointed = materialize(observed)
    metrics = observed._jdf.queryExecution().observedMetrics().apply("totals")
    return checkpointed, [metrics.get(i) for i in range(len(aggregates))]


def collect_bounded(rows: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a DataFrame that is expected to be small, raising instead of truncating if it exceeds ``limit``."""
    collected = rows.limit(limit + 1).collect()
    if len(collected) > limit:
        raise ValueError(f"more than {limit:,} {description}")
    return collected


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow so that no Python workers are needed."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent Spark actions concurrently, so that short stages do not leave cores idle."""
    with ThreadPoolExecutor(CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
