"""Spark session setup, shared scratch storage, and helpers for checkpointing, partitioning and concurrency."""

import atexit
import pickle
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import Broadcast, cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from shelfrank.sources import filesystem

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Clean up checkpoints once no DataFrame references them. Long-running streams depend on this.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Iterations and micro-batches repeat the same plans, so cache the generated code and skip call-site capture.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Stored tables mostly contain IDs, which compress poorly with Spark's default codec.
PARQUET_CODEC = "zstd"

_MAX_CONCURRENT_ACTIONS = 8
_folder_lock = threading.Lock()


def build_session(app_name: str = "shelfrank") -> SparkSession:
    """Build a session with the recommended settings. Master, memory and partition counts are left to spark-submit."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=RECOMMENDED_SETTINGS)
        .getOrCreate()
    )


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave the setting out; it then gets a temporary folder that lasts as long as the process.
    """
    sc = spark.sparkContext
    with _folder_lock:
        if sc.getCheckpointDir() is None:
            checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
            if checkpoint_dir is None:
                if not sc.master.startswith("local"):
                    raise RuntimeError(
                        "Set spark.checkpoint.dir to a folder that all executors share"
                    )
                checkpoint_dir = tempfile.mkdtemp(prefix="shelfrank-")
                atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
            sc.setCheckpointDir(checkpoint_dir)
        return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{name}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once and truncate the lineage with a reliable checkpoint that survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def spill(rows: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but write Parquet so large tables benefit from compression and column pruning.

    The output directory is deleted when the application exits.
    """
    spark = rows.sparkSession
    path = scratch_path(spark, "spill")
    rows.write.parquet(path, compression=PARQUET_CODEC)
    filesystem.remove_at_exit(spark, path)
    return spark.read.schema(rows.schema).parquet(path)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_small_scan(rows: DataFrame) -> DataFrame:
    """Repartition a small scan across all cores before parsing, since it may consist of a single row group.

    Inputs with more partitions than cores are not shuffled.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(parallelism)
        if rows.rdd.getNumPartitions() <= parallelism
        else rows
    )


def broadcast_with_code(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a bounded-size object with its class definition, so executors do not need the class installed."""

    class CloudpickleWrapper:
        def __reduce__(self) -> tuple:
            return pickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, so one job can start while another finishes its last tasks.

    Results are returned in submission order. If an action fails, its exception is raised after all actions finish.
    """
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
