"""Spark session setup and helpers for checkpointing intermediate results to shared storage."""

from __future__ import annotations

import sys
import tempfile
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing each column operation's Python call site makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A full run or a micro-batch generates more classes than the 100 that Spark caches by default.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # No job adds JARs to its session, and a per-session class loader slows down every compilation.
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(
    app_name: str = "tallyward",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session. Leave ``master`` unset under ``spark-submit``, which supplies it."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()


def register_module_by_value(module_name: str) -> None:
    """Register a module to be pickled by value, so executors don't need it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint directory, setting it on the SparkContext if needed.

    Uses ``spark.checkpoint.dir``, then the context's existing directory. If neither is set, local
    mode falls back to a temporary directory and any other mode raises ``RuntimeError``.
    """
    sc = spark.sparkContext
    current_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None) or current_dir
    if checkpoint_dir is None:
        if not _is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tallyward-")
    if current_dir is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to shared storage, so it is computed once and survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize_partitioned(df: DataFrame, partition_col: str) -> DataFrame:
    """Materialize ``df`` as partitioned Parquet, so downstream reads can prune partitions."""
    path = new_scratch_path(df.sparkSession, f"by-{partition_col}")
    df.write.partitionBy(partition_col).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count, defaulting to the number of cores in local mode."""
    if spark.conf.get(SHUFFLE_PARTITIONS, None) is None and _is_local(spark):
        return spark.sparkContext.defaultParallelism
    return int(spark.conf.get(SHUFFLE_PARTITIONS))


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few driver-side rows, such as fitted parameters or totals."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently, so short ones don't leave the cluster idle."""
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
