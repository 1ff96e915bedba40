"""Shared streaming helpers for reading sources and running queries over all available input.

Every job writes micro-batch N as version N of a stored table. Spark replays an unfinished batch
with the same ID and input, so a restart neither loses nor duplicates rows. No job sets a watermark:
entries can arrive arbitrarily late, and none may be dropped.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tallyward.conventions import LEDGERS
from tallyward.session import SHUFFLE_PARTITIONS, get_shuffle_partitions
from tallyward.sources.outputs import JobOutput
from tallyward.sources.tables import stream_table

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def stream_ledgers(
    spark: SparkSession,
    data_dir: str,
    files_per_batch: int | None,
    ledgers: tuple[str, ...] = LEDGERS,
) -> dict[str, DataFrame]:
    """Return the given ledgers as streaming DataFrames, keyed by name."""
    return {
        name: stream_table(spark, data_dir, f"{name}_ledger", files_per_batch)
        for name in ledgers
    }


@contextmanager
def _state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily set defaults for a query to inherit at startup, unless already configured.

    State never expires here, so it is kept in RocksDB rather than on the executors' heaps.
    """
    defaults = {
        _STATE_STORE_PROVIDER_KEY: _ROCKSDB_PROVIDER,
        SHUFFLE_PARTITIONS: get_shuffle_partitions(spark),
    }
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def run_available_now(
    stream: DataFrame, output: JobOutput, apply_batch: Callable[[DataFrame, int], None]
) -> None:
    """Process all input that has arrived since the output folder's last checkpoint, then stop."""
    writer = (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", f"{output.output_dir}/progress")
        .foreachBatch(apply_batch)
        .trigger(availableNow=True)
    )
    with _state_store_defaults(stream.sparkSession):
        query = writer.start()
    query.awaitTermination()
