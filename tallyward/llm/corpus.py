"""Read corpus tables and draw size-limited samples for model training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyward.sources.tables import read_table


def read_corpus(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``benchmark`` table with its stored schema."""
    return read_table(spark, data_dir, table_name, as_stored=True)


def sample_training_rows(df: DataFrame, max_rows: int, seed: int) -> DataFrame:
    """Sample up to ``max_rows`` rows, taking those with the lowest ``doc_id`` hashes.

    A plain top-k would send ``max_rows`` rows from every task to a single node. To avoid that,
    first filter to the hash range expected to contain the sample, plus a safety margin.
    """
    sample_hash = F.pmod(F.xxhash64(F.lit(seed), F.lit("sample"), "doc_id"), 2**53)
    fraction = (1.2 * max_rows + 100) / max(df.count(), 1)
    return (
        df.filter(sample_hash < fraction * 2**53)
        .orderBy(sample_hash, *df.columns)
        .limit(max_rows)
    )
