"""Five-stage pipeline that builds a clean, mixed and sharded training corpus from raw documents.

Each stage reads the previous stage's output. All but the last preserve the ``documents`` schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyward.llm import decontamination, jaccard_join, mixing, quality, sharding
from tallyward.llm.corpus import read_corpus
from tallyward.llm.frames import count_words
from tallyward.llm.jobs import SHARDS
from tallyward.session import new_scratch_path
from tallyward.sources.tables import escape_glob


def filter_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents rejected by the base rules or a tree model fitted on the labelled ``docs``."""
    model = quality.fit_quality_model(docs, read_corpus(spark, data_dir, "labels"))
    return quality.filter_by_quality(docs, model)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest id in each group."""
    return jaccard_join.drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table."""
    return decontamination.drop_contaminated(
        docs, read_corpus(spark, data_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Resample to source weights 1, 2, 3, 1, ..., emitting each row 0-3 times with the same id."""
    return mixing.mix_sources(docs, mixing.cyclic_weights(docs), count_words("text"))


def shard(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Assign every row, including duplicates, a ``shard`` and a unique ``slot`` within it."""
    return sharding.assign_shards(docs, SHARDS)


STAGES = [
    ("quality_rules", filter_quality),
    ("jaccard_join", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("source_mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet for the next stage.

    ``output_dir`` must be new, and defaults to a new directory under ``spark.checkpoint.dir``. The
    first stage drops null and empty texts, and the second drops rows with a null or duplicate id.
    Extra columns are passed through, and an empty input produces an empty result.
    """
    base_dir = output_dir or new_scratch_path(spark, "corpus")
    docs = read_corpus(spark, data_dir)
    for stage_number, (name, stage) in enumerate(STAGES, 1):
        path = f"{base_dir}/{stage_number}_{name}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(escape_glob(path))
    return docs
