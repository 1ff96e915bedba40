"""Corpus jobs. Each applies one operator to the full ``documents`` table in a data directory."""

from __future__ import annotations

from collections.abc import Sequence
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from tallyward.functions.sql_text import to_aliased_columns, strings
from tallyward.llm import (
    decontamination,
    jaccard_join,
    licences,
    line_dedup,
    mixing,
    personal_data,
    quality,
    secrets,
    sharding,
)
from tallyward.llm.corpus import read_corpus
from tallyward.llm.frames import format_spans, count_words
from tallyward.llm.token_ledger import TokenLedger
from tallyward.llm.tokenizing import Tokenizer
from tallyward.operators.joins import join_null_safe
from tallyward.session import new_scratch_path, materialize
from tallyward.sources.tables import escape_glob

SHARDS = 24
TOKENIZERS = ("byte_bpe_50k", "byte_bpe_multi_50k")

NEAR_DUPLICATE_GROUPS_SQL = (
    resources.files(__package__) / "sql" / "near_duplicate_groups.sql"
).read_text(encoding="utf-8")


def _summarize_spans(findings: DataFrame, base: str, kinds: Sequence[str]) -> DataFrame:
    """Summarize each document's ``spans`` without their text. ``base`` selects rule-based spans."""
    base_spans = f"filter(spans, s -> {base})"
    return findings.selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter({base_spans}, s -> s.kind = '{k}'))) AS n_{k}"
            for k in kinds
        ),
        f"sha2({format_spans(base_spans)}, 256) AS base_sha256",
        f"{format_spans('spans')} AS spans",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics and score documents with base rules and trees fit on ``labels``."""
    docs = read_corpus(spark, data_dir).select("doc_id", "text")
    model = quality.fit_quality_model(docs, read_corpus(spark, data_dir, "labels"))
    return quality.score_quality(docs, model).drop("text")


def personal_data_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the personal data (PII) spans in each document, without the matched text."""
    docs = read_corpus(spark, data_dir)
    findings = personal_data.find_personal_data(docs, personal_data.fit_tagger(docs))
    return _summarize_spans(findings, "s.base", personal_data.BASE_KINDS)


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the documents that contain a benchmark item, with the matching passage."""
    benchmark = read_corpus(spark, data_dir, "benchmark")
    return decontamination.find_contamination(read_corpus(spark, data_dir), benchmark)


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each document's licence family and report the paragraphs that state it."""
    docs = read_corpus(spark, data_dir)
    return licences.scan_licences(docs, licences.fit_licence_model(docs))


def token_totals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Commit a batch of documents to the token ledger in ``output_dir`` and return its totals.

    The input path is used as the batch id, so each directory is counted only once.
    """
    tokenizers = [Tokenizer.load(name, tokenizer_dir) for name in TOKENIZERS]
    ledger = TokenLedger(spark, output_dir or new_scratch_path(spark, "tokens"))
    ledger.commit_documents(
        data_dir.rstrip("/"), read_corpus(spark, data_dir), tokenizers
    )
    return ledger.totals()


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents linked by a Jaccard similarity of at least 0.75 on five-word shingles."""
    return jaccard_join.jaccard_components(read_corpus(spark, data_dir))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the credential spans in each document, without the matched text."""
    docs = read_corpus(spark, data_dir)
    spans = to_aliased_columns(
        spans="sort_array(collect_list(struct(start, rule, kind, `end`)))"
    )
    findings = secrets.find_secrets(docs).groupBy("doc_id").agg(*spans)
    all_docs = join_null_safe(docs.select("doc_id"), findings, ["doc_id"])
    kinds = [rule.kind for rule in secrets.BASE_RULES]
    return _summarize_spans(
        all_docs.selectExpr("doc_id", "nvl(spans, array()) AS spans"),
        f"s.kind IN ({strings(*kinds)})",
        kinds,
    )


def redacted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document with its credentials and personal data replaced by placeholders."""
    docs = read_corpus(spark, data_dir)
    tagger = personal_data.fit_tagger(docs)
    return personal_data.redact_personal_data(
        secrets.redact_secrets(docs), tagger
    ).drop("spans")


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to one of 24 shards, and report its stored size and text checksum.

    ``law`` names the balance guarantee, ``rows``: shard row counts differ by at most one. Overflow
    depends on other rows, so ``grown_shard`` cannot be derived from the key alone and is null.
    """
    text_bytes = "binary(nvl(text, ''))"
    records = read_corpus(spark, data_dir).selectExpr(
        "doc_id",
        f"length({text_bytes}) + 8L AS size",
        f"crc32({text_bytes}) AS text_crc32",
    )
    return sharding.assign_shards(records, SHARDS).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "home_shard",
    )


def export_shards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the documents as 24 shards to a new directory and return each file's slot range."""
    path = output_dir or new_scratch_path(spark, "shards")
    sharding.write_shards(
        sharding.assign_shards(read_corpus(spark, data_dir), SHARDS), path
    )
    written = spark.read.schema("slot bigint, shard int, part bigint").parquet(
        escape_glob(path)
    )
    return written.groupBy("shard", "part").agg(
        *to_aliased_columns(first_slot="min(slot)", rows="count(*)")
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each text the long runs of lines that appear earlier in the corpus."""
    return line_dedup.remove_repeated_runs(
        read_corpus(spark, data_dir).select("doc_id", "text")
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-document sample counts that weight the sources 1, 2, 3, 1, ... by word count."""
    word_counts = materialize(
        read_corpus(spark, data_dir).selectExpr(
            "doc_id", "source", "lang", f"{count_words('text')} AS words"
        )
    )
    return mixing.plan_mixture(
        word_counts, mixing.cyclic_weights(word_counts), "words"
    ).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "copies",
        "rate",
    )
