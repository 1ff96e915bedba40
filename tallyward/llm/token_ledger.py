"""Incrementally maintained token totals by source, language and tokenizer version.

Each batch of inserts, updates and deletes is converted to signed deltas that retract a document's
previous counts and add its new ones. The deltas are added to the previous totals, so unchanged
documents are never retokenized or reaggregated. A batch's deltas and the new totals are written to
one directory, committed by a single marker file. The directory name is derived from the batch id,
which makes commits idempotent. A ledger supports only one writer at a time.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyward.functions.sql_text import to_aliased_columns
from tallyward.llm.frames import BROADCAST_IDS, literal_table
from tallyward.llm.tokenizing import Tokenizer, count_tokens
from tallyward.operators.joins import Lookup
from tallyward.session import materialize
from tallyward.sources.files import (
    list_committed_folders,
    mark_complete,
    new_attempt_path,
)
from tallyward.sources.tables import escape_glob

GROUP_KEY = ["source", "lang", "tokenizer"]

_TOTALS_SCHEMA = (
    "source string, lang string, tokenizer string, documents bigint, tokens bigint"
)
_SCHEMAS = {"totals": _TOTALS_SCHEMA, "deltas": f"doc_id bigint, {_TOTALS_SCHEMA}"}


def _aggregate_deltas(signed: DataFrame, keys: Sequence[str]) -> DataFrame:
    sums = to_aliased_columns(documents="sum(documents)", tokens="sum(tokens)")
    return signed.groupBy(*keys).agg(*sums).filter("documents <> 0 OR tokens <> 0")


class TokenLedger:
    """A ledger of token counts stored under ``path``, which need not exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark, self._path = spark, path.rstrip("/")

    def _read(self, table: str, commits: Sequence[tuple[int, str, str]]) -> DataFrame:
        if not commits:
            return literal_table(self._spark, [], _SCHEMAS[table])
        paths = (f"{escape_glob(commit_dir)}/{table}" for *_, commit_dir in commits)
        return self._spark.read.schema(_SCHEMAS[table]).parquet(*paths)

    def totals(self) -> DataFrame:
        """Return ``documents`` and ``tokens`` for each non-empty group as of the latest commit."""
        return self._read(
            "totals", list_committed_folders(self._spark, self._path)[-1:]
        )

    def commit(
        self,
        batch_id: str,
        counts: DataFrame | None = None,
        deleted: DataFrame | None = None,
    ) -> bool:
        """Apply a batch and return True, or return False if ``batch_id`` is already committed.

        ``deleted`` lists the ``doc_id`` values to remove for all tokenizers. After deletes, each
        row of ``counts`` (``doc_id``, the ``GROUP_KEY`` columns and ``tokens``) is upserted by
        document and tokenizer. An update may move a document to another group.

        Null ids and deletes of unknown ids are ignored. Rows are deduplicated per document and
        tokenizer, keeping the highest token count and breaking ties by the greatest source and
        language. Null tokens count as 0, and a null source or language is a valid group. An empty
        batch commits unchanged totals. Other columns are ignored.
        """
        commits = list_committed_folders(self._spark, self._path)
        batch_hash = hashlib.sha256(batch_id.encode()).hexdigest()[:32]
        if any(batch_hash == committed_hash for _, committed_hash, _ in commits):
            return False

        commit_dir = new_attempt_path(self._path, len(commits), batch_hash)
        self._deltas(commits, counts, deleted).write.parquet(f"{commit_dir}/deltas")
        deltas = self._read("deltas", [(len(commits), batch_hash, commit_dir)]).drop(
            "doc_id"
        )
        totals = _aggregate_deltas(
            self._read("totals", commits[-1:]).union(deltas), GROUP_KEY
        )
        totals.write.parquet(f"{commit_dir}/totals")
        mark_complete(self._spark, commit_dir)
        return True

    def _deltas(
        self,
        commits: Sequence[tuple],
        counts: DataFrame | None,
        deleted: DataFrame | None,
    ) -> DataFrame:
        empty_deltas = self._read("deltas", [])
        fields_sql = "nvl(bigint(tokens), 0) AS tokens, string(source) AS source, string(lang) AS lang"
        upserts = (
            (empty_deltas if counts is None else counts)
            .filter("doc_id IS NOT NULL")
            .groupBy(*to_aliased_columns(doc_id="bigint(doc_id)"), "tokenizer")
            .agg(*to_aliased_columns(new=f"max(struct({fields_sql}))"))
            .selectExpr(
                "doc_id",
                "new.source",
                "new.lang",
                "tokenizer",
                "1L documents",
                "new.tokens",
            )
        )
        if not commits:
            return upserts

        upserts = materialize(upserts)
        deleted = empty_deltas if deleted is None else deleted
        affected_docs = (
            upserts.selectExpr(
                "doc_id", "xxhash64(tokenizer) AS recounted", "false AS gone"
            )
            .union(deleted.selectExpr("bigint(doc_id)", "NULL", "true"))
            .groupBy("doc_id")
            .agg(
                *to_aliased_columns(
                    recounted="collect_set(recounted)", gone="bool_or(gone)"
                )
            )
        )
        retractions = (
            Lookup(affected_docs, ["doc_id"], BROADCAST_IDS // 8)
            .join(self._read("deltas", commits), ["tokenizer"], "inner")
            .filter("gone OR array_contains(recounted, xxhash64(tokenizer))")
            .selectExpr("doc_id", *GROUP_KEY, "-documents", "-tokens")
        )
        return _aggregate_deltas(upserts.union(retractions), ["doc_id", *GROUP_KEY])

    def commit_documents(
        self,
        batch_id: str,
        docs: DataFrame,
        tokenizers: Sequence[Tokenizer],
        deleted: DataFrame | None = None,
    ) -> bool:
        """Tokenize and ``commit`` new and updated documents. Replayed batches skip tokenization."""
        counts = count_tokens(
            docs.select("doc_id", "source", "lang", "text"), tokenizers
        )
        return self.commit(batch_id, counts, deleted)
