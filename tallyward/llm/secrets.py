"""Detect credentials using a trigram inverted index.

Each rule's regex is compiled to a Boolean trigram query. For every trigram and block of 64 ids, the
index stores a bitmap of the documents that contain it. Intersections and unions are therefore
bitwise operations, and no task has to hold a full posting list. Each regex then runs only on its
candidate documents. Rules without a required trigram fall back to a full scan.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tallyward.functions.sql_text import (
    CUMULATIVE_FRAME,
    to_aliased_columns,
    derive,
    names,
    over,
    strings,
)
from tallyward.llm.frames import indices, redact_spans, pack_columns, unpack_columns
from tallyward.llm.trigram_query import (
    MATCH_ALL,
    AllOf,
    Query,
    build_trigram_query,
    trigrams_of,
)
from tallyward.operators.joins import Lookup, join_null_safe

# Maximum number of candidate blocks to broadcast. Above this, a shuffle join is used.
MAX_BROADCAST_BLOCKS = 250_000

_BLOCK_ID_SQL = "shiftright(nvl(bigint(doc_id), 0), 6)"
_DOC_BITMASK_SQL = "shiftleft(1L, int(nvl(bigint(doc_id), 0) & 63))"


@dataclass(frozen=True)
class Rule:
    """A detection rule whose Java regex must not match the empty string.

    Matches whose capture ``group`` is shorter than ``min_length`` are dropped.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=8,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", min_length=16),
    Rule("hex", r"[0-9a-f]{32,}"),
)

# The published formats of common credentials.
FORMAT_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\r\n]*"),
    Rule("github", r"\bgh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("stripe", r"\b[rs]k_live_[A-Za-z0-9]{16,}"),
    Rule("google", r"\bAIza[A-Za-z0-9_-]{35}"),
    Rule("jwt", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    Rule("bearer", r"(?i)\bauthorization: bearer ([A-Za-z0-9._~+/=-]{16,})", group=1),
    Rule("url_password", r"://[^\s:/@]{1,64}:([^\s:/@]{3,128})@", group=1),
)
RULES = (*BASE_RULES, *FORMAT_RULES)


def build_trigram_index(docs: DataFrame) -> DataFrame:
    """Build a ``postings`` bitmap for each ``trigram`` and ``block``. Persist the result to reuse it.

    A trigram is the hash of three bytes of the lowercased text. If the index is queried without
    being persisted, Spark pushes the trigram filter down and builds only the postings it needs.
    """
    return (
        docs.selectExpr(
            f"{_BLOCK_ID_SQL} AS block",
            f"{_DOC_BITMASK_SQL} AS bit",
            "binary(lower(text)) AS bytes",
        )
        .selectExpr("*", f"explode({indices('(length(bytes) - 2)')}) AS start")
        .groupBy(
            *to_aliased_columns(trigram="hash(substring(bytes, start + 1, 3))"), "block"
        )
        .agg(*to_aliased_columns(postings="bit_or(bit)"))
    )


def _trigram_hash_sql(trigram: str) -> str:
    return f"hash(X'{trigram.encode().hex()}')"


def _bitmap_sql(query: Query) -> str:
    if isinstance(query, str):
        return f"nvl(postings[{_trigram_hash_sql(query)}], 0L)"
    operator = " & " if isinstance(query, AllOf) else " | "
    return f"({operator.join(sorted(map(_bitmap_sql, query.parts)))})"


def find_candidate_blocks(index: DataFrame, queries: Sequence[Query]) -> DataFrame:
    """Return each ``block`` that has a candidate, with one ``candidates`` bitmap per query."""
    trigram_hashes_sql = ", ".join(
        map(_trigram_hash_sql, sorted(set().union(*map(trigrams_of, queries))))
    )
    return (
        index.filter(f"trigram IN ({trigram_hashes_sql})")
        .groupBy("block")
        .agg(
            *to_aliased_columns(
                postings="map_from_entries(collect_list(struct(trigram, postings)))"
            )
        )
        .selectExpr(
            "block", f"array({', '.join(map(_bitmap_sql, queries))}) AS candidates"
        )
        .filter("exists(candidates, bitmap -> bitmap <> 0)")
    )


def _rule_matches_sql(rule: Rule, rule_index: int) -> str:
    """Build SQL that lists a rule's matches in order, each with its length and preceding gap."""
    pattern = strings(rule.pattern)
    zipped_sql = (
        f"arrays_zip(split(text, {pattern}, -1), regexp_extract_all(text, {pattern}, 0), "
        f"regexp_extract_all(text, {pattern}, {rule.group}))"
    )
    match_struct_sql = (
        f"named_struct('rule', {rule_index}, 'turn', turn, 'gap', length(piece['0']), "
        "'length', length(piece['1']), 'group_length', nvl(length(piece['2']), 0))"
    )
    matches_sql = f"filter({zipped_sql}, piece -> piece['1'] IS NOT NULL)"
    return f"transform({matches_sql}, (piece, turn) -> {match_struct_sql})"


def _scan(docs: DataFrame, rules: Sequence[Rule], index: DataFrame | None) -> DataFrame:
    """Return one row per secret. The text hash, ``version``, distinguishes rows that share an id."""
    if not rules:
        raise ValueError("A scan needs at least one rule.")
    queries = {rule: build_trigram_query(rule.pattern) for rule in rules}
    indexed_rules = [rule for rule, query in queries.items() if query != MATCH_ALL]
    texts = docs.selectExpr("doc_id", "text", f"{_BLOCK_ID_SQL} AS block")
    if indexed_rules:
        postings = build_trigram_index(docs) if index is None else index
        candidate_blocks = find_candidate_blocks(
            postings, [queries[rule] for rule in indexed_rules]
        )
        texts = Lookup(candidate_blocks, ["block"], MAX_BROADCAST_BLOCKS).join(
            texts, ["doc_id"]
        )

    def build_guarded_matches_sql(rule_index: int, rule: Rule) -> str:
        is_candidate = (
            f"(candidates[{indexed_rules.index(rule)}] & {_DOC_BITMASK_SQL}) <> 0"
            if rule in indexed_rules
            else "true"
        )
        has_match = f"if({is_candidate}, text RLIKE {strings(rule.pattern)}, false)"
        return f"if({has_match}, {_rule_matches_sql(rule, rule_index)}, array())"

    matches_sql = ", ".join(
        build_guarded_matches_sql(rule_index, rule)
        for rule_index, rule in enumerate(rules)
    )
    doc_key = ["doc_id", "version"]
    matches = (
        derive(texts, version="xxhash64(text)")
        .selectExpr(*doc_key, f"inline(concat({matches_sql}))")
        .repartition(*doc_key)
        .distinct()
    )
    end_sql = f"sum(gap + length) {over([*doc_key, 'rule'], 'turn', CUMULATIVE_FRAME)}"
    kind_sql = f"array({strings(*(rule.kind for rule in rules))})[rule]"
    return (
        derive(matches, end=end_sql)
        .filter(
            f"group_length >= array({', '.join(str(rule.min_length) for rule in rules)})[rule]"
        )
        .selectExpr(
            *doc_key, "rule", f"{kind_sql} AS kind", "`end` - length AS start", "`end`"
        )
    )


def find_secrets(
    docs: DataFrame, rules: Sequence[Rule] = RULES, index: DataFrame | None = None
) -> DataFrame:
    """Return one row per secret: ``doc_id``, ``rule`` index, ``kind``, ``start`` and ``end``.

    Each rule reports its leftmost non-overlapping matches, and spans cover the full match. Offsets
    are zero-based code point positions with an exclusive end. ``index`` is a persisted result of
    ``build_trigram_index`` for the same documents.

    Null texts, empty texts and empty input produce no rows. Rows with null ids are still scanned.
    Duplicate rows are reported once. Columns other than ``doc_id`` and ``text`` are ignored.
    """
    return _scan(docs, rules, index).drop("version")


def redact_secrets(
    docs: DataFrame, rules: Sequence[Rule] = RULES, index: DataFrame | None = None
) -> DataFrame:
    """Replace each secret that ``find_secrets`` reports in ``text`` with ``[kind]``.

    All rows are preserved, including duplicates. Null texts and all other columns are unchanged.
    """
    doc_key = ["doc_id", "version"]
    span_aggs = to_aliased_columns(spans="collect_list(struct(kind, start, `end`))")
    spans_by_doc = _scan(docs, rules, index).groupBy(*doc_key).agg(*span_aggs)
    packed = pack_columns(docs, doc_id="doc_id", version="xxhash64(text)")
    docs_with_spans = join_null_safe(packed, spans_by_doc, doc_key)
    redacted = unpack_columns(
        docs_with_spans, {"text": redact_spans("original.text", "spans")}
    )
    return redacted.select(*map(names, docs.columns))
