"""Exact Jaccard self-join on word shingles, using adaptive multi-match prefix filtering.

1. Group documents with identical shingle sets and pick one representative per group.
2. Count shingle frequencies across representatives. Texts are partitioned into size-bounded
   *shards*. Each shard sends every distinct shingle once, as a four-byte key, to a counting
   *bucket*, which returns the totals above one. With this pre-aggregation, even a passage in a
   third of all texts does not create a hot key.
3. Prune sets whose prefix would contain only unique shingles, as they cannot have a link. This
   removes most of a corpus. Choose a prefix length for each of the rest (see ``adaptive_prefix``).
4. Group sets by their most frequent prefix shingle into size-bounded *cells*. Two cells form a
   candidate pair if their prefixes share enough shingles. One task then counts prefix matches
   between their sets and verifies the candidates. Document pairs are never materialized as rows:
   a cell pair returns each set's link count and one edge that preserves the connected components.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyward.functions.sql_text import to_aliased_columns, derive
from tallyward.llm.adaptive_prefix import (
    TokenSetBlock,
    choose_prefix_overlap,
    min_overlap,
    compute_link_matrix,
    min_reachable_ids,
)
from tallyward.llm.frames import pack_columns, unpack_columns, exclude_doc_ids
from tallyward.llm.words import (
    counts_to_offsets,
    distinct_per_text,
    mix64,
    shingle_hashes,
    text_slices,
    word_hashes,
)
from tallyward.operators.components import connected_components
from tallyward.operators.joins import lookup_join, repartition_for_compute
from tallyward.operators.ordering import top_n_per_group
from tallyward.session import materialize, register_module_by_value

SHARD_BYTES = 3_000_000
BUCKET_SHINGLES = 750_000
CELL_SETS = 400
CELL_SHINGLES = 150_000

register_module_by_value(__name__)


def _iter_shingle_sets(
    texts: pa.Array | pa.ChunkedArray, shingle_words: int
) -> Iterator[tuple]:
    for data, offsets in text_slices(texts):
        lowercased = np.frombuffer(data.tobytes().lower(), np.uint8)
        yield distinct_per_text(
            *shingle_hashes(*word_hashes(lowercased, offsets), shingle_words)
        )


def shingle_sets(
    texts: pa.Array | pa.ChunkedArray, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated shingle sets of the ASCII-lower-cased texts, and each set's size."""
    return tuple(map(np.concatenate, zip(*_iter_shingle_sets(texts, shingle_words))))


def _set_digests(tokens: np.ndarray, sizes: np.ndarray) -> list[np.ndarray]:
    """Return each set's size and two checksums of its tokens, which together identify the set."""
    prefix_sums = (
        counts_to_offsets(values.view(np.int64)) for values in (tokens, mix64(tokens))
    )
    return [sizes, *(np.diff(sums[counts_to_offsets(sizes)]) for sums in prefix_sums)]


def _to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def _unpack_blobs(blobs: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated 32-bit values of all blobs, and the number of values per blob."""
    counts = pc.binary_length(blobs).to_numpy() // 4
    return np.frombuffer(b"".join(blobs.to_pylist()), "<u4").astype(np.uint64), counts


def _pack_messages(
    receivers: np.ndarray, keys: np.ndarray, counts: np.ndarray, sender: int
) -> pa.Table:
    """Pack keys and counts into blobs, one row per receiver. ``receivers`` must be sorted."""
    group_starts = np.flatnonzero(np.diff(receivers.astype(np.int64), prepend=-1))
    spans = list(pairwise([*group_starts.tolist(), len(receivers)]))

    def pack_blobs(values: np.ndarray) -> pa.Array:
        values_u32 = values.astype("<u4")
        return pa.array(
            [values_u32[start:end].tobytes() for start, end in spans], pa.binary()
        )

    return pa.table(
        {
            "receiver": receivers[group_starts].astype(np.int64),
            "sender": np.full(len(group_starts), sender, np.int64),
            "keys": pack_blobs(keys),
            "counts": pack_blobs(np.minimum(counts, 2**32 - 1)),
        }
    )


_MESSAGE_SCHEMA = "receiver bigint, sender bigint, keys binary, counts binary"
_PROFILE_SCHEMA = (
    "doc_id bigint, size bigint, matches bigint, prefix bigint, tokens array<bigint>"
)
_EDGE_SCHEMA = "node bigint, neighbour bigint, links bigint"
_SHIFT_32 = np.uint64(32)


@dataclass(frozen=True)
class _JaccardJoinTasks:
    """Executor-side steps of the join and their shared configuration."""

    shingle_words: int
    percent: int
    most_matches: int
    buckets: int

    def _addresses(self, tokens: np.ndarray) -> np.ndarray:
        """Pack the bucket (high bits) and key (low bits). Collisions only inflate frequencies."""
        buckets = ((tokens >> _SHIFT_32) * np.uint64(self.buckets)) >> _SHIFT_32
        return (buckets << _SHIFT_32) | (tokens & np.uint64(2**32 - 1))

    def count_in_shard(self, shard: pa.Table) -> pa.Table:
        tokens, _ = shingle_sets(shard["text"], self.shingle_words)
        addresses, counts = np.unique(self._addresses(tokens), return_counts=True)
        return _pack_messages(
            addresses >> _SHIFT_32, addresses, counts, shard["shard"][0].as_py()
        )

    def count_in_bucket(self, messages: pa.Table) -> pa.Table:
        messages = messages.sort_by("sender")
        (keys, sizes), (counts, _) = _unpack_blobs(messages["keys"]), _unpack_blobs(
            messages["counts"]
        )
        sorted_entries = np.sort(
            (keys << _SHIFT_32) | np.arange(len(keys), dtype=np.uint64)
        )
        order = sorted_entries.astype(np.uint32)
        group_starts = np.flatnonzero(
            np.diff((sorted_entries >> _SHIFT_32).astype(np.int64), prepend=-1)
        )
        totals = np.empty_like(counts)
        totals[order] = np.repeat(
            np.add.reduceat(counts[order], group_starts),
            np.diff(group_starts, append=len(keys)),
        )
        shard_ids = np.repeat(messages["sender"].to_numpy(), sizes)
        is_shared = totals > 1
        bucket = messages["receiver"][0].as_py()
        return _pack_messages(
            shard_ids[is_shared], keys[is_shared], totals[is_shared], bucket
        )

    def _frequencies(self, tokens: np.ndarray, replies: pa.Table) -> np.ndarray:
        replies = replies.sort_by("sender")
        (keys, sizes), (totals, _) = _unpack_blobs(replies["keys"]), _unpack_blobs(
            replies["counts"]
        )
        shared_addresses = (
            np.repeat(replies["sender"].to_numpy(), sizes).astype(np.uint64)
            << _SHIFT_32
        ) | keys
        # Prefilter with a bitmap of the keys' low bits, so most shingles skip the binary search.
        bitmap = np.zeros(1 << 22, bool)
        low_mask = np.uint64((1 << 22) - 1)
        bitmap[keys & low_mask] = True
        candidate_idx = np.flatnonzero(bitmap[tokens & low_mask])
        addresses = self._addresses(tokens[candidate_idx])
        pos = np.minimum(
            np.searchsorted(shared_addresses, addresses), len(shared_addresses) - 1
        )
        frequencies = np.ones(len(tokens), np.int64)
        frequencies[candidate_idx] = np.where(
            shared_addresses[pos] == addresses, totals[pos], 1
        )
        return frequencies

    def profile(self, shard: pa.Table, replies: pa.Table) -> pa.Table:
        """Return the candidate sets with their prefix lengths and shared shingles, rarest first."""
        tokens, sizes = shingle_sets(shard["text"], self.shingle_words)
        frequencies = self._frequencies(tokens, replies)
        is_shared = frequencies > 1
        counts = np.diff(counts_to_offsets(is_shared)[counts_to_offsets(sizes)])
        is_candidate = counts >= np.maximum(min_overlap(sizes, self.percent), 1)
        is_shared &= np.repeat(is_candidate, sizes)
        tokens = tokens[is_shared]
        frequencies = frequencies[is_shared]
        sizes = sizes[is_candidate]
        counts = counts[is_candidate]

        matches = np.zeros_like(sizes)
        offsets = counts_to_offsets(counts)
        for row, (start, end) in enumerate(pairwise(offsets.tolist())):
            order = start + np.argsort(frequencies[start:end], kind="stable")
            tokens[start:end] = tokens[order]
            matches[row] = choose_prefix_overlap(
                frequencies[order], sizes[row], self.percent, self.most_matches
            )
        return pa.table(
            {
                "doc_id": shard["doc_id"].to_numpy()[is_candidate],
                "size": sizes,
                "matches": matches,
                "prefix": counts - min_overlap(sizes, self.percent) + matches,
                "tokens": _to_list_array(tokens.view(np.int64), offsets),
            }
        )

    def _meet(self, left: pa.StructArray, right: pa.StructArray) -> np.ndarray:
        """Compare two cells and return (id, minimum reachable id, link count) per linked set."""
        (left_ids, left_copies, left_block), (right_ids, right_copies, right_block) = (
            map(_to_token_set_block, (left, right))
        )
        adjacency = compute_link_matrix(
            left_block, right_block, self.percent
        ) & np.not_equal.outer(left_ids, right_ids)
        left_min_ids, right_min_ids = min_reachable_ids(adjacency, left_ids, right_ids)
        rows = np.column_stack([left_ids, left_min_ids, adjacency @ right_copies])
        if left_ids.min() != right_ids.min():
            rows = np.vstack(
                [
                    rows,
                    np.column_stack(
                        [right_ids, right_min_ids, left_copies @ adjacency]
                    ),
                ]
            )
        return rows[rows[:, 2] > 0]

    def verify(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if rows := [
                self._meet(left.values, right.values)
                for left, right in zip(*batch.columns)
            ]:
                yield pa.record_batch(
                    list(np.vstack(rows).T.copy()), ["node", "neighbour", "links"]
                )


def _to_token_set_block(
    members: pa.StructArray,
) -> tuple[np.ndarray, np.ndarray, TokenSetBlock]:
    *numeric_cols, tokens = members.flatten()
    ids, copies, sizes, prefixes = (column.to_numpy() for column in numeric_cols)
    counts = np.diff(tokens.offsets.to_numpy())
    return (
        ids,
        copies,
        TokenSetBlock(sizes, counts, prefixes, tokens.flatten().to_numpy()),
    )


def _versioned_texts(docs: DataFrame) -> DataFrame:
    """Drop null ids and add a text hash, ``version``, to distinguish rows that share an id."""
    valid_docs = docs.filter("doc_id IS NOT NULL")
    return valid_docs.selectExpr(
        "bigint(doc_id) AS doc_id", "xxhash64(text) AS version", "text"
    )


def _group_identical_sets(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Map each id to the minimum id (``node``) and size (``copies``) of its identical-set group."""

    @F.arrow_udf("n_shingles bigint, digest bigint, check bigint")
    def compute_digests(column: pa.Array) -> pa.Array:
        fields = np.hstack(
            [_set_digests(*sets) for sets in _iter_shingle_sets(column, shingle_words)]
        )
        return pa.StructArray.from_arrays(
            list(fields), ["n_shingles", "digest", "check"]
        )

    digests = texts.select("*", compute_digests("text").alias("set")).selectExpr(
        "doc_id", "version", "set.*", "nvl(octet_length(text), 0) AS bytes"
    )
    digest_cols = ["n_shingles", "digest", "check"]
    digest_aggs = {name: f"min_by({name}, version)" for name in digest_cols}
    sets = digests.groupBy("doc_id").agg(
        *to_aliased_columns(digest_aggs, bytes="sum(bytes)", rows="count(*)")
    )
    sets = materialize(sets)
    duplicate_sets = (
        sets.filter("n_shingles > 0")
        .groupBy(*digest_cols)
        .agg(*to_aliased_columns(node="min(doc_id)", copies="count(*)"))
        .filter("copies > 1")
    )
    members = lookup_join(sets, duplicate_sets, digest_cols, ["doc_id"]).drop(
        "digest", "check"
    )
    return materialize(
        derive(members, node="nvl(node, doc_id)", copies="nvl(copies, 1)")
    )


def _build_profiles(
    texts: DataFrame, members: DataFrame, tasks: _JaccardJoinTasks, num_shards: int
) -> DataFrame:
    # Null-version tombstones sort first and mask duplicate texts, avoiding a join that shuffles them.
    tombstones = members.filter("doc_id <> node").selectExpr(
        "doc_id", "bigint(NULL)", "string(NULL)"
    )
    sharded = derive(
        texts.union(tombstones), shard=f"pmod(xxhash64(doc_id), {num_shards})"
    )
    deduped = top_n_per_group(
        repartition_for_compute(sharded, ["shard"]),
        ["shard", "doc_id"],
        "version NULLS FIRST",
    )
    replies = (
        deduped.groupBy("shard")
        .applyInArrow(lambda shard: tasks.count_in_shard(shard), _MESSAGE_SCHEMA)
        .groupBy("receiver")
        .applyInArrow(lambda messages: tasks.count_in_bucket(messages), _MESSAGE_SCHEMA)
    )
    replies_by_shard = repartition_for_compute(replies, ["receiver"]).groupBy(
        "receiver"
    )
    cogrouped = deduped.groupBy("shard").cogroup(replies_by_shard)
    return cogrouped.applyInArrow(
        lambda shard, shard_replies: tasks.profile(shard, shard_replies),
        _PROFILE_SCHEMA,
    )


def _assign_cells(profiles: DataFrame) -> DataFrame:
    """Assign a ``cell`` to every set that shares a prefix shingle with another set."""
    postings = profiles.selectExpr(
        "doc_id", "size(tokens) AS weight", "explode(slice(tokens, 1, prefix)) AS token"
    )
    token_counts = postings.groupBy("token").count().filter("count > 1")
    # Bin frequencies on a log scale, so near-duplicates choose the same blocking key.
    rank = "shiftleft(bigint(length(bin(count))), 56) | shiftrightunsigned(token, 8)"
    blocking_keys = materialize(
        lookup_join(postings, token_counts, ["token"], ["doc_id"], "inner")
        .groupBy("doc_id", "weight")
        .agg(*to_aliased_columns(home=f"max({rank})"))
    )
    salt_counts = blocking_keys.groupBy("home").agg(
        *to_aliased_columns(
            parts=f"ceil(greatest(count(*) / {CELL_SETS}, sum(weight) / {CELL_SHINGLES}))"
        )
    )
    with_salt_counts = lookup_join(
        blocking_keys, salt_counts.filter("parts > 1"), ["home"], ["doc_id"]
    )
    salt = "pmod(xxhash64(home, doc_id), nvl(parts, 1))"
    return with_salt_counts.selectExpr("doc_id", f"xxhash64(home, {salt}) AS cell")


def _candidate_cell_pairs(cells: DataFrame) -> DataFrame:
    """Return the members of each cell pair with enough prefix overlap for at least one set."""
    prefixes = (
        "array_distinct(flatten(transform(members, m -> slice(m.tokens, 1, m.prefix))))"
    )
    postings = cells.selectExpr("cell", "matches", f"explode({prefixes}) AS token")
    other_postings = postings.toDF("other", "other_matches", "token")
    cell_pairs = (
        lookup_join(postings, other_postings, ["token"], ["cell"], "inner")
        .filter("cell < other")
        .groupBy(
            "cell",
            "other",
            *to_aliased_columns(required="least(matches, other_matches)"),
        )
        .count()
        .filter("count >= required")
    )
    cross_pairs = cell_pairs.join(
        cells.selectExpr("cell", "members AS one"), "cell"
    ).join(cells.selectExpr("cell AS other", "members"), "other")
    self_pairs = cells.filter("size(members) > 1").selectExpr(
        "members AS one", "members"
    )
    return cross_pairs.select("one", "members").union(self_pairs)


def _links(
    texts: DataFrame, members: DataFrame, tasks: _JaccardJoinTasks, num_shards: int
) -> DataFrame:
    """Return edges from ``node`` to a ``neighbour`` in its component, with partial link counts."""
    profiles = materialize(_build_profiles(texts, members, tasks, num_shards))
    assignments = _assign_cells(profiles).join(
        members.select("doc_id", "copies"), "doc_id"
    )
    cell_aggs = to_aliased_columns(
        matches="min(matches)",
        members="collect_list(struct(doc_id, copies, size, prefix, tokens))",
    )
    cells = (
        repartition_for_compute(profiles.join(assignments, "doc_id"), ["cell"])
        .groupBy("cell")
        .agg(*cell_aggs)
    )
    cell_pairs = _candidate_cell_pairs(materialize(cells))
    return materialize(cell_pairs.mapInArrow(tasks.verify, _EDGE_SCHEMA))


def _compute_components(
    docs: DataFrame,
    threshold_pct: int = 75,
    shingle_words: int = 5,
    most_matches: int = 8,
) -> DataFrame:
    if not 0 < threshold_pct <= 100 or shingle_words < 1 or most_matches < 1:
        raise ValueError(
            "The join needs a percentage above 0, a word per shingle and a match."
        )
    texts = _versioned_texts(docs)
    members = _group_identical_sets(texts, shingle_words)
    total_bytes, total_shingles = members.selectExpr(
        "nvl(sum(bytes), 0)", "nvl(sum(if(doc_id = node, n_shingles, 0)), 0)"
    ).first()
    tasks = _JaccardJoinTasks(
        shingle_words,
        threshold_pct,
        most_matches,
        total_shingles // BUCKET_SHINGLES + 1,
    )
    links = _links(texts, members, tasks, total_bytes // SHARD_BYTES + 1)

    edges = links.selectExpr("0 AS graph", "node", "neighbour")
    degrees = links.groupBy("node").agg(*to_aliased_columns(links="sum(links)"))
    components = materialize(
        connected_components(edges, ["graph"]).join(degrees, "node")
    )
    min_ids = components.groupBy("component").agg(
        *to_aliased_columns(lowest="min(node)")
    )
    labelled_nodes = lookup_join(components, min_ids, ["component"], ["node"])
    return lookup_join(members, labelled_nodes, ["node"], ["doc_id"]).selectExpr(
        "doc_id",
        "n_shingles",
        "nvl(lowest, node) AS component_id",
        "nvl(links, 0) + copies - 1 AS n_links",
        "rows",
    )


def jaccard_components(
    docs: DataFrame,
    threshold_pct: int = 75,
    shingle_words: int = 5,
    most_matches: int = 8,
) -> DataFrame:
    """Return one row per integer ``doc_id``, with ``n_shingles``, ``component_id`` and ``n_links``.

    A document's set holds its distinct ASCII-lower-cased shingles of ``shingle_words`` words; a
    shorter document is a single shingle. Two documents are linked if the Jaccard similarity of
    their sets is at least ``threshold_pct`` percent, inclusive. ``component_id`` is the minimum id
    in the connected component. No link is missed, however many a document has. ``most_matches``
    caps prefix growth and affects only performance.

    Texts that are null or have no words have an empty set and no links. Rows with a null id are
    dropped. Rows that share an id count as one document, using the text with the lowest hash. Empty
    input gives an empty result. Columns other than ``doc_id`` and ``text`` are ignored.
    """
    return _compute_components(docs, threshold_pct, shingle_words, most_matches).drop(
        "rows"
    )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Keep only the row with the minimum id, unchanged, in each of the ``jaccard_components``."""
    duplicates = materialize(
        _compute_components(docs, **options).filter(
            "doc_id <> component_id OR rows > 1"
        )
    )
    retained_docs = exclude_doc_ids(docs.filter("doc_id IS NOT NULL"), duplicates)
    repeated_ids = duplicates.filter("doc_id = component_id").select("doc_id")
    if repeated_ids.isEmpty():
        return retained_docs
    repeated_rows = pack_columns(docs, doc_id="doc_id", version="xxhash64(text)").join(
        repeated_ids, "doc_id"
    )
    return retained_docs.union(
        unpack_columns(top_n_per_group(repeated_rows, ["doc_id"], "version"), {})
    )
