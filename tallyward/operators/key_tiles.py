"""Generate candidate pairs in tiles, shuffling each key once per bucket instead of per signature.

Each side of a block is hashed into buckets of about ``LANE_KEYS`` keys, and a *tile* pairs one
bucket from each side. Most blocks are a single tile. Within a tile, pairs are pruned using three
vectorized upper bounds on the number of matching characters: the shorter length, the character
overlap, and the longest common subsequence. No pair with a high similarity ratio is pruned.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyward.functions.similarity import within_edit_distance
from tallyward.functions.sql_text import to_aliased_columns, derive
from tallyward.operators.joins import Lookup, repartition_for_compute
from tallyward.session import register_module_by_value

LANE_KEYS = 50_000

_PAIRS_AT_ONCE = 2_000_000
_PAIRS_PER_BATCH = 50_000

# Characters are encoded by their lowest five bits. A collision only loosens a bound.
_LETTERS = 32
# Binary features mean "contains this letter at least n times", for n up to _REPEATS.
# Only the _TRAITS most frequent features are used.
_REPEATS, _TRAITS = 6, 62
_WORD_BITS = 64

register_module_by_value(__name__)


class _EncodedKeys:
    """A tile's keys encoded as NumPy arrays. Keys are referenced by index."""

    def __init__(self, keys: list[str]) -> None:
        self.lengths = np.fromiter(map(len, keys), np.int64, len(keys))
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.letters = (
            np.frombuffer("".join(keys).encode("utf-32-le"), "<i4") % _LETTERS
        )
        bin_idx = (
            np.repeat(np.arange(len(keys)) * _LETTERS, self.lengths) + self.letters
        )

        counts = np.bincount(bin_idx, minlength=len(keys) * _LETTERS)
        features = (counts[:, None] > np.arange(_REPEATS)).reshape(len(keys), -1)
        self.traits = features.take(np.argsort(-features.sum(axis=0))[:_TRAITS], axis=1)

        positions = (
            np.arange(len(bin_idx)) - np.repeat(self.starts, self.lengths)
        ).astype(np.uint64)
        fits_in_word = positions < _WORD_BITS
        self.places = np.zeros(len(keys) * _LETTERS, np.uint64)
        np.add.at(
            self.places, bin_idx[fits_in_word], np.uint64(1) << positions[fits_in_word]
        )

    def letter_vectors(self, is_bill: np.ndarray, threshold_pct: int) -> np.ndarray:
        """Build a vector per key for the character overlap bound.

        The dot product of a payer vector and a bill vector is positive if the keys may share enough
        characters. Characters not covered by a feature are assumed to be shared.
        """
        bias = (
            100 * (self.lengths - self.traits.sum(axis=1))
            - threshold_pct * self.lengths
        )
        vectors = np.ones((len(bias), _TRAITS + 2), np.float32)
        vectors[:, :_TRAITS] = self.traits
        vectors[is_bill, :_TRAITS] *= 200
        vectors[np.arange(len(bias)), _TRAITS + is_bill] = bias
        return vectors

    def most_matched(self, a: np.ndarray, b: np.ndarray, length_a: int) -> np.ndarray:
        """Compute the longest common subsequence (LCS) length of each pair.

        Uses the bit-vector algorithm of Crochemore et al. Any suffix of key ``b`` that doesn't fit
        in a machine word is assumed to match.
        """
        lcs_lengths = np.maximum(self.lengths[b] - _WORD_BITS, 0)
        state = ~np.zeros(len(a), np.uint64)
        starts = self.starts[a]
        mask_offsets = b * _LETTERS
        for position in range(length_a):
            match_bits = (
                state & self.places[mask_offsets + self.letters[starts + position]]
            )
            sum_bits = state + match_bits
            lcs_lengths += sum_bits < state
            state = sum_bits | (state ^ match_bits)
        return lcs_lengths


def _find_candidate_pairs(
    keys: list[str],
    is_bill: np.ndarray,
    group_ids: np.ndarray,
    threshold_pct: int,
    ascending: bool,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield payer and bill indices for pairs from different groups that pass all three bounds."""
    encoded_keys = _EncodedKeys(keys)
    lengths = encoded_keys.lengths
    vectors = encoded_keys.letter_vectors(is_bill, threshold_pct)
    for length in np.unique(lengths[~is_bill]):
        min_matches = threshold_pct * (length + lengths) // 200 + 1
        payer_idx = np.flatnonzero(~is_bill & (lengths == length))
        bill_idx = np.flatnonzero(
            is_bill & (np.minimum(length, lengths) >= min_matches)
        )
        bill_vectors = vectors[bill_idx]
        chunk_size = _PAIRS_AT_ONCE // (len(bill_idx) + 1) + 1
        for payer_chunk in np.split(
            payer_idx, range(chunk_size, len(payer_idx), chunk_size)
        ):
            bill_offset = np.searchsorted(bill_idx, payer_chunk[0]) if ascending else 0
            flat_idx = np.flatnonzero(
                vectors[payer_chunk] @ bill_vectors[bill_offset:].T > 0
            )
            if len(flat_idx):
                row_idx, col_idx = np.divmod(flat_idx, len(bill_idx) - bill_offset)
                a = payer_chunk[row_idx]
                b = bill_idx[bill_offset + col_idx]
                is_cross_group = group_ids[a] != group_ids[b]
                a, b = a[is_cross_group], b[is_cross_group]
                is_candidate = encoded_keys.most_matched(a, b, length) >= min_matches[b]
                yield a[is_candidate], b[is_candidate]


def _union_sides(payers: DataFrame, bills: DataFrame) -> DataFrame:
    payers = derive(payers, _is_bill="false")
    bills = derive(bills, _is_bill="true")
    return payers.withColumnRenamed("key_a", "_key").unionByName(
        bills.withColumnRenamed("key_b", "_key"), allowMissingColumns=True
    )


def count_block_sizes(
    payers: DataFrame, bills: DataFrame, block_cols: Sequence[str]
) -> DataFrame:
    """Count the rows on each side of each block, as ``_payers`` and ``_bills``."""
    count_aggs = to_aliased_columns(
        _payers="count_if(NOT _is_bill)", _bills="count_if(_is_bill)"
    )
    return _union_sides(payers, bills).groupBy(*block_cols).agg(*count_aggs)


def _replicate_to_tiles(
    rows: DataFrame, sizes: DataFrame, block_cols: Sequence[str]
) -> DataFrame:
    """Hash each key to a bucket and replicate it to one ``_tile`` per bucket of the other side."""
    large_blocks = Lookup(
        sizes.filter(f"greatest(_payers, _bills) > {LANE_KEYS}"), block_cols
    )
    if large_blocks.is_empty:
        return derive(rows, _tile="0")
    payer_buckets, bill_buckets = (
        f"int(greatest(ceil({size_col} / {LANE_KEYS}), 1))"
        for size_col in ("_payers", "_bills")
    )
    tiles_expr = f"""if(
        _is_bill,
        transform(
            sequence(0, {payer_buckets} - 1),
            lane -> lane * {bill_buckets} + pmod(hash(_key), {bill_buckets})),
        transform(
            sequence(0, {bill_buckets} - 1),
            lane -> pmod(hash(_key), {payer_buckets}) * {bill_buckets} + lane))"""
    joined_df = large_blocks.join(rows, ["_key"])
    return joined_df.selectExpr(
        "* EXCEPT (_payers, _bills)", f"explode({tiles_expr}) AS _tile"
    )


def find_candidates_by_tile(
    payers: DataFrame,
    bills: DataFrame,
    sizes: DataFrame,
    block_cols: Sequence[str],
    threshold_pct: int,
    ascending: bool = False,
    group_of: Callable[[str], str] | None = None,
) -> DataFrame:
    """Return each block's ``key_a``/``key_b`` pairs whose similarity may exceed the threshold.

    Each pair appears once. ``sizes`` is the output of ``count_block_sizes``. With ``ascending``, a
    pair may be omitted unless ``key_a`` sorts before ``key_b``. ``group_of`` builds SQL for a key's
    group; pairs within the same group are excluded.
    """
    keys_df = (
        _union_sides(payers, bills).dropna(subset=list(block_cols)).filter("_key <> ''")
    )
    if group_of:
        keys_df = derive(keys_df, _group=group_of("_key"))
    side_by_col = dict.fromkeys(payers.columns, 0) | dict.fromkeys(bills.columns, 1)
    schema = derive(keys_df, key_a="_key", key_b="_key").select(*side_by_col).schema

    def generate_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tile = pa.Table.from_batches(batches).sort_by("_key")
        columns = {name: tile[name].combine_chunks() for name in tile.column_names}
        keys = columns["key_a"] = columns["key_b"] = columns["_key"]
        is_bill = columns["_is_bill"].to_numpy(zero_copy_only=False)
        group_ids = np.arange(len(tile))
        if "_group" in columns:
            group_ids = columns["_group"].dictionary_encode().indices.to_numpy()
        for pairs in _find_candidate_pairs(
            keys.to_pylist(), is_bill, group_ids, threshold_pct, ascending
        ):
            for start in range(0, len(pairs[0]), _PAIRS_PER_BATCH):
                batch_slice = slice(start, start + _PAIRS_PER_BATCH)
                arrays = [
                    columns[name].take(pairs[side][batch_slice])
                    for name, side in side_by_col.items()
                ]
                yield pa.record_batch(arrays, list(side_by_col))

    tile_cols = [*block_cols, "_tile"]
    candidates_df = (
        repartition_for_compute(
            _replicate_to_tiles(keys_df, sizes, block_cols), tile_cols
        )
        .groupBy(*tile_cols)
        .applyInArrow(generate_candidates, schema)
    )
    edit_distance_filter = within_edit_distance(
        threshold_pct, "length(key_a) + length(key_b)"
    )
    return candidates_df.filter(
        f"length(key_b) <= {_WORD_BITS} OR {edit_distance_filter}"
    )
