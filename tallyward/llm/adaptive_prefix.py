"""Task-local implementation of adaptive multi-match prefix filtering (Wang, Li and Feng, 2012).

Tokens are sorted by ascending corpus frequency. A set of n tokens shares at least
``min_overlap = ceil(t * n)`` with any similar set, so its first ``n - min_overlap + 1`` tokens
include a shared token. Each extra prefix token guarantees one more shared token. A longer prefix
scans more postings but yields fewer candidates, so the length is chosen per set.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tallyward.llm.words import group_ids_and_positions
from tallyward.session import register_module_by_value

# Batch sizes for incidence matrix columns (tokens) and for candidate pair verification.
_COLUMN_BATCH_SIZE = 2048
_PAIR_BATCH_SIZE = 16_384

_POPCOUNT_TABLE = np.array([value.bit_count() for value in range(256)], np.uint8)

register_module_by_value(__name__)


def min_overlap(size: int | np.ndarray, threshold_pct: int) -> int | np.ndarray:
    """Return the minimum number of tokens that a set of this size shares with any similar set."""
    return -(-threshold_pct * size // 100)


def choose_prefix_overlap(
    frequencies: np.ndarray, size: int, threshold_pct: int, most: int
) -> int:
    """Choose the required prefix overlap, up to ``most``, that minimizes the estimated cost.

    ``frequencies`` lists, in ascending order, the frequencies of the tokens shared with other sets.
    Requiring m matches scans the postings of a prefix m - 1 tokens longer. A candidate must be in m
    posting lists, so there are at most postings / m, and each takes ``size`` steps to verify.
    """
    min_prefix_length = len(frequencies) - min_overlap(size, threshold_pct) + 1
    postings = np.cumsum(frequencies[: min_prefix_length + most - 1] - 1)[
        min_prefix_length - 1 :
    ]
    return int(np.argmin(postings * (1 + size / np.arange(1, len(postings) + 1)))) + 1


@dataclass(frozen=True)
class TokenSetBlock:
    """A block of sets, storing the tokens each shares with other sets in one ordered flat array."""

    sizes: np.ndarray
    token_counts: np.ndarray
    prefix_lengths: np.ndarray
    tokens: np.ndarray

    def incidence(self, columns: np.ndarray, prefix_only: bool) -> np.ndarray:
        """Build the boolean set-by-token incidence matrix for the sorted tokens in ``columns``."""
        set_idx, positions = group_ids_and_positions(self.token_counts)
        mask = (self.tokens >= columns[0]) & (self.tokens <= columns[-1])
        if prefix_only:
            mask &= positions < self.prefix_lengths[set_idx]
        set_idx, tokens = set_idx[mask], self.tokens[mask]
        column_idx = np.searchsorted(columns, tokens)
        found = columns[column_idx] == tokens
        matrix = np.zeros((len(self.sizes), len(columns)), bool)
        matrix[set_idx[found], column_idx[found]] = True
        return matrix


def compute_link_matrix(
    left: TokenSetBlock, right: TokenSetBlock, threshold_pct: int
) -> np.ndarray:
    """Return a boolean matrix of left-right pairs whose Jaccard similarity meets the threshold."""
    common_tokens = np.intersect1d(left.tokens, right.tokens)
    batches = [
        common_tokens[start : start + _COLUMN_BATCH_SIZE]
        for start in range(0, len(common_tokens), _COLUMN_BATCH_SIZE)
    ]
    required_overlap = -(
        -threshold_pct * np.add.outer(left.sizes, right.sizes) // (100 + threshold_pct)
    )

    prefix_overlaps = np.zeros(required_overlap.shape, np.int64)
    for columns in batches:
        lhs, rhs = (
            block.incidence(columns, True).astype(np.float32) for block in (left, right)
        )
        prefix_overlaps += (lhs @ rhs.T).astype(np.int64)
    # The common tokens that are not in both prefixes all lie in the suffix of one of the two sets.
    max_suffix = np.maximum.outer(
        *(b.token_counts - b.prefix_lengths for b in (left, right))
    )
    size_mask = (
        np.minimum.outer(left.token_counts, right.token_counts) >= required_overlap
    )
    left_idx, right_idx = np.nonzero(
        size_mask & (prefix_overlaps >= required_overlap - max_suffix)
    )

    overlaps = np.zeros(required_overlap.shape, np.int64)
    for columns in batches if len(left_idx) else ():
        lhs, rhs = (
            np.packbits(block.incidence(columns, False), axis=1)
            for block in (left, right)
        )
        for start in range(0, len(left_idx), _PAIR_BATCH_SIZE):
            i = left_idx[start : start + _PAIR_BATCH_SIZE]
            j = right_idx[start : start + _PAIR_BATCH_SIZE]
            overlaps[i, j] += _POPCOUNT_TABLE[lhs[i] & rhs[j]].sum(
                axis=1, dtype=np.int64
            )
    return overlaps >= required_overlap


def min_reachable_ids(
    link_matrix: np.ndarray, left_ids: np.ndarray, right_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Label each row and column of a link matrix with the minimum id in its connected component."""
    while True:
        left = np.where(link_matrix, right_ids, left_ids[:, None]).min(axis=1)
        left = np.minimum(left, left_ids)
        right = np.minimum(
            np.where(link_matrix, left[:, None], right_ids).min(axis=0), right_ids
        )
        if np.array_equal(right, right_ids):
            return left, right
        left_ids, right_ids = left, right
