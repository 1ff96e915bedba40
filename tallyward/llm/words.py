"""Hash the words and word shingles of a batch of texts directly from its Arrow buffer.

Words are delimited by ASCII whitespace. Words and shingles are identified by 64-bit hashes, which
are only ever compared for equality within a document or a pair of documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

from tallyward.session import register_module_by_value

# Texts are processed in slices of roughly this size to limit the memory used by temporary arrays.
SLICE_BYTES = 1 << 18

register_module_by_value(__name__)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective 64-bit mixing function."""
    values = values.astype(np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(factor)
    return values ^ (values >> np.uint64(31))


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Return each group's start offset in a flat array, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def group_ids_and_positions(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the group ID and within-group position of each element in a flat array."""
    group_ids = np.repeat(np.arange(len(counts)), counts)
    return group_ids, np.arange(len(group_ids)) - counts_to_offsets(counts)[group_ids]


def text_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts' concatenated UTF-8 bytes and offsets. Nulls are treated as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = (texts.fill_null("") if texts.null_count else texts).cast(pa.large_string())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def text_slices(
    texts: pa.Array | pa.ChunkedArray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield ``text_bytes`` output in slices of whole texts. Always yields at least one slice."""
    data, offsets = text_bytes(texts)
    splits = np.flatnonzero(np.diff(offsets[:-1] // SLICE_BYTES)) + 1
    for start, end in pairwise([0, *splits, len(texts)]):
        yield data[offsets[start] : offsets[end]], offsets[start : end + 1] - offsets[
            start
        ]


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return all word hashes in order, and the word count of each text."""
    in_word = (data != 0x20) & ((data - np.uint8(0x09)) > 4)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1

    # Read words in 8-byte chunks, and hash each chunk with its distance from the end of the word.
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data), "<u8", padded, strides=1)
    chunk_counts = (ends - starts + 7) >> 3
    word_ids, positions = group_ids_and_positions(chunk_counts)
    chunk_starts = starts[word_ids] + 8 * positions
    remaining = (ends[word_ids] - chunk_starts).astype(np.uint64)
    chunks = uint64_view[chunk_starts] << (
        np.uint64(64) - np.uint64(8) * np.minimum(remaining, 8)
    )
    sums = np.cumsum(mix64(chunks + mix64(remaining)))[
        counts_to_offsets(chunk_counts)[1:] - 1
    ]
    return np.diff(sums, prepend=np.uint64(0)), np.diff(
        np.searchsorted(starts, offsets)
    )


def shingle_hashes(
    words: np.ndarray, counts: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all ``length``-word shingles in order, and the count per text.

    A shorter text yields a single shingle of all its words. A text without words yields none.
    """
    text_ids, positions = group_ids_and_positions(counts)
    padded_indices = np.arange(len(words)) + (length - 1) * text_ids
    padded = np.zeros(len(words) + (length - 1) * (len(counts) + 1), np.uint64)
    padded[padded_indices] = words
    sums = np.zeros(len(padded) - length + 1, np.uint64)
    for step in range(length):
        sums *= np.uint64(0x9E3779B97F4A7C15)
        sums += padded[step : step + len(sums)]
    shingle_counts = np.maximum(counts - length + 1, counts > 0)
    return (
        mix64(sums[padded_indices[positions < shingle_counts[text_ids]]]),
        shingle_counts,
    )


def distinct_per_text(
    hashes: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct hashes in ascending order, and the distinct count per text."""
    offsets = counts_to_offsets(counts)
    sorted_hashes = hashes.copy()
    for start, end in pairwise(offsets.tolist()):
        sorted_hashes[start:end].sort()
    is_first = np.ones(len(sorted_hashes) + 1, bool)
    is_first[1:-1] = sorted_hashes[1:] != sorted_hashes[:-1]
    is_first[offsets] = True
    return sorted_hashes[is_first[:-1]], np.diff(
        counts_to_offsets(is_first[:-1])[offsets]
    )
