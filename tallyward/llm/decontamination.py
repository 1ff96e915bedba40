"""Detect benchmark contamination with sliding-window SimHash and multi-index Hamming search.

1. Slide item-sized windows over every document and compute a 60-bit SimHash (Charikar, 2002) of
   each window's word bigrams. Prefix sums of the hash bits make the cost independent of its size.
2. Split each fingerprint into more than radius / 2 blocks. Two fingerprints within the radius then
   differ by at most one bit in some block (Norouzi, Punjani and Fleet, 2012). The index holds these
   variants of the items' blocks, so one lookup per block finds *all* matches within the radius.
3. Verify each candidate passage, which has exactly the item's length, by the weighted Jaccard
   similarity of its word shingles.

Document windows start every *stride* words. To compensate, an item's window is slightly shorter
than the item and is indexed at every offset, so a verbatim copy always contains a window at
distance zero. Words are lower-cased runs of letters and digits. The corpus is never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyward.functions.sql_text import to_aliased_columns, derive
from tallyward.llm.frames import indices, let, normalized_words, exclude_doc_ids
from tallyward.operators.joins import lookup_join
from tallyward.session import materialize

# Maximum number of index rows to broadcast. A larger benchmark needs multiple corpus scans.
INDEX_ROWS = 1_000_000

# Maximum window size in bigrams. Longer items are matched by windows of this size.
MAX_WINDOW_SIZE = 1024

_SIMHASH_BITS = 60


def _lane_lsb_mask(lane_bits: int) -> int:
    """Return a mask with the least significant bit of every lane set.

    SimHash needs one counter per bit. The counters are packed into the lanes of a few longs, so a
    single addition updates many of them. With n-bit lanes, long j counts bits j, n + j, ...
    """
    return sum(1 << bit for bit in range(0, _SIMHASH_BITS, lane_bits))


def _feature_hashes(ngram_size: int) -> str:
    """Build SQL that hashes each bigram in ``words``, or each word if ``ngram_size`` is 1."""
    unigrams = "transform(words, word -> xxhash64(word))"
    shifted = "slice(singles, {}, greatest(size(singles) - 1, 0))".format
    bigrams = f"zip_with({shifted(1)}, {shifted(2)}, (a, b) -> a ^ shiftright(b, 1))"
    return unigrams if ngram_size == 1 else let("singles", unigrams, bigrams)


def _majority_bias(size: int | str, lane_bits: int) -> str:
    """Build SQL for the bias that sets a counter's top bit when it exceeds half of ``size``."""
    return f"({(1 << lane_bits - 1) - 1} - shiftright({size}, 1)) * {_lane_lsb_mask(lane_bits)}L"


def _simhash(counter_exprs: Sequence[str], bias: str) -> str:
    """Build SQL for the SimHash: a bit is set if more than half of the window's hashes set it."""
    lsb_mask = _lane_lsb_mask(len(counter_exprs))
    top_bit = len(counter_exprs) - 1
    bit_exprs = (
        f"shiftright(({counts} + {bias}) & {lsb_mask << top_bit}L, {top_bit - shift})"
        for shift, counts in enumerate(counter_exprs)
    )
    return f"nvl({' | '.join(bit_exprs)}, 0L)"


def fingerprint_item_windows(items: DataFrame, stride: int) -> DataFrame:
    """Compute the window ``fingerprint`` at every ``offset`` of each item's ``words``.

    The window ``size``, in bigrams, is the stride times a factor truncated to three significant
    bits, so a few sizes cover all items. Items too short for two strides use a stride of 1.
    """
    hashed = items.selectExpr(
        "item",
        "size(words) AS item_words",
        "least(size(words), 2) AS span",
        f"if(size(words) > 1, {_feature_hashes(2)}, {_feature_hashes(1)}) AS hashes",
    )
    hashed = derive(hashed, stride=f"if(size(hashes) >= {3 * stride - 1}, {stride}, 1)")
    hashed = derive(
        hashed, width=f"least(size(hashes) - stride + 1, {MAX_WINDOW_SIZE}) div stride"
    )
    low_bits = "greatest(length(bin(width)) - 3, 0)"
    sized = derive(
        hashed,
        size=f"int(shiftleft(shiftright(width, {low_bits}), {low_bits})) * stride",
    )
    counter_exprs = [
        "aggregate(slice(hashes, offset + 1, size), 0L, "
        f"(sum, hash) -> sum + (shiftright(hash, {shift}) & {_lane_lsb_mask(12)}L))"
        for shift in range(12)
    ]
    return sized.selectExpr(
        "*", "explode(sequence(0, size(hashes) - size)) AS offset"
    ).selectExpr(
        "* EXCEPT (hashes, width)",
        f"{_simhash(counter_exprs, _majority_bias('size', 12))} AS fingerprint",
    )


def _stride_counts(stride: int, ngram_size: int) -> str:
    """Build SQL for the bit counts per full stride of ``words``, as three longs of 3-bit lanes."""
    hash_exprs = ["hashes[i]", *(f"hashes[i + {step}]" for step in range(1, stride))]
    counts = ", ".join(
        f"'c{n}', "
        + " + ".join(f"({expr} & {_lane_lsb_mask(3) << n}L)" for expr in hash_exprs)
        for n in range(3)
    )
    starts = indices(f"(size(hashes) - {stride - 1})", stride)
    return let(
        "hashes",
        _feature_hashes(ngram_size),
        f"transform({starts}, i -> named_struct({counts}))",
    )


def _prefix_sums(strides: str, lane_bits: int) -> str:
    """Build SQL for prefix sums of the stride counts, from zero, widened to ``lane_bits``."""
    zero_fields = ", ".join(f"'s{shift}', 0L" for shift in range(lane_bits))
    updated_fields = ", ".join(
        f"'s{shift}', element_at(sums, -1).s{shift} "
        f"+ (shiftright(step.c{shift % 3}, {shift}) & {7 * _lane_lsb_mask(lane_bits)}L)"
        for shift in range(lane_bits)
    )
    merge_expr = f"(sums, step) -> array_append(sums, named_struct({updated_fields}))"
    return f"aggregate({strides}, array(named_struct({zero_fields})), {merge_expr})"


def fingerprint_document_windows(
    docs: DataFrame, sizes: Sequence[int], stride: int, ngram_size: int
) -> DataFrame:
    """Compute the ``start`` and ``fingerprint`` of each stride-aligned window for all ``sizes``.

    Appending to an array copies it, so the prefix sums reset in tiles as wide as the largest
    window. A window covers part of one tile and may extend into the next.
    """
    tile_width = max(sizes) // stride
    lane_bits = 6 if max(sizes) < 64 else 12
    prefix_sums = _prefix_sums(f"slice(strides, first + 1, {tile_width})", lane_bits)
    tile_starts = indices(f"(size(strides) + {tile_width})", tile_width)
    tiles = let(
        "strides",
        _stride_counts(stride, ngram_size),
        f"transform({tile_starts}, first -> {prefix_sums})",
    )
    window_params = ", ".join(
        f"struct({size_no}, {size // stride}, {_majority_bias(size, lane_bits)})"
        for size_no, size in enumerate(sizes)
    )
    counter_exprs = [f"upto.s{n} - before.s{n} + beyond.s{n}" for n in range(lane_bits)]
    # nvl and the outer explode stop Spark from evaluating the tiles again in a non-empty check.
    return (
        docs.selectExpr("doc_id", f"{normalized_words('text')} AS words")
        .selectExpr("*", f"nvl({tiles}, array()) AS tiles")
        .selectExpr("*", "posexplode_outer(tiles) AS (tile, sums)")
        .selectExpr("* EXCEPT (tiles)", "get(tiles, tile + 1) AS next")
        .filter("next IS NOT NULL")
        .selectExpr("*", "size(sums) + size(next) - 2 AS strides")
        .selectExpr("*", f"inline(array({window_params})) AS (size_no, width, bias)")
        .selectExpr("*", f"explode(sequence(0, {tile_width - 1})) AS place")
        .selectExpr("*", "place + width AS stop")
        .filter("stop <= strides")
        .selectExpr(
            "*",
            "get(sums, place) AS before",
            f"get(sums, least(stop, {tile_width})) AS upto",
            f"get(next, greatest(stop - {tile_width}, 0)) AS beyond",
        )
        .selectExpr(
            "doc_id",
            "words",
            "size_no",
            f"(tile * {tile_width} + place) * {stride} AS start",
            f"{_simhash(counter_exprs, 'bias')} AS fingerprint",
        )
    )


def _block_layout(radius: int) -> tuple[int, int]:
    """Return the number of blocks and the number of bits per block."""
    num_blocks = radius // 2 + 1
    return num_blocks, min(_SIMHASH_BITS // num_blocks, 12)


def _build_bucket_tables(entries: DataFrame, keys: int) -> DataFrame:
    """Build one ``buckets`` array per ``size_no``, listing the fingerprints by zero-based key.

    Unlike a hash table with one row per entry, the array is small enough to fit in the CPU cache.
    """
    all_keys = f"explode(sequence(0, {keys - 1})) AS key"
    placeholders = (
        entries.select("size_no").distinct().selectExpr("*", all_keys, "NULL")
    )
    return (
        entries.select("size_no", "key", "fingerprint")
        .union(placeholders)
        .repartition("size_no")
        .groupBy("size_no", "key")
        .agg(*to_aliased_columns(bucket="collect_list(fingerprint)"))
        .groupBy("size_no")
        .agg(
            *to_aliased_columns(
                buckets="sort_array(collect_list(struct(key, bucket))).bucket"
            )
        )
    )


def join_within_hamming_radius(
    windows: DataFrame, indexed: DataFrame, radius: int
) -> DataFrame:
    """Join ``windows`` to ``indexed`` on ``size_no`` and a Hamming ``distance`` up to ``radius``.

    A pair is returned once per matching block. ``indexed`` is broadcast.
    """
    num_blocks, block_bits = _block_layout(radius)
    layout = ", ".join(
        f"struct({block << block_bits}, {block * block_bits})"
        for block in range(num_blocks)
    )
    explode_blocks = f"inline(array({layout})) AS (tag, shift)"
    key = f"(tag | int(shiftright(fingerprint, shift) & {(1 << block_bits) - 1}))"
    flip_masks = ", ".join(str((1 << bit) >> 1) for bit in range(block_bits + 1))
    fingerprints = indexed.select("size_no", "fingerprint").distinct()
    variants = fingerprints.selectExpr("*", explode_blocks).selectExpr(
        "*", f"explode(array({flip_masks})) flip"
    )
    bucket_tables = _build_bucket_tables(
        derive(variants, key=f"{key} ^ flip"), num_blocks << block_bits
    )
    matches = (
        windows.join(F.broadcast(bucket_tables), "size_no")
        .selectExpr("*", explode_blocks)
        .selectExpr(*windows.columns, f"explode(get(buckets, {key})) AS wanted")
        .selectExpr("*", "bit_count(fingerprint ^ wanted) AS distance")
        .filter(f"distance <= {radius}")
    )
    index_lookup = F.broadcast(indexed.withColumnRenamed("fingerprint", "wanted"))
    return matches.join(index_lookup, ["size_no", "wanted"]).drop("wanted")


def _iter_candidate_batches(
    docs: DataFrame, windows: DataFrame, radius: int
) -> Iterator[DataFrame]:
    """Yield materialized candidate passages, scanning the corpus once per batch of the index."""
    window_groups = windows.groupBy("stride", "span").agg(
        *to_aliased_columns(sizes="sort_array(collect_set(size))", windows="count(*)")
    )
    num_blocks, block_bits = _block_layout(radius)
    for stride, ngram_size, sizes, num_windows in sorted(window_groups.collect()):
        num_batches = math.ceil(
            num_windows * num_blocks * (block_bits + 1) / INDEX_ROWS
        )
        size_no = f"int(array_position(array({', '.join(map(str, sizes))}), size)) - 1"
        for batch_id in range(num_batches):
            indexed = windows.filter(
                f"stride = {stride} AND span = {ngram_size} "
                f"AND pmod(xxhash64(item, offset), {num_batches}) = {batch_id}"
            ).selectExpr(
                "item", "item_words", "offset", "fingerprint", f"{size_no} AS size_no"
            )
            matches = join_within_hamming_radius(
                fingerprint_document_windows(docs, sizes, stride, ngram_size),
                indexed,
                radius,
            )
            aligned = derive(matches, start="greatest(start - offset, 0)")
            passage = to_aliased_columns(
                passage="array_join(slice(words, start + 1, item_words), ' ')"
            )
            grouped = aligned.groupBy("doc_id", "item", "start", *passage)
            yield materialize(
                grouped.agg(*to_aliased_columns(distance="min(distance)"))
            )


def _shingles(words: str, shingle_words: int) -> str:
    """Build SQL for the distinct shingles. Too short a sequence is treated as a single shingle."""
    starts = indices(f"greatest(size({words}) - {shingle_words - 1}, 1)")
    shingle = f"array_join(slice({words}, i + 1, {shingle_words}), ' ')"
    return f"array_distinct(transform({starts}, i -> {shingle}))"


def _with_similarity(
    candidates: DataFrame, items: DataFrame, shingle_words: int
) -> DataFrame:
    """Add the weighted Jaccard ``similarity`` of each passage and its item.

    A shingle shared by n items has weight 1 / n, and all others have weight 1. This down-weights
    template boilerplate relative to item-specific text.
    """
    shingles = items.selectExpr(
        "item", f"explode({_shingles('words', shingle_words)}) AS shingle"
    )
    weights = shingles.groupBy("shingle").agg(
        *to_aliased_columns(weight="1 / count(*)")
    )
    weighted = (
        lookup_join(shingles, weights, ["shingle"], ["item"])
        .groupBy("item")
        .agg(
            *to_aliased_columns(own="sort_array(collect_list(struct(shingle, weight)))")
        )
    )
    passage_shingles = let(
        "words", "split(passage, ' ')", _shingles("words", shingle_words)
    )
    union = (
        f"map_values(map_zip_with(map_from_entries(own), "
        f"map_from_entries(transform({passage_shingles}, shingle -> struct(shingle, 1D))), "
        "(shingle, weight, seen) -> named_struct("
        "'either', nvl(weight, seen), 'both', nvl(weight * seen, 0D))))"
    )
    sum_field = "aggregate(shingles.{}, 0D, (a, b) -> a + b)".format
    similarity = let(
        "shingles", union, f"round({sum_field('both')} / {sum_field('either')}, 12)"
    )
    joined = lookup_join(candidates, weighted, ["item"], ["doc_id", "start"], "inner")
    return derive(joined, similarity=similarity).drop("own")


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    threshold: float = 0.75,
    shingle_words: int = 5,
    radius: int = 11,
    stride: int = 4,
) -> DataFrame:
    """Return the most similar passage for each matching pair of ``doc_id`` and ``item_id``.

    Each row has the zero-based ``start_word``, the normalized ``passage``, the Hamming ``distance``
    of the match and its ``similarity``. Ties go to the earliest passage. Copies that differ only in
    case, spacing and punctuation are always found; edited copies need a window within ``radius``.

    Documents and items with null text or no words match nothing, and the result is empty if either
    input is. Null ids are treated like any other id. Duplicate rows are reported once, while
    distinct items with the same words are each reported. Columns other than the ids and ``text``
    are ignored.
    """
    if not 0 <= radius < 16 or not 1 <= stride <= 7:
        raise ValueError("The radius must be from 0 to 15 and the stride from 1 to 7.")
    tokenized = benchmark.selectExpr("item_id", f"{normalized_words('text')} AS words")
    # Key items by a hash of their words, so duplicates are searched for only once.
    keyed_items = materialize(
        derive(tokenized.filter("size(words) > 0"), item="xxhash64(words)")
    )
    items = materialize(keyed_items.select("item", "words").distinct())
    windows = materialize(fingerprint_item_windows(items, stride))

    empty_df = docs.limit(0).selectExpr(
        "doc_id", "0L AS item", "0 AS start", "'' AS passage", "0 AS distance"
    )
    candidates = reduce(
        DataFrame.union, _iter_candidate_batches(docs, windows, radius), empty_df
    )
    best_match_expr = "min(struct(-similarity AS unlikeness, start, distance, passage))"
    best_matches = (
        _with_similarity(candidates, items, shingle_words)
        .groupBy("doc_id", "item")
        .agg(*to_aliased_columns(best=best_match_expr))
        .filter(f"-best.unlikeness >= {threshold}D")
    )
    return best_matches.join(
        keyed_items.select("item", "item_id").distinct(), "item"
    ).selectExpr(
        "doc_id",
        "item_id",
        "best.start AS start_word",
        "best.passage",
        "best.distance",
        "-best.unlikeness AS similarity",
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop rows whose ``doc_id`` is reported by ``find_contamination``; keep the rest unchanged."""
    contaminated = find_contamination(docs, benchmark, **options)
    return exclude_doc_ids(docs, contaminated.select("doc_id").distinct())
