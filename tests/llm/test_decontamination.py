import random
import re

import pytest

from tallyward.llm import decontamination, jobs
from tallyward.llm.decontamination import drop_contaminated, find_contamination
from tests.llm import support
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    prose,
    make_sentence,
    table,
)

ITEMS_SCHEMA = "item_id bigint, text string"


def collect_pairs(df):
    return sorted((row.doc_id, row.item_id) for row in df.collect())


def shingles(words):
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}


@pytest.mark.parametrize("stride, sizes", [(4, [8, 60]), (7, [63]), (3, [6, 300])])
def test_running_sum_simhash_matches_reference(spark, stride, sizes):
    docs = make_documents(spark, [make_sentence(500, 0) + " same" * 450])
    word_hashes = docs.selectExpr(
        "transform(split(text, ' '), word -> xxhash64(word))"
    ).first()[0]
    bigram_hashes = [
        left ^ (right >> 1) for left, right in zip(word_hashes, word_hashes[1:])
    ]

    def simhash(window):
        return sum(
            (2 * sum(h >> bit & 1 for h in window) > len(window)) << bit
            for bit in range(60)
        )

    expected = [
        (size_no, start, simhash(bigram_hashes[start : start + size]))
        for size_no, size in enumerate(sizes)
        for start in range(0, len(bigram_hashes) - size + 1, stride)
    ]
    windows = decontamination.fingerprint_document_windows(docs, sizes, stride, 2)
    assert (
        sorted(windows.select("size_no", "start", "fingerprint").collect()) == expected
    )
    assert support.has_no_python_udfs(windows)


def test_text_is_tokenized_and_hashed_only_once(spark, tmp_path):
    make_documents(spark, ["a b c"]).write.parquet(f"{tmp_path}/docs")
    windows = decontamination.fingerprint_document_windows(
        spark.read.parquet(f"{tmp_path}/docs"), [8], 4, 2
    )
    index_df = table(spark, [(0, 0)], "size_no int, fingerprint bigint")
    plan = (
        decontamination.join_within_hamming_radius(windows, index_df, 11)
        ._jdf.queryExecution()
        .optimizedPlan()
    )
    assert plan.toString().count("split(lower(") == 1


@pytest.mark.parametrize("radius", [0, 6, 11])
def test_hamming_join_finds_all_fingerprints_within_radius(spark, radius):
    rng = random.Random(radius)
    items = [rng.getrandbits(60) for _ in range(20)]
    probes = [
        item
        ^ sum(1 << bit for bit in rng.sample(range(60), radius + rng.randint(0, 1)))
        for item in items * 50
    ]
    join_inputs = (
        table(
            spark,
            [(n, 0, v) for n, v in enumerate(fingerprints)],
            f"{id_column} int, size_no int, fingerprint long",
        )
        for id_column, fingerprints in (("probe", probes), ("item", items))
    )
    matches = (
        decontamination.join_within_hamming_radius(*join_inputs, radius)
        .select("probe", "item")
        .collect()
    )
    assert set(matches) == {
        (m, n)
        for m, probe in enumerate(probes)
        for n, item in enumerate(items)
        if (probe ^ item).bit_count() <= radius
    }


def test_finds_items_of_any_length_and_offset_across_multiple_passes(
    spark, monkeypatch
):
    monkeypatch.setattr(decontamination, "INDEX_ROWS", 12_000)
    lengths = [1, 2, 4, 11, 12, 13, 37, 70, 300, 1100]
    items = [" ".join(f"q{length}x{n}" for n in range(length)) for length in lengths]
    texts = [
        f"{make_sentence(prefix_len, prefix_len)} {item.upper().replace(' ', ',\n ')}"
        + f" {make_sentence(suffix_len, 7)}"
        for item in items
        for prefix_len, suffix_len in ((0, 0), (1, 0), (2, 5), (3, 0), (190, 300))
    ]
    matches = find_contamination(
        make_documents(spark, texts), table(spark, enumerate(items), ITEMS_SCHEMA)
    )
    assert sorted(matches.drop("passage").collect()) == [
        (n, n // 5, (0, 1, 2, 3, 190)[n % 5], 0, 1.0) for n in range(len(texts))
    ]


def test_recall_on_edited_copies_against_brute_force(spark):
    rng = random.Random(1)
    items = [prose(rng.randint(30, 60), seed) for seed in range(40)]
    texts, expected = [], {}
    for doc_id in range(240):
        item, edited = items[doc_id % 40], list(items[doc_id % 40])
        for _ in range(rng.choice([1, 1, 1, 4])):
            pos = rng.randrange(len(edited))
            edited[pos : pos + 1] = rng.choice([["edit"], ["edit", edited[pos]], []])
        words = [*prose(rng.randint(5, 30), -doc_id - 100), *edited, *prose(9, 999)]
        texts.append(" ".join(words))
        windows = (shingles(words[pos : pos + len(item)]) for pos in range(len(words)))
        max_similarity = max(
            len(window & shingles(item)) / len(window | shingles(item))
            for window in windows
        )
        if max_similarity >= 0.75:
            expected[doc_id, doc_id % 40] = max_similarity
    benchmark = table(spark, enumerate(map(" ".join, items)), ITEMS_SCHEMA)
    matches = find_contamination(make_documents(spark, texts), benchmark).collect()
    assert all(
        0.75 <= row.similarity <= expected[row.doc_id, row.item_id] + 1e-9
        for row in matches
    )
    assert len(matches) >= 0.9 * len(expected) > 100


def test_shared_template_is_downweighted_relative_to_question(spark):
    template = make_sentence(60, 0)
    items = table(
        spark,
        [(n, f"{template} {make_sentence(4, n)}") for n in range(1, 21)],
        ITEMS_SCHEMA,
    )
    docs = make_documents(
        spark, [f"{template} {make_sentence(4, seed)}" for seed in (99, 1)]
    )
    assert collect_pairs(find_contamination(docs, items)) == [(1, 1)]


def test_handles_edge_case_documents_and_benchmark_items(spark):
    item = make_sentence(20, 0)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, item),
        (10, f"x {item} {item}"),
        (10, f"x {item} {item}"),
    ]
    rows.append((11, f"{make_sentence(60_000, 1)} {item}"))
    docs = support.with_conflicting_columns(
        table(spark, rows), "words", "item", "start"
    )
    items = table(
        spark, [(1, item), (1, item), (None, item), (3, None), (4, "?!")], ITEMS_SCHEMA
    )
    matches = find_contamination(
        docs, support.with_conflicting_columns(items, "doc_id")
    ).collect()
    assert len(matches) == 6
    assert {row[:3] for row in matches} == {
        (doc_id, item_id, start)
        for doc_id, start in ((None, 0), (10, 1), (11, 60_000))
        for item_id in (1, None)
    }
    assert collect_pairs(find_contamination(docs.limit(0), items)) == []
    clean_df = drop_contaminated(docs, items.limit(0))
    assert (clean_df.columns, clean_df.count()) == (docs.columns, len(rows))


def test_sample_overlaps_match_substring_search(spark, samples):
    docs, items = (
        {
            row[key]: f" {' '.join(re.findall(r'[^\W_]+', row['text'].lower()))} "
            for row in rows
        }
        for key, rows in (
            ("doc_id", support.read_sample_rows(samples, "documents")),
            ("item_id", support.read_sample_rows(samples, "benchmark")),
        )
    )
    expected = [
        (d, i) for d, text in docs.items() for i, item in items.items() if item in text
    ]
    assert (
        collect_pairs(jobs.benchmark_overlaps(spark, samples / "sf0.01"))
        == sorted(expected)
        != []
    )
