import zlib
from bisect import bisect_left
from collections import Counter

import pyarrow.parquet as pq
import pytest

from tallyward import cli
from tallyward.llm import jobs, sharding
from tallyward.llm.sharding import assign_shards, build_hash_ring, write_shards
from tests.llm import support
from tests.llm.support import EDGE_CASE_TEXTS, collect_by_id, make_documents, table


def count_rows_per_shard(rows):
    """Return the row count per shard, asserting that its slots are contiguous from zero."""
    counts = Counter(row.shard for row in rows)
    expected_slots = {
        (shard, slot) for shard, count in counts.items() for slot in range(count)
    }
    assert {(row.shard, row.slot) for row in rows} == expected_slots
    return counts


@pytest.fixture(scope="module")
def keys(spark):
    return spark.range(10_007).selectExpr("id AS doc_id", "xxhash64(0, id) AS position")


def test_clockwise_ring_assignment_skips_only_full_shards(keys):
    rows = assign_shards(keys, 10, slack=0.05, virtual_nodes=3).collect()
    ring = build_hash_ring(10, 3)
    counts = count_rows_per_shard(rows)
    assert max(counts.values()) == 1051
    for row in rows:
        start = bisect_left(ring, (row.position,))
        probe_order = [node.shard for node in ring[start:] + ring[:start]]
        assert probe_order[0] == row.home_shard
        assert all(
            counts[shard] == 1051
            for shard in probe_order[: probe_order.index(row.shard)]
        )


def test_adding_a_shard_preserves_balance_and_moves_few_rows(keys):
    before, after = (
        collect_by_id(assign_shards(keys, num_shards)) for num_shards in (24, 25)
    )
    assert set(count_rows_per_shard(before.values()).values()) == {416, 417}
    assert set(count_rows_per_shard(after.values()).values()) == {400, 401}
    assert sum(before[key].shard != after[key].shard for key in before) < 0.1 * len(
        before
    )
    assert all(after[key].home_shard in (before[key].home_shard, 24) for key in before)


def test_assignment_is_independent_of_partition_count(spark, keys):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 70)
    result = assign_shards(
        session.range(10_007, numPartitions=3).toDF("doc_id"), 5, virtual_nodes=4
    )
    assert collect_by_id(result) == collect_by_id(
        assign_shards(keys.select("doc_id"), 5, virtual_nodes=4)
    )


def test_skewed_keys_are_ranked_consistently_across_tasks(spark, monkeypatch):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    docs = session.range(9000).selectExpr(
        "CASE id % 3 WHEN 0 THEN id WHEN 1 THEN -1 END AS doc_id",
        "if(id % 3 = 1, 'same', string(id)) AS text",
        "'mine' AS copy",
    )
    expected = assign_shards(docs, 7).collect()
    monkeypatch.setattr(sharding, "SECTOR_ROWS", 100)
    rows = (
        assign_shards(docs, 7).selectExpr("*", "spark_partition_id() AS task").collect()
    )
    assert Counter(row[:-1] for row in rows) == Counter(map(tuple, expected))
    assert set(count_rows_per_shard(rows).values()) == {1285, 1286}
    assert max(Counter(row.task for row in rows).values()) < 1500


def test_each_file_contains_a_sorted_contiguous_slot_range(keys, tmp_path):
    sharded_df = assign_shards(keys, 3)
    write_shards(sharded_df, f"{tmp_path}/out", rows_per_file=1000)
    id_by_slot = {(row.shard, row.slot): row.doc_id for row in sharded_df.collect()}
    written_ids = []
    for shard in range(3):
        for part in range(4):
            (file,) = tmp_path.glob(f"out/shard={shard}/part={part}/*.parquet")
            rows = pq.ParquetFile(file).read()
            assert rows["slot"][0].as_py() == 1000 * part
            written_ids += rows["doc_id"].to_pylist()
    assert written_ids == [id_by_slot[shard_slot] for shard_slot in sorted(id_by_slot)]


@pytest.mark.parametrize("texts", [EDGE_CASE_TEXTS, []])
def test_export_lists_written_files(spark, tmp_path, texts):
    input_dir = support.write_input_tables(
        tmp_path, documents=make_documents(spark, texts)
    )
    files = jobs.export_shards(spark, input_dir, f"{tmp_path}/out[1]").collect()
    assert sorted(files) == [(shard, 0, 0, 1) for shard in range(len(texts))]


def test_manifest_handles_edge_case_texts(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS, "long " * 300_000]
    input_dir = support.write_input_tables(
        tmp_path, documents=make_documents(spark, texts)
    )
    manifest = jobs.shard_manifest(spark, input_dir)
    rows = collect_by_id(manifest)
    assert set(count_rows_per_shard(rows.values()).values()) == {1}
    assert support.has_no_python_udfs(manifest)
    for doc_id, text in enumerate(texts):
        data = (text or "").encode()
        assert rows[doc_id][1:4] == (len(data) + 8, zlib.crc32(data), "rows")


def test_cli_writes_manifest(spark, samples, tmp_path):
    command = [
        "shard_manifest",
        str(samples / "sf0.001"),
        "--result",
        f"{tmp_path}/manifest",
    ]
    cli.main(command, spark, [jobs])
    assert set(
        count_rows_per_shard(
            spark.read.parquet(f"{tmp_path}/manifest").collect()
        ).values()
    ) == {8, 9}


def test_handles_null_and_duplicate_keys_column_conflicts_and_empty_input(spark):
    rows = [(None, "a"), (None, None), *[(1, "b")] * 7]
    docs = support.with_conflicting_columns(table(spark, rows), "arc", "rank", "Shard")
    sharded_rows = assign_shards(docs, 3).collect()
    assert count_rows_per_shard(sharded_rows) == {0: 3, 1: 3, 2: 3}
    assert Counter(row[:-3] for row in sharded_rows) == Counter(
        (*row, *["mine"] * 4) for row in rows
    )
    assert assign_shards(docs.limit(0), 3).collect() == []
