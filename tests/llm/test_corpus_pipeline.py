from collections import Counter

import corpus_pipeline
from tallyward.llm.corpus import read_corpus
from tests.llm import support
from tests.llm.support import EDGE_CASE_TEXTS, table


def test_each_stage_consumes_previous_stage_output(spark, samples, tmp_path):
    names = ("documents", "labels", "benchmark")
    tables = {name: read_corpus(spark, samples / "sf0.01", name) for name in names}
    sample_docs = support.read_sample_rows(samples, "documents")
    words = [
        word
        for doc in sample_docs
        for word in doc["text"].split()
        if word.rstrip(".").isalpha()
    ]
    clean_text, base_text = (" ".join(words[start::997]) for start in (0, 1))
    benchmark_text = support.read_sample_rows(samples, "benchmark")[0]["text"]
    # The low-quality document is synthetic, built by appending symbols to every word.
    texts = [
        clean_text,
        clean_text,
        f"{clean_text} More.",
        f"{base_text} {benchmark_text}",
        base_text.replace(" ", "### "),
        *EDGE_CASE_TEXTS,
    ]
    injected_rows = [(5000 + i, text, None, None, None) for i, text in enumerate(texts)]
    injected_rows += [injected_rows[0], (None, base_text, "en", "src1", 0)]
    docs = tables["documents"].union(
        table(spark, injected_rows, tables["documents"].schema)
    )
    tables["documents"] = support.with_conflicting_columns(
        docs, "size", "words", "kept", "slot"
    )

    input_dir = support.write_input_tables(tmp_path / "in", **tables)
    result = corpus_pipeline.run(spark, input_dir, f"{tmp_path}/out")
    stages = [
        spark.read.parquet(str(path)) for path in sorted((tmp_path / "out").iterdir())
    ]
    assert all(stage.dtypes == tables["documents"].dtypes for stage in stages[:-1])
    id_counts = [
        Counter(row.doc_id for row in stage.select("doc_id").collect())
        for stage in stages
    ]
    injected_ids = [
        {doc_id for doc_id in stage_ids if (doc_id or 0) >= 5000}
        for stage_ids in id_counts
    ]
    assert injected_ids[:3] == [{5000, 5001, 5002, 5003}, {5000, 5003}, {5000}]
    assert (
        id_counts[0] > id_counts[1] > id_counts[2]
        and len(id_counts[2]) == id_counts[2].total() > 700
    )
    assert id_counts[3].keys() < id_counts[2].keys() and set(id_counts[3].values()) == {
        1,
        2,
        3,
    }
    assert id_counts[4] == id_counts[3]
    shard_sizes = [count for _, count in result.groupBy("shard").count().collect()]
    assert len(shard_sizes) == 24 and max(shard_sizes) - min(shard_sizes) <= 1


def test_empty_input_produces_no_shards(spark, samples, tmp_path):
    names = ("documents", "labels", "benchmark")
    tables = {
        name: read_corpus(spark, samples / "sf0.001", name).limit(0) for name in names
    }
    assert (
        corpus_pipeline.run(
            spark, support.write_input_tables(tmp_path, **tables)
        ).collect()
        == []
    )
