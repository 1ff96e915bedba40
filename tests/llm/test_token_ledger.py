from collections import Counter

import pytest

from tallyward.llm import jobs, token_ledger
from tallyward.llm.token_ledger import TokenLedger
from tallyward.llm.tokenizing import Tokenizer, count_tokens, build_encoding
from tests.llm import support
from tests.llm.support import EDGE_CASE_TEXTS, make_documents, make_sentence, table

COUNTS_SCHEMA = (
    "doc_id bigint, source string, lang string, tokenizer string, tokens bigint"
)


def totals(ledger):
    return {row[:3]: row[3:] for row in ledger.totals().collect()}


def test_token_counts_match_full_text_encoding(spark):
    tokenizers = [Tokenizer.load(name) for name in jobs.TOKENIZERS]
    texts = [
        *EDGE_CASE_TEXTS,
        "a  b \n c\t d  e it 's  ",
        " x <|endoftext|>",
        make_sentence(100_000, 0),
    ]
    docs = support.with_conflicting_columns(
        make_documents(spark, texts), "tokens", "counts"
    )
    counts_df = count_tokens(docs, tokenizers)
    assert {(row.doc_id, row.tokenizer): row.tokens for row in counts_df.collect()} == {
        (doc_id, tokenizer.version): len(encoding.encode_ordinary(text or ""))
        for tokenizer in tokenizers
        for encoding in [build_encoding(tokenizer.ranks)]
        for doc_id, text in enumerate(texts)
    }
    assert count_tokens(docs.limit(0), tokenizers).collect() == []


def test_commit_handles_upserts_deletes_and_replays(spark, tmp_path):
    ledger = TokenLedger(spark, str(tmp_path))
    assert totals(ledger) == {}
    first_batch = [
        (1, "a", "en", "v1", 10),
        (1, "a", "en", "v2", 12),
        (2, "a", "en", "v1", 5),
    ]
    first_batch += [
        (2, "a", "en", "v1", 5),
        (3, None, None, "v1", None),
        (None, "a", "en", "v1", 99),
    ]
    first_batch += [
        (4, "a", "de", "v1", 7),
        (4, "b", "de", "v1", 7),
        (4, "b", "de", "v2", 8),
    ]
    assert ledger.commit(
        "first",
        support.with_conflicting_columns(
            table(spark, first_batch, COUNTS_SCHEMA), "documents"
        ),
    )
    assert totals(ledger) == {
        ("a", "en", "v1"): (2, 15),
        ("a", "en", "v2"): (1, 12),
        (None, None, "v1"): (1, 0),
        ("b", "de", "v1"): (1, 7),
        ("b", "de", "v2"): (1, 8),
    }

    second_batch = [
        (1, "a", "en", "v1", 11),
        (3, "c", "fr", "v1", 2),
        (5, "c", "fr", "v1", 1),
    ]
    deleted_df = table(spark, [(4,), (4,), (77,), (None,)], "doc_id int")
    assert ledger.commit(
        "second", table(spark, second_batch, COUNTS_SCHEMA), deleted_df
    )
    expected = {
        ("a", "en", "v1"): (2, 16),
        ("a", "en", "v2"): (1, 12),
        ("c", "fr", "v1"): (2, 3),
    }
    assert totals(ledger) == expected

    reopened = TokenLedger(spark, str(tmp_path))
    assert not reopened.commit("first", table(spark, first_batch, COUNTS_SCHEMA))
    assert reopened.commit("deleted again", deleted=deleted_df)
    assert reopened.commit("nothing")
    assert totals(reopened) == expected


def test_commit_interrupted_before_completion_marker_has_no_effect(
    spark, tmp_path, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    ledger = TokenLedger(spark, str(tmp_path))
    counts_df = table(spark, [(1, "a", "en", "v", 3)], COUNTS_SCHEMA)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(token_ledger, "mark_complete", raise_interrupted)
        ledger.commit("batch", counts_df)
    assert totals(ledger) == {}
    assert ledger.commit("batch", counts_df)
    assert totals(ledger) == {("a", "en", "v"): (1, 3)}


def test_token_totals_is_idempotent_on_sample_documents(spark, samples, tmp_path):
    tokenizer = Tokenizer.load(jobs.TOKENIZERS[0])
    expected = Counter()
    encoding = build_encoding(tokenizer.ranks)
    for doc in support.read_sample_rows(samples, "documents", "sf0.001"):
        expected[doc["source"], doc["lang"]] += len(
            encoding.encode_ordinary(doc["text"])
        )
    for _ in range(2):
        rows = jobs.token_totals(
            spark, str(samples / "sf0.001"), str(tmp_path)
        ).collect()
        assert {
            r[:2]: r.tokens for r in rows if r.tokenizer == tokenizer.version
        } == expected
