"""Test data and DataFrame helpers for the corpus tests."""

import random
import re

import pyarrow.parquet as pq

from tallyward.session import create_small_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "\n\n",
    "żółć 😀 ÄÖ x \x00 \x1c\x85 end",
]


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(num_words, seed, vocab_size=5000):
    """Generate a list of synthetic words, deterministic for a given seed."""
    rng = random.Random(seed)
    digits_to_letters = str.maketrans("0123456789", "klmnoprstu")
    return [
        f"w{rng.randrange(vocab_size)}".translate(digits_to_letters)
        for _ in range(num_words)
    ]


def make_sentence(num_words, seed):
    return " ".join(prose(num_words, seed))


def table(spark, rows, schema=DOCUMENTS_SCHEMA):
    return create_small_df(spark, rows, schema).repartition(3)


def make_documents(spark, texts):
    return table(spark, enumerate(texts))


def with_conflicting_columns(docs, *columns):
    """Add columns whose names may collide with an operator's internal columns."""
    return docs.selectExpr(
        "*", *(f"'mine' AS `{name}`" for name in ("original", "a.b", *columns))
    )


def read_sample_rows(samples, name, scale="sf0.01"):
    return pq.read_table(samples / scale / f"{name}.parquet").to_pylist()


def write_input_tables(path, **tables):
    for name, df in tables.items():
        df.write.parquet(f"{path}/{name}.parquet")
    return str(path)


def collect_by_id(df):
    return {row.doc_id: row for row in df.collect()}


def has_no_python_udfs(df):
    return not re.search(
        "Python|Pandas|Arrow", df._jdf.queryExecution().executedPlan().toString()
    )
