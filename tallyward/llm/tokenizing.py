"""Token counting with byte-level BPE vocabularies."""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyward.functions.sql_text import strings
from tallyward.llm.frames import pack_columns, unpack_columns
from tallyward.llm.words import counts_to_offsets, text_bytes
from tallyward.session import register_module_by_value

# Pre-tokenization regex that splits the text before BPE merges are applied.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

register_module_by_value(__name__)


@dataclass(frozen=True)
class Tokenizer:
    """BPE merge ranks for a vocabulary. ``version`` changes whenever the ranks do."""

    version: str
    ranks: dict[bytes, int] = field(repr=False)

    @classmethod
    def load(cls, name: str, directory: str | None = None) -> Tokenizer:
        """Load ``<name>.tiktoken`` from a local directory, which defaults to ``$TOKENIZER_DIR``."""
        content = Path(
            directory or os.environ["TOKENIZER_DIR"], f"{name}.tiktoken"
        ).read_bytes()
        pairs = (line.split() for line in content.splitlines() if line)
        ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        return cls(f"{name}@{hashlib.sha256(content).hexdigest()[:8]}", ranks)


def build_encoding(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    """Build a tiktoken encoding that treats special tokens as ordinary text."""
    return tiktoken.Encoding(
        "bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def _count_batch(texts: pa.Array, encodings: Sequence[tiktoken.Encoding]) -> np.ndarray:
    """Return the token count of each text under each encoding.

    No token spans a visible ASCII character followed by a space, so texts can be split at those
    boundaries and each distinct segment is encoded only once per batch.
    """
    data, offsets = text_bytes(texts)
    before_spaces = np.flatnonzero(data[1:] == 0x20)
    is_split = np.zeros(len(data) + 1, bool)
    is_split[1:][before_spaces] = (data[before_spaces] - np.uint8(0x21)) < 0x5E
    is_split[offsets] = True
    splits = np.flatnonzero(is_split)
    segments = pa.LargeStringArray.from_buffers(
        len(splits) - 1, pa.py_buffer(splits), pa.py_buffer(data)
    )
    dict_array = segments.dictionary_encode()
    first_segments = np.searchsorted(splits, offsets)
    distinct = dict_array.dictionary.to_numpy(zero_copy_only=False)
    counts = []
    for encoding in encodings:
        sizes = np.fromiter(map(len, map(encoding.encode_ordinary, distinct)), np.int32)
        counts.append(
            np.diff(
                counts_to_offsets(sizes[dict_array.indices.to_numpy()])[first_segments]
            )
        )
    return np.column_stack(counts)


def count_tokens(docs: DataFrame, tokenizers: Sequence[Tokenizer]) -> DataFrame:
    """Return each row once per tokenizer, adding the ``tokenizer`` version and ``tokens`` count.

    Null text counts as zero tokens, and empty input yields empty output. Duplicate rows are
    preserved. Existing ``tokenizer`` and ``tokens`` columns are overwritten.
    """
    vocabularies = docs.sparkSession.sparkContext.broadcast(
        [tok.ranks for tok in tokenizers]
    )

    @F.arrow_udf("array<bigint>")
    def count_tokens_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encodings = [build_encoding(ranks) for ranks in vocabularies.value]
        for texts in batches:
            yield pa.array(
                _count_batch(texts, encodings).tolist(), pa.list_(pa.int64())
            )

    with_counts = pack_columns(docs).withColumn(
        "counts", count_tokens_udf("original.text")
    )
    versions = f"array({strings(*(tok.version for tok in tokenizers))})"
    exploded = with_counts.selectExpr(
        "original", "posexplode_outer(counts) AS (number, tokens)"
    )
    return unpack_columns(
        exploded, {"tokenizer": f"{versions}[number]", "tokens": "tokens"}
    )
