"""DataFrame and SQL helpers shared by the corpus operators. None of them uses a Python UDF."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyward.functions.sql_text import to_aliased_columns, names, strings
from tallyward.operators.joins import Lookup

WORD = r"[^\x20\x09-\x0D]+"

# Maximum number of rows in an id-only table to broadcast. Larger tables use a shuffle join.
BROADCAST_IDS = 2_000_000


def count_words(text: str) -> str:
    """Build SQL that counts words separated by ASCII whitespace. Null text counts as 0."""
    return f"regexp_count(nvl({text}, ''), {strings(WORD)})"


def normalized_words(text: str) -> str:
    """Build SQL that splits text into lower-cased alphanumeric words. Null gives an empty array."""
    # Listing the ASCII range first avoids a Unicode table lookup for most characters.
    delimiter_pattern = strings(r"[^a-z\p{L}\p{M}\p{N}]+")
    return f"array_remove(split(lower(nvl({text}, '')), {delimiter_pattern}), '')"


def indices(count: str, step: int | str = 1) -> str:
    """Build SQL for ``range(0, count, step)``. Unlike Spark's ``sequence``, it can be empty."""
    return f"if({count} > 0, sequence(0, {count} - 1, {step}), array())"


def let(name: str, value: str, body: str) -> str:
    """Build SQL binding ``name`` to ``value`` in ``body``, evaluated once even inside a lambda."""
    return f"transform(array({value}), {name} -> {body})[0]"


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a bounded number of scalars, embedded in the query plan."""
    parsed = F.from_json(F.lit(json.dumps(list(rows))), "array<array<string>>")
    raw_df = spark.range(1, numPartitions=1).select(F.explode(parsed).alias("cells"))
    fields = enumerate(StructType.fromDDL(schema))
    return raw_df.select(
        [F.col("cells")[i].cast(f.dataType).alias(f.name) for i, f in fields]
    )


def pack_columns(df: DataFrame, /, **exprs: str) -> DataFrame:
    """Nest all columns in the struct ``original`` to avoid name collisions, and add ``exprs``."""
    return df.select(F.expr("struct(*)").alias("original"), *to_aliased_columns(exprs))


def unpack_columns(df: DataFrame, exprs: Mapping[str, str]) -> DataFrame:
    """Restore the packed columns and append ``exprs``, replacing any columns of the same name."""
    retained_cols = [
        name
        for name in df.schema["original"].dataType.names
        if name.lower() not in exprs
    ]
    return df.select(
        *to_aliased_columns(
            {name: f"original.{names(name)}" for name in retained_cols} | dict(exprs)
        )
    )


def exclude_doc_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Anti-join ``docs`` with the distinct ``ids`` on ``doc_id``."""
    excluded_ids = Lookup(ids.select("doc_id"), ["doc_id"], BROADCAST_IDS)
    packed = pack_columns(docs, doc_id="doc_id")
    return unpack_columns(excluded_ids.join(packed, ["doc_id"], "left_anti"), {})


def format_spans(spans: str) -> str:
    """Build SQL that formats an array of spans as comma-separated ``kind:start:end`` entries."""
    return f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"


def redact_spans(text: str, spans: str) -> str:
    """Build SQL that replaces each span with ``[kind]``. Overlaps merge and use the first kind."""
    sorted_spans = f"sort_array(transform({spans}, s -> struct(s.start, -s.end AS back, s.end, s.kind)))"
    # Sorting starts and ends independently gives intervals that cover the same code points.
    ends = "concat(array(0L), sort_array(hidden.end))"
    gap = (
        "array_join(slice(chars, int(ends[{0}]) + 1, int({1} - ends[{0}])), '')".format
    )
    segment = (
        f"if(s.start >= ends[i], {gap('i', 's.start')} || '[' || s.kind || ']', '')"
    )
    suffix = gap("size(hidden)", "size(chars)")
    joined = f"array_join(transform(hidden, (s, i) -> {segment}), '') || {suffix}"
    redacted = let(
        "hidden",
        sorted_spans,
        let("ends", ends, let("chars", f"split({text}, '')", joined)),
    )
    return f"if(size({spans}) > 0, {redacted}, {text})"
