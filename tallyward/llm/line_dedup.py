"""Line-level deduplication: remove repeated runs of lines using winnowing fingerprints.

A run is *long* if it has at least ``min_lines`` lines or ``min_words`` words. A line's window is
the shortest long run starting at that line, and winnowing (Schleimer, Wilkerson and Aiken, 2003)
selects the minimum line hash in each window as a fingerprint. A long run contains a full window, so
all its occurrences share a fingerprint, and only fingerprints need to be shuffled.

Positions that share a fingerprint are extended over the preceding and following lines, and each
extension is matched to its first occurrence. Later occurrences are never compared pairwise, so even
a line found in a third of all documents costs only one row per document. Overlapping matches merge
to cover the full repeated run, regardless of its length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyward.functions.sql_text import to_aliased_columns, case, derive
from tallyward.llm.frames import indices, let, pack_columns, unpack_columns, count_words
from tallyward.operators.joins import join_null_safe, lookup_join
from tallyward.session import materialize

# ``version`` is a hash of the text, which distinguishes rows that share an id.
_DOCUMENT_KEY = ["doc_id", "version"]
_LINES = r"split(text, '\n', -1)"


def _max_extension_lines(min_lines: int) -> int:
    """Return the maximum lines per extension: at least two, so it can span blank lines."""
    return max(min_lines, 2)


def select_fingerprints(docs: DataFrame, min_lines: int, min_words: int) -> DataFrame:
    """Return one row per selected line, with its context (``around``) and index in it (``at``)."""
    line_struct = (
        f"named_struct('number', number, 'hash', xxhash64(line), 'check', hash(line), "
        f"'words', {count_words('line')})"
    )
    lines = f"filter(transform({_LINES}, (line, number) -> {line_struct}), line -> line.words > 0)"

    def build_word_count_sql(n_lines: int) -> str:
        return " + ".join(
            f"get(lines, start + {offset}).words" for offset in range(n_lines)
        )

    word_count_cases = [
        (f"{build_word_count_sql(n)} >= {min_words}", n) for n in range(1, min_lines)
    ]
    window_size = case(
        [*word_count_cases, (f"start + {min_lines} <= size(lines)", min_lines)]
    )
    min_hash_index = let(
        "hashes",
        f"slice(lines, start + 1, {window_size}).hash",
        "start + int(array_position(hashes, array_min(hashes))) - 1",
    )
    selected_indices = f"transform({indices('size(lines)')}, start -> {min_hash_index})"
    context_index = f"least(place, {_max_extension_lines(min_lines) - 1})"
    fingerprint_struct = (
        f"named_struct('fingerprint', lines[place].hash, 'at', {context_index}, "
        f"'around', slice(lines, place - {context_index} + 1, {context_index} + {_max_extension_lines(min_lines)}))"
    )
    return docs.selectExpr(
        "doc_id", "xxhash64(text) AS version", f"{lines} AS lines"
    ).selectExpr(
        *_DOCUMENT_KEY,
        f"inline(transform(array_distinct(array_compact({selected_indices})), place -> {fingerprint_struct}))",
    )


def _candidate_runs(positions: DataFrame, min_lines: int, min_words: int) -> DataFrame:
    """Return the long runs covering each position within its context, keyed by content hash."""
    word_count = "aggregate(run.words, 0, (a, b) -> a + b)"
    extensions = ", ".join(
        f"named_struct('back', {lookback}, 'length', {length})"
        for length in range(1, _max_extension_lines(min_lines) + 1)
        for lookback in range(length)
    )
    return (
        positions.selectExpr("*", f"inline(array({extensions}))")
        .filter("back <= at AND at - back + length <= size(around)")
        .selectExpr(
            *_DOCUMENT_KEY, "slice(around, greatest(at - back, 0) + 1, length) AS run"
        )
        .filter(f"size(run) >= {min_lines} OR {word_count} >= {min_words}")
        .selectExpr(
            *_DOCUMENT_KEY,
            "array_min(run.number) AS first_line",
            "array_max(run.number) AS last_line",
            "xxhash64(run.hash) AS content",
            "hash(run.check) AS content_check",
        )
    )


def find_repeated_lines(
    docs: DataFrame, min_lines: int = 3, min_words: int = 50
) -> DataFrame:
    """Return the sorted ``repeated`` line numbers for each document that has a repeated run."""
    if min_lines < 1 or min_words < 1:
        raise ValueError("A run needs at least one line and one word.")
    positions = materialize(select_fingerprints(docs, min_lines, min_words))
    duplicate_fingerprints = (
        positions.groupBy("fingerprint")
        .count()
        .filter("count > 1")
        .select("fingerprint")
    )
    candidates = lookup_join(
        positions, duplicate_fingerprints, ["fingerprint"], _DOCUMENT_KEY, "left_semi"
    )
    runs = materialize(_candidate_runs(candidates, min_lines, min_words))

    content_key = ["content", "content_check"]
    run_position = "struct(doc_id, version, first_line)"
    first_occurrences = (
        runs.groupBy(*content_key)
        .agg(
            *to_aliased_columns(earliest=f"min({run_position})", occurrences="count(*)")
        )
        .filter("occurrences > 1")
    )
    return (
        lookup_join(runs, first_occurrences, content_key, _DOCUMENT_KEY, "inner")
        .filter(f"{run_position} > earliest")
        .selectExpr(*_DOCUMENT_KEY, "explode(sequence(first_line, last_line)) AS line")
        .groupBy(*_DOCUMENT_KEY)
        .agg(*to_aliased_columns(repeated="sort_array(collect_set(line))"))
    )


def remove_repeated_runs(
    docs: DataFrame, min_lines: int = 3, min_words: int = 50
) -> DataFrame:
    """Deduplicate long runs of lines in ``text``, keeping the first occurrence.

    Occurrences are ordered by ``doc_id``, then by starting line. Lines are split on ``\\n`` and
    must match exactly. Lines without words are ignored when comparing runs, and are removed only if
    they fall inside a removed run. Adds ``n_lines``, ``n_removed_lines`` and ``n_removed_runs``.

    Every row is returned. Null text stays null and has no lines; fully duplicated text becomes
    empty. Null ids sort first. Duplicate rows are treated as one document and get the same result,
    and different texts with the same id are ordered by hash. Empty input returns no rows. Existing
    columns with the same names as the three added columns are overwritten.
    """
    packed = pack_columns(docs, doc_id="doc_id", version="xxhash64(text)")
    repeated_lines = find_repeated_lines(docs, min_lines, min_words).hint(
        "shuffle_hash"
    )
    annotated = derive(
        derive(
            join_null_safe(packed, repeated_lines, _DOCUMENT_KEY), text="original.text"
        ),
        lines=f"nvl({_LINES}, array())",
        repeated="nvl(repeated, array())",
    )
    retained_lines = f"transform(array_except({indices('size(lines)')}, repeated), line -> lines[line])"
    run_starts = (
        "filter(repeated, (line, index) -> NOT get(repeated, index - 1) <=> line - 1)"
    )
    return unpack_columns(
        annotated,
        {
            "text": rf"if(size(repeated) = 0, text, array_join({retained_lines}, '\n'))",
            "n_lines": "bigint(size(lines))",
            "n_removed_lines": "bigint(size(repeated))",
            "n_removed_runs": f"bigint(size({run_starts}))",
        },
    )
