"""Diff each version of a workbook against the previous version."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallyward.functions.sql_text import to_aliased_columns, names
from tallyward.operators.ordering import sort_and_number
from tallyward.session import materialize

# A row's non-null cells with their positions, so that trailing blanks don't affect the comparison.
_FILLED_CELLS_EXPR = "array_compact(transform(cells, (cell, at) -> at || ':' || cell))"


def _link_previous_versions(versions: DataFrame, file_key: Sequence[str]) -> DataFrame:
    """Map each ``file_id`` to its ``previous_file_id``. Scales to any number of versions per file."""
    numbered = sort_and_number(versions, [*file_key, "uploaded_at", "file_id"], "place")
    previous = numbered.selectExpr(
        *file_key, "place + 1 AS place", "file_id AS previous_file_id"
    )
    return numbered.join(previous, [*file_key, "place"]).select(
        "file_id", "previous_file_id"
    )


def diff_revisions(decoded: DataFrame, file_key: Sequence[str]) -> DataFrame:
    """Count rows kept, added and removed per sheet between consecutive readable file versions.

    Rows are compared as multisets of their content, ignoring row numbers and blank rows.
    Only a SHA-256 digest of each row is shuffled.
    """
    row_digests = materialize(
        decoded.filter("fault IS NULL")
        .selectExpr("*", f"{_FILLED_CELLS_EXPR} AS filled")
        .selectExpr(
            "file_id",
            "sheet",
            "if(size(filled) > 0, unhex(sha2(to_json(filled), 256)), NULL) AS digest",
            f"nvl2(row_no, NULL, struct({names(*file_key)}, uploaded_at)) AS upload",
        )
    )
    versions = (
        row_digests.filter("upload IS NOT NULL")
        .select("file_id", "upload.*")
        .distinct()
    )
    version_pairs = _link_previous_versions(versions, file_key).selectExpr(
        "*", "explode(array(file_id, previous_file_id)) AS version"
    )
    sheet_key = ["file_id", "sheet", "previous_file_id"]
    count_aggs = to_aliased_columns(
        now="count(digest) FILTER (WHERE version = file_id)",
        earlier="count(digest) FILTER (WHERE version = previous_file_id)",
    )
    diff_aggs = to_aliased_columns(
        rows_kept="sum(least(now, earlier))",
        rows_added="sum(greatest(now - earlier, 0))",
        rows_removed="sum(greatest(earlier - now, 0))",
    )
    joined = row_digests.withColumnRenamed("file_id", "version").join(
        version_pairs, "version"
    )
    return (
        joined.groupBy(*sheet_key, "digest")
        .agg(*count_aggs)
        .groupBy(*sheet_key)
        .agg(*diff_aggs)
    )
