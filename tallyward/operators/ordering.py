"""Row numbering and top-N selection with an explicit sort order."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from tallyward.functions.sql_text import to_aliased_columns, derive, names, over
from tallyward.operators.joins import collect_if_small, lookup_join
from tallyward.session import materialize, create_small_df

# monotonically_increasing_id stores the position within a partition in this many low bits.
_POSITION_BITS = 33


def _partition_offset_expr(
    df: DataFrame, partition_expr: str, size_expr: str = "count(*)"
) -> str:
    """Return SQL for the total size of all preceding partitions. ``df`` must be materialized."""
    sizes = dict(df.groupBy(F.expr(partition_expr)).agg(F.expr(size_expr)).collect())
    offsets = accumulate(
        (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=0
    )
    return f"array({', '.join(f'{offset}L' for offset in offsets)})[{partition_expr}]"


def sort_and_number(
    df: DataFrame,
    order_by: Sequence[Column | str],
    name: str = "row_id",
    output_columns: Sequence[str] = ("*",),
) -> DataFrame:
    """Assign consecutive zero-based row numbers and select ``output_columns`` alongside them.

    The rows are range-sorted and materialized with their position within each partition. Adding
    the row counts of the preceding partitions gives the global position. ``order_by`` must not
    produce ties.
    """
    id_expr = f"monotonically_increasing_id() AS {name}"
    sorted_df = materialize(df.orderBy(*order_by).selectExpr(id_expr, *output_columns))
    offset = _partition_offset_expr(
        sorted_df, f"int(shiftright({name}, {_POSITION_BITS}))"
    )
    position = f"({name} & {(1 << _POSITION_BITS) - 1})"
    return sorted_df.selectExpr(
        f"{offset} + {position} AS {name}", f"* EXCEPT ({name})"
    )


def assign_number_ranges(
    df: DataFrame, order_by: Sequence[Column | str], count: str, name: str
) -> DataFrame:
    """Like ``sort_and_number``, but reserve ``count`` numbers per row and assign the range start.

    Input that is already range-partitioned by ``order_by`` is not shuffled again.
    """

    def add_local_offsets(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        running_total = 0
        for batch in batches:
            counts = batch[count].to_numpy()
            yield batch.append_column(
                name, pa.array(running_total + counts.cumsum() - counts)
            )
            running_total += counts.sum()

    schema = StructType([*df.schema, StructField(name, LongType())])
    with_offsets = df.orderBy(*order_by).mapInArrow(add_local_offsets, schema)
    sorted_df = materialize(derive(with_offsets, _partition="spark_partition_id()"))
    offset = _partition_offset_expr(sorted_df, "_partition", f"sum({count})")
    return derive(sorted_df, {name: f"{offset} + {name}"}).drop("_partition")


def number_within_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    name: str = "row_id",
    output_columns: Sequence[str] = ("*",),
) -> DataFrame:
    """Number each group's rows from 0. Unlike a window, this splits large groups across tasks."""
    return reset_numbers_per_group(
        sort_and_number(df, [*keys, *order_by], name, output_columns), keys, name
    )


def reset_numbers_per_group(
    numbered: DataFrame, keys: Sequence[str], name: str = "row_id"
) -> DataFrame:
    """Convert global row numbers to zero-based row numbers within each group."""
    group_offsets = numbered.groupBy(*keys).agg(
        *to_aliased_columns(_start=f"min({name})")
    )
    return lookup_join(numbered, group_offsets, keys, spread_by=[name]).selectExpr(
        f"{name} - _start AS {name}", f"* EXCEPT ({name}, _start)"
    )


def assign_codes(values: DataFrame, order_by: str, name: str) -> DataFrame:
    """Assign zero-based integer codes to a table of distinct values, in ascending order."""
    rows = collect_if_small(values)
    if rows is None:
        numbered = sort_and_number(values, [order_by], name)
        return numbered.selectExpr(f"* EXCEPT ({name})", f"int({name}) AS {name}")
    # Python, like Spark, sorts strings by code point; nulls come first.
    rows.sort(key=lambda row: (row[order_by] is not None, row[order_by]))
    encoded_rows = ((*row, code) for code, row in enumerate(rows))
    schema = StructType([*values.schema, StructField(name, IntegerType())])
    return create_small_df(values.sparkSession, encoded_rows, schema)


def factorize(
    df: DataFrame,
    column: str = "audit_label",
    order_by: str = "row_id",
    name: str = "target",
) -> DataFrame:
    """Encode a column's values from 0 in order of first appearance, and count rows per value."""
    first_seen_column = f"first_{order_by}"
    values = df.groupBy(column).agg(
        *to_aliased_columns(
            {first_seen_column: f"min({order_by})"}, row_count="count(*)"
        )
    )
    return assign_codes(values, first_seen_column, name).select(
        column, name, first_seen_column, "row_count"
    )


def top_n_per_group(
    df: DataFrame, per: Sequence[str], order_expr: str, count: int = 1
) -> DataFrame:
    """Return the first ``count`` rows of each group, ordered by the SQL in ``order_expr``.

    Spark applies the limit in every input task first, so a large group is never shuffled in full.
    """
    ranked = df.selectExpr("*", f"row_number() {over(per, order_expr)} AS _rank")
    return ranked.filter(f"_rank <= {count}").drop("_rank")


def first_rows(
    df: DataFrame, order_by: str, count: int = 5, per: Sequence[str] = ()
) -> DataFrame:
    """Return the first ``count`` rows of the table, or of each ``per`` group."""
    if per:
        return top_n_per_group(df, per, names(order_by), count)
    return df.orderBy(order_by).limit(count)


def last_rows(
    df: DataFrame, order_by: str, count: int = 5, per: Sequence[str] = ()
) -> DataFrame:
    """Return the last ``count`` rows of the table, or of each ``per`` group."""
    if per:
        return top_n_per_group(df, per, f"{names(order_by)} DESC", count)
    return df.orderBy(F.desc(order_by)).limit(count).orderBy(order_by)
