"""Skew-aware joins for data in which a single key holds a large share of the rows.

A skewed key is split across several *salt buckets*, each of which can run in a different task.
Matching rows from the other side are replicated to all of its buckets. Every other key has one
bucket and is not replicated.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tallyward.functions.sql_text import to_aliased_columns, names
from tallyward.session import materialize, get_shuffle_partitions

# Size limits for collecting or broadcasting. Callers with narrow rows may raise the row limit.
SMALL_TABLE_ROWS = 20_000
MAX_BROADCAST_CHARS = 4_000_000

# The list of skewed keys is broadcast, so its length is capped. A key outside the top N
# holds less than 1/N of the rows and is joined in a single bucket.
MAX_SKEWED_KEYS = 10_000

# Rows per salt bucket. Many-to-many joins use smaller buckets, because their sizes multiply.
LOOKUP_LANE_ROWS = 20_000
PAIR_LANE_ROWS = 1_000

# Sampling about this many rows per bucket estimates its size with a relative error of about 1/7.
_SAMPLES_PER_SALT_BUCKET = 50


def _text_length_expr(df: DataFrame) -> str:
    """Build SQL for the total length of a row's string columns."""
    length_exprs = [
        f"nvl(length({names(name)}), 0)"
        for name, dtype in df.dtypes
        if dtype == "string"
    ]
    return " + ".join(["0L", *length_exprs])


def collect_if_small(df: DataFrame) -> list[Row] | None:
    """Collect ``df`` if it is within the broadcast size limits; otherwise return None.

    A row that exceeds its share of the character limit is replaced with null on the executor, so it
    never reaches the driver.
    """
    within_limit = (
        f"({_text_length_expr(df)}) * {SMALL_TABLE_ROWS} <= {MAX_BROADCAST_CHARS}"
    )
    collected = df.selectExpr(f"if({within_limit}, struct(*), NULL)").take(
        SMALL_TABLE_ROWS + 1
    )
    rows = [row for (row,) in collected]
    return rows if len(rows) <= SMALL_TABLE_ROWS and None not in rows else None


def repartition_for_compute(
    df: DataFrame, keys: Sequence[str | Column] = ()
) -> DataFrame:
    """Repartition across all shuffle partitions, by key or round-robin, for compute-heavy work.

    Without an explicit partition count, Spark coalesces partitions by their size in bytes.
    """
    return df.repartition(get_shuffle_partitions(df.sparkSession), *keys)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the key columns from ``left``."""
    key_aliases = {key: f"_right_{key}" for key in keys}
    condition = " AND ".join(
        f"{names(key)} <=> {names(alias)}" for key, alias in key_aliases.items()
    )
    if how in ("left_semi", "left_anti"):
        # Spark pushes these joins down to where ``left`` may still have the same non-key columns.
        right = right.select(*keys)
    joined_df = left.join(right.withColumnsRenamed(key_aliases), F.expr(condition), how)
    return joined_df.drop(*key_aliases.values())


def find_skewed_groups(
    df: DataFrame,
    group: Mapping[str, str],
    spread_by: Sequence[str],
    row_threshold: int,
) -> DataFrame:
    """Return up to ``MAX_SKEWED_KEYS`` groups above ``row_threshold``, with estimated ``rows``.

    The result only affects how a join is partitioned, never which rows it returns. Sizes are
    therefore estimated from a fixed fraction of the rows, which avoids a full shuffle.
    """
    sample_interval = max(row_threshold // _SAMPLES_PER_SALT_BUCKET, 1)
    return (
        df.filter(f"hash({names(*spread_by)}) + {2**31} < {2**32 // sample_interval}")
        .groupBy(*to_aliased_columns(group))
        .agg(*to_aliased_columns(rows=f"count(*) * {sample_interval}"))
        .filter(f"rows > {row_threshold}")
        .orderBy(F.desc("rows"), *group)
        .limit(MAX_SKEWED_KEYS)
    )


def _estimate_salt_buckets(
    df: DataFrame, keys: Sequence[str], spread_by: Sequence[str], bucket_size: int
) -> DataFrame:
    """Estimate the bucket count per skewed key hash. A collision merely salts a non-skewed key."""
    skew_df = find_skewed_groups(
        df, {"_heavy_key": f"xxhash64({names(*keys)})"}, spread_by, bucket_size
    )
    num_buckets = f"least(ceil(rows / {bucket_size}), {4 * get_shuffle_partitions(df.sparkSession)})"
    return F.broadcast(
        skew_df.selectExpr("_heavy_key", f"int({num_buckets}) AS _lanes")
    )


def _with_salt(
    df: DataFrame,
    skew_df: DataFrame,
    keys: Sequence[str],
    name: str,
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Salt each row by hashing ``spread_by``; if empty, replicate it to all buckets of its key."""
    if spread_by:
        salt_expr = f"int(pmod(xxhash64({names(*spread_by)}), nvl(_lanes, 1)))"
    else:
        salt_expr = "explode(sequence(0, nvl(_lanes, 1) - 1))"
    joined_df = df.join(
        skew_df, F.expr(f"xxhash64({names(*keys)}) = _heavy_key"), "left"
    )
    return joined_df.selectExpr(
        "* EXCEPT (_heavy_key, _lanes)", f"{salt_expr} AS {name}"
    )


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "left",
    shuffled: bool = False,
) -> DataFrame:
    """Join a lookup table of any size, with one row per key, onto ``rows``. Null keys match.

    ``spread_by`` names the columns to salt by, which should vary within a key, such as an id.
    ``rows`` is scanned a second time to detect skewed keys. If ``shuffled`` is set, neither side is
    ever broadcast.
    """
    skew_df = _estimate_salt_buckets(rows, keys, spread_by, LOOKUP_LANE_ROWS)
    replicated_df = _with_salt(lookup_df, skew_df, keys, "_lane")
    return join_null_safe(
        _with_salt(rows, skew_df, keys, "_lane", spread_by),
        replicated_df.hint("merge") if shuffled else replicated_df,
        [*keys, "_lane"],
        how,
    ).drop("_lane")


class Lookup:
    """A lookup table with one row per key that is usually small, but can grow with the data.

    The table is materialized once and then measured. Joins broadcast it if it is small and shuffle
    it otherwise. A local relation is already on the driver, so measuring it needs no Spark job.
    """

    def __init__(
        self, table: DataFrame, keys: Sequence[str], max_rows: int | None = None
    ) -> None:
        self.table, self._keys = table, list(keys)
        if table._jdf.queryExecution().optimizedPlan().nodeName() == "LocalRelation":
            lengths = [
                length
                for (length,) in table.selectExpr(_text_length_expr(table)).collect()
            ]
            row_count, char_count = len(lengths), sum(lengths)
        else:
            self.table = materialize(table)
            size_df = self.table.selectExpr(
                "count(*)", f"nvl(sum({_text_length_expr(table)}), 0)"
            )
            row_count, char_count = size_df.first()
        within_row_limit = row_count <= (max_rows or SMALL_TABLE_ROWS)
        self.is_empty = row_count == 0
        self.is_small = within_row_limit and char_count <= MAX_BROADCAST_CHARS

    def join(
        self, rows: DataFrame, spread_by: Sequence[str], how: str = "left"
    ) -> DataFrame:
        """Join the table onto ``rows``, by broadcast if it is small or else via ``lookup_join``."""
        if self.is_small:
            return join_null_safe(rows, F.broadcast(self.table), self._keys, how)
        return lookup_join(rows, self.table, self._keys, spread_by, how)


def split_by_group_size(
    df: DataFrame, keys: Sequence[str], max_rows: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into rows from groups of at most ``max_rows``, and the rest (None if empty)."""
    large_groups = Lookup(df.groupBy(*keys).count().filter(f"count > {max_rows}"), keys)
    if large_groups.is_empty:
        return df, None
    return large_groups.join(df, df.columns, "left_anti"), large_groups.join(
        df, df.columns, "left_semi"
    )


def salted_inner_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], condition: str = "true"
) -> DataFrame:
    """Run a many-to-many inner join, salting skewed keys into a grid of left by right buckets.

    Apart from the keys, the two sides must not share column names. Sorting is fastest with the
    most selective key first.
    """
    left_cols = [name for name in left.columns if name not in keys]
    right_cols = [name for name in right.columns if name not in keys]
    left_skew_df = _estimate_salt_buckets(left, keys, left_cols, PAIR_LANE_ROWS)
    right_skew_df = _estimate_salt_buckets(right, keys, right_cols, PAIR_LANE_ROWS)
    left = _with_salt(left, left_skew_df, keys, "_left_lane", left_cols)
    right = _with_salt(right, right_skew_df, keys, "_right_lane", right_cols)
    left = _with_salt(left, right_skew_df, keys, "_right_lane")
    right = _with_salt(right, left_skew_df, keys, "_left_lane")
    salted_keys = [*keys, "_left_lane", "_right_lane"]
    joined_df = repartition_for_compute(left, salted_keys).join(
        repartition_for_compute(right, salted_keys).hint("merge"), salted_keys
    )
    return joined_df.filter(condition).drop("_left_lane", "_right_lane")
