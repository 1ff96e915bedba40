"""A versioned Parquet table with atomic upserts by key."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cache, cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from tallyward.functions.sql_text import to_aliased_columns, derive, names
from tallyward.operators.joins import Lookup, lookup_join
from tallyward.operators.ordering import top_n_per_group
from tallyward.session import run_concurrently, create_small_df
from tallyward.sources.files import (
    list_dir,
    list_committed_folders,
    mark_complete,
    new_attempt_path,
)
from tallyward.sources.tables import escape_glob

CHANGES_PER_SNAPSHOT = 100


class StoredTable:
    """A merge-on-read table. Each commit is a directory of changed ``keys`` and their new ``rows``.

    Writing a key with no rows deletes it, and a table without key columns is append-only. Write
    cost scales with the size of the change, not the table. With multiple ``buckets``, keys and rows
    are hash-partitioned by key, and ``rows_of`` reads only the buckets it needs. The bucket count
    must never change. A bucket that accumulates many changes is compacted into a snapshot, after
    which its earlier files are no longer read and may be expired.

    If ``schema`` is given, a table with no stored data reads as empty instead of raising. Only a
    single writer is supported, and an instance does not see later commits from other instances.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        schema: str | None = None,
        buckets: int = 1,
    ) -> None:
        self.spark = spark
        self.path = path
        self.key = list(key)
        self._schema = schema
        self._buckets = range(buckets)
        self._bucket = f"pmod(xxhash64({names(*key)}), {buckets})"
        self._names_in = cache(
            lambda directory: {
                entry.path.rpartition("/")[2] for entry in list_dir(spark, directory)
            }
        )

    @cached_property
    def _commits(self) -> list[tuple[int, str, str]]:
        return list_committed_folders(self.spark, self.path)

    def _locate(self, folder: str, part: str, bucket: int) -> str | None:
        if len(self._buckets) == 1:
            return f"{folder}/{part}"
        name = f"_bucket={bucket}"
        return (
            f"{folder}/{part}/{name}"
            if name in self._names_in(f"{folder}/{part}")
            else None
        )

    def _folders(self, bucket: int, before: int | None = None) -> list[str]:
        """Return the commit directories of a bucket's latest snapshot and subsequent changes."""
        commit_dirs = []
        for version, kind, commit_dir in reversed(self._commits):
            if (before is None or version < before) and self._locate(
                commit_dir, "keys", bucket
            ):
                commit_dirs.append(commit_dir)
                if kind == "snapshot":
                    break
        return commit_dirs[::-1]

    def _read(
        self, part: str, buckets: Sequence[int], before: int | None, skip: int = 0
    ) -> DataFrame | None:
        candidate_paths = (
            self._locate(commit_dir, part, bucket)
            for bucket in buckets
            for commit_dir in self._folders(bucket, before)[skip:]
        )
        paths = [escape_glob(path) for path in candidate_paths if path]
        return self.spark.read.parquet(*paths) if paths else None

    def _commit(
        self, version: int, kind: str, rows: DataFrame, keys: DataFrame | None
    ) -> None:
        commit_dir = new_attempt_path(self.path, version, kind)
        commits = self._commits

        def write_part(part: str, df: DataFrame) -> None:
            df = derive(df, _version=f"{version}L")
            partition_cols = []
            if len(self._buckets) > 1:
                partition_cols = ["_bucket"]
                df = derive(df, _bucket=self._bucket).hint("rebalance", "_bucket")
            df.write.partitionBy(partition_cols).parquet(f"{commit_dir}/{part}")

        parts = {"rows": rows, "keys": keys} if self.key else {"rows": rows}
        run_concurrently(
            self.spark, *(partial(write_part, *part) for part in parts.items())
        )
        mark_complete(self.spark, commit_dir)
        commits.append((version, kind, commit_dir))

    @property
    def next_version(self) -> int:
        """The latest committed version plus one, or 0 for a new table."""
        return max((version + 1 for version, _, _ in self._commits), default=0)

    def write(
        self, version: int, rows: DataFrame, keys: DataFrame | None = None
    ) -> None:
        """Upsert ``rows``, replacing all existing rows for ``keys``.

        ``keys`` has one row per key and may include metadata columns. Writing a version that is
        already committed is a no-op.
        """
        if version < self.next_version:
            return
        self._commit(version, "change", rows, keys)
        if not self.key or version < CHANGES_PER_SNAPSHOT:
            return
        if to_compact := [
            b for b in self._buckets if len(self._folders(b)) > CHANGES_PER_SNAPSHOT
        ]:
            self._commit(
                version, "snapshot", self._rows(to_compact), self._keys(to_compact)
            )

    def _keys(self, buckets: Sequence[int], before: int | None = None) -> DataFrame:
        if (keys_df := self._read("keys", buckets, before)) is None:
            raise FileNotFoundError(f"Nothing has been stored in {self.path} yet")
        return top_n_per_group(keys_df, self.key, "_version DESC").drop("_version")

    def _rows(
        self,
        buckets: Sequence[int],
        before: int | None = None,
        row_filter: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        if (df := self._read("rows", buckets, before)) is None:
            if self._schema is None:
                raise FileNotFoundError(f"Nothing has been stored in {self.path} yet")
            return create_small_df(self.spark, [], self._schema)
        df = row_filter(df) if row_filter else df
        if (
            self.key
            and (changed_keys_df := self._read("keys", buckets, before, skip=1))
            is not None
        ):
            latest_df = changed_keys_df.groupBy(*self.key).agg(
                *to_aliased_columns(_latest="max(_version)")
            )
            df = lookup_join(df, latest_df, self.key, spread_by=df.columns)
            df = df.filter("_latest IS NULL OR _latest = _version")
        return df.drop("_version", "_latest")

    def keys(self, before: int | None = None) -> DataFrame:
        """Return the latest metadata of every key ever written, optionally ``before`` a version."""
        return self._keys(self._buckets, before)

    def rows(self, before: int | None = None) -> DataFrame:
        """Return the current rows, or the rows as they were ``before`` a version."""
        return self._rows(self._buckets, before)

    def rows_of(self, keys: DataFrame, before: int | None = None) -> DataFrame:
        """Return the rows matching ``keys``, reading only the buckets those keys hash to."""
        key_lookup = Lookup(keys.select(*self.key).distinct(), self.key)
        (buckets,) = key_lookup.table.selectExpr(f"collect_set({self._bucket})").first()
        return self._rows(
            buckets, before, lambda df: key_lookup.join(df, df.columns, "left_semi")
        )
