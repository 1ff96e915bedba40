"""Readers and writers for job artifacts: exports, fitted parameters and reports."""

from __future__ import annotations

import json
import logging
import re
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegralType, StructType

from tallyward.functions.sql_text import to_aliased_columns
from tallyward.operators.features import (
    CATEGORIES,
    FEATURES,
    SCALED,
    OutlierBounds,
    FittedParams,
    Scaling,
)
from tallyward.operators.joins import Lookup
from tallyward.operators.relational import project
from tallyward.session import new_scratch_path, run_concurrently, create_small_df
from tallyward.sources.files import (
    list_committed_folders,
    exists,
    mark_complete,
    mounted_path,
    new_attempt_path,
    read_text,
    write_text,
)
from tallyward.sources.mounted_csv import write_csv_folders
from tallyward.sources.stored_table import StoredTable
from tallyward.sources.tables import escape_glob

log = logging.getLogger("tallyward")

SCALER_SCHEMA = "measure string, row_count bigint, mean double, scale double"
_FENCES_SCHEMA = "lower_fence decimal(30,5), upper_fence decimal(30,5)"
_CODES_SCHEMA = "value string, code int"
_MAX_LABELS = 20_000
_SPLITS = ("train", "test")
_SPLIT_PARTS = {"X": FEATURES, "y": ("target",)}

# Use standard CSV quoting and preserve leading and trailing whitespace.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


class JobOutput:
    """The outputs of one job run, stored in a numbered subdirectory of the job's output directory.

    On completion, a run becomes ``current`` and atomically supersedes all earlier runs' outputs.
    Readers therefore never see a mix of two runs, even after an interruption.
    """

    def __init__(self, spark: SparkSession, output_dir: str, folder: str) -> None:
        self.spark = spark
        self.output_dir = output_dir
        self.folder = folder
        self.figures: dict[str, object] = {}
        self._tables: dict[str, StoredTable] = {}

    @classmethod
    def current(cls, spark: SparkSession, output_dir: str) -> JobOutput:
        """Return the outputs of the latest committed run."""
        runs = list_committed_folders(spark, output_dir)
        if not runs:
            raise FileNotFoundError(f"No run has completed in {output_dir}")
        return cls(spark, output_dir, runs[-1][-1])

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def require(self, *names: str) -> None:
        """Raise ``FileNotFoundError`` if any of the named outputs is missing from the run."""
        if missing := [
            name for name in names if not exists(self.spark, self.path(name))
        ]:
            raise FileNotFoundError(
                f"The run in {self.folder} saved no {', '.join(missing)}"
            )

    def table(self, name: str, key: Sequence[str] = (), **table_options) -> StoredTable:
        """Return a table shared by all runs in the output directory, cached by name."""
        table = StoredTable(
            self.spark, f"{self.output_dir}/{name}", key, **table_options
        )
        return self._tables.setdefault(name, table)

    def note(self, **metrics: object) -> None:
        """Add metrics to the run summary."""
        self.figures.update(metrics)

    def note_totals(self, df: DataFrame, **totals: str) -> None:
        """Evaluate SQL aggregates over ``df`` and add them to the run summary."""
        self.note(**df.agg(*to_aliased_columns(totals)).first().asDict())

    def write_table(self, name: str, df: DataFrame, per: Sequence[str] = ()) -> None:
        """Export ``df`` as CSV with a header, partitioned by the ``per`` columns."""
        has_int_keys = per and all(
            isinstance(df.schema[key].dataType, IntegralType) for key in per
        )
        if has_int_keys and (local_path := mounted_path(self.spark, self.path(name))):
            write_csv_folders(df, local_path, per, _CSV_OPTIONS)
        else:
            df.write.partitionBy(*per).options(**_CSV_OPTIONS).csv(self.path(name))

    def read_table(
        self, name: str, schema: StructType | str, multi_line: bool = True
    ) -> DataFrame:
        """Read a CSV export. Files are splittable across tasks only if ``multi_line`` is False."""
        reader = self.spark.read.schema(schema).options(**_CSV_OPTIONS)
        path = escape_glob(self.path(name))
        return reader.csv(
            path, multiLine=multi_line, mode="FAILFAST", enforceSchema=False
        )

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as Parquet and return a DataFrame backed by the written files."""
        (df.coalesce(1) if df.isLocal() else df).write.parquet(self.path(name))
        return self.stored(name, df.schema)

    def stored(self, name: str, schema: StructType | str) -> DataFrame:
        """Read a Parquet table written by ``store``."""
        return self.spark.read.schema(schema).parquet(escape_glob(self.path(name)))

    def report(self, name: str, df: DataFrame) -> None:
        """Write ``df`` as CSV under ``reports/`` for manual follow-up."""
        self.write_table(f"reports/{name}", df)

    def write_json(self, name: str, content: object) -> None:
        """Write a small UTF-8 JSON document."""
        write_text(
            self.spark,
            self.path(name),
            json.dumps(content, indent=2, ensure_ascii=False),
        )

    def read_json(self, name: str):
        """Read a JSON document written by ``write_json``."""
        self.require(name)
        return json.loads(read_text(self.spark, self.path(name)))


@contextmanager
def job_run(
    spark: SparkSession, job: str, output_dir: str | None = None
) -> Iterator[JobOutput]:
    """Start a run and, unless it fails, publish it with its figures in ``summary.json``.

    Without an output folder, a new one in the cluster's shared folder is used.
    """
    output_dir = (
        str(output_dir).rstrip("/") if output_dir else new_scratch_path(spark, job)
    )
    last_run = max(
        (number for number, _, _ in list_committed_folders(spark, output_dir)),
        default=0,
    )
    output = JobOutput(
        spark, output_dir, new_attempt_path(output_dir, last_run + 1, "run")
    )
    yield output
    output.write_json(
        "summary.json", {"job": job, **dict(sorted(output.figures.items()))}
    )
    mark_complete(spark, output.folder)
    log.info("%s wrote %s: %s", job, output.folder, output.figures)


def write_splits(output: JobOutput, rows: DataFrame, per: Sequence[str] = ()) -> None:
    """Export ``X_train``, ``X_test``, ``y_train`` and ``y_test`` with join key ``row_id``."""

    def write_split(part: str, split: str) -> None:
        columns = [*per, "row_id", *_SPLIT_PARTS[part]]
        split_df = rows.filter(f"split = '{split}'")
        output.write_table(
            f"{part}_{split}", project(split_df, keep=columns, strict=False), per
        )

    actions = (
        partial(write_split, part, split) for part in _SPLIT_PARTS for split in _SPLITS
    )
    run_concurrently(output.spark, *actions)


def read_splits(output: JobOutput) -> DataFrame:
    """Read the four exports as one DataFrame of ``row_id``, features, ``target`` and ``split``."""

    def read_split(part: str, split: str) -> DataFrame:
        fields = (
            f"{name} {'double' if name in SCALED else 'int'}"
            for name in _SPLIT_PARTS[part]
        )
        schema = ", ".join(["row_id bigint", *fields])
        df = output.read_table(f"{part}_{split}", schema, multi_line=False)
        return df.selectExpr("*", f"'{split}' AS split")

    features_df, targets_df = (
        read_split(part, "train").union(read_split(part, "test"))
        for part in _SPLIT_PARTS
    )
    joined_df = features_df.join(targets_df, ["row_id", "split"])
    return joined_df.select("row_id", *FEATURES, "target", "split")


def write_label_mapping(output: JobOutput, labels: DataFrame) -> None:
    """Write ``label_mapping.json``, from target to label, and note each label's row count."""
    mapping = Lookup(
        labels.select("target", "audit_label", "row_count"), ["target"], _MAX_LABELS
    )
    if not mapping.is_small:
        raise ValueError(
            "The audit labels are too many or too long to be the classes of a model."
        )
    classes = sorted(mapping.table.collect())
    output.write_json(
        "label_mapping.json", {target: label for target, label, _ in classes}
    )
    output.note(label_rows={label: row_count for _, label, row_count in classes})


def read_label_mapping(output: JobOutput) -> list[str]:
    """Return a run's saved labels, ordered by target index."""
    mapping = output.read_json("label_mapping.json")
    return [mapping[str(target)] for target in range(len(mapping))]


def code_table_name(column: str) -> str:
    return "params/codes_" + re.sub(r"\W+", "_", column.lower())


def write_scaler(output: JobOutput, scaler: Mapping[str, Scaling]) -> None:
    """Save each measure's row count, mean and scale."""
    rows = [(name, *scaling) for name, scaling in scaler.items()]
    output.store("params/scaler", create_small_df(output.spark, rows, SCALER_SCHEMA))


def write_codes(output: JobOutput, codes: Mapping[str, DataFrame]) -> None:
    """Save one value-to-code table per column, named after the column."""
    actions = (
        partial(output.store, code_table_name(name), table)
        for name, table in codes.items()
    )
    run_concurrently(output.spark, *actions)


def write_fitted_params(output: JobOutput, params: FittedParams) -> None:
    """Save the scaler, outlier bounds and per-column code tables as Parquet under ``params/``."""
    bounds_df = create_small_df(output.spark, [params.fences], _FENCES_SCHEMA)
    run_concurrently(
        output.spark,
        partial(write_scaler, output, params.scaler),
        partial(output.store, "params/fences", bounds_df),
        partial(write_codes, output, params.codes),
    )


def read_fitted_params(output: JobOutput) -> FittedParams:
    """Load the parameters saved by ``write_fitted_params``."""
    output.require("params/scaler", "params/fences", *map(code_table_name, CATEGORIES))
    scaler_rows = output.stored("params/scaler", SCALER_SCHEMA).collect()
    return FittedParams(
        {measure: Scaling(*scaling) for measure, *scaling in scaler_rows},
        OutlierBounds(*output.stored("params/fences", _FENCES_SCHEMA).first()),
        {
            column: output.stored(code_table_name(column), _CODES_SCHEMA)
            for column in CATEGORIES
        },
    )
