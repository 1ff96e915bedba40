"""Locate workbooks in the uploads table or in folders, and load their sheets."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from tallyward.conventions import LAYOUTS
from tallyward.functions.sql_text import to_aliased_columns, derive, over, strings
from tallyward.operators.joins import Lookup, lookup_join, repartition_for_compute
from tallyward.operators.ordering import top_n_per_group
from tallyward.session import register_module_by_value, create_small_df
from tallyward.sources.files import list_dir, qualify_path
from tallyward.sources.tables import escape_glob
from tallyward.sources.xlsx import CellLayout, decode_workbooks, select_grid_rows

FILE_KEY = ("clinic_id", "folder", "file_name")
SUFFIXES = (".xlsx", ".xls")

# A file's sheet requests are grouped into chunks of this size, and it is decoded once per chunk.
REQUESTS_PER_DECODE = 64

# Maps each of a submission's three files to the ledgers it contains.
FILE_LEDGERS = {
    "cashier_file": ("counter", "transfer"),
    "closing_file": ("closing",),
    "cashbook_file": ("cashbook",),
}

register_module_by_value(__name__)


@dataclass(frozen=True)
class MonthFiles:
    """Default file and sheet names in a monthly folder."""

    cashier_file: str = "Laporan kasir.xlsx"
    closing_file: str = "data sistem 1 - 31 mei.xlsx"
    closing_sheet: str = "PendapatanPerAkunClosing"
    cashbook_file: str = "ARUS KAS 2026.xlsx"
    cashbook_sheet: str = "Mei"


def filter_spreadsheets(uploads: DataFrame) -> DataFrame:
    """Keep uploads whose file name has a lowercase spreadsheet extension."""
    return uploads.filter(
        " OR ".join(f"endswith(file_name, '{suffix}')" for suffix in SUFFIXES)
    )


def get_latest_uploads(uploads: DataFrame) -> DataFrame:
    """Return each file's latest upload by ``uploaded_at``, then ``file_id``, without its bytes."""
    return top_n_per_group(
        uploads.drop("file_bytes"), FILE_KEY, "uploaded_at DESC, file_id DESC"
    )


def get_revised_uploads(uploads: DataFrame) -> DataFrame:
    """Return the deduplicated uploads of files with multiple versions, without their bytes."""
    versions = uploads.drop("file_bytes").distinct()
    revised_files = versions.groupBy(*FILE_KEY).count().filter("count > 1")
    return lookup_join(versions, revised_files, FILE_KEY, ["file_id"], "left_semi")


def with_file_bytes(files: DataFrame, uploads: DataFrame) -> DataFrame:
    """Add ``file_bytes`` by joining on ``file_id``. No other step shuffles file contents.

    The same shuffle deduplicates redelivered uploads and distributes the files for decoding.
    """
    lookup = Lookup(files, ["file_id"])
    contents = uploads.select("file_id", "file_bytes")
    if lookup.is_small:
        contents = lookup.join(contents, ["file_id"], "left_semi")
    deduped = top_n_per_group(
        repartition_for_compute(contents, ["file_id"]), ["file_id"], "file_id"
    )
    return deduped.join(
        repartition_for_compute(lookup.table, ["file_id"]).hint("merge"), "file_id"
    )


def filter_to_submitted_folders(
    uploads: DataFrame, submissions: DataFrame
) -> DataFrame:
    """Keep uploads located directly in a submitted folder."""
    join_keys = ["clinic_id", "folder"]
    submitted_folders = submissions.select(*join_keys).distinct()
    return lookup_join(uploads, submitted_folders, join_keys, ["file_id"], "left_semi")


def _sheet_name_column(ledger: str) -> str:
    if ledger in FILE_LEDGERS["cashier_file"]:
        return strings(*LAYOUTS[ledger].sheet_names)
    return f"{ledger}_sheet"


def locate_files(submissions: DataFrame, uploads: DataFrame) -> DataFrame:
    """Return each file's ``ledgers``, ``sheets`` and latest upload, three rows per submission.

    ``file_id`` is null for a file that was never uploaded. File contents are not read.
    """
    file_structs = ", ".join(
        f"struct({file_col} AS file_name, array({strings(*ledgers)}) AS ledgers,"
        f" array({', '.join(map(_sheet_name_column, ledgers))}) AS sheets)"
        for file_col, ledgers in FILE_LEDGERS.items()
    )
    expected_files = submissions.selectExpr(
        "submission_id", "clinic_id", "folder", f"inline(array({file_structs}))"
    )
    return lookup_join(
        expected_files, get_latest_uploads(uploads), FILE_KEY, ["submission_id"]
    )


def find_missing_files(located_files: DataFrame) -> DataFrame:
    """Return one row per submission and ledger for which ``locate_files`` found no upload."""
    return located_files.filter("file_id IS NULL").selectExpr(
        "submission_id",
        "explode(ledgers) AS ledger",
        "'missing_file' AS fault",
        "'There is no file ' || nvl(file_name, 'without a name') AS error",
    )


def decode_located_files(
    located_files: DataFrame, uploads: DataFrame, shape: CellLayout
) -> DataFrame:
    """Decode the sheet for each submission and ``ledger`` whose file ``locate_files`` found."""
    requests = located_files.filter("file_id IS NOT NULL").selectExpr(
        "submission_id",
        "file_id",
        "inline(arrays_zip(ledgers, sheets)) AS (ledger, asked_for)",
    )
    chunk_id = f"row_number() {over(['file_id'], 'submission_id, ledger')} div {REQUESTS_PER_DECODE}"
    files = (
        derive(requests, turn=chunk_id)
        .groupBy("file_id", "turn")
        .agg(
            *to_aliased_columns(
                requests="collect_list(struct(submission_id, ledger, asked_for))"
            )
        )
    )
    sheets = F.array_distinct("requests.asked_for")
    decoded = decode_workbooks(
        with_file_bytes(files.drop("turn"), uploads), sheets, shape=shape
    )
    matching_requests = (
        "inline(filter(requests, request -> request.asked_for <=> sheet))"
    )
    return decoded.selectExpr(matching_requests, "* EXCEPT (requests)").drop(
        "asked_for"
    )


def _read_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    # recursiveFileLookup disables partition discovery, so key=value folders don't become columns.
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    return reader.load([escape_glob(path) for path in paths])


def _as_list(paths: str | Sequence[str]) -> list[str]:
    return [paths] if isinstance(paths, str) else list(paths)


def read_sheet(
    spark: SparkSession, paths: str | Sequence[str], sheet: str
) -> DataFrame:
    """Read the named sheet from each file as grid rows tagged with ``source_file``.

    A nonexistent path raises immediately; a corrupt file or a missing sheet fails the Spark job.
    """
    files = _read_files(spark, _as_list(paths)).select("path", "content")
    files = files.toDF("source_file", "file_bytes")
    decoded = decode_workbooks(files, F.array(F.lit(sheet)))
    error_expr = F.raise_error(F.concat_ws(": ", "source_file", "fault", "error"))
    row_no = F.when(F.col("fault").isNull(), F.col("row_no")).otherwise(error_expr)
    return select_grid_rows(decoded.withColumn("row_no", row_no))


def _read_bytes(uri: str) -> bytes | None:
    try:
        file_system, path = FileSystem.from_uri(uri)
        with file_system.open_input_file(path) as stream:
            return stream.read()
    except (OSError, pa.ArrowException):
        return None


@F.arrow_udf(BinaryType())
def _read_bytes_batch(uris: pa.Array) -> pa.Array:
    return pa.array(map(_read_bytes, uris.to_pylist()), pa.binary())


def _distinct_folders(spark: SparkSession, folders: str | Sequence[str]) -> list[str]:
    return sorted({qualify_path(spark, folder) for folder in _as_list(folders)})


def read_folder_uploads(spark: SparkSession, folders: str | Sequence[str]) -> DataFrame:
    """Read every spreadsheet directly inside the folders, using the uploads table's schema.

    Spark's reader skips empty files and names that start with ``_`` or ``.``, so executors read
    those directly. Any they cannot access get null content and are reported as unreadable.
    """
    regular_files, skipped_files = [], []
    for folder in _distinct_folders(spark, folders):
        for child in list_dir(spark, folder):
            name = child.path.rpartition("/")[2]
            if child.is_file and name.endswith(SUFFIXES):
                (
                    regular_files
                    if child.length and name[0] not in "_."
                    else skipped_files
                ).append(child)

    listing_schema = (
        "path string, uri string, is_file boolean, length bigint, modified_ms bigint"
    )
    files = create_small_df(spark, skipped_files, listing_schema).select(
        "path",
        F.timestamp_millis("modified_ms").alias("modificationTime"),
        "length",
        _read_bytes_batch("uri").alias("content"),
    )
    if regular_files:
        files = files.unionByName(
            _read_files(spark, [child.path for child in regular_files])
        )
    return files.selectExpr(
        "xxhash64(path, modificationTime, length) AS file_id",
        "0L AS clinic_id",
        "regexp_extract(path, '(?s)(.*)/') AS folder",
        "substring_index(path, '/', -1) AS file_name",
        "modificationTime AS uploaded_at",
        "content AS file_bytes",
    )


def build_folder_submissions(
    spark: SparkSession, folders: str | Sequence[str], names: MonthFiles
) -> DataFrame:
    """Build one submission per folder, all with the same file and sheet names."""
    folders_df = create_small_df(
        spark, zip(_distinct_folders(spark, folders)), "folder string"
    )
    return derive(folders_df, clinic_id="0L").select(
        F.xxhash64("clinic_id", "folder").alias("submission_id"),
        "clinic_id",
        "folder",
        *(F.lit(value).alias(name) for name, value in asdict(names).items()),
    )


def read_first_sheets(files: DataFrame) -> DataFrame:
    """Decode the first sheet of each upload with ``decode_workbooks``."""
    return decode_workbooks(
        files.drop("uploaded_at"), first_only=True, shape=CellLayout.RAGGED
    )


def read_workbook_folder(
    spark: SparkSession, folders: str | Sequence[str]
) -> DataFrame:
    """Decode the first sheet of every spreadsheet directly inside the folders."""
    return read_first_sheets(read_folder_uploads(spark, folders))
