"""CSV writer for exporting many small partitions to a mounted file system.

Without its native library, Hadoop forks a process to set permissions on every local directory,
file and checksum. For small partitions, that overhead dominates the write. Here Spark formats and
sorts the lines as its built-in writer would, and each task writes its files directly.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from itertools import groupby
from operator import itemgetter
from pathlib import Path

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyward.functions.sql_text import names, strings
from tallyward.session import register_module_by_value, create_small_df

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

register_module_by_value(__name__)


def _write_parts(
    batches: Iterator[pa.RecordBatch], root: str, header: bytes
) -> Iterator[pa.RecordBatch]:
    """Write each part atomically via a hidden temp file. Task retries reuse the same final name."""
    task_context = TaskContext.get()
    file_name = f"part-{task_context.partitionId():05d}.csv"
    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    for partition_dir, lines in groupby(rows, itemgetter(0)):
        temp_path = Path(
            root, partition_dir, f".{file_name}.{task_context.taskAttemptId()}"
        )
        temp_path.parent.mkdir(parents=True, exist_ok=True)
        with temp_path.open("xb") as file:
            file.write(header)
            file.writelines(line for _, line in lines)
        temp_path.replace(temp_path.with_name(file_name))
    return iter(())


def write_csv_folders(
    df: DataFrame,
    root: str,
    partition_cols: Sequence[str],
    options: Mapping[str, object],
) -> None:
    """Write ``df`` as CSV to a new directory, partitioned by the integer ``partition_cols``.

    All executors must have ``root`` mounted. Each file starts with a header.
    """
    data_cols = [name for name in df.columns if name not in partition_cols]
    fields = F.struct(*map(names, data_cols))
    line = (
        F.concat(F.to_csv(fields, dict(options)), F.lit("\n"))
        .cast("binary")
        .alias("line")
    )
    header_schema = ", ".join(f"{names(name)} string" for name in data_cols)
    header = (
        create_small_df(df.sparkSession, [data_cols], header_schema)
        .select(line)
        .first()
        .line
    )
    segments = (
        f"{strings(f'{key}=')} || nvl(string({names(key)}), '{_NULL_PARTITION}')"
        for key in partition_cols
    )
    partition_dir = F.concat_ws("/", *map(F.expr, segments)).alias("subfolder")

    Path(root).mkdir(parents=True)
    lines_df = df.sortWithinPartitions(*partition_cols).select(partition_dir, line)
    lines_df.mapInArrow(
        partial(_write_parts, root=root, header=header), lines_df.schema
    ).collect()
    Path(root, "_SUCCESS").touch()
