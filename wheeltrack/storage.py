"""Hadoop file system utilities and scratch storage shared by all executors."""

import re
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import reduce
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession

from wheeltrack.session import is_local

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Matches part files, partition folders, marker files and checksums.
_WRITTEN_BY_SPARK = re.compile(r"part-\d|\w+=|_|\..*\.crc$")

# Maps each table created by `materialize` in this process to its scratch folder.
_SCRATCH_TABLES: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_TABLES_IN_SCOPE: ContextVar[list[DataFrame]] = ContextVar("tables_in_scope")


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def get_base_url(spark: SparkSession, path: str) -> str:
    """Return the base folder of a file, folder or glob pattern, encoded as in the files' URLs."""
    fs, hadoop_path = _resolve_hadoop_path(spark, qualify_path(spark, path))
    while not fs.isDirectory(hadoop_path):
        hadoop_path = hadoop_path.getParent()
    return hadoop_path.toUri().getRawPath().rstrip("/") + "/"


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_write_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the folder has the `_SUCCESS` marker of a completed Spark write."""
    return exists(spark, f"{path}/_SUCCESS")


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """List the names of a folder's direct children; return an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def has_glob_match(spark: SparkSession, pattern: str) -> bool:
    """Return whether any path matches a glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def size_in_bytes(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    matches = fs.globStatus(hadoop_path) or ()
    return sum(fs.getContentSummary(match.getPath()).getLength() for match in matches)


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def rename(spark: SparkSession, source: str, target: str) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, source)
    if not fs.rename(hadoop_path, _resolve_hadoop_path(spark, target)[1]):
        raise OSError(f"could not rename {source} to {target}")


def merge_part_files(spark: SparkSession, folder: str, target: str) -> None:
    """Concatenate a folder's text part files in one task, then rename the result to `target`."""
    names = [name for name in list_names(spark, folder) if name.startswith("part-")]
    names.sort(key=lambda name: (len(name), name))
    # Read each part separately, since a scan of the whole folder would order them by size.
    parts = (spark.read.text(f"{folder}/{name}", lineSep="\n") for name in names)
    lines = reduce(DataFrame.union, parts)
    staging_path = f"{target}.{uuid.uuid4().hex}"
    lines.coalesce(1).write.options(compression="none", maxRecordsPerFile=0).text(
        staging_path
    )
    [part] = [
        name for name in list_names(spark, staging_path) if name.startswith("part-")
    ]
    rename(spark, f"{staging_path}/{part}", target)
    fs, hadoop_path = _resolve_hadoop_path(spark, staging_path)
    fs.delete(hadoop_path, True)


def validate_input_path(spark: SparkSession, source: str, output: str) -> None:
    """Check that the input exists and that a job cannot overwrite it or read its own output."""
    if not has_glob_match(spark, source):
        raise FileNotFoundError(f"{source} does not exist")
    source_prefix, output_prefix = (
        f"{qualify_path(spark, path)}/" for path in (source, output)
    )
    if source_prefix.startswith(output_prefix):
        raise ValueError(f"the input {source} lies inside the output folder {output}")
    if output_prefix.startswith(source_prefix):
        raise ValueError(f"the output {output} lies inside the input folder {source}")


def resolve_save_mode(
    spark: SparkSession, output: str, replace: bool, source: str | None = None
) -> str:
    """Return the save mode for the datasets that a job writes under `output`.

    An existing folder raises an error unless `replace` is set. Even then, only the job's own
    datasets are overwritten; the folder itself and its other contents are preserved.
    """
    if source:
        validate_input_path(spark, source, output)
    if not replace and exists(spark, output):
        raise FileExistsError(f"{output} already exists; ask for it to be replaced")
    return "overwrite" if replace else "errorifexists"


def save(
    df: DataFrame,
    path: str,
    mode: str,
    file_format: str = "parquet",
    partition_by: Sequence[str] = (),
    **options: object,
) -> None:
    """Write a dataset, refusing to overwrite a folder that contains anything but Spark output."""
    if mode.lower() == "overwrite":
        for name in list_names(df.sparkSession, path):
            if not _WRITTEN_BY_SPARK.match(name):
                raise FileExistsError(
                    f"{path} holds {name}, which is not output of an earlier run"
                )
    # Dynamic partition overwrite would keep stale partitions and skip the `_SUCCESS` marker.
    writer = df.write.options(partitionOverwriteMode="static", **options)
    writer.partitionBy(*partition_by).save(path, file_format, mode)


def shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may go without one."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not is_local(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="wheeltrack-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a subfolder of the shared folder that is deleted when the application exits."""
    path = f"{shared_folder(spark)}/wheeltrack-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


def materialize(
    df: DataFrame, partition_by: Sequence[str] = (), **options: object
) -> DataFrame:
    """Compute a DataFrame once by writing it to a scratch table and reading it back.

    This truncates the lineage, and the result survives executor loss. Spark also gets accurate
    size statistics, so it broadcasts the table in a join exactly when it is small.
    """
    folder = create_scratch_folder(df.sparkSession)
    df.write.options(**options).partitionBy(*partition_by).parquet(f"{folder}/rows")
    table = df.sparkSession.read.schema(df.schema).parquet(f"{folder}/rows")
    _SCRATCH_TABLES[table] = folder
    _TABLES_IN_SCOPE.get([]).append(table)
    return table


def materialize_counting(
    df: DataFrame, where: Column | None = None
) -> tuple[DataFrame, int]:
    """Materialize `df` and return it with its row count, counting only rows matching any `where`."""
    table = materialize(df)
    return table, (table if where is None else table.filter(where)).count()


def release_materialized(*tables: DataFrame) -> None:
    """Delete `materialize` results that are no longer needed. Other DataFrames are ignored."""
    for table in tables:
        if folder := _SCRATCH_TABLES.pop(table, None):
            fs, hadoop_path = _resolve_hadoop_path(table.sparkSession, folder)
            fs.cancelDeleteOnExit(hadoop_path)
            fs.delete(hadoop_path, True)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Release all tables materialized within the block on exit. Intended for long-running jobs."""
    tables = []
    token = _TABLES_IN_SCOPE.set(tables)
    try:
        yield
    finally:
        _TABLES_IN_SCOPE.reset(token)
        release_materialized(*tables)
