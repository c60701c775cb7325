"""Folder access through the Hadoop FileSystem API, and scratch storage that survives executor loss."""

import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, closing, contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

_SCRATCH_SCOPE: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop `FileSystem` and `Path` objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    file_system, glob = _resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in file_system.globStatus(glob) or ()
    )


def create_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small marker file, failing if it already exists."""
    file_system, marker = _resolve_hadoop_path(spark, path)
    with closing(file_system.create(marker, False)) as stream:
        stream.write(text.encode())


def read_marker(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a small marker file, or None if it does not exist."""
    file_system, marker = _resolve_hadoop_path(spark, path)
    if not file_system.exists(marker):
        return None
    with closing(file_system.open(marker)) as stream:
        return stream.readAllBytes().decode()


def write_parquet(rows: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write a DataFrame to a new Parquet folder, omitting the `_SUCCESS` marker, which this library never reads."""
    rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    ).parquet(path, partitionBy=partition_by)


class UniqueFolder:
    """A folder with a unique, random name. These are the only folders this library ever deletes."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        self._spark = spark
        self.path = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"

    def discard(self) -> None:
        """Delete the folder recursively."""
        file_system, folder = _resolve_hadoop_path(self._spark, self.path)
        file_system.delete(folder, True)

    def discard_on_exit(self) -> None:
        """Schedule the folder for deletion at application exit, since lazy DataFrames may still read it."""
        file_system, folder = _resolve_hadoop_path(self._spark, self.path)
        file_system.deleteOnExit(folder)


def shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`.

    Without that setting a cluster session gets an error. A session in a single process uses its own
    folder under `spark.local.dir`, which Spark removes when the session stops.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not re.fullmatch(r"local(\[.*])?", sc.master):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(f"file://{SparkFiles.getRootDirectory()}/scratch")
    return sc.getCheckpointDir()


def allocate_scratch_folder(spark: SparkSession, prefix: str) -> UniqueFolder:
    """Return a `UniqueFolder` with an unused path under the shared folder."""
    return UniqueFolder(spark, shared_folder(spark), prefix)


def create_temp_folder(spark: SparkSession, prefix: str) -> str:
    """Create a temporary folder under the shared folder, to be deleted at application exit."""
    folder = allocate_scratch_folder(spark, prefix)
    create_marker(spark, f"{folder.path}/_TRIAL")
    folder.discard_on_exit()
    return folder.path


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to the shared folder, so its contents stay the same if executors are lost."""
    spark = rows.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_folder(spark))
    return rows.checkpoint()


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the tables created by `materialized` within the `with` block (e.g. a streaming micro-batch)."""
    with ExitStack() as stack:
        stack.callback(_SCRATCH_SCOPE.reset, _SCRATCH_SCOPE.set(stack))
        yield


def materialized(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame to a scratch table and read it back.

    The table is kept until the enclosing `scratch_scope` exits or, without one, until application exit. It survives
    executor loss, and its known size lets Spark decide whether to broadcast it before shuffling the other join side.
    """
    spark = rows.sparkSession
    folder = allocate_scratch_folder(spark, "table")
    try:
        write_parquet(rows, folder.path)
    finally:
        if scope := _SCRATCH_SCOPE.get():
            scope.callback(folder.discard)
        else:
            folder.discard_on_exit()
    return spark.read.schema(rows.schema).parquet(folder.path)


@contextmanager
def spooled(
    rows: DataFrame, read_in: SparkSession | None = None
) -> Iterator[DataFrame]:
    """Materialize a DataFrame to a scratch table for the duration of the `with` block and read it back.

    Unlike a checkpoint, the table is columnar and has a known size, which lets Spark prune columns
    and decide whether to broadcast it. Pass `read_in` to read it in another session.
    """
    spark = read_in or rows.sparkSession
    folder = allocate_scratch_folder(spark, "spool")
    try:
        write_parquet(rows, folder.path)
        yield spark.read.schema(rows.schema).parquet(folder.path)
    finally:
        folder.discard()
