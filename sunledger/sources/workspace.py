"""Shared storage for staged intermediate tables and for jobs without an explicit output path."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import cache, wraps
from pathlib import Path
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from sunledger.session import is_single_machine
from sunledger.sources.folders import Folder

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_cleanup_stack: ContextVar[ExitStack | None] = ContextVar("releases", default=None)
_staged_folders: WeakKeyDictionary[DataFrame, Folder] = WeakKeyDictionary()


@cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="sunledger-", ignore_cleanup_errors=True)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named in `spark.checkpoint.dir`, which every executor can reach.

    Only a session that runs on one machine may leave it unset. It then gets a temporary folder that lasts as
    long as the Python process.
    """
    folder = (
        spark.conf.get(_CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if not is_single_machine(spark):
        raise RuntimeError(
            f"set {_CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    return Path(_get_local_temp_dir().name).as_uri()


def resolve_job_folder(spark: SparkSession, output: str | None, job_name: str) -> str:
    """Return a job's output path: `output` if given, otherwise a unique path under the shared folder."""
    if output is not None:
        return str(output).rstrip("/")
    return f"{get_shared_folder(spark)}/{spark.sparkContext.applicationId}/{job_name}-{uuid.uuid4().hex}"


def stage(df: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Materialize a DataFrame as Parquet in the shared folder and read it back.

    This truncates the lineage in a way that survives executor loss. Unlike a checkpoint, the staged table is
    compressed, supports column pruning, and gives the optimizer accurate size statistics. `partition_by` enables
    partition pruning on that column.
    """
    return _stage(df, _cleanup_stack.get(), partition_by)


def _stage(
    df: DataFrame, cleanup_stack: ExitStack | None, partition_by: str | None = None
) -> DataFrame:
    spark = df.sparkSession
    path = resolve_job_folder(spark, None, "stage")
    folder = Folder(spark, path)
    if cleanup_stack:
        cleanup_stack.callback(folder.remove)
    (df.hint("rebalance", partition_by) if partition_by else df).write.parquet(
        path, partitionBy=partition_by
    )
    staged_df = spark.read.schema(df.schema).parquet(path)
    _staged_folders[staged_df] = folder
    return staged_df


def release_staged(*dfs: DataFrame) -> None:
    """Delete the files of DataFrames returned by `stage`, ignoring any others. They must no longer be in use."""
    for df in dfs:
        if folder := _staged_folders.pop(df, None):
            folder.remove()


@contextmanager
def temporary_stages() -> Iterator[None]:
    """Delete the tables staged inside the block on exit. The block must write out its result first."""
    with ExitStack() as cleanup_stack:
        cleanup_stack.callback(_cleanup_stack.reset, _cleanup_stack.set(cleanup_stack))
        yield


def keeps_only_result(build: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a function to stage the DataFrame it returns and delete its intermediate staged tables."""

    @wraps(build)
    def wrapper(*args, **kwargs) -> DataFrame:
        outer_stack = _cleanup_stack.get()
        with temporary_stages():
            return _stage(build(*args, **kwargs), outer_stack)

    return wrapper
