"""Helpers for running this package's Python code inside Spark tasks."""

import uuid
import zipfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from io import BytesIO
from pathlib import Path
from urllib.parse import urlsplit
from weakref import WeakSet

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

import sunledger
from sunledger.llm.arrays import split_by_weight
from sunledger.sources.folders import Folder
from sunledger.sources.workspace import resolve_job_folder

Batches = Iterator[pa.RecordBatch]

_BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4_000_000
_contexts_with_library: WeakSet[SparkContext] = WeakSet()


def prepare_session(spark: SparkSession) -> None:
    """Configure the Arrow batch size and distribute this package to the executors.

    Spark's default Arrow batches are sized for narrow rows, and both the JVM and the Python worker buffer several.
    A byte limit suited to documents is therefore set, unless the session already has one.
    """
    if spark.conf.get(_BATCH_LIMIT, None) is None:
        spark.conf.set(_BATCH_LIMIT, _BATCH_BYTES)
    _distribute_library(spark)


def _distribute_library(spark: SparkSession) -> None:
    """Make the library importable on the executors, unless it was loaded from an archive that Spark distributes."""
    package_dir = Path(sunledger.__file__).parent
    sc = spark.sparkContext
    if sc in _contexts_with_library or not package_dir.is_dir():
        return
    zip_buffer = BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for module_path in package_dir.rglob("*.py"):
            archive.writestr(
                str(module_path.relative_to(package_dir.parent)),
                module_path.read_bytes(),
            )
    folder = Folder(spark, resolve_job_folder(spark, None, "library"))
    filename = f"sunledger-{uuid.uuid4().hex}.zip"
    folder.create(filename, zip_buffer.getvalue())
    sc.addPyFile(f"{folder.address}/{filename}")
    _contexts_with_library.add(sc)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Run `mapInArrow` with a function that depends on this library."""
    prepare_session(df.sparkSession)

    def apply(batches: Batches) -> Batches:
        yield from func(batches)
        # Python workers are reused across tasks and would otherwise hold their peak memory while idle.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(apply, schema)


def map_groups(
    func: Callable[..., pa.Table], schema: str, key: str, *dfs: DataFrame
) -> DataFrame:
    """Run `applyInArrow` with a function that depends on this library, grouping one DataFrame or cogrouping two."""
    prepare_session(dfs[0].sparkSession)
    grouped, *other_grouped = (df.groupBy(key) for df in dfs)
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def apply(*tables: pa.Table) -> pa.Table:
        return func(*tables).select(arrow_schema.names).cast(arrow_schema)

    # Use fixed-arity lambdas because Spark inspects the parameter count to decide which arguments to pass.
    if other_grouped:
        return grouped.cogroup(*other_grouped).applyInArrow(
            lambda left, right: apply(left, right), schema
        )
    return grouped.applyInArrow(lambda table: apply(table), schema)


def split_batches(batches: Batches, column: str, max_bytes: int) -> Batches:
    """Split batches so that each holds at most `max_bytes` of the text `column`, or a single oversized row."""
    for batch in batches:
        for row_slice in split_by_weight(
            pc.binary_length(batch[column]).fill_null(0).to_numpy(), max_bytes
        ):
            yield batch[row_slice]


@contextmanager
def new_file(address: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically via a temporary file, so that a retried task can safely rewrite it."""
    filesystem, path = _resolve_filesystem(address)
    folder, _, filename = path.rpartition("/")
    filesystem.create_dir(folder)
    temp_path = f"{folder}/.{filename}.{uuid.uuid4().hex}"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    filesystem.move(temp_path, path)


def open_file(address: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    filesystem, path = _resolve_filesystem(address)
    return filesystem.open_input_file(path)


def _resolve_filesystem(address: str) -> tuple[fs.FileSystem, str]:
    # Spark does not percent-encode local paths, so they are not always valid URIs.
    if urlsplit(address).scheme == "file":
        return fs.LocalFileSystem(), "/" + address.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(address)
