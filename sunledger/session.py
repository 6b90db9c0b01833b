"""SparkSession builders with recommended settings, and a helper for running independent actions concurrently.

Jobs can run on any session and never modify its configuration.
"""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Beyond 2,000 shuffle partitions Spark averages block sizes, which hides skew unless this is set.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # One statement needs dozens of generated classes, so the default of 100 would cause repeated recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # The JVM does not JIT-compile larger methods, but Spark's default limit would still run them.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Recording the Python call site of every column expression makes plans much slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Streaming state grows with key cardinality, so store it on disk rather than on the executor heap.
_STREAM_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with the recommended settings, overridden by `settings`."""
    builder = SparkSession.builder.appName("sunledger").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_single_machine(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


def build_stream_session(spark: SparkSession) -> SparkSession:
    """Clone a session for streaming, using the RocksDB state store unless configured otherwise."""
    stream_session = spark.newSession()
    inherited_conf = stream_session.conf.getAll
    defaults = dict(_STREAM_SETTINGS)
    if is_single_machine(spark):
        # Each shuffle partition has its own state store, and Spark's default of 200 is meant for a cluster.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    for key, value in (defaults | spark.conf.getAll).items():
        if inherited_conf.get(key) != value:
            # Application-level configs cannot be set on a session, and already apply to it.
            with suppress(AnalysisException):
                stream_session.conf.set(key, value)
    return stream_session


def run_concurrently(spark: SparkSession, action: Callable, items: Iterable) -> list:
    """Run a Spark action concurrently for each item of a small collection, within the caller's job group."""
    items = list(items)
    if len(items) < 2:
        return [action(item) for item in items]
    with ThreadPoolExecutor(len(items)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
