"""Estimate input and partition sizes without running a Spark job."""

import math

from pyspark.sql import DataFrame, SparkSession

# Spark reports the largest possible size for inputs that have no size statistics.
MAX_VALID_SIZE_ESTIMATE = 1 << 62
# Approximate ratio of in-memory size to compressed file size.
_FILE_EXPANSION_FACTOR = 8
# Less input than this does not justify the overhead of a separate task.
_MIN_TASK_BYTES = 1 << 20
_NARROW_PLAN_NODES = {
    "Project",
    "Filter",
    "Generate",
    "Union",
    "SubqueryAlias",
    "View",
    "ResolvedHint",
}


def input_bytes(rows: DataFrame) -> int:
    """Return the total size of a DataFrame's source files. Spark's own estimate multiplies the sizes of join inputs."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaves.apply(i).computeStats().sizeInBytes()))
        for i in range(leaves.size())
    )


def fits_one_task(rows: DataFrame) -> bool:
    """Check whether the input fits in one partition of the session's advisory size (8 MB of files by default)."""
    return input_bytes(rows) * _FILE_EXPANSION_FACTOR <= _target_partition_bytes(
        rows.sparkSession
    )


def estimate_partition_count(*dfs: DataFrame, growth: int = 1) -> int | None:
    """Estimate the partition count at which each partition fits in one task, or return None if Spark's default suffices.

    Spark coalesces shuffle partitions by compressed size, which is a poor predictor of memory use once rows are
    joined, exploded or sorted. It does not override an explicit partition count. `growth` is the number of output
    rows per input row.
    """
    spark = dfs[0].sparkSession
    total_bytes = sum(map(input_bytes, dfs))
    if total_bytes >= MAX_VALID_SIZE_ESTIMATE:
        return shuffle_partitions(spark)
    num_partitions = math.ceil(
        total_bytes
        * growth
        / max(_target_partition_bytes(spark) / _FILE_EXPANSION_FACTOR, _MIN_TASK_BYTES)
    )
    return (
        num_partitions
        if num_partitions
        > min(shuffle_partitions(spark), spark.sparkContext.defaultParallelism)
        else None
    )


def repartition_if_large(rows: DataFrame, *key_cols: str) -> DataFrame:
    """Repartition large input using `estimate_partition_count`, before a window or aggregation on non-skewed keys."""
    num_partitions = estimate_partition_count(rows)
    return rows.repartition(num_partitions, *key_cols) if num_partitions else rows


def is_plain_scan(rows: DataFrame) -> bool:
    """Check whether the query plan has only scans and narrow transformations, which makes reading a column cheap."""
    stack = [rows._jdf.queryExecution().analyzed()]
    while stack:
        node = stack.pop()
        children = node.children()
        if not children.isEmpty() and node.nodeName() not in _NARROW_PLAN_NODES:
            return False
        stack += [children.apply(i) for i in range(children.size())]
    return True


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions, before adaptive coalescing."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def _target_partition_bytes(spark: SparkSession) -> int:
    advisory_size = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    return spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
        advisory_size
    )
