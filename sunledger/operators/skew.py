"""Skew-resistant joins and aggregations.

A single collective installation, plan or plant can account for a third of all rows. Adaptive query execution
splits a skewed key only if both join inputs come directly from a shuffle, which is not the case after an
aggregation or an earlier join on the same key. These operators detect hot keys and salt them. Salting affects
only partitioning, never the result.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from sunledger.operators.sizes import (
    MAX_VALID_SIZE_ESTIMATE,
    fits_one_task,
    input_bytes,
    is_plain_scan,
    shuffle_partitions,
    estimate_partition_count,
)
from sunledger.sources.workspace import stage

_MIN_SAMPLED_BYTES = 4 << 20
_SAMPLED_BYTES_PER_SPLIT = 4 << 10
_FALLBACK_SAMPLE_FRACTION = 0.01
_MIN_SAMPLED_ROWS = 10
_SPLITS_PER_PARTITION = 4


def hot_keys(
    rows: DataFrame, keys: Sequence[str], tasks: int | None = None
) -> dict[int, int]:
    """Detect hot keys and return a mapping of key hash to salt bucket count.

    Input that fits in one task has no hot keys. Otherwise, key frequencies are estimated from a sample whose
    size scales with the partition count rather than the input size. A key is hot if it exceeds a quarter of a
    partition, so there are at most four hot keys per partition. The partition count is the greater of the
    session's initial shuffle partition count and `tasks`.
    """
    if fits_one_task(rows):
        return {}
    size_bytes = input_bytes(rows)
    total_splits = (
        max(shuffle_partitions(rows.sparkSession), tasks or 0) * _SPLITS_PER_PARTITION
    )
    sampled_bytes = max(_MIN_SAMPLED_BYTES, total_splits * _SAMPLED_BYTES_PER_SPLIT)
    fraction = (
        min(1.0, sampled_bytes / size_bytes)
        if size_bytes < MAX_VALID_SIZE_ESTIMATE
        else _FALLBACK_SAMPLE_FRACTION
    )
    key_counts = (
        rows.select(F.xxhash64(*keys).alias("key"))
        .sample(fraction, seed=0)
        .rollup("key")
        .count()
        .where(f"count > {_MIN_SAMPLED_ROWS}")
    )
    top_key_counts = dict(
        key_counts.orderBy(F.desc("count")).limit(total_splits + 1).collect()
    )
    sample_size = top_key_counts.pop(None, 0)
    rows_per_split = max(sample_size / total_splits, _MIN_SAMPLED_ROWS)
    return {
        key: math.ceil(count / rows_per_split)
        for key, count in top_key_counts.items()
        if count > rows_per_split
    }


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    both: bool = False,
    like: DataFrame | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Join on shared column names, salting the hot keys of `left` to distribute them across tasks.

    Matching rows of `right` are replicated to every salt bucket. If `both` is set, the hot keys of `right`
    are also salted, which is supported only for inner joins.

    Hot key detection never recomputes a join or an aggregation. It samples `like`, a plain table scan with the
    same key distribution as `left`. Without `like`, a large joined or aggregated input is staged first.

    `tasks` is the minimum number of join partitions, typically from `estimate_partition_count`.
    """
    if how not in ("inner", "left", "left_semi", "left_anti") or (
        both and how != "inner"
    ):
        raise ValueError(
            f"cannot spread {'both sides' if both else 'the left side'} of a {how} join"
        )
    keys = [on] if isinstance(on, str) else list(on)
    if any(left.schema[key].dataType != right.schema[key].dataType for key in keys):
        raise ValueError(
            f"the keys {keys} must have the same types on both sides, or their hashes would differ"
        )
    if like is None:
        like = left = stage_if_needed(left)
    left_hot_keys, right_hot_keys = hot_keys(like, keys, tasks), {}
    if both:
        right = stage_if_needed(right)
        right_hot_keys = hot_keys(right, keys, tasks)
        # Double the salt bucket counts because each row may match many rows on the other side.
        left_hot_keys, right_hot_keys = (
            {key: 2 * hot[key] for key in hot}
            for hot in (left_hot_keys, right_hot_keys)
        )
    salt_cols = []
    if left_hot_keys:
        salt_cols.append("_left_piece")
        left, right = _add_salt(left, right, keys, left_hot_keys, salt_cols[-1])
    if right_hot_keys:
        salt_cols.append("_right_piece")
        right, left = _add_salt(right, left, keys, right_hot_keys, salt_cols[-1])
    if tasks:
        left, right = (
            side.repartition(tasks, *keys, *salt_cols) for side in (left, right)
        )
    joined = left.join(right, keys + salt_cols, how)
    return joined.drop(*salt_cols) if salt_cols else joined


def lookup_join(
    rows: DataFrame, lookup: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join to a lookup that is expected to be small: broadcast it if so, otherwise fall back to a salted join."""
    if fits_one_task(lookup):
        return rows.join(F.broadcast(lookup), on, how)
    return salted_join(rows, lookup, on, how)


def aggregate_skewed(rows: DataFrame, keys: Sequence[str], *aggs: Column) -> DataFrame:
    """Aggregate by `keys` when most groups have one or two rows and a few may be very large.

    Map-side aggregation of such data would hold nearly a whole file split in memory, so large input is first
    repartitioned into `estimate_partition_count` partitions. Only hot keys still use map-side aggregation, so
    their rows are never shuffled to a single task.
    """
    num_partitions = estimate_partition_count(rows)
    if not num_partitions:
        return rows.groupBy(*keys).agg(*aggs)
    rows = stage_if_needed(rows)
    hot = hot_keys(rows, keys, num_partitions)
    non_skewed_rows = rows.where(~is_hot_key(keys, hot)) if hot else rows
    aggregated = (
        non_skewed_rows.repartition(num_partitions, *keys).groupBy(*keys).agg(*aggs)
    )
    if not hot:
        return aggregated
    # Stage the hot key aggregates so downstream size estimates do not count the input twice.
    return aggregated.union(
        stage(rows.where(is_hot_key(keys, hot)).groupBy(*keys).agg(*aggs))
    )


def with_group_aggregates(rows: DataFrame, *keys: str, **aggs: Column) -> DataFrame:
    """Add group-level aggregate columns to each row. The keys must not be null.

    Uses a single window when there is no skew. If any key is hot, the aggregates are computed with map-side
    aggregation and joined back instead, so that key's rows are never shuffled to a single task.
    """
    rows = stage_if_needed(rows)
    hot = hot_keys(rows, keys)
    if not hot:
        group_window = Window.partitionBy(*keys)
        return rows.withColumns(
            {name: agg.over(group_window) for name, agg in aggs.items()}
        )
    aggregated = rows.groupBy(*keys).agg(
        *(agg.alias(name) for name, agg in aggs.items())
    )
    salted, replicated = _add_salt(rows, aggregated, keys, hot, "_piece")
    return salted.join(replicated, [*keys, "_piece"]).select(*rows.columns, *aggs)


def is_hot_key(keys: Sequence[str], hot: dict[int, int]) -> Column:
    """Return a predicate matching the keys in `hot`, which must be a non-empty result of `hot_keys`."""
    return _salt_bucket_count(keys, hot) > 1


def stage_if_needed(rows: DataFrame) -> DataFrame:
    """Stage the DataFrame to avoid recomputation, unless it is small or a plain scan."""
    return rows if fits_one_task(rows) or is_plain_scan(rows) else stage(rows)


def _salt_bucket_count(keys: Sequence[str], hot: dict[int, int]) -> Column:
    key_hash = f"xxhash64({', '.join(keys)})"
    hot_hashes = ", ".join(f"{value}L" for value in hot)
    bucket_counts = f"map_from_arrays(array({hot_hashes}), array({', '.join(map(str, hot.values()))}))"
    # IN is a hash lookup, so the linear map search runs only for rows with a hot key.
    return F.expr(f"IF({key_hash} IN ({hot_hashes}), {bucket_counts}[{key_hash}], 1)")


def _add_salt(
    skewed_side: DataFrame,
    replicated_side: DataFrame,
    keys: Sequence[str],
    hot: dict[int, int],
    salt_col: str,
) -> tuple[DataFrame, DataFrame]:
    # Hashing the non-key columns distributes a key confined to one input partition, and the partition ID
    # distributes duplicate rows. Unlike a random salt, both are deterministic across task retries.
    num_buckets = _salt_bucket_count(keys, hot)
    value_cols = [
        field.name
        for field in skewed_side.schema
        if isinstance(field.dataType, AtomicType) and field.name not in keys
    ]
    hash_bucket = F.pmod(F.hash(*value_cols), num_buckets) if value_cols else 0
    return (
        skewed_side.withColumn(
            salt_col, (F.spark_partition_id() + hash_bucket) % num_buckets
        ),
        replicated_side.withColumn(
            salt_col, F.explode(F.sequence(F.lit(0), num_buckets - 1))
        ),
    )
