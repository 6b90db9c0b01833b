"""Sharding with Maglev consistent hashing (Eisenbud et al., NSDI 2016).

Each shard has its own permutation of the slots in a prime-sized lookup table. The table is filled round-robin, with
each shard taking the first free slot in its permutation. Slot counts therefore differ by at most one, and adding or
removing a shard reassigns few of the other shards' slots. Assigning a row takes one hash and one lookup in the
broadcast table.
"""

import heapq
import math
from collections.abc import Iterable, Mapping

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Shard ids, or a mapping from shard id to weight.
Shards = Iterable[int] | Mapping[int, float]

TABLE_SIZE = 65_537
# Caps the size of the broadcast table. Allows 100 slots per shard for 20,000 shards.
MAX_TABLE_SIZE = 1 << 21


def build_lookup_table(shards: Shards, size: int = TABLE_SIZE) -> list[int]:
    """Build the slot-to-shard lookup table by weighted round-robin, breaking ties by shard id."""
    weights = dict(shards) if isinstance(shards, Mapping) else dict.fromkeys(shards, 1)
    if not 2 <= size <= MAX_TABLE_SIZE or any(
        size % factor == 0 for factor in range(2, math.isqrt(size) + 1)
    ):
        raise ValueError(
            f"the table size must be a prime up to {MAX_TABLE_SIZE}, not {size}"
        )
    if not 0 < len(weights) <= size or min(weights.values()) <= 0:
        raise ValueError(
            f"between 1 and {size} shards with positive weights are needed"
        )

    def hash_shard(shard: int, seed: int) -> int:
        return xxhash.xxh64_intdigest(str(shard).encode(), seed)

    # The table size is prime, so any stride visits every slot.
    strides = {shard: hash_shard(shard, 1) % (size - 1) + 1 for shard in weights}
    heap = sorted(
        (1 / weight, shard, 1, hash_shard(shard, 0) % size)
        for shard, weight in weights.items()
    )
    table = [None] * size
    for _ in range(size):
        _, shard, slot_count, slot = heap[0]
        while table[slot] is not None:
            slot = (slot + strides[shard]) % size
        table[slot] = shard
        heapq.heapreplace(
            heap, ((slot_count + 1) / weights[shard], shard, slot_count + 1, slot)
        )
    return table


def assign_shards(
    df: DataFrame, shards: Shards, key: str = "doc_id", table_size: int = TABLE_SIZE
) -> DataFrame:
    """Add `slot` and `shard` columns without a shuffle, replacing any existing columns with those names.

    Assignment depends only on the key, so texts may be null, empty or of any length. Rows with the same key,
    including duplicate rows and null keys, are all kept and go to the same shard. Empty input yields no rows.
    """
    shard_ids = pa.array(build_lookup_table(shards, table_size), pa.int32())
    lookup_df = df.sparkSession.createDataFrame(
        pa.table({"slot": range(table_size), "shard": shard_ids})
    )
    slotted_df = df.withColumn("slot", F.pmod(F.xxhash64(key), F.lit(table_size))).drop(
        "shard"
    )
    joined_df = slotted_df.alias("rows").join(
        F.broadcast(lookup_df.alias("table")), F.expr("rows.slot = table.slot")
    )
    return joined_df.select("rows.*", "table.shard")


def write_shards(
    df: DataFrame,
    folder: str,
    shards: Shards,
    key: str = "doc_id",
    table_size: int = TABLE_SIZE,
) -> DataFrame:
    """Write the output of `assign_shards` to a new folder, partitioned by shard, and read it back.

    Spark splits a shard across multiple files if it is too large for one task.
    """
    sharded_df = assign_shards(df, shards, key, table_size)
    sharded_df.hint("rebalance", "shard").write.partitionBy("shard").parquet(folder)
    return df.sparkSession.read.schema(sharded_df.schema).parquet(folder)


def plan_moves(
    df: DataFrame,
    old_shards: Shards,
    new_shards: Shards,
    key: str = "doc_id",
    table_size: int = TABLE_SIZE,
) -> DataFrame:
    """Return the key, `from_shard` and `to_shard` of each row that must move when resharding."""
    old_df = assign_shards(
        df.select(key), old_shards, key, table_size
    ).withColumnRenamed("shard", "from_shard")
    new_df = assign_shards(old_df, new_shards, key, table_size).withColumnRenamed(
        "shard", "to_shard"
    )
    return new_df.where("from_shard <> to_shard").drop("slot")
