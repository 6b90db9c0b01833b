"""Distributed bin packing: assign items to bins until no remaining item fits any bin in its market.

Bin packing is inherently sequential, and a single market can hold a third of the data. Each iteration therefore
partitions a market's items and bins into blocks of bounded size and packs the blocks in parallel. Only items and
bins that could still be matched move on to the next iteration, where they are repartitioned.
"""

from collections.abc import Callable
from functools import reduce
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sunledger.operators.skew import with_group_aggregates
from sunledger.sources.workspace import keeps_only_result, release_staged, stage

_PACKED_SCHEMA = (
    "market bigint, id bigint, size bigint, is_bin boolean, placed boolean, bin bigint"
)


@keeps_only_result
def pack(items: DataFrame, bins: DataFrame, block_size: int = 50_000) -> DataFrame:
    """Return the `id` and assigned `bin` of each placed item. The placement is deterministic.

    Both inputs have three integer columns: the market, an ID and a positive size.
    """
    items, bins = (df.toDF("market", "id", "size") for df in (items, bins))
    pending_entries = items.selectExpr("*", "false AS is_bin").union(
        bins.selectExpr("*", "true")
    )
    placements = [items.selectExpr("id", "id AS bin").limit(0)]
    for seed in count():
        pending_entries = stage(_filter_feasible_entries(pending_entries))
        if pending_entries.isEmpty():
            break
        blocks = _assign_blocks(pending_entries, block_size, seed).groupBy(
            "market", "block"
        )
        packed_df = stage(blocks.applyInPandas(_make_block_packer(), _PACKED_SCHEMA))
        release_staged(pending_entries)
        placements.append(packed_df.where("placed").select("id", "bin"))
        pending_entries = (
            packed_df.where("NOT placed")
            .groupBy("market", "id", "is_bin")
            .agg(F.expr("sum(size) AS size"))
        )
    return reduce(DataFrame.union, placements)


def _filter_feasible_entries(entries: DataFrame) -> DataFrame:
    entries_with_bounds = with_group_aggregates(
        entries,
        "market",
        largest_bin=F.expr("max(IF(is_bin, size, NULL))"),
        smallest_item=F.expr("min(IF(is_bin, NULL, size))"),
    )
    return entries_with_bounds.where(
        "IF(is_bin, size >= smallest_item, size <= largest_bin)"
    ).select(*entries.columns)


def _assign_blocks(entries: DataFrame, block_size: int, seed: int) -> DataFrame:
    """Hash entries into blocks, splitting the capacity of large bins so that several blocks can fill them."""
    entries_with_stats = with_group_aggregates(
        entries,
        "market",
        entries=F.expr("count(*)"),
        mean_item=F.expr("avg(IF(is_bin, NULL, size))"),
    )
    return (
        entries_with_stats.withColumn(
            "blocks", F.expr(f"ceil(entries / {block_size:d})")
        )
        .withColumn(
            "lots",
            F.expr(
                "IF(is_bin, greatest(1, least(blocks, floor(size / (2 * mean_item)))), 1)"
            ),
        )
        .withColumn("lot", F.expr("explode(sequence(0, lots - 1))"))
        .selectExpr(
            "market",
            f"(pmod(xxhash64(id, is_bin, {seed}), blocks) + lot) % blocks AS block",
            "id",
            "(size + lot) DIV lots AS size",
            "is_bin",
        )
    )


def _make_block_packer() -> Callable[[pd.DataFrame], pd.DataFrame]:
    # Nested functions are pickled by value, so executors do not need this package installed.
    def pack_block(block: pd.DataFrame) -> pd.DataFrame:
        """Greedily fill each bin with the smallest unplaced items, until no remaining item fits."""
        block = block.drop(columns="block").sort_values(["size", "id"])
        items = block[~block["is_bin"]]
        bins = block[block["is_bin"]]
        cumulative_sizes = np.concatenate([[0], items["size"].cumsum()])
        free_capacity = bins["size"].to_numpy().copy()
        assigned_bins = np.zeros(len(items), "int64")
        num_placed = 0
        for bin_index, bin_id in enumerate(bins["id"]):
            end_index = (
                np.searchsorted(
                    cumulative_sizes,
                    cumulative_sizes[num_placed] + free_capacity[bin_index],
                    side="right",
                )
                - 1
            )
            assigned_bins[num_placed:end_index] = bin_id
            free_capacity[bin_index] -= (
                cumulative_sizes[end_index] - cumulative_sizes[num_placed]
            )
            num_placed = end_index
        items = items.assign(
            placed=np.arange(len(items)) < num_placed, bin=assigned_bins
        )
        return pd.concat([items, bins.assign(size=free_capacity, placed=False, bin=0)])

    return pack_block
