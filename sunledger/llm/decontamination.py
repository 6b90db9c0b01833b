"""Benchmark contamination detection using greedy string tiling, which also matches reordered passages.

A seed is an n-gram of `min_match` words, the minimum tile length. A single pass over the corpus reduces each
document to the seeds that pass the benchmark's Bloom filter and an excerpt of the words they cover. Tiles can only
occur within that excerpt, so the full texts are never shuffled. Seeds are joined to the items that contain them,
candidate pairs that could reach the threshold are tiled, and the results are filtered by item coverage.

Only the Bloom filter is broadcast, and its size is capped. An oversized benchmark only raises its false positive rate.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sunledger.llm.arrays import to_hash_list_array, lengths_to_offsets
from sunledger.llm.corpus import document_texts
from sunledger.llm.tasks import Batches, map_batches, split_batches
from sunledger.llm.tiling import greedy_tiles
from sunledger.llm.words import BATCH_BYTES, ALPHANUMERIC_RULE, hash_ngrams, hash_words
from sunledger.operators.skew import salted_join, with_group_aggregates
from sunledger.sources.workspace import keeps_only_result, stage

# The Bloom filter has one 64-bit word per seed, capped at 32 MB. Three 6-bit fields of a seed select the bits to set.
_MIN_FILTER_BITS, _MAX_FILTER_BITS = 16, 22
_BIT_FIELDS = (0, 6, 12)
# Seeds that occur more often than this in the benchmark are treated as template boilerplate.
_TEMPLATE_USES = 16

_TILES_TYPE = pa.list_(
    pa.struct(
        [("item_start", pa.int64()), ("doc_start", pa.int64()), ("length", pa.int64())]
    )
)
_LEAKS_SCHEMA = "doc_id long, item_id long, coverage double, tiles array<struct<item_start:long, doc_start:long, length:long>>"


@keeps_only_result
def find_leaks(
    docs: DataFrame, benchmark: DataFrame, threshold: float = 0.5, min_match: int = 5
) -> DataFrame:
    """Return one row per (document, benchmark item) pair whose tiles cover at least `threshold` of the item's words.

    The output columns are `doc_id`, `item_id`, `coverage` and `tiles`. Each tile has its starting word index in the
    item and in the document, and its length. Words are case-insensitive runs of letters and digits, compared by
    64-bit hash. Among matches of equal length, the leftmost is tiled first.

    Texts are never truncated. Documents and items that are null, empty or shorter than `min_match` words never
    match, and empty input produces empty output. Items are deduplicated by text and reported under their smallest
    id; items with a null id are still searched for. See `corpus` for how null document ids, duplicate ids and extra
    columns are handled.
    """
    if not 0 < threshold <= 1 or min_match < 1:
        raise ValueError(
            "the threshold must be above 0 and at most 1, and a match needs at least one word"
        )
    distinct_df = benchmark.groupBy(F.expr("string(text) AS text")).agg(
        F.expr("bigint(min(item_id)) AS item_id")
    )
    hash_items = partial(_hash_items, size=min_match)
    hashed_df = map_batches(
        distinct_df, hash_items, "item_id long, words array<long>, seeds array<long>"
    )
    items_df = stage(
        hashed_df.where("size(seeds) > 0").withColumn(
            "item", F.monotonically_increasing_id()
        )
    )
    item_seeds_df = items_df.selectExpr(
        "item", "size(words) AS n_words", "posexplode(seeds) AS (position, seed)"
    )

    bloom_filter_bc = docs.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(item_seeds_df)
    )
    excerpts_df = stage(
        map_batches(
            document_texts(docs),
            partial(_extract_excerpts, wanted=bloom_filter_bc, size=min_match),
            "doc_id long, seeds array<long>, excerpt array<long>, positions array<long>",
        )
    )
    bloom_filter_bc.unpersist()

    pairs_df = _find_candidate_pairs(excerpts_df, item_seeds_df, threshold, min_match)
    pairs_df = salted_join(
        pairs_df, items_df.select("item", "item_id", "words"), "item"
    )
    pairs_df = salted_join(pairs_df, excerpts_df.drop("seeds"), "doc_id")
    return map_batches(
        pairs_df, partial(_tile_pairs, size=min_match), _LEAKS_SCHEMA
    ).where(F.col("coverage") >= threshold)


def _build_bloom_filter(seeds_df: DataFrame) -> np.ndarray:
    index_bits = min(
        max(seeds_df.count().bit_length(), _MIN_FILTER_BITS), _MAX_FILTER_BITS
    )
    mask = " | ".join(
        f"shiftleft(1L, int(shiftright(seed, {shift}) & 63))" for shift in _BIT_FIELDS
    )
    word_masks = (
        seeds_df.groupBy(F.shiftrightunsigned("seed", 64 - index_bits))
        .agg(F.expr(f"bit_or({mask})"))
        .toArrow()
    )
    bloom_filter = np.zeros(1 << index_bits, np.int64)
    bloom_filter[word_masks[0].to_numpy()] = word_masks[1].to_numpy()
    return bloom_filter.view(np.uint64)


def _probe_bloom_filter(seeds: np.ndarray, bloom_filter: np.ndarray) -> np.ndarray:
    """Return the indices of the seeds that the Bloom filter might contain."""
    filter_words = bloom_filter[
        (seeds >> (65 - len(bloom_filter).bit_length())).view(np.int64)
    ]
    hits = np.flatnonzero(filter_words)
    for shift in _BIT_FIELDS:
        hits = hits[filter_words[hits] >> (seeds[hits] >> shift & 63) & 1 == 1]
    return hits


def _find_candidate_pairs(
    excerpts_df: DataFrame, item_seeds_df: DataFrame, threshold: float, size: int
) -> DataFrame:
    """Return the (document, item) pairs whose shared seeds could reach the coverage threshold."""
    # Template seeds would cause a many-to-many join explosion. When they cannot reach the threshold on their own,
    # exclude them from the join and count their words as covered for every pair, which avoids false negatives.
    seed_counts_df = with_group_aggregates(item_seeds_df, "seed", uses=F.count("*"))
    template_spans = f"collect_list(sequence(position, position + {size - 1})) FILTER (WHERE uses > {_TEMPLATE_USES})"
    per_item_df = seed_counts_df.groupBy("item", "n_words").agg(
        F.expr(f"size(array_distinct(flatten({template_spans}))) AS granted"),
        F.expr(
            f"collect_list(seed) FILTER (WHERE uses <= {_TEMPLATE_USES}) AS own_seeds"
        ),
        F.expr("collect_list(seed) AS all_seeds"),
    )
    join_seeds = F.when(
        F.expr("granted / n_words") < threshold, F.col("own_seeds")
    ).otherwise(F.col("all_seeds"))
    join_seeds_df = per_item_df.select(
        "item", "n_words", "granted", F.explode(join_seeds).alias("seed")
    )
    matches_df = salted_join(
        excerpts_df.selectExpr("doc_id", "explode(array_distinct(seeds)) AS seed"),
        join_seeds_df,
        "seed",
    )
    pairs_df = matches_df.groupBy("doc_id", "item", "n_words", "granted").count()
    return pairs_df.where(
        F.expr(f"(count * {size} + granted) / n_words") >= threshold
    ).select("doc_id", "item")


def _hash_items(batches: Batches, size: int) -> Batches:
    for batch in split_batches(batches, "text", BATCH_BYTES):
        words = hash_words(batch["text"], ALPHANUMERIC_RULE)
        seeds = hash_ngrams(words, size)
        yield pa.record_batch(
            {
                "item_id": batch["item_id"],
                "words": to_hash_list_array(*words),
                "seeds": to_hash_list_array(*seeds),
            }
        )


def _extract_excerpts(batches: Batches, wanted: Broadcast, size: int) -> Batches:
    for batch in split_batches(batches, "text", BATCH_BYTES):
        words = hash_words(batch["text"], ALPHANUMERIC_RULE)
        seeds = hash_ngrams(words, size)
        hits = _probe_bloom_filter(seeds.hashes, wanted.value)
        hit_counts = np.diff(np.searchsorted(hits, seeds.offsets))
        seed_starts = hits + np.repeat((words.offsets - seeds.offsets)[:-1], hit_counts)
        covered_indices = np.unique(seed_starts[:, None] + np.arange(size))
        offsets = np.searchsorted(covered_indices, words.offsets)
        columns = {
            "doc_id": batch["doc_id"],
            "seeds": to_hash_list_array(
                seeds.hashes[hits], lengths_to_offsets(hit_counts)
            ),
            "excerpt": to_hash_list_array(words.hashes[covered_indices], offsets),
            "positions": to_hash_list_array(
                covered_indices - np.repeat(words.offsets[:-1], np.diff(offsets)),
                offsets,
            ),
        }
        yield pa.record_batch(columns).filter(hit_counts > 0)


def _tile_pairs(batches: Batches, size: int) -> Batches:
    for batch in batches:
        coverages, tiles = [], []
        for row in zip(
            batch["words"], batch["excerpt"], batch["positions"], strict=True
        ):
            words, excerpt, positions = (value.values.to_numpy() for value in row)
            # Insert a zero sentinel at each gap in the excerpt so that tiles cannot span it.
            gaps = np.flatnonzero(np.diff(positions) > 1) + 1
            excerpt, positions = np.insert(excerpt, gaps, 0), np.insert(
                positions, gaps, 0
            )
            pair_tiles = greedy_tiles(words, excerpt, size)
            coverages.append(sum(tile.length for tile in pair_tiles) / len(words))
            tiles.append(
                [
                    (tile.in_pattern, positions[tile.in_text], tile.length)
                    for tile in pair_tiles
                ]
            )
        match_columns = {
            "coverage": pa.array(coverages, pa.float64()),
            "tiles": pa.array(tiles, _TILES_TYPE),
        }
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "item_id": batch["item_id"], **match_columns}
        )
