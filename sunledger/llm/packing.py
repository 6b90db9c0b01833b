"""Pack tokenized documents into training sequences using an island-model genetic algorithm.

Pieces that fill a whole sequence skip the search. The rest are sorted by length and distributed across pools of a
few thousand, so each pool has the same length distribution as the corpus and packs about as well as the whole would.
Each pool evolves on several islands, each a separate Spark group. Between epochs, a shuffle migrates each island's
best packing to the next island in the ring. The search uses only lengths, and a task holds at most one pool at a time.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sunledger.llm.arrays import to_binary_array, lengths_to_offsets, expand_ranges
from sunledger.llm.corpus import document_texts
from sunledger.llm.genetic import Island
from sunledger.llm.tasks import Batches, map_batches, map_groups, split_batches
from sunledger.llm.tokenizing import BATCH_BYTES, load_encoder
from sunledger.operators.ordering import OrderedGroups, agg_preceding
from sunledger.operators.sizes import shuffle_partitions
from sunledger.sources.workspace import keeps_only_result, stage

_PIECE_KEY = ["doc_id", "piece"]
_PACKINGS_SCHEMA = "island long, lengths array<int>, packing array<int>, bins long, evenness long, elite boolean"


@dataclass(frozen=True)
class EvolutionConfig:
    """Search budget for the genetic algorithm. `offspring` is the number of children per island per epoch."""

    pool_size: int = 8192
    islands: int = 4
    epochs: int = 3
    population: int = 4
    offspring: int = 40


def split_into_pieces(
    docs: DataFrame, vocabulary: str, end_id: int, capacity: int
) -> DataFrame:
    """Tokenize each document, append `end_id`, and split the result into pieces of at most `capacity` tokens.

    Returns `doc_id`, `piece` (zero-based), `start` (token offset in the document), `length` and `ids` (little-endian
    uint32 token ids). Only a document's first piece can be shorter than `capacity`. A null or empty text yields one
    piece containing `end_id`. See `corpus` for how null ids, duplicate ids and extra columns are handled.
    """
    split_fn = partial(
        _tokenize_and_split, vocabulary=vocabulary, end_id=end_id, capacity=capacity
    )
    return map_batches(
        document_texts(docs),
        split_fn,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack_pieces(
    pieces: DataFrame, capacity: int, evolution: EvolutionConfig | None = None
) -> DataFrame:
    """Add `sequence_id` and `offset` to rows from `split_into_pieces`, which may have other columns instead of `ids`.

    Pieces within a sequence are contiguous and ordered by document. Ties in length are broken by `doc_id` and
    `piece`, so the result does not depend on input order or partitioning. Existing `sequence_id` and `offset`
    columns are replaced. Empty input returns no rows.
    """
    pieces = stage(pieces.drop("sequence_id", "offset"))
    return pieces.join(
        _assign_sequences(
            pieces.select(*_PIECE_KEY, "length"),
            capacity,
            evolution or EvolutionConfig(),
        ),
        _PIECE_KEY,
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its `ids`, plus its pieces' `doc_ids` and `offsets` for attention masks."""
    parts = F.expr("sort_array(collect_list(struct(offset, doc_id, ids))) AS parts")
    sequences = packed.groupBy("sequence_id").agg(parts)
    return sequences.selectExpr(
        "sequence_id",
        "aggregate(parts, binary(''), (ids, part) -> concat(ids, part.ids)) AS ids",
        "parts.doc_id AS doc_ids",
        "parts.offset AS offsets",
    )


def _tokenize_and_split(
    batches: Batches, vocabulary: str, end_id: int, capacity: int
) -> Batches:
    for batch in split_batches(batches, "text", BATCH_BYTES):
        token_ids, doc_offsets = load_encoder(vocabulary).encode(batch["text"], end_id)
        piece_counts = -(-np.diff(doc_offsets) // capacity)
        piece_indices = expand_ranges(np.zeros_like(piece_counts), piece_counts)
        lengths = np.where(
            piece_indices > 0,
            capacity,
            np.repeat(
                np.diff(doc_offsets) - (piece_counts - 1) * capacity, piece_counts
            ),
        )
        piece_offsets = lengths_to_offsets(lengths)
        columns = {
            "doc_id": np.repeat(batch["doc_id"].to_numpy(), piece_counts),
            "piece": piece_indices.astype(np.int32),
            "start": piece_offsets[:-1] - np.repeat(doc_offsets[:-1], piece_counts),
            "length": lengths,
            "ids": to_binary_array(token_ids, piece_offsets),
        }
        yield pa.record_batch(columns)


@keeps_only_result
def _assign_sequences(
    sizes: DataFrame, capacity: int, evolution: EvolutionConfig
) -> DataFrame:
    length = F.col("length")
    num_short, num_invalid = sizes.select(
        F.count_if(length < capacity), F.count_if(~length.between(1, capacity))
    ).first()
    if num_invalid:
        raise ValueError(f"{num_invalid} pieces are empty or longer than {capacity}")
    num_pools = max(1, -(-num_short // evolution.pool_size))
    ranked = stage(
        OrderedGroups.of(sizes, [], ["length", *_PIECE_KEY])
        .running(rank=agg_preceding("sum", "1"))
        .rows
    )

    # Assign pools in snake order so that no pool gets the longest piece of every round.
    pool_expr = f"IF(rank DIV {num_pools} % 2 = 0, rank % {num_pools}, {num_pools - 1} - rank % {num_pools}) AS pool"
    items = F.expr(
        "sort_array(collect_list(struct(int(length) AS length, doc_id, piece)), false) AS items"
    )
    pools = ranked.where(f"length < {capacity}").groupBy(F.expr(pool_expr)).agg(items)
    best_packings = _evolve(
        pools.selectExpr("pool", "items.length AS lengths"), capacity, evolution
    )
    # A pool has no more bins than pieces, so these sequence ids cannot collide with those of the full pieces.
    short_pieces = (
        pools.join(best_packings, "pool")
        .selectExpr("pool", "inline(arrays_zip(items, packing))")
        .selectExpr("items.*", f"bigint(packing) * {num_pools} + pool AS sequence_id")
    )
    offset_expr = "sum(length) OVER (PARTITION BY sequence_id ORDER BY doc_id, piece) - length AS offset"
    full_pieces = ranked.where(f"length = {capacity}").selectExpr(
        *_PIECE_KEY, f"rank + {num_pools} AS sequence_id", "0L AS offset"
    )
    return short_pieces.selectExpr(*_PIECE_KEY, "sequence_id", offset_expr).unionByName(
        full_pieces
    )


def _evolve(pools: DataFrame, capacity: int, evolution: EvolutionConfig) -> DataFrame:
    """Run the genetic algorithm and return the best packing found for each pool."""
    num_partitions = shuffle_partitions(pools.sparkSession)
    num_islands = evolution.islands
    packings = pools.selectExpr(
        f"explode(sequence(pool * {num_islands}, pool * {num_islands} + {num_islands - 1})) AS island",
        "lengths",
    )
    destinations = F.expr(
        f"IF(elite, array(island, island - island % {num_islands} + (island + 1) % {num_islands}), array(island))"
    )
    for epoch in range(evolution.epochs):
        if epoch:
            packings = packings.withColumn("island", F.explode(destinations))
        # The data is small but CPU-intensive, so set the partition count to stop AQE from coalescing by size.
        islands = packings.repartition(num_partitions, "island")
        packings = map_groups(
            partial(_run_epoch, epoch, capacity, evolution),
            _PACKINGS_SCHEMA,
            "island",
            islands,
        )
    elites = packings.where("elite").groupBy(
        F.expr(f"island DIV {num_islands} AS pool")
    )
    return elites.agg(
        F.expr("min_by(packing, struct(bins, evenness, island)) AS packing")
    )


def _run_epoch(
    epoch: int, capacity: int, evolution: EvolutionConfig, rows: pa.Table
) -> pa.Table:
    """Evolve one island. Seeding by island and epoch and ignoring row order makes retries deterministic."""
    island_id = rows["island"][0].as_py()
    lengths = rows["lengths"][0].values.to_numpy()
    island = Island(lengths, capacity, seed=(island_id, epoch))
    if epoch:
        population = sorted(
            (packing.values.to_numpy() for packing in rows["packing"]),
            key=np.ndarray.tobytes,
        )
    else:
        population = island.found(evolution.population)
    population = island.evolve(population, evolution.population, evolution.offspring)
    bin_counts, evenness = zip(*map(island.cost, population), strict=True)
    columns = {
        "island": [island_id] * len(population),
        "lengths": [lengths] * len(population),
        "packing": [packing.astype(np.int32) for packing in population],
        "bins": bin_counts,
        "evenness": evenness,
        "elite": np.arange(len(population)) == 0,
    }
    return pa.table(columns)
