"""Self-join of documents on the Jaccard similarity of their word shingles, using a MinHash LSH forest.

No step materializes document pairs or requires a whole cluster of similar documents to fit in one task.

1. Compute every document's signature in one pass. Deduplicate documents with the same words into one text with a
   copy count.
2. Bucket texts by trie node, at the shortest prefix needed for the target recall. Reread only the texts that share
   a node, and assign each to a home bucket: the smallest id under any of its nodes.
3. Compare the texts of an oversized home bucket with a pivot, its most central text. By the triangle inequality,
   texts within half the maximum Jaccard distance of the pivot are all linked. They form a core, which needs no
   internal comparisons.
4. Treat each core and the rest of each home bucket as groups, and split them into cells of bounded weight. When two
   groups share a node, each pair of their cells is a tile. A pair of texts is in at most one tile, so it counts once.
5. For each tile, search the tries for candidates and verify them exactly. Return each text's link count and one
   edge (`tie`) that preserves the connected components.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import groupby, pairwise
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sunledger.llm.arrays import to_binary_array, to_hash_list_array
from sunledger.llm.corpus import semi_join_ids, document_texts
from sunledger.llm.forest import LSHForest, jaccard_similarities
from sunledger.llm.tasks import Batches, map_batches, split_batches
from sunledger.llm.words import BATCH_BYTES, hash_shingles
from sunledger.operators.components import label_components
from sunledger.operators.sizes import shuffle_partitions
from sunledger.operators.skew import salted_join, with_group_aggregates
from sunledger.sources.workspace import keeps_only_result, stage

# A text's weight is its shingle count, raised to this minimum to bound the number of texts per cell.
_MIN_WEIGHT = 1024


@keeps_only_result
def join_similar(
    docs: DataFrame,
    forest: LSHForest | None = None,
    shingle_words: int = 5,
    cell_weight: int = 1 << 19,
) -> DataFrame:
    """Cluster near-duplicates and return one row per document: `doc_id`, `class_id` and `n_links`.

    Two documents are linked if the Jaccard similarity of their shingle sets is at least the forest's threshold
    (default 0.8). `n_links` counts the other documents linked to a document, including exact duplicates, and
    `class_id` is the smallest id in its connected component. Every link is verified on the full texts, using 64-bit
    shingle hashes. Words are split on whitespace and compared case-insensitively.

    A text shorter than a shingle counts as one shingle, so null, empty and blank texts are duplicates of each other.
    Empty input returns no rows. See `corpus` for how null ids, duplicate ids and extra columns are handled.
    """
    forest = forest or LSHForest()
    documents = document_texts(docs)
    signature_fn = partial(_compute_signatures, forest=forest, size=shingle_words)
    signatures = stage(
        map_batches(
            documents,
            signature_fn,
            "doc_id long, fingerprint binary, weight long, labels array<long>",
        )
    )
    by_signature = signatures.groupBy("fingerprint", "weight", "labels")
    texts = stage(
        by_signature.agg(F.min("doc_id").alias("text_id"), F.count("*").alias("copies"))
    )

    shared_nodes = _find_shared_nodes(texts, forest)
    home_aggs = F.min("first_id").alias("home"), F.sum("holders").alias("centrality")
    home_buckets = stage(
        shared_nodes.groupBy("text_id")
        .agg(*home_aggs)
        .join(texts.drop("fingerprint"), "text_id")
    )
    candidates = stage(
        semi_join_ids(
            documents.withColumnRenamed("doc_id", "text_id"), home_buckets, "text_id"
        ).join(home_buckets, "text_id")
    )
    members = _assign_groups(candidates, forest.threshold, shingle_words, cell_weight)

    verify_fn = partial(_verify_tiles, forest=forest, size=shingle_words)
    verified_links = map_batches(
        _tiles(shared_nodes, members, candidates),
        verify_fn,
        "text_id long, links long, tie long",
    )
    core_links = members.where("is_core").selectExpr(
        "text_id", "group_copies - copies AS links", "group_first AS tie"
    )
    all_links = stage(verified_links.unionByName(core_links))

    link_counts = all_links.groupBy("text_id").agg(F.sum("links").alias("links"))
    components = label_components(
        link_counts, "text_id", all_links.select("text_id", "tie")
    )
    classes = with_group_aggregates(components, "component", class_id=F.min("text_id"))
    per_text = texts.join(classes, "text_id", "left").selectExpr(
        "fingerprint",
        "coalesce(class_id, text_id) AS class_id",
        "coalesce(links, 0) + copies - 1 AS n_links",
    )
    return salted_join(
        signatures.select("fingerprint", "doc_id"), per_text, "fingerprint"
    ).drop("fingerprint")


def _find_shared_nodes(texts: DataFrame, forest: LSHForest) -> DataFrame:
    """Return one row per text and shared trie node, with the node's text count and smallest text id."""
    text_nodes = texts.selectExpr(
        "text_id", "posexplode(labels) AS (tree, label)"
    ).selectExpr(
        "text_id",
        f"xxhash64(tree, shiftrightunsigned(label, {forest.unused_bits})) AS node",
    )
    node_stats = text_nodes.groupBy("node").agg(
        F.count("*").alias("holders"), F.min("text_id").alias("first_id")
    )
    return stage(salted_join(text_nodes, node_stats.where("holders > 1"), "node"))


def _assign_groups(
    suspects: DataFrame, threshold: float, size: int, cell_weight: int
) -> DataFrame:
    """Assign each candidate text to a group, and add the group's cell count and `is_core` flag."""
    bucket_stats = suspects.groupBy("home").agg(
        F.sum("weight").alias("home_weight"),
        F.expr("max_by(text_id, struct(centrality, -text_id)) AS text_id"),
    )
    oversized_buckets = stage(
        bucket_stats.where(F.col("home_weight") > cell_weight).select("home", "text_id")
    )
    members = suspects.select("text_id", "home", "weight", "copies")
    if oversized_buckets.isEmpty():
        members = members.withColumn("is_core", F.lit(False))
    else:
        pivots = oversized_buckets.join(
            suspects.select("text_id", "text"), "text_id"
        ).selectExpr("home", "text AS pivot")
        pivot_pairs = salted_join(
            suspects.select("home", "text_id", "text"), pivots, "home"
        )
        distances = map_batches(
            pivot_pairs,
            partial(_compute_distances, size=size),
            "text_id long, distance double",
        )
        # The epsilon guards against rounding error: texts on the boundary go through normal verification.
        is_core = F.coalesce(
            F.col("distance") < (1 - threshold) / 2 - 1e-9, F.lit(False)
        )
        members = members.join(distances, "text_id", "left").select(
            *members.columns, is_core.alias("is_core")
        )
    grouped = with_group_aggregates(
        members.withColumn("group_id", F.xxhash64("home", "is_core")),
        "group_id",
        load=F.sum("weight"),
        group_copies=F.sum("copies"),
        group_first=F.min("text_id"),
    )
    # Split a large group into smaller cells, down to a quarter of `cell_weight`, until it has one tile per partition.
    min_cells = F.least(
        4 * F.col("load") / cell_weight,
        F.lit(math.sqrt(2 * shuffle_partitions(members.sparkSession))),
    )
    return stage(
        grouped.withColumn(
            "cells", F.ceil(F.greatest(F.col("load") / cell_weight, min_cells))
        )
    )


def _tiles(visits: DataFrame, members: DataFrame, suspects: DataFrame) -> DataFrame:
    """Return texts partitioned and sorted by tile. `side` identifies the cell, or is 0 if both cells are the same."""
    member_nodes = visits.join(members, "text_id").select(
        "node", "text_id", "group_id", "cells", "is_core"
    )
    node_groups = member_nodes.selectExpr(
        "node", "group_id AS other_id", "cells AS other_cells"
    ).distinct()
    collisions = salted_join(member_nodes, node_groups, "node", like=visits).where(
        "NOT (is_core AND group_id = other_id)"
    )
    cell_pairs = (
        collisions.drop("node")
        .distinct()
        .join(suspects.select("text_id", "copies", "labels", "text"), "text_id")
        .withColumn("other_cell", F.expr("explode(sequence(0, other_cells - 1))"))
        .withColumn("own", F.expr("array(group_id, pmod(xxhash64(text_id), cells))"))
        .withColumn("other", F.array("other_id", "other_cell"))
    )
    tiles = cell_pairs.selectExpr(
        "concat(least(own, other), greatest(own, other)) AS tile",
        "CASE WHEN own < other THEN -1 WHEN own > other THEN 1 ELSE 0 END AS side",
        *("text_id", "copies", "labels", "text"),
    )
    return tiles.repartition(
        shuffle_partitions(tiles.sparkSession), "tile"
    ).sortWithinPartitions("tile", "text_id")


def _compute_signatures(batches: Batches, forest: LSHForest, size: int) -> Batches:
    for batch in split_batches(batches, "text", BATCH_BYTES):
        shingles = hash_shingles(batch["text"], size)
        digests = b"".join(
            xxhash.xxh3_128_digest(shingles.hashes[start:stop])
            for start, stop in pairwise(shingles.offsets)
        )
        row_offsets = np.arange(len(batch) + 1)
        columns = {
            "doc_id": batch["doc_id"],
            "fingerprint": to_binary_array(
                np.frombuffer(digests, np.uint64), 2 * row_offsets
            ),
            "weight": np.maximum(np.diff(shingles.offsets), _MIN_WEIGHT),
            "labels": to_hash_list_array(
                forest.labels(shingles).ravel(), forest.trees * row_offsets
            ),
        }
        yield pa.record_batch(columns)


def _shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    hashes, offsets = hash_shingles(texts, size)
    sorted_shingles = (np.sort(hashes[start:stop]) for start, stop in pairwise(offsets))
    return [
        shingles[np.append(True, shingles[1:] != shingles[:-1])]
        for shingles in sorted_shingles
    ]


def _compute_distances(batches: Batches, size: int) -> Batches:
    for batch in split_batches(
        split_batches(batches, "text", BATCH_BYTES), "pivot", BATCH_BYTES
    ):
        pairs = zip(
            _shingle_sets(batch["text"], size),
            _shingle_sets(batch["pivot"], size),
            strict=True,
        )
        yield pa.record_batch(
            {
                "text_id": batch["text_id"],
                "distance": [1 - jaccard_similarities(pair)[0, 1] for pair in pairs],
            }
        )


class _Entry(NamedTuple):
    tile: list[int]
    side: int
    text_id: int
    copies: int
    labels: np.ndarray
    shingles: np.ndarray


def _iter_entries(batches: Batches, size: int) -> Iterator[_Entry]:
    for batch in split_batches(batches, "text", BATCH_BYTES):
        metadata_columns = (batch[name].to_pylist() for name in _Entry._fields[:4])
        labels = (
            batch["labels"].flatten().to_numpy().view(np.uint64).reshape(len(batch), -1)
        )
        yield from map(
            _Entry, *metadata_columns, labels, _shingle_sets(batch["text"], size)
        )


def _verify_tiles(batches: Batches, forest: LSHForest, size: int) -> Batches:
    for _, entries in groupby(_iter_entries(batches, size), attrgetter("tile")):
        _, *columns, shingle_sets = zip(*entries, strict=True)
        sides, text_ids, copies, labels = map(np.array, columns)
        eligible = sides[:, None] == -sides
        np.fill_diagonal(eligible, False)
        candidates = forest.candidates(
            labels, np.array([len(shingles) for shingles in shingle_sets]), eligible
        )
        if not candidates.any():
            continue
        links = (candidates | candidates.T) & (
            jaccard_similarities(shingle_sets) >= forest.threshold
        )
        result = {
            "text_id": text_ids,
            "links": links @ copies,
            "tie": text_ids[_find_component_roots(links)],
        }
        yield pa.record_batch(result).filter(links.any(axis=1))


def _find_component_roots(links: np.ndarray) -> np.ndarray:
    """For each row of a symmetric adjacency matrix, return the smallest row index in its connected component."""
    roots = np.arange(len(links))
    while True:
        new_roots = np.minimum(
            roots,
            np.broadcast_to(roots, links.shape).min(
                axis=1, where=links, initial=len(links)
            ),
        )
        if np.array_equal(new_roots, roots):
            return roots
        roots = new_roots[new_roots]
