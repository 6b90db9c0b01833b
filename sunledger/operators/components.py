"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

In each iteration, every node picks the lowest-ranked of itself and its neighbours as its leader, and nodes with
the same leader are merged. Early iterations rank by id, which contracts a star centred on its lowest id in one
step. Later ones rank by hash, removing a constant fraction of the nodes each time, so even a chain of n nodes takes
about log n iterations over a shrinking graph. No step collects adjacency lists, so high-degree nodes are safe.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sunledger.operators.skew import salted_join
from sunledger.sources.workspace import release_staged, stage

_PASSES_BY_ID = 3


def label_components(
    df: DataFrame, node_column: str, edge_list: DataFrame
) -> DataFrame:
    """Add a `component` label that rows share if and only if their nodes are connected.

    `edge_list` has two columns of node ids. Each component is labelled with the id of an arbitrary member node.
    """
    edges = _distinct_edges(edge_list.toDF("a", "b"))
    leader_maps = []
    while not edges.isEmpty():
        leaders = _choose_leaders(edges, number=len(leader_maps))
        leader_maps.append(leaders)
        contracted = _distinct_edges(
            _replace_with_leaders(
                _replace_with_leaders(edges, "a", leaders), "b", leaders, like=edges
            )
        )
        release_staged(edges)
        edges = contracted
    release_staged(edges)

    labelled = df.withColumn("component", F.col(node_column))
    if not leader_maps:
        return labelled
    # Compose the mappings in reverse order so that the smallest tables are joined first.
    leaders = leader_maps[-1]
    for previous_leaders in reversed(leader_maps[:-1]):
        leaders = _replace_with_leaders(previous_leaders, "leader", leaders)
    if len(leader_maps) > 1:
        leaders = stage(leaders)
        release_staged(*leader_maps)
    return _replace_with_leaders(labelled, "component", leaders)


def _distinct_edges(edges: DataFrame) -> DataFrame:
    return stage(
        edges.where("a <> b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _choose_leaders(edges: DataFrame, number: int) -> DataFrame:
    rank_template = "{}" if number < _PASSES_BY_ID else f"xxhash64({{}}, {number})"
    endpoints = (
        f"struct({rank_template.format(column)} AS rank, {column} AS id)"
        for column in "ab"
    )
    candidates = edges.selectExpr(
        "explode(array(a, b)) AS node", f"least({', '.join(endpoints)}) AS offer"
    )
    return stage(candidates.groupBy("node").agg(F.expr("min(offer).id AS leader")))


def _replace_with_leaders(
    df: DataFrame, column: str, leaders: DataFrame, like: DataFrame | None = None
) -> DataFrame:
    """Replace each node id in `column` with its leader, leaving nodes without a leader unchanged."""
    joined = salted_join(
        df,
        leaders.selectExpr("leader AS _leader", f"node AS {column}"),
        column,
        "left",
        like=like,
    )
    return joined.withColumn(column, F.coalesce("_leader", column)).drop("_leader")
