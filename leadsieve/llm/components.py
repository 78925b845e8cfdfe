"""Connected components by iterative contraction (Łącki, Mirrokni and Włodarczyk 2018, arXiv:1807.10727).

Each node picks as its leader the lowest-ranked node, by hash, among itself and its neighbours, and the edges are
rewritten to connect the leaders. The graph shrinks with each iteration, and the number of iterations is logarithmic in
its size.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadsieve.llm.tables import Materializer
from leadsieve.operators.joins import lookup

# With a fixed hash order, a component of this diameter converges in as many steps. Reseeding keeps long chains shrinking.
_STEPS_PER_ORDER = 4


def connected_components(edges: DataFrame, materialize: Materializer) -> DataFrame:
    """Return one row per `node` that an edge (`a`, `b`) links to another, with its `component`'s representative node.

    Edge direction and duplicate edges do not matter. Self-loops and edges with a null endpoint are ignored. High-degree
    nodes are supported: leaders are found by partial aggregation, and skewed keys are salted in the joins.
    """
    edges = materialize(_normalize_edges(edges))
    leader_maps = []
    while not edges.isEmpty():
        leaders = materialize(
            _elect_leaders(edges, seed=len(leader_maps) // _STEPS_PER_ORDER)
        )
        edges = materialize(
            _normalize_edges(
                map_to_components(
                    map_to_components(edges, "a", leaders), "b", leaders, row_keys=edges
                )
            )
        )
        leader_maps.append(leaders)

    components = leader_maps.pop() if leader_maps else edges.toDF("node", "component")
    for leaders in reversed(leader_maps):
        components = materialize(map_to_components(leaders, "component", components))
    return components


def map_to_components(
    df: DataFrame,
    node_col: str,
    components: DataFrame,
    row_keys: DataFrame | None = None,
) -> DataFrame:
    """Replace each node in `node_col` with its component id. Isolated nodes map to themselves."""
    joined = lookup(
        df,
        components.select("node", "component").toDF(node_col, "_label"),
        [node_col],
        row_keys=row_keys,
    )
    return joined.withColumn(node_col, F.coalesce("_label", node_col)).select(
        df.columns
    )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _elect_leaders(edges: DataFrame, seed: int) -> DataFrame:
    a, b = (
        F.struct(
            F.xxhash64(F.lit(seed), endpoint).alias("rank"),
            F.col(endpoint).alias("node"),
        )
        for endpoint in "ab"
    )
    endpoints = edges.select(
        F.explode(F.array("a", "b")).alias("node"), F.least(a, b).alias("first")
    )
    return endpoints.groupBy("node").agg(F.min("first")["node"].alias("component"))
