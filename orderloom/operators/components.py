"""Connected components of rows that share keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.rows import exprs
from orderloom.operators.joins import Lookup, look_up
from orderloom.operators.skew import materialize_if_large
from orderloom.storage.scratch import materialize


def build_edges_by_key(nodes: DataFrame, key: Sequence[str]) -> DataFrame:
    """Build (node, neighbour) edges connecting all nodes with the same key, using null-safe equality.

    Each node is linked to the smallest node in its group. This star graph has the same connectivity
    as linking all pairs, with only one edge per member.
    """
    nodes = materialize_if_large(nodes)
    hubs = nodes.groupBy(*key).agg(
        *exprs("min(node) AS neighbour", "count(*) AS members")
    )
    shared_keys = hubs.filter("members > 1").drop("members")
    edges = look_up(nodes, Lookup(shared_keys, key, null_safe=key), spread_by=["node"])
    return edges.filter("node <> neighbour").select("node", "neighbour")


def find_connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add a `component` column identifying the connected component of each `node`.

    Contracts the graph until no edges remain (Bögeholz, Brand and Todor, "In-database connected
    component analysis", 2020). Fully contracted components drop out, and even a long chain needs
    only a logarithmic number of iterations.
    """
    contractions = []
    edges = materialize(edges)
    while not edges.isEmpty():
        labels = materialize(_choose_labels(edges, step=len(contractions)))
        contractions.append(labels)
        edges = materialize(_contract(edges, labels))
    if not contractions:
        return nodes.selectExpr("*", "node AS component")

    # Compose the label mappings in reverse, smallest first, so the large tables are joined only once.
    final_labels = contractions.pop()
    for labels in reversed(contractions):
        final_labels = materialize_if_large(_propagate_labels(labels, final_labels))
    return nodes.join(final_labels, "node", "left").selectExpr(
        *nodes.columns, "coalesce(label, node) AS component"
    )


def with_component_totals(df: DataFrame, *aggregates: str) -> DataFrame:
    """Join per-component aggregates onto each row. A window would send a giant component to a single task."""
    df = materialize_if_large(df)
    totals = df.groupBy("component").agg(*exprs(*aggregates))
    return look_up(df, Lookup(totals, ["component"]), spread_by=["node"])


def _choose_labels(edges: DataFrame, step: int) -> DataFrame:
    """Label each node with the lowest-ranked node among itself and its neighbours.

    The first iteration ranks by value, which collapses the star graphs from `build_edges_by_key` in one step.
    Later iterations rank by hash, since ranking by value would shrink a sorted chain by only one node each time.
    """

    def rank_expr(column: str) -> str:
        return f"xxhash64({column}, {step})" if step else column

    candidates = edges.selectExpr(
        f"if({rank_expr('node')} < {rank_expr('neighbour')}, node, neighbour) AS label",
        "explode(array(node, neighbour)) AS member",
    )
    return candidates.groupBy(F.expr("member AS node")).agg(
        F.expr(f"min_by(label, {rank_expr('label')}) AS label")
    )


def _contract(edges: DataFrame, labels: DataFrame) -> DataFrame:
    relabelled = look_up(
        edges,
        Lookup(labels.selectExpr("node", "label AS one"), ["node"]),
        Lookup(labels.selectExpr("node AS neighbour", "label AS other"), ["neighbour"]),
        spread_by=["node", "neighbour"],
    )
    cross_label_edges = relabelled.filter("one <> other")
    return cross_label_edges.selectExpr(
        "greatest(one, other) AS node", "least(one, other) AS neighbour"
    ).distinct()


def _propagate_labels(labels: DataFrame, final_labels: DataFrame) -> DataFrame:
    label_mapping = final_labels.selectExpr("node AS label", "label AS final")
    joined = look_up(
        labels, Lookup(label_mapping, ["label"], "left"), spread_by=["node"]
    )
    return joined.selectExpr("node", "coalesce(final, label) AS label")
