"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rollbook.functions.expressions import aliased_columns
from rollbook.sources.sizing import hint_join_by_size
from rollbook.sources.storage import materialize_with_metrics


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated ``node`` with the id of a representative of its ``component``.

    ``edges`` has columns ``a`` and ``b``; self-loops are ignored. Each iteration merges every node
    into the node with the lowest hash among itself and its neighbours. Rehashing on each iteration
    removes a constant fraction of the nodes, even from a chain of ascending ids, so the graph keeps
    shrinking and the iteration count is logarithmic in the size of the largest component. No
    adjacency list or component is ever collected in one place.
    """
    edges, num_edges = materialize_with_metrics(edges.filter("a != b"), "count(*)")
    iterations = []
    while num_edges:
        merge_targets, num_nodes = materialize_with_metrics(
            _select_merge_targets(edges, salt=len(iterations)), "count(*)"
        )
        iterations.append((merge_targets, num_nodes))
        edges, num_edges = materialize_with_metrics(
            _contract_edges(edges, hint_join_by_size(merge_targets, num_nodes)),
            "count(*)",
        )

    # Propagate labels back from the last (smallest) iteration so the largest is joined only once.
    labels = edges.selectExpr("a AS node", "b AS component")
    num_labels = 0
    for merge_targets, num_nodes in reversed(iterations):
        target_labels = hint_join_by_size(
            labels.withColumnRenamed("node", "target"), num_labels
        )
        labels = merge_targets.join(target_labels, "target", "left").selectExpr(
            "node", "coalesce(component, target) AS component"
        )
        num_labels = num_nodes
    return labels


def _select_merge_targets(edges: DataFrame, salt: int) -> DataFrame:
    def sort_key(node_col: str) -> str:
        # The first iteration orders by id only, so a star centred on its lowest id merges at once.
        hash_expr = f"xxhash64({node_col}, {salt})" if salt else "0"
        return f"named_struct('hash', {hash_expr}, 'id', {node_col})"

    return (
        edges.selectExpr(
            "explode(array(a, b)) AS node",
            f"least({sort_key('a')}, {sort_key('b')}) AS best",
        )
        .groupBy("node")
        .agg(*aliased_columns(target="min(best).id"))
    )


def _contract_edges(edges: DataFrame, merge_targets: DataFrame) -> DataFrame:
    return (
        edges.join(merge_targets.selectExpr("node AS a", "target AS new_a"), "a")
        .join(merge_targets.selectExpr("node AS b", "target AS new_b"), "b")
        .filter("new_a != new_b")
        .selectExpr("least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b")
        .distinct()
    )
