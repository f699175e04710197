"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame

from heatrun.functions.sql import aggregate, inline_rows
from heatrun.llm.hot_keys import salted_join
from heatrun.llm.staging import materialize_with_metrics, materialize


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its smallest reachable ``root``, given edges ``(node, root)`` with ``node > root``.

    The result is materialized. Joins are salted to spread the edges of high-degree nodes across tasks.
    """
    while True:
        edges = materialize(edges.distinct())
        endpoints = edges.selectExpr(
            inline_rows(
                [{"node": "node", "root": "root"}, {"node": "root", "root": "NULL"}]
            )
        )
        nodes = aggregate(
            endpoints, ["node"], {"lowest": "min(root)", "degree": "count(1)"}
        )
        nodes, metrics = materialize_with_metrics(
            nodes,
            unsettled="count_if(lowest IS NOT NULL AND degree > 1)",
            most="max(degree)",
        )
        if not metrics["unsettled"]:
            return edges

        parents = nodes.where("lowest IS NOT NULL").selectExpr("node AS root", "lowest")
        large_star = salted_join(
            edges, parents, "root", salt="node", at_most=metrics["most"]
        )
        large_star = large_star.selectExpr(
            "node", "coalesce(lowest, root) AS root", "root AS via"
        )
        min_roots = aggregate(large_star, ["node"], {"lowest": "min(root)"})
        with_min_root = salted_join(
            large_star, min_roots, "node", salt="via", at_most=metrics["most"]
        )
        small_star_expr = inline_rows(
            [{"node": "node", "root": "lowest"}, {"node": "root", "root": "lowest"}]
        )
        edges = with_min_root.selectExpr(small_star_expr).where("node > root")
