"""k-means clustering (Lloyd, 1982) with deterministic initialization, so results are reproducible."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from heatrun.functions.sql import aggregate, double, quote_identifiers, with_columns
from heatrun.operators.ordered import OrderedTable, earlier
from heatrun.operators.sizing import checkpoint_with_metrics

Centroid = tuple[float, ...]

_CONVERGENCE_TOLERANCE = 0.01


def cluster_points(
    points: DataFrame, features: Sequence[str], order_by: Sequence[str], k: int
) -> DataFrame:
    """Add ``cluster_no`` and the ``distance`` to the cluster's centroid.

    Clusters are initialized as ``k`` groups of near-equal size sorted by ``order_by``, whose first column must be
    a feature; clusters are also numbered from 1 in order of that feature. Each iteration reduces the total squared
    distance, and no cluster is empty. With ``k`` or fewer distinct points, each forms its own cluster.
    """
    points, metrics = checkpoint_with_metrics(points)
    distinct_points = [
        tuple(row)
        for row in points.select(*quote_identifiers(features)).distinct().take(k + 1)
    ]
    if len(distinct_points) <= k:
        centroids = sorted(distinct_points) or [(0.0,) * len(features)]
        assignments = _assign_clusters(points, features, centroids)
    else:
        assignments = _init_equal_size_clusters(points, order_by, metrics["n"], k)
        centroids, cost = _compute_centroids(assignments, features)
        while True:
            new_assignments = _assign_clusters(points, features, centroids)
            new_centroids, new_cost = _compute_centroids(new_assignments, features)
            while len(new_centroids) < k:
                new_assignments = _assign_clusters(
                    points,
                    features,
                    [
                        *new_centroids,
                        _find_farthest_point(points, features, new_centroids),
                    ],
                )
                new_centroids, new_cost = _compute_centroids(new_assignments, features)
            converged = not new_cost < cost * (1 - _CONVERGENCE_TOLERANCE)
            assignments, centroids, cost = new_assignments, new_centroids, new_cost
            if converged:
                break

    sort_axis = list(features).index(order_by[0])
    ranking = sorted(
        range(len(centroids)),
        key=lambda cluster: (centroids[cluster][sort_axis], centroids[cluster]),
    )
    cluster_numbers = ", ".join(
        str(ranking.index(cluster) + 1) for cluster in range(len(centroids))
    )
    output_exprs = {
        "cluster_no": f"array({cluster_numbers})[_cluster]",
        "distance": f"sqrt({_distances(features, centroids)}[_cluster])",
    }
    return with_columns(assignments, output_exprs).select(
        *quote_identifiers(points.columns), *output_exprs
    )


def _init_equal_size_clusters(
    points: DataFrame, order_by: Sequence[str], n_points: int, k: int
) -> DataFrame:
    base_size, remainder = divmod(n_points, k)
    cluster_expr = f"int(greatest(_rank div {base_size + 1}, (_rank - {remainder}) div {base_size}))"
    return (
        OrderedTable(points, [], order_by, n_points)
        .scan(_rank=earlier("sum", "1L"))
        .with_columns(_cluster=cluster_expr)
        .frame
    )


def _distances(features: Sequence[str], centroids: Sequence[Centroid]) -> str:
    squared_distances = (
        " + ".join(
            f"pow({name} - {double(coordinate)}, 2)"
            for name, coordinate in zip(quote_identifiers(features), centroid)
        )
        for centroid in centroids
    )
    return f"array({', '.join(squared_distances)})"


def _assign_clusters(
    points: DataFrame, features: Sequence[str], centroids: Sequence[Centroid]
) -> DataFrame:
    distances_df = with_columns(points, {"_distances": _distances(features, centroids)})
    return with_columns(
        distances_df,
        {"_cluster": "int(array_position(_distances, array_min(_distances)) - 1)"},
    )


def _compute_centroids(
    assignments: DataFrame, features: Sequence[str]
) -> tuple[list[Centroid], float]:
    """Return the centroids of the non-empty clusters and the total squared distance to them. Collects at most ``k`` rows."""
    feature_cols = quote_identifiers(features)
    cluster_aggs = {
        "center": f"array({', '.join(f'avg({name})' for name in feature_cols)})",
        "cost": f"count(1) * ({' + '.join(f'var_pop({name})' for name in feature_cols)})",
    }
    clusters = sorted(aggregate(assignments, ["_cluster"], cluster_aggs).collect())
    return [tuple(cluster["center"]) for cluster in clusters], sum(
        cluster["cost"] for cluster in clusters
    )


def _find_farthest_point(
    points: DataFrame, features: Sequence[str], centroids: Sequence[Centroid]
) -> Centroid:
    point_expr = f"array({', '.join(quote_identifiers(features))})"
    farthest_expr = f"max(struct(array_min({_distances(features, centroids)}), {point_expr} AS point)).point"
    return tuple(points.selectExpr(farthest_expr).first()[0])
