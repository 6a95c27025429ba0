"""Machine learning models trained on structural graph features."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, count_if, exp, expr, lit

from graphgauge.functions.hashing import DEFAULT_SEED
from graphgauge.operators.clustering import count_graph_triangles, local_clustering
from graphgauge.operators.graph import Graph, add_canonical_endpoints
from graphgauge.operators.joint_degree import neighbor_degrees
from graphgauge.operators.triangles import triangle_counts
from graphgauge.plans.scratch import save, with_totals
from graphgauge.plans.sizing import small_tasks
from graphgauge.plans.skew import HotKeys

_LINK_FEATURES = (
    "log1p(smaller_degree)",
    "log1p(larger_degree)",
    "double(n_common > 0)",
    "log1p(n_common)",
    "adamic_adar",
    "coalesce(try_divide(n_common, smaller_degree + larger_degree - n_common), 0)",
)
_ROLE_FEATURES = ("ln(degree)", "coefficient", "ln(neighbor_degree)")


def triangle_scaling_fit(graph: Graph) -> DataFrame:
    """Regress ``ln(triangles + 1)`` on ``ln(degree)`` and score each vertex against the fit.

    ``excess`` is the ratio of observed to expected. Above 1, a neighbourhood is more clique-like
    than is typical for its size; below 1, it is more star-like.
    """
    has_variance = "min(degree) < max(degree)"
    fitted = with_totals(
        triangle_counts(graph).filter("degree >= 2"),
        slope=expr(
            f"if({has_variance}, regr_slope(log1p(n_triangles), ln(degree)), null)"
        ),
        intercept=expr(
            f"if({has_variance}, regr_intercept(log1p(n_triangles), ln(degree)), null)"
        ),
    )
    expected = "exp(intercept + slope * ln(degree))"
    return fitted.selectExpr("*", f"(n_triangles + 1) / {expected} AS excess")


def pair_features(graph: Graph, query_graph: Graph) -> DataFrame:
    """Return the endpoint degrees, common neighbour count and Adamic-Adar index per query pair.

    Only the smaller adjacency list of a pair is expanded, and its entries are looked up among the
    edges of the other endpoint, so a pair with one hub costs no more than any other.
    """
    degrees = (
        query_graph.degrees.select("id")
        .join(graph.degrees, "id", "left")
        .fillna(0, ["degree"])
    )
    table = save(
        query_graph.edges_with(degrees).selectExpr(
            "if(low_degree <= high_degree, low_id, high_id) AS id",
            "if(low_degree <= high_degree, high_id, low_id) AS other",
            "least(low_degree, high_degree) AS smaller_degree",
            "greatest(low_degree, high_degree) AS larger_degree",
        )
    )
    pairs = table.rows
    # Both join sides can be skewed: a vertex may have many neighbours, be in many pairs, or both.
    hot_keys = HotKeys.of(pairs, "id", n_rows=table.n_rows)
    salted_pairs, salted_arcs = hot_keys.salt(
        pairs.select("id", "other"), graph.arcs, "id", "piece"
    )
    candidates = graph.hubs.join(salted_arcs, salted_pairs, "id", also=["piece"]).drop(
        "piece"
    )
    common_neighbors = add_canonical_endpoints(candidates, "other", "neighbor").join(
        graph.edges, ["low_id", "high_id"], "left_semi"
    )
    overlaps = (
        graph.hubs.join(
            common_neighbors, graph.degrees.toDF("neighbor", "degree"), "neighbor"
        )
        .groupBy("id", "other")
        .agg(expr("count(1) AS n_common"), expr("sum(1 / ln(degree)) AS adamic_adar"))
    )
    features = pairs.join(overlaps, ["id", "other"], "left").fillna(
        0, ["n_common", "adamic_adar"]
    )
    return add_canonical_endpoints(features, "id", "other").drop("id", "other")


def predict_links(graph: Graph, pairs: DataFrame, label_col: str) -> DataFrame:
    """Add ``score``, the predicted link probability, to the rows with two distinct endpoints.

    A logistic regression is trained on the rows where the boolean ``label_col`` is not null. If
    those rows do not contain both classes, every pair gets their Laplace-smoothed positive rate.
    """
    query_graph = Graph.simple(pairs)
    valid_pairs = add_canonical_endpoints(pairs.filter("src <> dst"))
    table = save(
        query_graph.hubs.join(
            valid_pairs, pair_features(graph, query_graph), "low_id", also=["high_id"]
        ),
        n_linked=count_if(label_col),
        n_labelled=count(label_col),
    )
    n_linked = table.measured["n_linked"]
    n_labelled = table.measured["n_labelled"]
    if not 0 < n_linked < n_labelled:
        prior = lit((n_linked + 1) / (n_labelled + 2))
        return table.rows.select(*pairs.columns, prior.alias("score"))
    features = [expr(feature) for feature in _LINK_FEATURES]
    training_data = table.rows.filter(col(label_col).isNotNull()).select(
        array_to_vector(array(*features)).alias("features"),
        col(label_col).cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=0.01, maxIter=50, tol=1e-4).fit(training_data)
    terms = zip(features, model.coefficients.toArray().tolist(), strict=True)
    log_odds = sum(
        (feature * weight for feature, weight in terms), lit(model.intercept)
    )
    return table.rows.select(*pairs.columns, (1 / (1 + exp(-log_odds))).alias("score"))


def area_under_roc(predictions: DataFrame, label_col: str) -> float | None:
    """Return the exact ROC AUC of ``score``, or None unless both classes are present."""
    labelled = predictions.selectExpr("score", f"double({label_col}) AS label").filter(
        "label IS NOT NULL"
    )
    if not labelled.agg(expr("min(label) < max(label)")).first()[0]:
        return None
    return BinaryClassificationEvaluator(rawPredictionCol="score", numBins=0).evaluate(
        labelled
    )


def vertex_roles(graph: Graph, n_roles: int, seed: int = DEFAULT_SEED) -> DataFrame:
    """Cluster vertices with k-means on standardised degree, clustering and neighbour degree."""
    vertex_features = (
        local_clustering(count_graph_triangles(graph))
        .join(neighbor_degrees(graph), "id")
        .select("id", "degree", "coefficient", "neighbor_degree")
    )
    means = ", ".join(f"avg({x})" for x in _ROLE_FEATURES)
    scales = ", ".join(
        f"if(min({x}) < max({x}), 1 / stddev_pop({x}), 0)" for x in _ROLE_FEATURES
    )
    with small_tasks(vertex_features.sparkSession, graph.n_pairs):
        table = save(
            vertex_features,
            means=expr(f"array({means})"),
            scales=expr(f"array({scales})"),
        )
    if not any(table.measured["scales"]):
        return table.rows.withColumn("role_no", lit(0))
    standardised = [
        (expr(feature) - mean) * scale
        for feature, mean, scale in zip(
            _ROLE_FEATURES,
            table.measured["means"],
            table.measured["scales"],
            strict=True,
        )
    ]
    points = table.rows.withColumn("features", array_to_vector(array(*standardised)))
    model = KMeans(k=n_roles, seed=seed, tol=0.01, predictionCol="role_no").fit(points)
    return model.transform(points).drop("features")
