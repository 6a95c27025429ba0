"""Queries that train machine learning models on structural graph features."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from graphgauge.operators import learning
from graphgauge.plans.scratch import materialize
from graphgauge.queries import sql
from graphgauge.queries.tables import Tables

logger = logging.getLogger(__name__)

N_ROLES = 5
HOLD_OUT_ONE_IN = 5

TRIANGLE_SCALING_FIT_SQL = sql.with_ctes(
    sql.WEB_EDGES,
    sql.SIMPLE_GRAPH,
    sql.TRIANGLES,
    "points AS (SELECT id, degree, n_triangles FROM clustered WHERE degree >= 2)",
    """fit AS (
        SELECT regr_slope(ln(n_triangles + 1), ln(degree)) AS slope,
            regr_intercept(ln(n_triangles + 1), ln(degree)) AS intercept
        FROM points HAVING count(DISTINCT degree) > 1
    )""",
    """SELECT *, (n_triangles + 1) / exp(intercept + slope * ln(degree)) AS excess
    FROM points LEFT JOIN fit ON true""",
)


def triangle_scaling_fit(spark: SparkSession, tables_path: str) -> DataFrame:
    """Fit a log-log regression of triangle count on degree and score each page of the web graph.

    Low scores indicate star-like neighbourhoods; high scores indicate clique-like ones.
    """
    return learning.triangle_scaling_fit(Tables(spark, tables_path).web_graph())


def link_prediction(spark: SparkSession, tables_path: str) -> DataFrame:
    """Predict links between pairs of stored vertices and log the ROC AUC on a 20% holdout set."""
    tables = Tables(spark, tables_path)
    held_out_expr = f"pair_id % {HOLD_OUT_ONE_IN} = 0 AS held_out"
    pairs = tables.read("vertex_pairs").selectExpr("*", held_out_expr)
    masked_pairs = pairs.selectExpr(
        "*", "if(held_out, null, linked_later) AS known_label"
    )
    predictions = materialize(
        learning.predict_links(tables.stored_graph(), masked_pairs, "known_label")
    )
    auc = learning.area_under_roc(predictions.filter("held_out"), "linked_later")
    logger.info("area under the ROC curve on the held-out pairs: %s", auc)
    scores = predictions.select("pair_id", "held_out", "score")
    return scores.withMetadata("score", {"held_out_auc": auc})


def vertex_roles(spark: SparkSession, tables_path: str) -> DataFrame:
    """Cluster the social graph's accounts into five structural roles."""
    return learning.vertex_roles(Tables(spark, tables_path).follow_graph(), N_ROLES)
