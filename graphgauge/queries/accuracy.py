"""Queries that measure the accuracy of the store's estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from graphgauge.operators import accuracy, uncertainty
from graphgauge.operators.paths import MAX_HOPS
from graphgauge.queries import sql
from graphgauge.queries.tables import SAMPLE_RATIO, Tables

DEGREE_RATIOS = (0.05, 0.1, 0.2, 0.5, 1.0)
CLUSTERING_RATIOS = (0.05, 0.1, 0.2, 0.5)
JOINT_DEGREE_RATIOS = (0.1, 0.2, 0.5, 1.0)
PATH_RATIO = 0.05
TRIAL_SEEDS = range(1, 101)
TOLERANCE = 0.01

# Reads parts(part, degree) and defines gaps(part, n, avg_degree, cdf_gap), which compares each
# part's degree distribution with that of all adjacency lists.
_GAPS = """
whole AS (SELECT DISTINCT degree AS up_to, cume_dist() OVER (ORDER BY degree) AS share FROM lists),
gaps AS (
    SELECT part, n, avg_degree, max(gap) AS cdf_gap
    FROM (
        SELECT part, count(*) AS n, sum(degree) / n AS avg_degree,
            abs(count(*) FILTER (degree <= up_to) / n - share) AS gap
        FROM parts, whole GROUP BY part, up_to, share
    )
    GROUP BY ALL
)"""

BLOCK_REPRESENTATIVENESS_SQL = sql.with_ctes(
    sql.STORED_LISTS,
    sql.BLOCKS,
    "parts AS (SELECT block AS part, degree FROM lists)",
    _GAPS,
    """SELECT block, coalesce(n, 0) AS n_vertices, avg_degree, cdf_gap
    FROM blocks LEFT JOIN gaps ON part = block""",
)


def block_representativeness(spark: SparkSession, tables_path: str) -> DataFrame:
    """Compare each block's degree distribution with that of the whole graph."""
    return accuracy.block_representativeness(Tables(spark, tables_path).store())


DEGREE_ERROR_BY_RATIO_SQL = sql.with_ctes(
    sql.STORED_LISTS,
    sql.BLOCKS,
    sql.sampled_blocks(DEGREE_RATIOS),
    "parts AS (SELECT ratio AS part, degree FROM lists JOIN sampled USING (block))",
    _GAPS,
    """SELECT ratio, n_blocks, coalesce(n, 0) AS n_sampled, avg_degree,
        (SELECT avg(degree) FROM lists) AS true_avg_degree, cdf_gap
    FROM ratios LEFT JOIN gaps ON part = ratio""",
)


def degree_error_by_ratio(spark: SparkSession, tables_path: str) -> DataFrame:
    """Show how the degree estimate improves as more blocks are sampled."""
    return accuracy.degree_error_by_ratio(
        Tables(spark, tables_path).store(), DEGREE_RATIOS
    )


CLUSTERING_ERROR_TRIALS_SQL = sql.with_ctes(
    sql.WHOLE_STORE,
    sql.CORE_TRIANGLE_COUNTS,
    sql.BLOCKS,
    sql.sampled_blocks(CLUSTERING_RATIOS, str(list(TRIAL_SEEDS))),
    """trials AS (
        SELECT ratio, avg(coefficient) AS estimate
        FROM sampled JOIN counters USING (block) GROUP BY ratio, seed
    )""",
    """SELECT ratio, true_value, avg(estimate) AS mean_estimate,
        sqrt(avg((estimate - true_value) ** 2)) / nullif(true_value, 0) AS relative_rmse
    FROM ratios LEFT JOIN trials USING (ratio),
        (SELECT avg(coefficient) AS true_value FROM counters)
    GROUP BY ratio, true_value""",
)


def clustering_error_trials(spark: SparkSession, tables_path: str) -> DataFrame:
    """Measure the clustering estimate's bias and error over 100 seeds per ratio."""
    store = Tables(spark, tables_path).store()
    return accuracy.clustering_error_trials(store, CLUSTERING_RATIOS, TRIAL_SEEDS)


JOINT_DEGREE_ERROR_BY_RATIO_SQL = sql.with_ctes(
    sql.WHOLE_STORE,
    sql.EDGE_SAMPLES,
    sql.BLOCKS,
    sql.sampled_blocks(JOINT_DEGREE_RATIOS),
    """masses AS (
        SELECT ratio, x, y, 1 AS drawn, degree / sum(degree) OVER (PARTITION BY ratio) AS mass
        FROM draws JOIN sampled USING (block)
        UNION ALL SELECT ratio, x, y, 0, -1 / (SELECT count(*) FROM cells) FROM ratios, cells
    )""",
    """differences AS (
        SELECT ratio, sum(drawn) AS drawn, abs(sum(mass)) AS difference
        FROM masses GROUP BY ratio, x, y
    )""",
    """SELECT ratio, coalesce(sum(drawn), 0)::BIGINT AS n_draws,
        if(n_draws > 0, sum(difference) / 2, NULL) AS total_variation
    FROM ratios LEFT JOIN differences USING (ratio) GROUP BY ratio""",
)


def joint_degree_error_by_ratio(spark: SparkSession, tables_path: str) -> DataFrame:
    """Measure the total variation between the estimated and exact joint-degree distributions."""
    store = Tables(spark, tables_path).store()
    return accuracy.joint_degree_error_by_ratio(store, JOINT_DEGREE_RATIOS)


PATH_ESTIMATE_BIAS_SQL = sql.with_ctes(
    sql.sampled_store(PATH_RATIO),
    sql.BOUNDARY,
    sql.SUBGRAPH,
    sql.BLOCK_PATHS,
    sql.LISTED_EDGES,
    sql.SIMPLE_GRAPH,
    "sources AS (SELECT id FROM core)",
    sql.distances(MAX_HOPS),
    """SELECT distances.hops AS true_hops, coalesce(seen.hops, -1) AS seen_hops, count(*) AS n_pairs
    FROM distances
    JOIN core one ON one.id = distances.source
    JOIN core other ON other.id = distances.id AND other.block = one.block
    LEFT JOIN seen ON seen.source = one.id AND seen.id = other.id
    WHERE one.id < other.id GROUP BY true_hops, seen_hops""",
)


def path_estimate_bias(spark: SparkSession, tables_path: str) -> DataFrame:
    """Compare estimated path lengths with the true ones; -1 marks a pair the estimator missed."""
    tables = Tables(spark, tables_path)
    return accuracy.path_estimate_bias(tables.core(PATH_RATIO), tables.stored_lists())


ESTIMATES_WITH_ERRORS_SQL = sql.with_ctes(
    sql.sampled_store(SAMPLE_RATIO),
    sql.CORE_TRIANGLE_COUNTS,
    """sums AS (
        SELECT (SELECT count(*) FROM blocks) AS p, count(id) AS n,
            coalesce(sum(degree), 0) AS d, coalesce(sum(n_closed), 0) AS t,
            coalesce(sum(coefficient), 0) AS c,
            coalesce(sum(n_neighbors * (n_neighbors - 1)), 0) AS w
        FROM sampled LEFT JOIN (FROM core JOIN counters USING (id, block)) USING (block)
        GROUP BY block
    )""",
    """terms AS (
        SELECT p, 'n_vertices' AS measure, p * n AS y, 1 AS x FROM sums
        UNION ALL SELECT p, 'n_edges', p * d / 2, 1 FROM sums
        UNION ALL SELECT p, 'n_triangles', p * t / 6, 1 FROM sums
        UNION ALL SELECT p, 'avg_degree', d, n FROM sums
        UNION ALL SELECT p, 'avg_clustering', c, n FROM sums
        UNION ALL SELECT p, 'global_clustering', t, w FROM sums
    )""",
    """estimates AS (
        SELECT measure, count(*) AS k, sum(y) / nullif(sum(x), 0) AS estimate
        FROM terms GROUP BY measure
    )""",
    """SELECT measure, estimate,
        sqrt((1 - k / p) * k / nullif(k - 1, 0) * sum((y - estimate * x) ** 2)) / nullif(sum(x), 0)
            AS std_error
    FROM terms JOIN estimates USING (measure) GROUP BY measure, estimate, k, p""",
)


def estimates_with_errors(spark: SparkSession, tables_path: str) -> DataFrame:
    """Estimate the store's size, mean degree and clustering, each with its standard error."""
    return uncertainty.estimates_with_errors(
        Tables(spark, tables_path).store(), SAMPLE_RATIO
    )


PROGRESSIVE_DEGREE_ESTIMATE_SQL = sql.with_ctes(
    sql.STORED_LISTS,
    sql.BLOCKS,
    """drawn AS (
        SELECT row_number() OVER (ORDER BY md5(concat('block:42:', block))) AS k, count(id) AS n,
            coalesce(sum(degree), 0) AS s
        FROM blocks LEFT JOIN lists USING (block) GROUP BY block
    )""",
    """means AS (
        SELECT k, count(*) OVER () AS p, sum(n) OVER (ORDER BY k) AS n_sampled,
            sum(s) OVER (ORDER BY k) / nullif(n_sampled, 0) AS m
        FROM drawn
    )""",
    """steps AS (
        SELECT means.k::INTEGER AS n_blocks, n_sampled::BIGINT AS n_sampled, m AS avg_degree,
            sqrt((1 - means.k / p) * means.k / (means.k - 1) * sum((s - m * n) ** 2)) / n_sampled
                AS std_error
        FROM means JOIN drawn ON drawn.k <= means.k
        WHERE means.k >= 2 GROUP BY means.k, p, n_sampled, m
    )""",
    f"""SELECT * FROM steps WHERE NOT EXISTS (
        SELECT * FROM steps earlier
        WHERE earlier.n_blocks BETWEEN 5 AND steps.n_blocks - 1
            AND earlier.std_error <= {TOLERANCE} * earlier.avg_degree
    )""",
)


def progressive_degree_estimate(spark: SparkSession, tables_path: str) -> DataFrame:
    """Sample random blocks until the mean degree's relative standard error is at most 1%."""
    return uncertainty.progressive_degree_estimate(
        Tables(spark, tables_path).store(), TOLERANCE
    )
