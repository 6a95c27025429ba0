"""Degree queries: sampled estimates on the store, exact or approximate on the social graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import date_format

from graphgauge.jobs.estimate import run_estimator
from graphgauge.operators import approximate, cores, degree
from graphgauge.operators.adjacency import select_vertices
from graphgauge.operators.graph import Graph
from graphgauge.plans.scratch import materialize, scratch_folder
from graphgauge.plans.sizing import small_tasks
from graphgauge.queries import sql
from graphgauge.queries.tables import SAMPLE_RATIO, Tables
from graphgauge.sources import reports
from graphgauge.sources.adjacency import validate_lines

N_HUBS = 100
QUANTILES = (0.25, 0.5, 0.75, 0.9, 0.99, 0.999)
VERTEX_SHARE = 0.2
CDF_LIMITS = tuple(2**power for power in range(11))

_SAMPLED_DENSITY = "avg(degree) / nullif((SELECT count(*) FROM lists) - 1, 0)"


def _sampled_histogram(tables: Tables) -> DataFrame:
    return degree.degree_distribution(select_vertices(tables.core()))


def _follow_degrees(tables: Tables) -> DataFrame:
    return degree.edge_endpoint_degrees(tables.follow_edges())


def _follow_histogram(tables: Tables) -> DataFrame:
    return degree.degree_distribution(_follow_degrees(tables))


ESTIMATE_DEGREE_SQL = sql.with_ctes(
    sql.sampled_store(SAMPLE_RATIO),
    f"""figures AS (
        SELECT count(*) AS n_sampled, avg(degree) AS avg_degree, {_SAMPLED_DENSITY} AS density,
            {sql.EXPONENT} AS power_law_exponent
        FROM core
    )""",
    "SELECT * FROM (SELECT degree, count(*) AS n_vertices FROM core GROUP BY degree), figures",
)


def estimate_degree(spark: SparkSession, tables_path: str) -> DataFrame:
    """Run the degree estimator on a 20% sample of the store's block files."""
    tables = Tables(spark, tables_path)
    block_dir = scratch_folder(spark, "block_files")
    output_path = tables.new_path("degree")
    n_vertices = tables.store().unpack(block_dir, counting=True)
    estimate = run_estimator(
        spark,
        "degree",
        block_dir.path,
        output_path,
        SAMPLE_RATIO,
        n_vertices=n_vertices,
    )
    return estimate.table("n_sampled", "avg_degree", "density", "power_law_exponent")


SAMPLE_SIZE_SQL = sql.with_ctes(
    sql.sampled_store(SAMPLE_RATIO), "SELECT count(*) AS n_sampled FROM core"
)


def sample_size(spark: SparkSession, tables_path: str) -> DataFrame:
    """Count the vertices in the sampled blocks."""
    histogram = _sampled_histogram(Tables(spark, tables_path))
    return histogram.agg(degree.sample_size().alias("n_sampled"))


AVERAGE_DEGREE_SQL = sql.with_ctes(
    sql.sampled_store(SAMPLE_RATIO), "SELECT avg(degree) AS avg_degree FROM core"
)


def average_degree(spark: SparkSession, tables_path: str) -> DataFrame:
    """Estimate the store's average degree using only the sampled blocks."""
    histogram = _sampled_histogram(Tables(spark, tables_path))
    return histogram.agg(degree.average_degree().alias("avg_degree"))


GRAPH_DENSITY_SQL = sql.with_ctes(
    sql.sampled_store(SAMPLE_RATIO), f"SELECT {_SAMPLED_DENSITY} AS density FROM core"
)


def graph_density(spark: SparkSession, tables_path: str) -> DataFrame:
    """Estimate the store's density from the sampled average degree and the exact vertex count."""
    tables = Tables(spark, tables_path)
    density = degree.graph_density(tables.store().count_vertices())
    return _sampled_histogram(tables).agg(density.alias("density"))


POWER_LAW_EXPONENT_SQL = sql.with_ctes(
    sql.sampled_store(SAMPLE_RATIO),
    f"SELECT {sql.EXPONENT} AS power_law_exponent FROM core",
)


def power_law_exponent(spark: SparkSession, tables_path: str) -> DataFrame:
    """Estimate the power-law exponent of the store's degrees using only the sampled blocks."""
    histogram = _sampled_histogram(Tables(spark, tables_path))
    return histogram.agg(degree.power_law_exponent().alias("power_law_exponent"))


WRITE_DISTRIBUTION_SQL = sql.with_ctes(
    sql.STORED_LISTS,
    "SELECT concat('(', degree, ',', count(*), ')') AS line FROM lists GROUP BY degree",
)


def write_distribution(spark: SparkSession, tables_path: str) -> DataFrame:
    """Write the full store's degree histogram as ``(degree,count)`` text and return the lines."""
    vertices = select_vertices(Tables(spark, tables_path).stored_lists())
    output_dir = scratch_folder(spark, "distribution")
    reports.write_distribution(degree.degree_distribution(vertices), output_dir)
    return spark.read.text(output_dir.path).toDF("line")


VERTEX_DEGREES_SQL = sql.with_ctes(
    sql.FOLLOW_EDGES,
    """ends AS (
        SELECT src AS id, dst AS other, true AS outgoing FROM edges
        UNION ALL SELECT dst, src, false FROM edges
    )""",
    """partners AS (
        SELECT id, other, count(*) FILTER (outgoing) AS n_out, count(*) - n_out AS n_in
        FROM ends GROUP BY id, other
    )""",
    """SELECT id, sum(n_out)::BIGINT AS out_degree, sum(n_in)::BIGINT AS in_degree,
        out_degree + in_degree AS degree, count(*) FILTER (other <> id) AS n_neighbors,
        count(*) FILTER (other <> id AND n_out > 0 AND n_in > 0) AS n_mutual
    FROM partners GROUP BY id""",
)


def vertex_degrees(spark: SparkSession, tables_path: str) -> DataFrame:
    """Compute each account's out-degree, in-degree, and distinct and mutual neighbour counts."""
    tables = Tables(spark, tables_path)
    with small_tasks(spark, tables.read("follow_events").count()):
        return materialize(degree.vertex_degrees(tables.follow_edges()))


DEGREE_DISTRIBUTION_SQL = sql.with_ctes(
    sql.FOLLOW_EDGES,
    sql.END_DEGREES,
    """SELECT degree, count(*) AS n_vertices, n_vertices / sum(n_vertices) OVER () AS fraction,
        sum(n_vertices) OVER (ORDER BY degree DESC) / sum(n_vertices) OVER () AS tail_fraction
    FROM degrees GROUP BY degree""",
)


def degree_distribution(spark: SparkSession, tables_path: str) -> DataFrame:
    """Compute the social graph's exact degree distribution and its complementary CDF."""
    return degree.degree_shares(_follow_histogram(Tables(spark, tables_path)))


DEGREE_SUMMARY_SQL = sql.with_ctes(
    sql.FOLLOW_EDGES,
    sql.END_DEGREES,
    f"""SELECT count(*) AS n_vertices, (SELECT count(*) FROM edges) AS n_edges,
        min(degree) AS min_degree, max(degree) AS max_degree, avg(degree) AS avg_degree,
        avg_degree / nullif(n_vertices - 1, 0) AS density, {sql.EXPONENT} AS power_law_exponent
    FROM degrees""",
)


def degree_summary(spark: SparkSession, tables_path: str) -> DataFrame:
    """Compute the social graph's exact size, average degree, density and power-law exponent."""
    return degree.degree_summary(_follow_histogram(Tables(spark, tables_path)))


IN_OUT_DEGREE_DISTRIBUTION_SQL = sql.with_ctes(
    sql.CHUNK_LISTS,
    """directed AS (
        SELECT count(*) FILTER (label IN ('i', 'u')) AS in_degree,
            count(*) FILTER (label IN ('o', 'u')) AS out_degree
        FROM lists LEFT JOIN entries USING (id) GROUP BY id
    )""",
    """SELECT *, count(*) AS n_vertices, n_vertices / sum(n_vertices) OVER () AS fraction
    FROM directed GROUP BY in_degree, out_degree""",
)


def in_out_degree_distribution(spark: SparkSession, tables_path: str) -> DataFrame:
    """Count the citation graph's papers by in-degree and out-degree."""
    lines = Tables(spark, tables_path).read("adjacency_lines")
    return degree.in_out_degree_distribution(validate_lines(lines).lists)


TOP_HUBS_SQL = sql.with_ctes(
    sql.FOLLOW_EDGES,
    sql.END_DEGREES,
    """ranked AS (
        SELECT (row_number() OVER (ORDER BY degree DESC, id))::INTEGER AS hub_rank, * FROM degrees
    )""",
    """touched AS (
        SELECT least(one.hub_rank, other.hub_rank) AS first_rank
        FROM edges JOIN ranked one ON one.id = src JOIN ranked other ON other.id = dst
    )""",
    f"""SELECT hub_rank, id, degree, count(*) AS n_edges_covered,
        n_edges_covered / (SELECT count(*) FROM edges) AS covered_fraction
    FROM ranked JOIN touched ON first_rank <= hub_rank
    WHERE hub_rank <= {N_HUBS} GROUP BY hub_rank, id, degree""",
)


def top_hubs(spark: SparkSession, tables_path: str) -> DataFrame:
    """Return the top 100 hubs and their cumulative edge coverage, which vertex sampling may miss."""
    return degree.top_hubs(
        Graph.with_repeats(Tables(spark, tables_path).follow_edges()), N_HUBS
    )


POWER_LAW_TAIL_FIT_SQL = sql.with_ctes(
    sql.FOLLOW_EDGES,
    sql.END_DEGREES,
    f"""tails AS (
        SELECT cutoff, count(*) AS n_tail, {sql.EXPONENT} AS exponent
        FROM (SELECT DISTINCT degree AS cutoff FROM degrees) JOIN degrees ON degree >= cutoff
        GROUP BY cutoff
    )""",
    """SELECT fit.*,
        max(abs(part.n_tail / fit.n_tail - pow(part.cutoff / fit.cutoff, 1 - fit.exponent)))
            AS fit_gap,
        row_number() OVER (ORDER BY fit_gap, fit.cutoff) = 1 AS is_best
    FROM tails fit JOIN tails part ON part.cutoff >= fit.cutoff
    WHERE fit.n_tail >= 50 AND fit.exponent IS NOT NULL
    GROUP BY fit.cutoff, fit.n_tail, fit.exponent""",
)


def power_law_tail_fit(spark: SparkSession, tables_path: str) -> DataFrame:
    """Find the minimum-degree cutoff that gives the best power-law fit for the social graph."""
    return degree.power_law_tail_fit(_follow_histogram(Tables(spark, tables_path)))


def core_numbers(spark: SparkSession, tables_path: str) -> DataFrame:
    """Compute each account's k-core number, which distinguishes dense regions from high degree."""
    return cores.core_numbers(Tables(spark, tables_path).follow_graph())


def approx_graph_size(spark: SparkSession, tables_path: str) -> DataFrame:
    """Estimate distinct account and pair counts per load month and overall in a single scan."""
    events = Tables(spark, tables_path).read("follow_events")
    sizes = approximate.approx_graph_size(events, date_format("loaded_at", "yyyy-MM"))
    return sizes.withColumnRenamed("period", "load_month")


def approx_degree_quantiles(spark: SparkSession, tables_path: str) -> DataFrame:
    """Estimate the quartiles and upper quantiles of the social graph's degrees without a sort."""
    vertices = _follow_degrees(Tables(spark, tables_path))
    return approximate.approx_degree_quantiles(vertices, QUANTILES)


def approx_degree_cdf(spark: SparkSession, tables_path: str) -> DataFrame:
    """Estimate the degree CDF at 1, 2, 4, ... 1024 from a 20% sample of the accounts."""
    events = Tables(spark, tables_path).read("follow_events")
    return approximate.degree_cdf(
        approximate.sampled_degrees(events, VERTEX_SHARE), CDF_LIMITS
    )
