"""Connected components, computed in a number of iterations logarithmic in the graph size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, desc, expr

from graphgauge.operators.graph import Graph, join_on_endpoints, simple_edges
from graphgauge.plans.scratch import materialize, save
from graphgauge.plans.skew import HotKeys


def component_labels(graph: Graph) -> DataFrame:
    """Return ``id, label``, where the label is an arbitrary representative of the component.

    Each iteration contracts every vertex into a nearby leader and keeps only the edges between
    different leaders. Leaders are chosen in hash order, so even a path of ascending ids shrinks by
    a constant factor per iteration (Bögeholz, Brand and Todor, 2020). Labels are then propagated
    back through the contractions in reverse order.
    """
    contractions: list[tuple[DataFrame, HotKeys]] = []
    edges, previous_table = graph.edges, None
    while previous_table is None or previous_table.n_rows:
        leaders, hubs = _choose_leaders(edges)
        contractions.append((leaders, hubs))
        relabeled_edges = join_on_endpoints(edges, leaders, hubs).select(
            "low_label", "high_label"
        )
        contracted_table = save(
            simple_edges(relabeled_edges, "low_label", "high_label")
        )
        if previous_table is not None:
            previous_table.drop()
        edges = contracted_table.rows
        previous_table = contracted_table

    labels, _ = contractions.pop()
    for leaders, hubs in reversed(contractions):
        labels = hubs.join(
            leaders, labels.toDF("label", "later"), "label", "left"
        ).selectExpr("id", "coalesce(later, label) AS label")
    return materialize(labels)


def _choose_leaders(edges: DataFrame) -> tuple[DataFrame, HotKeys]:
    """Return each vertex's leader as ``id, label``, along with the hub vertices.

    A vertex's parent is the id with the lowest hash among itself and its neighbours. Its leader
    is its parent's parent (one step of pointer jumping).
    """
    min_hash_endpoint_sql = "if(xxhash64(low_id) < xxhash64(high_id), low_id, high_id)"
    parents_table = save(
        edges.selectExpr(
            "explode(array(low_id, high_id)) AS id", f"{min_hash_endpoint_sql} AS pick"
        )
        .groupBy("id")
        .agg(expr("min_by(pick, xxhash64(pick)) AS pick"), expr("count(1) AS degree")),
        largest=F.max("degree"),
    )
    hubs = HotKeys.from_counts(
        parents_table.rows.select("id", "degree"),
        parents_table.measured["largest"] or 0,
    )
    parents = parents_table.rows.select("id", "pick")
    return (
        hubs.join(parents, parents.toDF("pick", "label"), "pick").select("id", "label"),
        hubs,
    )


def _summarize_components(labels: DataFrame) -> DataFrame:
    return labels.groupBy("label").agg(
        expr("min(id) AS component"), expr("count(1) AS component_size")
    )


def connected_components(graph: Graph) -> DataFrame:
    """Return ``id, component, component_size``, identifying each component by its smallest id."""
    labels = component_labels(graph)
    components = save(_summarize_components(labels), largest=F.max("component_size"))
    hot_labels = HotKeys.from_counts(
        components.rows.select("label", "component_size"),
        components.measured["largest"] or 0,
    )
    return hot_labels.join(labels, components.rows, "label").drop("label")


def largest_component_edges(graph: Graph) -> DataFrame:
    """Return the edges of the component with the most vertices, breaking ties by smallest id."""
    labels = component_labels(graph)
    largest = (
        _summarize_components(labels)
        .orderBy(desc("component_size"), "component")
        .limit(1)
    )
    members = labels.join(broadcast(largest), "label", "left_semi").selectExpr(
        "id AS low_id"
    )
    return graph.hubs.join(graph.edges, members, "low_id", "left_semi")
