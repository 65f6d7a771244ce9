"""Connected components by random contraction (Bögeholz, Brand and Todor, 2020).

In each iteration, every node is labelled with the minimum of itself and its neighbours under some ordering. Nodes
with the same label are merged, until no edges remain. A random ordering shrinks each component by a constant factor
on average, so the number of iterations grows with the logarithm of a component's size, not with its diameter.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr

from creditroll.plans.scratch import materialize, materialize_with_count
from creditroll.plans.skew import salted_join


def _node_order_sql(node: str, iteration: int) -> str:
    """Build SQL for a node's sort key in the given iteration.

    Each ordering is used for two iterations, enough to contract a star graph. The first ordering is by id,
    because edges often point to a minimum id.
    """
    return f"xxhash64({iteration // 2}, {node})" if iteration >= 2 else node


def _compute_component_labels(edges: DataFrame, iteration: int) -> DataFrame:
    """Return ``node, component, count``: each node's label after this iteration, and its degree."""
    min_endpoint = f"if({_node_order_sql('a', iteration)} < {_node_order_sql('b', iteration)}, a, b)"
    return (
        edges.selectExpr("explode(array(a, b)) AS node", f"{min_endpoint} AS component")
        .groupBy("node")
        .agg(
            expr(
                f"min_by(component, {_node_order_sql('component', iteration)}) AS component"
            ),
            F.count("*").alias("count"),
        )
    )


def _contract_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    for endpoint, other_endpoint in ("ab", "ba"):
        endpoint_labels = labels.toDF(endpoint, f"new_{endpoint}", "count")
        edges = salted_join(
            edges,
            endpoint_labels.drop("count"),
            [endpoint],
            salt_by=other_endpoint,
            key_counts=endpoint_labels,
        )
    return (
        edges.selectExpr("least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b")
        .filter("a != b")
        .distinct()
    )


def relabel(
    df: DataFrame, column: str, components: DataFrame, salt_by: str
) -> DataFrame:
    """Replace the node id in ``column`` with its component id. Isolated nodes keep their own id."""
    labelled = salted_join(
        df, components.toDF(column, "_label"), [column], salt_by=salt_by, how="left"
    )
    return labelled.withColumn(column, coalesce("_label", column)).select(*df.columns)


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, component`` for an undirected graph whose edges have integer endpoints ``a`` and ``b``.

    Each component is identified by an arbitrary member node. ``edges`` is read twice.
    """
    remaining_edges = edges.select("a", "b")
    label_history = []
    for iteration in count():
        labels = materialize(
            _compute_component_labels(remaining_edges, iteration), "node-names"
        )
        label_history.append(labels.drop("count"))
        remaining_edges, n_edges = materialize_with_count(
            _contract_edges(remaining_edges, labels), "edges"
        )
        if not n_edges:
            break
    components = label_history.pop()
    for labels in reversed(label_history):
        components = relabel(labels, "component", components, salt_by="node")
    return materialize(components, "components") if label_history else components
