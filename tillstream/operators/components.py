"""Connected components using the connect, shortcut and alter steps of Liu and Tarjan (2019)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tillstream.plans.joins import join_lookup, checkpoint_with_size
from tillstream.plans.scratch import IterationStore


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root node to its component's minimum node (`root`). Edges must satisfy `node` > `smaller`.

    Each iteration takes a node's minimum neighbour as its parent, redirects the parent edge to the
    grandparent, and redirects every other edge to the parents of its endpoints. This halves path lengths,
    so the iteration count is logarithmic in path length. The number of edges never increases.
    """
    iteration_store = IterationStore(edges.sparkSession, "components")
    edges, metrics = iteration_store.store(edges.distinct(), moved="count(*)")
    while metrics["moved"]:
        parents = checkpoint_with_size(
            edges.groupBy("node").agg(F.min("smaller").alias("parent"))
        )
        with_parent = join_lookup(edges.select("node", "smaller"), parents, ["node"])
        neighbour_parents = parents.renamed("smaller", "parent_of_smaller")
        with_both_parents = join_lookup(
            with_parent, neighbour_parents, ["smaller"], "left", costly=True
        )
        endpoints_sql = (
            "if(smaller = parent, node, parent), coalesce(parent_of_smaller, smaller)"
        )
        updated_edges = with_both_parents.selectExpr(
            f"greatest({endpoints_sql}) AS node",
            f"least({endpoints_sql}) AS smaller",
            "smaller != parent OR parent_of_smaller IS NOT NULL AS moved",
        )
        distinct_edges = updated_edges.groupBy("node", "smaller").agg(
            expr("bool_or(moved) AS moved")
        )
        edges, metrics = iteration_store.store(
            distinct_edges.where("node != smaller"), moved="count_if(moved)"
        )
    return edges.selectExpr("node", "smaller AS root")
