"""Personalised PageRank of items on a bipartite item-holder graph.

At each step the random walk restarts at the source item with some probability, and otherwise moves to one of
the current item's holders and then to one of that holder's items. Iterations shuffle only scores, not edges.
"""

from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr, monotonically_increasing_id

from tillstream.plans.joins import (
    RepeatedJoin,
    SizedFrame,
    join_large,
    join_lookup,
    checkpoint_with_size,
)
from tillstream.plans.scratch import cached, checkpoint_frame, checkpoint_with_metrics
from tillstream.session import fallback_settings

_STEPS_PER_CHECK = 4

# All iterations generate the same code, which Spark compiles only once if the classes have the same name.
_SETTINGS = {"spark.sql.codegen.useIdInClassName": "false"}


class _RandomWalk:
    """Power iteration for a random walk with restart. `items` and `holders` bound the size of their score tables."""

    def __init__(
        self,
        edges: DataFrame,
        items: SizedFrame,
        holders: SizedFrame,
        restart_prob: float,
        scope: ExitStack,
    ):
        self.items = items
        self.holders = holders
        self.jump = restart_prob
        self.by_item = RepeatedJoin(edges, ["item_no"], scope)
        self.by_holder = RepeatedJoin(edges, ["holder_no"], scope)
        source_id = items.frame.orderBy(desc("links"), "item").first().item_no
        self.at_anchor = f"double(item_no = {source_id})"

    def first_step(self) -> DataFrame:
        initial_scores = self.items.frame.selectExpr(
            "item_no", "links", f"{self.at_anchor} AS score", "0D AS previous"
        )
        return self.step(initial_scores).withColumn("previous", expr(self.at_anchor))

    def step(self, scores: DataFrame) -> DataFrame:
        """Advance the current and previous scores by one iteration. Their difference measures convergence."""
        contributions = scores.selectExpr(
            "item_no", "score / links AS score", "previous / links AS previous"
        )
        holder_scores = (
            self.by_item.join(self.items.bounding(contributions))
            .groupBy("holder_no")
            .agg(expr("avg(score) AS score"), expr("avg(previous) AS previous"))
        )
        restart_sql = f"{self.jump}D * {self.at_anchor}"
        score_exprs = (
            expr(f"{1 - self.jump}D * sum({name}) + {restart_sql} AS {name}")
            for name in ("score", "previous")
        )
        holder_contributions = self.by_holder.join(self.holders.bounding(holder_scores))
        return holder_contributions.groupBy("item_no").agg(
            expr("count(*) AS links"), *score_exprs
        )

    def settled(self, tolerance: float) -> DataFrame:
        scores = self.first_step()
        while True:
            for _ in range(_STEPS_PER_CHECK):
                scores = self.step(scores)
            # The remaining relative error is at most the largest relative change times the mean length of
            # the walks that end at an item. The smallest nonzero score gives an upper bound on that length.
            scores, metrics = checkpoint_with_metrics(
                scores,
                change="max(try_divide(abs(score - previous), score))",
                walk_length=f"log({1 - self.jump}, min(nullif(score, 0))) + {1 / self.jump}",
            )
            if metrics["change"] * metrics["walk_length"] <= tolerance:
                return scores.select("item_no", "score")


def _numbered(edges: DataFrame, node_column: str) -> SizedFrame:
    """Return one side's nodes with their degree (`links`) and a numeric ID, a cheaper join key than their name."""
    nodes = edges.groupBy(node_column).agg(expr("count(*) AS links"))
    return checkpoint_with_size(
        nodes.withColumn(f"{node_column}_no", monotonically_increasing_id())
    )


def compute_personalized_pagerank(
    edges: DataFrame, restart_prob: float, tolerance: float
) -> DataFrame:
    """Return each `item` with its degree (`links`) and `score`, given distinct (`item`, `holder`) edges.

    The source is the item with the highest degree, with ties going to the smallest `item`. A score is the
    item's stationary probability, accurate to a relative `tolerance` however small it is.
    """
    edges = checkpoint_frame(edges)
    items = _numbered(edges, "item")
    holders = _numbered(edges, "holder")
    if not items.rows:
        return items.frame.selectExpr("item", "links", "0D AS score")
    edges = join_lookup(
        join_lookup(edges, items, ["item"]).drop("links"),
        holders,
        ["holder"],
        costly=True,
    )
    with fallback_settings(edges.sparkSession, _SETTINGS), ExitStack() as scope:
        cached_edges = scope.enter_context(
            cached(checkpoint_frame(edges.select("item_no", "holder_no")))
        )
        scores = _RandomWalk(cached_edges, items, holders, restart_prob, scope).settled(
            tolerance
        )
    return join_large(items.frame, scores, ["item_no"]).select("item", "links", "score")
