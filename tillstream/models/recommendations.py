"""Recommend products that each customer has not yet purchased.

Each purchased product adds to the score of every other product: the candidate's popularity (its share of
all customers), plus the confidence of any association rule between the two. A product with no matching
rule can only reach a customer's top N through popularity. The exact top N can therefore be computed
from the rules and the most popular products, without a cross join of customers and products.
"""

from __future__ import annotations

import datetime
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from tillstream.analytics.baskets import get_basket_items
from tillstream.analytics.customers import filter_customer_sales
from tillstream.functions.dates import midnight_ms
from tillstream.operators.cooccurrence import find_frequent_pairs
from tillstream.plans.joins import join_large, join_lookup, checkpoint_with_size
from tillstream.plans.ordered import with_index
from tillstream.plans.scratch import checkpoint_frame, new_run_folder
from tillstream.sinks.tables import SnapshotTable, save_table
from tillstream.sources.dataset import load
from tillstream.storage import PathLike

TEST_CUTOFF = datetime.date(2022, 10, 1)

# Minimum support and confidence for a rule. Confidence is smoothed by adding the shrinkage to its denominator.
MIN_RULE_BASKETS = 5
MIN_RULE_CONFIDENCE = 0.2
RULE_SHRINKAGE = 20

log = logging.getLogger(__name__)


def get_distinct_purchases(lines: DataFrame) -> DataFrame:
    """Return the distinct (`customer_id`, `stock_code`) pairs among the dated sales."""
    return (
        filter_customer_sales(lines)
        .select("customer_id", "stock_code")
        .dropna()
        .distinct()
    )


@dataclass(frozen=True)
class Recommender:
    """Recommender stored as one table of each product's popularity rank (`place`), `popularity` and `rules`."""

    products: DataFrame

    @classmethod
    def learn(
        cls, purchases: DataFrame, basket_items: DataFrame, model_dir: PathLike
    ) -> Recommender:
        """Fit popularity from `get_distinct_purchases` and rules from `get_basket_items`, and save the model."""
        num_customers = purchases.select("customer_id").distinct().count()
        buyer_counts = (
            purchases.groupBy("stock_code").count().withColumn("catalogue", lit(0))
        )
        # Many products have the same low buyer count, so salt the blocks with a hash to avoid skew.
        block_sql = "struct(-count, xxhash64(stock_code) & 255)"
        ranked = with_index(
            buyer_counts, ["catalogue"], block_sql, ["stock_code"], "place"
        )
        pairs, _ = find_frequent_pairs(basket_items, MIN_RULE_BASKETS)
        directed_pairs_sql = "stack(2, item_a, item_b, baskets_a, item_b, item_a, baskets_b) AS (stock_code, offer, support)"
        rules = (
            pairs.selectExpr("baskets", directed_pairs_sql)
            .withColumn("confidence", expr(f"baskets / (support + {RULE_SHRINKAGE})"))
            .where(f"confidence >= {MIN_RULE_CONFIDENCE}")
            # A product's rule count is bounded by its mean basket size divided by the minimum confidence.
            .groupBy("stock_code")
            .agg(expr("collect_list(struct(offer, confidence)) AS rules"))
        )
        products = ranked.selectExpr(
            "stock_code", "place", f"count / {num_customers} AS popularity"
        )
        return cls(
            save_table(join_large(products, rules, ["stock_code"], "left"), model_dir)
        )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: PathLike) -> Recommender:
        return cls(SnapshotTable(spark, model_dir).read())

    def candidates(self, purchases: DataFrame, offers: int) -> DataFrame:
        """Return unpurchased products with `score` and `place`, including each customer's top `offers` by either."""
        model = checkpoint_with_size(self.products)
        ranking = model.bounding(model.frame.drop("rules"))
        purchase_rules = checkpoint_frame(
            join_lookup(purchases, model, ["stock_code"]).select("customer_id", "rules")
        )
        purchase_counts = checkpoint_with_size(
            purchase_rules.groupBy("customer_id").agg(expr("count(*) AS votes"))
        )
        rule_candidates = purchase_rules.selectExpr(
            "customer_id", "inline(rules)"
        ).withColumnRenamed("offer", "stock_code")
        # Take one extra rank per purchase, so enough candidates remain after excluding purchased products.
        top_ranks = purchase_counts.frame.selectExpr(
            "customer_id", f"explode(sequence(0, votes + {offers - 1})) AS place"
        )
        popular_candidates = join_lookup(top_ranks, ranking, ["place"]).select(
            "customer_id", "stock_code"
        )
        unpurchased = (
            rule_candidates.unionByName(popular_candidates, allowMissingColumns=True)
            .unionByName(
                purchases.withColumn("owned", lit(True)), allowMissingColumns=True
            )
            .groupBy("customer_id", "stock_code")
            # Sum as decimals so that scores and rankings are deterministic regardless of row order.
            .agg(
                expr("sum(CAST(confidence AS DECIMAL(8, 7))) AS evidence"),
                expr("count(owned) AS owned"),
            )
            .where("owned = 0")
        )
        with_popularity = join_lookup(unpurchased, ranking, ["stock_code"], costly=True)
        with_counts = join_lookup(
            with_popularity, purchase_counts, ["customer_id"], costly=True
        )
        score_sql = "votes * popularity + coalesce(evidence, 0) AS score"
        return with_counts.selectExpr("customer_id", "stock_code", "place", score_sql)

    def recommend(self, purchases: DataFrame, offers: int = 10) -> DataFrame:
        """Return the top products for each customer in `get_distinct_purchases` who bought a product in the model."""
        return select_top_recommendations(self.candidates(purchases, offers), offers)


def select_top_recommendations(
    candidates: DataFrame, offers: int, order_by: str = "score DESC, place"
) -> DataFrame:
    """Return each customer's top `offers` candidates by `order_by`. Spark applies the limit before the shuffle."""
    rank_sql = f"row_number() OVER (PARTITION BY customer_id ORDER BY {order_by}) AS product_rank"
    return candidates.selectExpr("customer_id", rank_sql, "stock_code", "score").where(
        f"product_rank <= {offers}"
    )


def backtest(
    lines: DataFrame, cutoff: datetime.date, model_dir: PathLike, offers: int = 10
) -> tuple[DataFrame, dict[str, int]]:
    """Train before `cutoff` and return recommendations, with later `hits` and popularity-only `baseline_hits`."""
    train_lines, test_lines = (
        lines.where(f"invoice_date {op} {midnight_ms(cutoff)}") for op in ("<", ">=")
    )
    purchases = checkpoint_frame(get_distinct_purchases(train_lines))
    model = Recommender.learn(
        purchases, get_basket_items(filter_customer_sales(train_lines)), model_dir
    )
    candidates = checkpoint_frame(model.candidates(purchases, offers))
    recommendations = checkpoint_frame(select_top_recommendations(candidates, offers))
    baseline = select_top_recommendations(candidates, offers, "place")
    combined = recommendations.selectExpr("*", "true AS learned").union(
        baseline.selectExpr("*", "false")
    )
    hits = join_large(
        combined,
        get_distinct_purchases(test_lines),
        ["customer_id", "stock_code"],
        "semi",
    )
    hit_counts = hits.selectExpr(
        "count_if(learned) AS hits", "count_if(NOT learned) AS baseline_hits"
    )
    return recommendations, hit_counts.first().asDict()


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten new products per customer from sales before October 2022. Save the model and hit counts."""
    run_dir = new_run_folder(spark, "recommendations")
    recommendations, metrics = backtest(
        load(spark, data_dir, "landed_lines"), TEST_CUTOFF, run_dir / "model"
    )
    (run_dir / "quality.json").write_json(metrics)
    log.info("recommender in %s: %s", run_dir, metrics)
    return recommendations
