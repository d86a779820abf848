"""Score invoice lines for anomalous prices, quantities and returns, and rank them for review.

The baseline uses medians and interquartile ranges (IQR) of log-transformed values, which are robust to
outliers. Scores are robust z-scores: the distance from the median in units comparable to standard deviations.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tillstream.functions.lines import IS_PRICED, IS_SALE, UNITS
from tillstream.plans.joins import SizedFrame, join_lookup, checkpoint_with_size
from tillstream.plans.ordered import magnitude_block_sql, with_running_totals
from tillstream.plans.scratch import checkpoint_frame, new_run_folder
from tillstream.schema import LINE_COLUMNS
from tillstream.sinks.tables import SnapshotTable, save_table
from tillstream.sources.dataset import load
from tillstream.storage import PathLike

# Minimum score at which a line is flagged for review.
REVIEW_THRESHOLD = 4.0

# Quartiles are unreliable up to this sample size. Above it, the spread moves from the minimum to the observed value.
PRIOR_LINES = 4

# Minimum spreads on the log scale. Without them, a one-cent change to a fixed-price product would be an outlier.
MIN_SPREADS = {"price": 0.25, "units": 0.7, "habit": 0.7}

# IQR of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349

_MEASURES = {"price": "log_price", "units": "log_units"}
_CUSTOMER_PRODUCT_KEY = ["customer_id", "stock_code"]


def _with_log_features(lines: DataFrame) -> DataFrame:
    """Add the logs of the absolute price and quantity. Zero and non-finite values yield null."""
    price_sql = "if(abs(unit_price) < double('Infinity'), abs(unit_price), NULL)"
    return lines.selectExpr(
        *LINE_COLUMNS, f"ln({price_sql}) AS log_price", f"ln({UNITS}) AS log_units"
    )


def _compute_group_stats(
    df: DataFrame, keys: Sequence[str], measures: Mapping[str, str]
) -> DataFrame:
    """Compute the row count (`lines`) and each SQL expression's `<name>_centre` and `<name>_spread` per key."""
    quartile_exprs, stat_exprs = [], []
    sample_weight = f"greatest(1 - {PRIOR_LINES} / greatest(lines, 1), 0)"
    for name, expr in measures.items():
        quartile_exprs.append(
            F.expr(f"approx_percentile({expr}, array(0.25, 0.5, 0.75), 1000) AS {name}")
        )
        excess = f"greatest(({name}[2] - {name}[0]) / {_NORMAL_IQR} - {MIN_SPREADS[name]}, 0)"
        stat_exprs += [
            f"{name}[1] AS {name}_centre",
            f"{MIN_SPREADS[name]} + {sample_weight} * {excess} AS {name}_spread",
        ]
    return (
        df.groupBy(*keys)
        .agg(F.expr("count(*) AS lines"), *quartile_exprs)
        .selectExpr(*keys, "lines", *stat_exprs)
    )


@dataclass(frozen=True)
class AnomalyBaseline:
    """Shop-wide and per-product price and quantity statistics, with customer quantity offsets and purchase totals.

    Products with fewer than two sales have too little history and fall back to the shop-wide statistics.
    """

    shop: SizedFrame
    products: SizedFrame
    customers: SizedFrame
    purchases: SizedFrame

    @classmethod
    def learn(cls, lines: DataFrame) -> AnomalyBaseline:
        sales = _with_log_features(lines).where(IS_SALE)
        product_stats = checkpoint_with_size(
            _compute_group_stats(
                sales.dropna(subset="stock_code"), ["stock_code"], _MEASURES
            )
        )
        customer_sales = join_lookup(
            sales.dropna(subset="customer_id"), product_stats, ["stock_code"]
        )
        # Shrink the offset towards zero for customers with few lines. A single line gives no offset.
        customer_stats = _compute_group_stats(
            customer_sales.drop("lines"),
            ["customer_id"],
            {"habit": "log_units - units_centre"},
        ).selectExpr(
            "customer_id",
            f"habit_centre * least((lines - 1) / {PRIOR_LINES}, 1) AS habit_centre",
            "habit_spread",
        )
        purchases = (
            sales.dropna(subset=_CUSTOMER_PRODUCT_KEY)
            .groupBy(*_CUSTOMER_PRODUCT_KEY)
            .agg(F.expr("sum(quantity) AS bought"))
        )
        return cls(
            checkpoint_with_size(_compute_group_stats(sales, [], _MEASURES)),
            product_stats,
            checkpoint_with_size(customer_stats),
            checkpoint_with_size(purchases),
        )

    def save(self, model_dir: PathLike) -> None:
        for field in fields(self):
            save_table(getattr(self, field.name).frame, f"{model_dir}/{field.name}")

    @classmethod
    def load(cls, spark: SparkSession, model_dir: PathLike) -> AnomalyBaseline:
        return cls(
            *(
                checkpoint_with_size(
                    SnapshotTable(spark, f"{model_dir}/{field.name}").read()
                )
                for field in fields(cls)
            )
        )

    def _with_expectations(self, lines: DataFrame) -> DataFrame:
        is_return = (
            "quantity < 0 AND customer_id IS NOT NULL AND stock_code IS NOT NULL"
        )
        returns = join_lookup(
            lines.where(is_return), self.purchases, _CUSTOMER_PRODUCT_KEY, "left"
        ).fillna(0, "bought")
        lines = lines.where(f"({is_return}) IS NOT TRUE").unionByName(
            returns, allowMissingColumns=True
        )
        shop_stats = self.shop.frame.drop("lines").first().asDict()
        baseline_cols = {
            name: when(col("lines") > 1, col(name)).otherwise(value)
            for name, value in shop_stats.items()
        }
        with_baseline = join_lookup(
            lines, self.products, ["stock_code"], "left"
        ).withColumns(baseline_cols)
        return join_lookup(
            with_baseline, self.customers, ["customer_id"], "left", costly=True
        )

    def score(self, lines: DataFrame) -> DataFrame:
        """Return every line with its expected price and quantity, and its highest-scoring anomaly type and score.

        A zero price scores the review threshold, and a negative or infinite price at least twice that. A known
        customer's return is flagged if it exceeds their total purchases; otherwise its quantity scores zero.
        """
        price_z_score = "coalesce(abs(log_price - price_centre) / price_spread, 0)"
        scored = self._with_expectations(_with_log_features(lines)).selectExpr(
            "*",
            "units_centre + coalesce(habit_centre, 0) AS expected",
            f"""CASE WHEN unit_price IS NULL OR {IS_PRICED} THEN {price_z_score}
                     WHEN unit_price = 0 THEN {REVIEW_THRESHOLD}
                     ELSE {2 * REVIEW_THRESHOLD} + {price_z_score} END AS by_price""",
            # The quantity score is one-sided: unusually small quantities are never flagged.
            f"""CASE WHEN bought IS NULL THEN greatest((log_units - expected) / greatest(units_spread, habit_spread), 0)
                     WHEN {UNITS} > bought THEN {REVIEW_THRESHOLD} + ln(({UNITS} + 1) / (bought + 1))
                     ELSE 0 END AS by_units""",
        )
        return scored.selectExpr(
            *LINE_COLUMNS,
            "round(exp(price_centre), 4) AS usual_price",
            "round(exp(expected), 1) AS usual_units",
            "if(by_price >= by_units, 'price', if(quantity > 0, 'quantity', 'return')) AS anomaly",
            "round(greatest(by_price, by_units), 3) AS score",
        )


def rank_anomalies(scored: DataFrame, min_score: float = REVIEW_THRESHOLD) -> DataFrame:
    """Return lines scoring at least `min_score`, with `review_rank` 1 for the highest score. Ties share a rank."""
    flagged = checkpoint_frame(scored.where(f"score >= {min_score}"))
    score_counts = flagged.groupBy("score").count().withColumn("queue", lit(0))
    ranks = with_running_totals(
        score_counts,
        ["queue"],
        f"-{magnitude_block_sql('score')}",
        ["score DESC"],
        above=("sum", "count"),
    )
    ranks = ranks.selectExpr("score", "coalesce(above, 0) + 1 AS review_rank")
    return join_lookup(flagged, ranks, ["score"]).select(
        "review_rank", *flagged.columns
    )


def invoice_line_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a baseline on the landed lines, and return the anomalies ranked for review."""
    lines = load(spark, data_dir, "landed_lines")
    model = AnomalyBaseline.learn(lines)
    model.save(new_run_folder(spark, "anomalies"))
    return rank_anomalies(model.score(lines))
