"""Predict repeat purchases within 90 days using logistic regression on recency and frequency."""

import datetime
import logging

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tillstream.analytics.customers import filter_customer_sales
from tillstream.functions.dates import to_epoch_day
from tillstream.functions.lines import INVOICE_DAY
from tillstream.plans.scratch import (
    checkpoint_frame,
    checkpoint_with_metrics,
    new_run_folder,
)
from tillstream.sources.dataset import load

HORIZON_DAYS = 90
TEST_CUTOFF = datetime.date(2022, 10, 1)

log = logging.getLogger(__name__)


def buying_days(lines: DataFrame) -> DataFrame:
    """Collect each customer's distinct purchase days. Array size is bounded by the date range, not sales volume."""
    return (
        filter_customer_sales(lines)
        .groupBy("customer_id")
        .agg(expr(f"collect_set({INVOICE_DAY}) AS days"))
    )


def _build_examples(history: DataFrame, cutoff: datetime.date) -> DataFrame:
    """Build one example per existing customer, with features from before `cutoff` and the label from it onward."""
    purchase_ages = history.selectExpr(
        "customer_id", f"transform(days, day -> {to_epoch_day(cutoff)} - day) AS ages"
    )
    features_sql = f"array(array_min(past), size(past), size(filter(past, age -> age <= {HORIZON_DAYS})))"
    return (
        purchase_ages.withColumn("past", expr("filter(ages, age -> age > 0)"))
        .where("size(past) > 0")
        .selectExpr(
            "customer_id",
            f"exists(ages, age -> age <= 0 AND age > -{HORIZON_DAYS}) AS bought_again",
            f"transform({features_sql}, measure -> log1p(measure)) AS features",
        )
    )


def train_repeat_purchase_model(
    history: DataFrame, cutoff: datetime.date
) -> LogisticRegressionModel:
    """Train on `buying_days` output, with labels from the 90 days before `cutoff`. Later data is ignored."""
    examples = _build_examples(history, cutoff - datetime.timedelta(HORIZON_DAYS))
    # A weak prior for each class keeps the model defined when the training data is empty or has only one class.
    prior = history.sparkSession.range(2, numPartitions=1).selectExpr(
        "array(0D, 0D, 0D)", "double(id)", "0.01D"
    )
    training = examples.selectExpr(
        "features", "double(bought_again) AS label", "1D AS weight"
    ).union(prior)
    regression = LogisticRegression(regParam=0.02, weightCol="weight", tol=1e-4)
    return regression.fit(training.withColumn("features", array_to_vector("features")))


def predict_repeat_purchase(
    model: LogisticRegressionModel, history: DataFrame, cutoff: datetime.date
) -> DataFrame:
    """Return each customer's `probability` of a purchase in the 90 days from `cutoff`, and the actual outcome."""
    terms = [
        f"{weight}D * features[{index}]"
        for index, weight in enumerate(model.coefficients.toArray())
    ]
    probability_sql = (
        f"1 / (1 + exp(-({model.intercept}D + {' + '.join(terms)}))) AS probability"
    )
    return _build_examples(history, cutoff).selectExpr(
        "customer_id", "bought_again", probability_sql
    )


def evaluate_predictions(
    predictions: DataFrame,
) -> tuple[DataFrame, dict[str, float | None]]:
    """Checkpoint the predictions and compute evaluation metrics. ROC AUC is None unless both classes occur."""
    predictions, metrics = checkpoint_with_metrics(
        predictions,
        customers="count(*)",
        true_share="avg(double(bought_again))",
        mean_probability="avg(probability)",
        brier_score="avg(pow(probability - double(bought_again), 2))",
    )
    scored = predictions.selectExpr(
        "probability AS rawPrediction", "double(bought_again) AS label"
    )
    roc_auc = (
        BinaryClassificationEvaluator().evaluate(scored)
        if 0 < (metrics["true_share"] or 0) < 1
        else None
    )
    return predictions, {**metrics, "roc_area": roc_auc}


def repeat_purchase_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on sales before October 2022 and test on the next 90 days. Save the model and its metrics."""
    run_dir = new_run_folder(spark, "repeat-purchase")
    history = checkpoint_frame(buying_days(load(spark, data_dir, "landed_lines")))
    model = train_repeat_purchase_model(history, TEST_CUTOFF)
    model.save(str(run_dir / "model"))
    predictions, metrics = evaluate_predictions(
        predict_repeat_purchase(model, history, TEST_CUTOFF)
    )
    (run_dir / "quality.json").write_json(metrics)
    log.info("repeat purchase model in %s: %s", run_dir, metrics)
    return predictions
