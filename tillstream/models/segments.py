"""Segment customers with k-means on recency, frequency and monetary value (RFM)."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from tillstream.analytics.customers import REPORT_DAY, compute_rfm_metrics
from tillstream.plans.scratch import checkpoint_with_metrics, new_run_folder
from tillstream.sources.dataset import load


def _with_features(customers: DataFrame) -> DataFrame:
    # Log-transform because the metrics span orders of magnitude. Cap spend, which an extreme price can overflow.
    log_features = expr(
        "array(log1p(recency_days), log1p(frequency), log1p(least(monetary, 1e308)))"
    )
    return customers.withColumn("logs", array_to_vector(log_features))


def fit_segments(
    customers: DataFrame, num_segments: int = 5, seed: int = 1
) -> PipelineModel:
    """Fit k-means to the log-transformed, standardised output of `compute_rfm_metrics`."""
    scaler = StandardScaler(inputCol="logs", outputCol="features", withMean=True)
    # Spark's block solver fails if there are fewer distinct customers than segments.
    kmeans = KMeans(k=num_segments, seed=seed, solver="row", predictionCol="segment")
    return Pipeline(stages=[scaler, kmeans]).fit(_with_features(customers))


def assign_segments(model: PipelineModel, customers: DataFrame) -> DataFrame:
    """Add a `segment` column to the output of `compute_rfm_metrics`, for training or unseen customers."""
    return model.transform(_with_features(customers)).select(
        *customers.columns, "segment"
    )


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the landed table's customers into five segments, and save the model for `PipelineModel.load`."""
    rfm = compute_rfm_metrics(load(spark, data_dir, "landed_lines"), REPORT_DAY)
    customers, metrics = checkpoint_with_metrics(rfm, customers="count(*)")
    if not metrics["customers"]:
        return customers.withColumn("segment", lit(0))
    model = fit_segments(customers)
    model.save(str(new_run_folder(spark, "segments") / "model"))
    return assign_segments(model, customers)
