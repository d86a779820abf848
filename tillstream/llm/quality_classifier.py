"""Score document quality with hierarchical empirical Bayes.

A logistic classifier scores each document. The scores are aggregated by path and by host to estimate the
quality of each part of a site: a host's rate is shrunk towards the corpus rate, and a path's towards its
host's, with stronger shrinkage for smaller groups. A document's posterior combines its own log likelihood
ratio with a prior estimated from the other documents on its site.
"""

import math
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, expr, lit, log, log1p, tanh

from tillstream.llm.corpus import load, sample_by_hash
from tillstream.llm.logistic import fit_logistic
from tillstream.llm.shrinkage import estimate_prior_strength, shrink_rate
from tillstream.llm.text_stats import compute_text_stats
from tillstream.llm.workers import set_default_batch_size
from tillstream.plans.joins import join_lookup
from tillstream.plans.scratch import checkpoint_frame, checkpoint_with_metrics

MAX_TRAINING_ROWS = 50_000
WEIGHT_PRECISION = 0.1


def _capped_ratio_sql(count: str, total: str) -> str:
    return f"least({count} / greatest({total}, 1), 1D)"


# SQL expressions over the counts from `compute_text_stats`.
FEATURES = {
    "bias": "1D",
    "length": "log1p(n_words)",
    "brevity": "exp(-n_words / 20)",
    "word_length": "log1p(word_chars / greatest(n_words, 1))",
    "line_length": "log1p(n_words / greatest(n_lines, 1))",
    "symbols": _capped_ratio_sql("n_symbols", "n_words"),
    "repeated_passages": _capped_ratio_sql("n_repeat_words", "n_words"),
    "repeated_lines": _capped_ratio_sql("n_dup_lines", "n_lines"),
    "stutters": _capped_ratio_sql("n_stutters", "n_words"),
    "variety": "log1p(n_distinct_words) / log(n_words + 2)",
    "short_words": _capped_ratio_sql("n_short_words", "n_words"),
    "capitals": _capped_ratio_sql("n_capitals", "word_chars"),
    "digits": _capped_ratio_sql("n_digits", "word_chars"),
    "stops": _capped_ratio_sql("n_stops", "n_words"),
    "shouts": _capped_ratio_sql("n_shouts", "n_words"),
}


class QualityClassifier(NamedTuple):
    """Logistic regression weights for `FEATURES`, and the positive class rate of the training set."""

    weights: tuple[float, ...]
    good_share: float

    def log_odds(self) -> Column:
        return expr(
            " + ".join(
                f"{weight!r}D * {sql}"
                for weight, sql in zip(self.weights, FEATURES.values())
            )
        )

    def evidence(self) -> Column:
        """Return the log likelihood ratio: the predicted log odds minus the training set's prior log odds."""
        return self.log_odds() - math.log(self.good_share / (1 - self.good_share))


def _sigmoid(log_odds: Column) -> Column:
    return (1 + tanh(log_odds / 2)) / 2


def _fit_classifier(
    stats_df: DataFrame, labels: DataFrame, max_rows: int
) -> QualityClassifier:
    deduped_labels = (
        labels.where("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("quality").alias("good"))
    )
    features = array(*map(expr, FEATURES.values())).alias("features")
    labelled_df = join_lookup(
        stats_df, sample_by_hash(deduped_labels, max_rows), ["doc_id"]
    ).select("doc_id", features, "good")
    # A doc_id may have multiple rows, so reapply the limit after the join.
    sample = (
        labelled_df.distinct().orderBy("doc_id", "features").limit(max_rows).toArrow()
    )
    feature_matrix = (
        sample["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES))
    )
    targets = sample["good"].to_numpy().astype(float)
    weights = fit_logistic(
        feature_matrix, targets, np.zeros(len(FEATURES)), WEIGHT_PRECISION
    )
    return QualityClassifier(
        tuple(weights.tolist()), float(targets.sum() + 1) / (len(targets) + 2)
    )


def _with_site_priors(scored_df: DataFrame) -> DataFrame:
    """Add `host_prior` and `path_prior`: leave-one-out estimates of the rate of good documents at each level."""
    path_stats = checkpoint_frame(
        scored_df.groupBy("host", "path").agg(
            expr("count(*) AS path_rows"), expr("sum(good) AS path_good")
        )
    )
    host_stats = path_stats.groupBy("host").agg(
        expr("sum(path_rows) AS host_rows"), expr("sum(path_good) AS host_good")
    )
    host_stats, metrics = checkpoint_with_metrics(
        host_stats,
        rate="coalesce((double(sum(host_good)) + 1) / (sum(host_rows) + 2), 0.5D)",
    )
    host_stats = host_stats.where("host IS NOT NULL")
    corpus_rate = lit(metrics["rate"])
    site_stats = checkpoint_frame(join_lookup(path_stats, host_stats, ["host"]))
    host_strength = estimate_prior_strength(
        host_stats, "host_good", "host_rows", corpus_rate
    )
    host_rate = shrink_rate(
        col("host_good"), col("host_rows"), corpus_rate, host_strength
    )
    path_strength = estimate_prior_strength(
        site_stats.where("path_rows < host_rows"), "path_good", "path_rows", host_rate
    )

    # Exclude the current path from its host's totals, and the current document from its path's, to avoid double counting.
    other_paths = col("host_good") - col("path_good"), col("host_rows") - col(
        "path_rows"
    )
    other_documents = col("path_good") - col("good"), col("path_rows") - 1
    return (
        join_lookup(scored_df, site_stats, ["host", "path"], "left")
        .withColumn(
            "host_prior",
            coalesce(
                shrink_rate(*other_paths, corpus_rate, host_strength), corpus_rate
            ),
        )
        .withColumn(
            "path_prior",
            coalesce(
                shrink_rate(*other_documents, col("host_prior"), path_strength),
                corpus_rate,
            ),
        )
    )


def score_quality(
    documents: DataFrame,
    labels: DataFrame,
    host: str | Column,
    path: str | Column,
    min_quality: float = 0.5,
    most_training_rows: int = MAX_TRAINING_ROWS,
) -> DataFrame:
    """Return `doc_id`, the classifier's `text_quality`, both priors, the posterior `quality` and `kept` for each row.

    The classifier is trained on `labels` (`doc_id`, `quality` 0 or 1), using at most `most_training_rows` rows
    sampled by a hash of the ID. Site statistics cover all rows. For URLs, pass `extract_url_host()` and
    `extract_url_section()`.

    Null texts and paths are treated as empty, and long texts are not truncated. Rows with a null host use the
    corpus prior. Duplicate rows are counted separately. Null labels and labels with no matching document are
    ignored, and conflicting labels resolve to the minimum. Without labels, every quality score is 0.5.
    Empty input gives empty output, and other columns are ignored.
    """
    set_default_batch_size(documents.sparkSession)
    projected_df = documents.select("doc_id", host, path, compute_text_stats()).toDF(
        "doc_id", "host", "path", "stats"
    )
    stats_df = checkpoint_frame(
        projected_df.selectExpr(
            "doc_id", "host", "coalesce(string(path), '') AS path", "stats.*"
        )
    )
    classifier = _fit_classifier(stats_df, labels, most_training_rows)
    # Cast to decimal so that sums do not depend on aggregation order.
    text_quality = _sigmoid(classifier.log_odds()).cast("decimal(7, 6)")
    scored_df = stats_df.select(
        "doc_id",
        "host",
        "path",
        classifier.evidence().alias("evidence"),
        text_quality.alias("good"),
    )
    quality = _sigmoid(col("evidence") + log("path_prior") - log1p(-col("path_prior")))
    return _with_site_priors(scored_df).select(
        "doc_id",
        col("good").cast("double").alias("text_quality"),
        "host_prior",
        "path_prior",
        quality.alias("quality"),
        (quality >= min_quality).alias("kept"),
    )


def site_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's posterior quality. The corpus has no URLs, so `source` is the host and `lang` the path."""
    return score_quality(
        load(spark, data_dir),
        load(spark, data_dir, "labels"),
        host="source",
        path="lang",
    )
