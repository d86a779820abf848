"""Rule-based quality filtering for documents and for hosts with high failure rates.

Each host's failure rate is shrunk towards the corpus rate. This rejects all pages from a spam farm, even
those that pass the rules, without rejecting a small site because of a couple of bad pages.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, array_compact, col, expr, lit, when

from tillstream.llm.corpus import load, pack_columns, unpacked
from tillstream.llm.shrinkage import estimate_prior_strength, shrink_rate
from tillstream.llm.text_stats import STAT_DESCRIPTIONS, compute_text_stats
from tillstream.llm.workers import set_default_batch_size
from tillstream.plans.joins import join_lookup
from tillstream.plans.scratch import checkpoint_frame, checkpoint_with_metrics

BASE_RULES = {
    "too_short": "n_words < 20",
    "repeated_passages": "100 * n_repeat_words > 30 * n_words",
}
DEFAULT_RULES = BASE_RULES | {
    "symbols": "100 * n_symbols > 25 * n_words",
    "repeated_lines": "100 * n_dup_lines > 50 * n_lines",
    "stutter": "100 * n_stutters > 50 * n_words",
    "shouting": "100 * n_capitals > 50 * word_chars AND 100 * n_shouts > 25 * n_words",
}


@dataclass(frozen=True)
class QualityPolicy:
    """Document quality rules and the host rejection threshold.

    `rules` are SQL predicates over the counts from `compute_text_stats` that are true when a document fails.
    A host is rejected if the shrunk fraction of its documents that fail any rule exceeds `most_host_failures`.
    """

    rules: Mapping[str, str] = field(default_factory=DEFAULT_RULES.copy)
    most_host_failures: float = 0.5

    def failed_rules(self) -> Column:
        failures = [
            when(expr(condition), name) for name, condition in self.rules.items()
        ]
        return array_compact(array(*failures)).cast("array<string>")


def _evaluate_rules(
    documents: DataFrame, host: str | Column, policy: QualityPolicy
) -> DataFrame:
    set_default_batch_size(documents.sparkSession)
    packed_df = pack_columns(
        documents,
        host=col(host) if isinstance(host, str) else host,
        stats=compute_text_stats(),
    )
    return packed_df.select("row", "host", "stats.*").withColumn(
        "failed_rules", policy.failed_rules()
    )


def _aggregate_host_failures(
    rule_results: DataFrame, policy: QualityPolicy
) -> DataFrame:
    host_stats = rule_results.where("host IS NOT NULL").groupBy("host")
    host_stats = host_stats.agg(
        expr("count(*) AS documents"),
        expr("count_if(size(failed_rules) > 0) AS failures"),
    )
    host_stats, metrics = checkpoint_with_metrics(
        host_stats, rate="coalesce(sum(failures) / sum(documents), 0D)"
    )
    corpus_rate = lit(metrics["rate"])
    prior_strength = estimate_prior_strength(
        host_stats, "failures", "documents", corpus_rate
    )
    host_rate = shrink_rate(
        col("failures"), col("documents"), corpus_rate, prior_strength
    )
    return host_stats.withColumns(
        {
            "host_failure_rate": host_rate,
            "host_rejected": host_rate > policy.most_host_failures,
        }
    )


def evaluate_hosts(
    documents: DataFrame,
    host: str | Column = "source",
    policy: QualityPolicy = QualityPolicy(),
) -> DataFrame:
    """Return `documents`, `failures`, the shrunk `host_failure_rate` and `host_rejected` for each non-null `host`."""
    return _aggregate_host_failures(_evaluate_rules(documents, host, policy), policy)


def evaluate_documents(
    documents: DataFrame,
    host: str | Column = "source",
    policy: QualityPolicy = QualityPolicy(),
) -> DataFrame:
    """Return `doc_id`, text statistics, `failed_rules`, the host's result and `kept` for each row.

    A row is kept if it passes every rule and its host is not rejected. Null or empty text has no words, so it
    fails `too_short`. Long texts are not truncated. Rows with a null host are evaluated on the rules alone.
    Duplicate rows are counted separately, and IDs, including nulls, are passed through unchanged. Empty input
    gives empty output, and other columns are ignored.
    """
    rule_results = checkpoint_frame(
        _evaluate_rules(documents, host, policy).select(
            "row.doc_id", "host", *STAT_DESCRIPTIONS, "failed_rules"
        )
    )
    host_results = _aggregate_host_failures(rule_results, policy).drop(
        "documents", "failures"
    )
    joined_df = join_lookup(rule_results, host_results, ["host"], "left").fillna(
        False, "host_rejected"
    )
    kept_expr = "size(failed_rules) = 0 AND NOT host_rejected AS kept"
    return joined_df.selectExpr(
        *rule_results.columns, "host_failure_rate", "host_rejected", kept_expr
    )


def drop_rejected(
    documents: DataFrame,
    host: str | Column = "source",
    policy: QualityPolicy = QualityPolicy(),
) -> DataFrame:
    """Return the rows that `evaluate_documents` marks as kept, with all columns unchanged.

    Text statistics are computed twice to avoid shuffling the texts in a join with their results.
    """
    rejected_hosts = (
        evaluate_hosts(documents, host, policy).where("host_rejected").select("host")
    )
    allowed_df = join_lookup(
        _evaluate_rules(documents, host, policy), rejected_hosts, ["host"], "anti"
    )
    return unpacked(allowed_df.where("size(failed_rules) = 0"))


def host_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and quality rule results, using `source` as the host."""
    return evaluate_documents(load(spark, data_dir)).selectExpr(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        f"{' OR '.join(BASE_RULES.values())} AS base_failed",
        "kept",
        "array_join(failed_rules, ',') AS failed_rules",
        "host_failure_rate",
    )
