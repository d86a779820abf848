"""Empirical Bayes shrinkage with beta priors, for estimating the rates of small groups."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    try_divide,
    try_parse_url,
)

# Bounds on the prior strength, in pseudo-counts.
MIN_PRIOR_STRENGTH = 2.0
MAX_PRIOR_STRENGTH = 1000.0


def estimate_prior_strength(
    df: DataFrame, successes_col: str, trials_col: str, prior_mean: Column
) -> float:
    """Estimate the beta prior's strength, in pseudo-counts, from the dispersion of group rates around `prior_mean`.

    Under the beta-binomial model, a group's squared Pearson residual has mean 1 + (trials - 1) / (strength + 1).
    A single aggregation over all groups solves this for the strength. Returns `MAX_PRIOR_STRENGTH` if there
    is no overdispersion.
    """
    variance = col(trials_col) * prior_mean * (1 - prior_mean)
    sq_residual = try_divide(
        (col(successes_col) - col(trials_col) * prior_mean) ** 2, variance
    )
    overdispersion, dof = (
        df.where(variance > 0)
        .agg(F.sum(sq_residual - 1), F.sum(col(trials_col) - 1))
        .first()
    )
    if not dof or overdispersion <= 0:
        return MAX_PRIOR_STRENGTH
    # Round for reproducibility: the last digits of a floating-point sum depend on summation order.
    return round(
        min(max(dof / overdispersion - 1, MIN_PRIOR_STRENGTH), MAX_PRIOR_STRENGTH), 3
    )


def shrink_rate(
    successes: Column, trials: Column, prior_mean: Column, prior_strength: float
) -> Column:
    """Return the posterior mean of a rate under a beta prior."""
    return (successes + prior_mean * prior_strength) / (trials + prior_strength)


def extract_url_host(url: str | Column = "url") -> Column:
    """Return the lowercased URL host without a leading `www.` or `m.`, or null if there is no host."""
    return regexp_replace(
        lower(try_parse_url(url, lit("HOST"))), r"^(www|m)\.(?=.*\.)", ""
    )


def extract_url_section(url: str | Column = "url") -> Column:
    """Return the first directory in the URL path, or an empty string for a top-level page."""
    return regexp_extract(try_parse_url(url, lit("PATH")), "^/([^/]*)/", 1)
