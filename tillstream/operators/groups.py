"""Per-group selections that aggregate before the shuffle, so no group has to fit in a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct

from tillstream.plans.joins import join_lookup
from tillstream.plans.ordered import magnitude_block_sql, with_running_totals
from tillstream.plans.scratch import checkpoint_frame


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest `order_by` values for each key. Nulls sort lowest and NaN highest."""
    other_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    latest = df.groupBy(*keys).agg(
        F.max(struct(*order_by, *other_cols)).alias("_latest")
    )
    return latest.select(
        *(name if name in keys else f"_latest.{name}" for name in df.columns)
    )


def compute_lower_median(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    output_col: str,
    weight: str = "1",
) -> DataFrame:
    """Compute the exact lower median of a non-negative column per non-null key, weighting rows by `weight`."""
    counts = checkpoint_frame(
        df.groupBy(*keys, value_col).agg(expr(f"sum({weight}) AS _count"))
    )
    cumulative_counts = with_running_totals(
        counts,
        keys,
        magnitude_block_sql(value_col),
        [value_col],
        _below=("sum", "_count"),
    )
    totals = counts.groupBy(*keys).agg(expr("sum(_count) AS _total"))
    return (
        join_lookup(cumulative_counts, totals, keys, costly=True)
        .where("2 * (coalesce(_below, 0) + _count) >= _total")
        .groupBy(*keys)
        .agg(F.min(value_col).alias(output_col))
    )
