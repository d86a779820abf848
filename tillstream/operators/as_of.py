"""As-of joins that avoid a Cartesian product within each join key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillstream.functions.dates import HOUR_MS
from tillstream.plans.joins import join_lookup
from tillstream.plans.ordered import with_running_totals
from tillstream.plans.scratch import checkpoint_frame


def with_total_as_of(
    df: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time_ms_col: str,
    agg_func: str,
    value_col: str,
) -> DataFrame:
    """Add the `sum`, `min` or `max` of `value_col` over events with the same key at or before each row's time.

    Keys and timestamps must not be null. Both sides are pre-aggregated to one row per key and timestamp,
    and the running total is computed in hourly blocks to spread a skewed key across tasks. `df` is read
    three times and `events` once. Events with no matching key in `df` are dropped before any sorting.
    """
    lookup_times = df.selectExpr(*keys, time_ms_col, "true AS _asked")
    matched_events = join_lookup(
        events.select(*keys, time_ms_col, value_col),
        df.select(*keys).distinct(),
        keys,
        "semi",
    )
    timeline = checkpoint_frame(
        lookup_times.unionByName(matched_events, allowMissingColumns=True)
        .groupBy(*keys, time_ms_col)
        .agg(
            expr(f"{agg_func}({value_col}) AS _own"), expr("bool_or(_asked) AS _asked")
        )
    )
    running_totals = with_running_totals(
        timeline,
        keys,
        f"{time_ms_col} DIV {HOUR_MS}",
        [time_ms_col],
        inclusive=True,
        **{value_col: (agg_func, "_own")},
    )
    return join_lookup(
        df,
        running_totals.where("_asked").select(*keys, time_ms_col, value_col),
        [*keys, time_ms_col],
        "left",
    )
