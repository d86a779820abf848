"""Running totals over ordered groups that are too large for one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Offsets are unique within a partition, so a block contains at most 65,536 messages.
OFFSET_BLOCK_SQL = "shiftright(offset_no, 16)"


def magnitude_block_sql(expr: str) -> str:
    """Return SQL that buckets non-negative numbers of unknown range into log-scale blocks about 0.1% wide."""
    return f"floor(log1p({expr}) * 1024)"


def with_running_totals(
    rows: DataFrame,
    keys: Sequence[str],
    block_sql: str,
    order_by: Sequence[str],
    inclusive: bool = False,
    **totals: tuple[str, str],
) -> DataFrame:
    """Add aggregates over all preceding rows in each group, including the current row if `inclusive`.

    Each total pairs `sum`, `min` or `max` with a SQL expression. A plain window would sort a whole
    group in one task. Instead, `block_sql`, which must be non-decreasing along `order_by`, splits the
    group into blocks. Only one summary per block is sorted across the group, and each block then starts
    from the total of the preceding blocks. The input is read twice, so checkpoint it if it is expensive.
    """
    rows = rows.selectExpr(
        "*",
        f"{block_sql} AS _block",
        *(f"{expr} AS {name}" for name, (_, expr) in totals.items()),
    )

    def build_window_exprs(
        partition_by: Sequence[str], sort_by: Sequence[str], inclusive: bool = False
    ) -> list[str]:
        window = f"PARTITION BY {', '.join(partition_by)} ORDER BY {', '.join(sort_by)}"
        frame = f"ROWS BETWEEN UNBOUNDED PRECEDING AND {'CURRENT ROW' if inclusive else '1 PRECEDING'}"
        return [
            f"{function}({name}) OVER ({window} {frame}) AS {name}"
            for name, (function, _) in totals.items()
        ]

    prefix_totals = (
        rows.groupBy(*keys, "_block")
        .agg(
            *(
                F.expr(f"{function}({name}) AS {name}")
                for name, (function, _) in totals.items()
            )
        )
        .selectExpr(
            *keys, "_block", *build_window_exprs(keys, ["_block"]), "true AS _carried"
        )
        .where(" OR ".join(f"{name} IS NOT NULL" for name in totals))
    )
    passthrough_columns = [
        f"`{name}`" for name in rows.columns if name not in (*totals, "_block")
    ]
    return (
        rows.unionByName(prefix_totals, allowMissingColumns=True)
        .selectExpr(
            *passthrough_columns,
            "_carried",
            *build_window_exprs(
                [*keys, "_block"], ["_carried NULLS LAST", *order_by], inclusive
            ),
        )
        .where("_carried IS NULL")
        .drop("_carried")
    )


def with_index(
    rows: DataFrame,
    keys: Sequence[str],
    block_sql: str,
    order_by: Sequence[str],
    name: str,
) -> DataFrame:
    """Add a consecutive, zero-based row index within each group. See `with_running_totals` for the arguments."""
    return with_running_totals(
        rows, keys, block_sql, order_by, **{name: ("sum", "1L")}
    ).fillna(0, name)
