"""Skew-tolerant joins between a large DataFrame and a lookup table with one row per key.

The lookup is broadcast only if its measured size allows. Otherwise both sides are shuffled, hot keys
are salted to spread them across tasks, and their lookup rows are replicated for each salt value.
"""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import ExitStack
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from tillstream.plans.scratch import cached, checkpoint_frame, checkpoint_with_metrics

BROADCAST_LIMIT_SETTING = "spark.tillstream.broadcastBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024

# Keys above this fraction of the rows are salted. `freqItems` returns at most 1 / HOT_KEY_FRACTION keys.
HOT_KEY_FRACTION = 0.001


class SizedFrame(NamedTuple):
    """A DataFrame and an upper estimate of its in-memory size, computed from its actual rows."""

    frame: DataFrame
    rows: int
    size_bytes: int

    def fits_broadcast(self) -> bool:
        limit = self.frame.sparkSession.conf.get(
            BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)
        )
        return self.size_bytes <= int(limit)

    def bounding(self, frame: DataFrame) -> SizedFrame:
        """Reuse this size estimate for a DataFrame known to be no larger, to avoid measuring it."""
        return SizedFrame(frame, self.rows, self.size_bytes)

    def renamed(self, *columns: str) -> SizedFrame:
        return self.bounding(self.frame.toDF(*columns))


def _size_sql(expr: str, data_type: DataType) -> str:
    if isinstance(data_type, StringType | BinaryType):
        return f"16L + coalesce(octet_length({expr}), 0)"
    if isinstance(data_type, StructType):
        return " + ".join(
            [
                "16L",
                *(
                    _size_sql(f"{expr}.`{field.name}`", field.dataType)
                    for field in data_type
                ),
            ]
        )
    if isinstance(data_type, ArrayType):
        element_size = _size_sql("element", data_type.elementType)
        return f"coalesce(aggregate({expr}, 24L, (total, element) -> total + {element_size}), 8L)"
    return "8L"


def checkpoint_with_size(frame: DataFrame) -> SizedFrame:
    """Checkpoint a DataFrame and estimate its size in the same pass."""
    row_size = " + ".join(
        [
            "32L",
            *(_size_sql(f"`{field.name}`", field.dataType) for field in frame.schema),
        ]
    )
    checkpointed, metrics = checkpoint_with_metrics(
        frame, rows="count(*)", size_bytes=f"coalesce(sum({row_size}), 0)"
    )
    return SizedFrame(checkpointed, **metrics)


class _KeyedRows:
    """The large side of a lookup join. Hot keys are detected once, and only if the join needs a shuffle."""

    def __init__(self, rows: DataFrame, on: Sequence[str]):
        self.rows, self.on = rows, list(on)

    @cached_property
    def salts(self) -> int:
        return int(self.rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    @cached_property
    def is_hot(self) -> str:
        key_hash = f"xxhash64({', '.join(self.on)})"
        hot_hashes = (
            self.rows.selectExpr(f"{key_hash} AS key_hash")
            .freqItems(["key_hash"], HOT_KEY_FRACTION)
            .first()[0]
        )
        return (
            f"{key_hash} IN ({', '.join(f'{value}L' for value in hot_hashes)})"
            if hot_hashes
            else "false"
        )

    def salted(self) -> DataFrame:
        # Salting by partition ID spreads even identical rows, and a retried task produces the same salt.
        return self.rows.selectExpr(
            "*", f"if({self.is_hot}, spark_partition_id() % {self.salts}, 0) AS _salt"
        )

    def join(self, lookup: SizedFrame, how: str = "inner") -> DataFrame:
        if lookup.fits_broadcast():
            return self.rows.join(broadcast(lookup.frame), self.on, how)
        replicated = lookup.frame.selectExpr(
            "*",
            f"explode(sequence(0, if({self.is_hot}, {self.salts - 1}, 0))) AS _salt",
        )
        return (
            self.salted()
            .join(replicated.hint("merge"), [*self.on, "_salt"], how)
            .drop("_salt")
        )


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame | SizedFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    costly: bool = False,
) -> DataFrame:
    """Join rows with a lookup table of any size, handling skewed join keys.

    `how` is `inner`, `left`, `semi` or `anti`. For a null-safe join, wrap the key in a struct. Without a
    broadcast the rows are read twice; set `costly` to checkpoint them first in that case.
    """
    lookup = lookup if isinstance(lookup, SizedFrame) else checkpoint_with_size(lookup)
    return _KeyedRows(
        checkpoint_frame(rows) if costly and not lookup.fits_broadcast() else rows, on
    ).join(lookup, how)


def join_large(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Sort-merge join two DataFrames that grow with the input and have no hot keys.

    Spark's size estimate for a checkpointed or filtered DataFrame is unreliable and must not trigger a broadcast.
    """
    return left.join(right.hint("merge"), list(on), how)


class RepeatedJoin(_KeyedRows):
    """A `join_lookup` of the same rows against successive lookups, for iterative algorithms.

    If a shuffle is needed, the rows are shuffled once and cached until `scope` closes.
    """

    def __init__(self, rows: DataFrame, on: Sequence[str], scope: ExitStack):
        super().__init__(rows, on)
        self.scope, self.held = scope, None

    def salted(self) -> DataFrame:
        if self.held is None:
            partitioned = (
                super()
                .salted()
                .repartition(self.salts, *self.on, "_salt")
                .sortWithinPartitions(*self.on, "_salt")
            )
            self.held = self.scope.enter_context(cached(partitioned))
            # Spark only knows the partitioning of a cached DataFrame once it is materialized.
            self.held.count()
        return self.held
