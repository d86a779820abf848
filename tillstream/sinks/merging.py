"""Keyed merge-on-read tables for streaming updates, with write cost proportional to the changes.

Each commit stores only its batch's changes, and readers merge commits into one row per key. To limit
read amplification, every 8th commit compacts the previous 7, every 64th the previous 63, and so on.
A row is therefore rewritten about once per compaction level.
"""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tillstream.operators.groups import get_latest_per_key
from tillstream.sinks.tables import CommittedTable
from tillstream.storage import PathLike

FAN_IN = 8


def _get_first_merged_commit(number: int) -> int:
    span = 1
    while (number + 1) % (span * FAN_IN) == 0:
        span *= FAN_IN
    return number + 1 - span


def get_covering_commits(first: int, last: int) -> list[int]:
    """Return the minimal list of commits covering the changes from `first` through `last`."""
    return (
        []
        if last < first
        else [last, *get_covering_commits(first, _get_first_merged_commit(last) - 1)]
    )


class MergingTable(CommittedTable, ABC):
    """Base merge-on-read table. Files are sorted by `sort_by`, if set, to enable data skipping on that column."""

    def __init__(
        self,
        spark: SparkSession,
        folder: PathLike,
        schema: str,
        keys: Sequence[str],
        sort_by: str | None,
    ):
        super().__init__(spark, folder)
        self.schema = schema
        self.keys = list(keys)
        self.sort_by = sort_by

    @abstractmethod
    def _merge(self, df: DataFrame) -> DataFrame:
        """Merge rows from multiple commits into one row per key."""

    def _stored(self, commit_numbers: Sequence[int]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(
            *(self.commit_folder(number).pattern for number in commit_numbers)
        )

    def _write(self, changes_df: DataFrame, number: int) -> None:
        if number <= self.last_number():
            return
        if commits_to_compact := get_covering_commits(
            _get_first_merged_commit(number), number - 1
        ):
            changes_df = self._merge(
                changes_df.unionByName(self._stored(commits_to_compact))
            )
        with self.commit(number) as pending:
            (
                changes_df.sortWithinPartitions(self.sort_by)
                if self.sort_by
                else changes_df
            ).write.parquet(str(pending.folder))

    def parts(self) -> DataFrame:
        """Read the stored rows without merging them, avoiding a shuffle."""
        return self._stored(get_covering_commits(0, self.last_number()))

    def read(self, condition: str = "true") -> DataFrame:
        """Return one merged row per key.

        `condition` is applied before merging. If it matches a row, it must match all newer rows for that key.
        """
        commit_numbers = get_covering_commits(0, self.last_number())
        stored_df = self._stored(commit_numbers).where(condition)
        return self._merge(stored_df) if len(commit_numbers) > 1 else stored_df


class UpsertTable(MergingTable):
    """Merge-on-read table that keeps the latest row per key."""

    def __init__(
        self,
        spark: SparkSession,
        folder: PathLike,
        schema: str,
        keys: Sequence[str],
        sort_by: str | None = None,
    ):
        super().__init__(
            spark, folder, f"{schema}, _removed boolean, _commit bigint", keys, sort_by
        )

    def _merge(self, df: DataFrame) -> DataFrame:
        return get_latest_per_key(df, self.keys, ["_commit"])

    def upsert(
        self, rows: DataFrame, number: int, removed_keys: DataFrame | None = None
    ) -> None:
        """Upsert `rows` and write tombstones for `removed_keys`. No-op if commit `number` already exists."""
        changes_df = rows.selectExpr("*", "false AS _removed")
        if removed_keys is not None:
            changes_df = changes_df.unionByName(
                removed_keys.selectExpr("*", "true AS _removed"),
                allowMissingColumns=True,
            )
        self._write(changes_df.selectExpr("*", f"{number}L AS _commit"), number)

    def read(self, condition: str = "true") -> DataFrame:
        return super().read(condition).where("NOT _removed").drop("_removed", "_commit")


class AggregateTable(MergingTable):
    """Merge-on-read table that aggregates by key. `totals` maps each non-key column to `sum`, `min` or `max`."""

    def __init__(
        self,
        spark: SparkSession,
        folder: PathLike,
        schema: str,
        keys: Sequence[str],
        totals: Mapping[str, str],
        sort_by: str | None = None,
    ):
        super().__init__(spark, folder, schema, keys, sort_by)
        self.totals = totals

    def _merge(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*self.keys).agg(
            *(
                expr(f"{agg_func}({name}) AS {name}")
                for name, agg_func in self.totals.items()
            )
        )

    def add(self, rows: DataFrame, number: int) -> None:
        """Merge `rows` into the running aggregates. No-op if commit `number` already exists."""
        self._write(self._merge(rows), number)
