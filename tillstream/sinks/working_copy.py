"""Isolated table copies for destructive operations."""

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tillstream.plans.scratch import new_run_folder
from tillstream.storage import PathLike, SharedPath


class WorkingCopy:
    """Copy of a DataFrame in a new scratch folder, partitioned by a low-cardinality SQL expression.

    Each instance creates its own folder and cannot target an existing one, so it only ever deletes
    files that it wrote. Use `hand_over` to move the finished table to a permanent location.
    """

    PARTITION = "partition_key"

    def __init__(self, rows: DataFrame, partition: str):
        self._spark = rows.sparkSession
        self._columns = rows.columns
        self.folder = new_run_folder(self._spark, "working-copy")
        # Hash the partition value so it is always safe to use as a folder name.
        keyed_df = rows.withColumn(self.PARTITION, expr(f"xxhash64({partition})"))
        self._schema = keyed_df.schema
        keyed_df.write.partitionBy(self.PARTITION).parquet(str(self.folder))

    def partitioned(self) -> DataFrame:
        """Read the table, including the partition key column."""
        return self._spark.read.schema(self._schema).parquet(self.folder.pattern)

    def read(self) -> DataFrame:
        return self.partitioned().drop(self.PARTITION)

    def rewrite(
        self, partitions: Collection[int], transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Overwrite the given partitions with the output of `transform`, dropping any that become empty."""
        if not partitions:
            return
        staging_folder = new_run_folder(self._spark, "replacement")
        updated_df = transform(
            self.partitioned().where(col(self.PARTITION).isin(*partitions))
        )
        updated_df.select(*self._columns, self.PARTITION).write.partitionBy(
            self.PARTITION
        ).parquet(str(staging_folder))
        for partition in partitions:
            self.folder.discard_partition(self.PARTITION, partition)
            staged_partition = staging_folder / f"{self.PARTITION}={partition}"
            if staged_partition.exists():
                staged_partition.rename(self.folder / staged_partition.name)
        staging_folder.discard()

    def hand_over(self, destination: PathLike) -> None:
        """Move the table to a new path on the same file system, leaving the working copy empty."""
        self.folder.rename(SharedPath(self._spark, destination))
        self.folder.make_folder()
