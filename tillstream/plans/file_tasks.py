"""File listings as DataFrames, and size-based distribution of files across tasks."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import ClassVar

from pyspark.sql import DataFrame

from tillstream.plans.scratch import checkpoint_with_metrics
from tillstream.session import get_parallelism

TASK_BYTES = 128 * 1024 * 1024

# Opening a file costs about as much as reading this many bytes of it.
OPEN_COST_BYTES = 64 * 1024


@dataclass(frozen=True)
class FileSet:
    """One row per file, with at least `path` and `size_bytes`, plus upper bounds on file count and sizes."""

    frame: DataFrame
    file_count: int
    total_bytes: int
    largest_bytes: int

    MEASURES: ClassVar[Mapping[str, str]] = {
        "file_count": "count(size_bytes)",
        "total_bytes": "coalesce(sum(size_bytes), 0)",
        "largest_bytes": "coalesce(max(size_bytes), 0)",
    }

    @classmethod
    def of(cls, files: DataFrame) -> FileSet:
        """Checkpoint a file listing and compute its size metrics."""
        checkpointed, metrics = checkpoint_with_metrics(files, **cls.MEASURES)
        return cls(checkpointed, **metrics)

    @classmethod
    def measured_in_parts(
        cls, files: DataFrame, partial_metrics: Sequence[Mapping[str, int]]
    ) -> FileSet:
        """Build a file set by merging the `MEASURES` collected in several passes."""
        counts, totals, max_sizes = (
            [metrics[name] for metrics in partial_metrics] for name in cls.MEASURES
        )
        return cls(files, sum(counts), sum(totals), max(max_sizes))

    def narrowed(self, files: DataFrame) -> FileSet:
        """Wrap a subset of these files, possibly with different columns, reusing the existing upper bounds."""
        return replace(self, frame=files)

    def where(self, condition: str) -> FileSet:
        return self.narrowed(self.frame.where(condition))


def repartition_by_file_size(
    splits: DataFrame,
    files: FileSet,
    by: Sequence[str] = ("path",),
    read_whole: bool = True,
) -> DataFrame:
    """Repartition rows that describe files or file splits, choosing the partition count from the estimated read cost.

    The rows themselves are tiny, so Spark would otherwise assign all of them to a few tasks.
    """
    cost_bytes = files.file_count * OPEN_COST_BYTES + (
        files.total_bytes if read_whole else 0
    )
    cores = get_parallelism(splits.sparkSession)
    return splits.repartition(cores * (cost_bytes // (cores * TASK_BYTES) + 1), *by)
