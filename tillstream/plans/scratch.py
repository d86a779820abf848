"""Storage for intermediate results that survives executor loss."""

import atexit
import shutil
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from tillstream.session import fallback_settings, is_local
from tillstream.storage import ManagedFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_ADAPTIVE_SETTING = "spark.sql.adaptive.enabled"
_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only local sessions fall back to a temporary one."""
    context = spark.sparkContext
    configured_dir = spark.conf.get(SHARED_FOLDER_SETTING, None)
    current_dir = context.getCheckpointDir()
    if configured_dir is not None:
        if current_dir is None or urlsplit(configured_dir).path not in current_dir:
            context.setCheckpointDir(configured_dir)
        return configured_dir
    if current_dir is None:
        if not is_local(spark):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        temp_dir = tempfile.mkdtemp(prefix="tillstream-")
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
        context.setCheckpointDir(f"file:{temp_dir}")
    return context.getCheckpointDir()


def new_run_folder(spark: SparkSession, label: str) -> ManagedFolder:
    """Return a path on shared storage that is unique to this run."""
    return ManagedFolder(spark, get_shared_folder(spark), label)


def checkpoint_frame(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared folder, truncating its lineage."""
    get_shared_folder(frame.sparkSession)
    return frame.checkpoint()


def checkpoint_partitioned(frame: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame, preserving its partitioning and sort order for downstream joins.

    Checkpointing an adaptive plan loses both, so adaptive query execution is temporarily disabled.
    """
    conf = frame.sparkSession.conf
    previous_value = conf.get(_ADAPTIVE_SETTING, None)
    conf.set(_ADAPTIVE_SETTING, "false")
    try:
        return checkpoint_frame(frame)
    finally:
        if previous_value is None:
            conf.unset(_ADAPTIVE_SETTING)
        else:
            conf.set(_ADAPTIVE_SETTING, previous_value)


@contextmanager
def staged(rows: DataFrame, split_by: str | None = None) -> Iterator[DataFrame]:
    """Materialize a result as large as the input for the duration of the `with` block.

    It is written as Parquet to a new folder, so that later passes read only the columns they need.
    `split_by` names a boolean column to partition by, so that filters on it benefit from partition pruning.
    """
    folder = new_run_folder(rows.sparkSession, "staged")
    try:
        # Spark sorts the rows unless the concurrent writer limit exceeds the three values true, false and null.
        with fallback_settings(
            rows.sparkSession, {_OPEN_FILES_SETTING: "4"} if split_by else {}
        ):
            rows.write.parquet(str(folder), partitionBy=split_by)
        yield rows.sparkSession.read.schema(rows.schema).parquet(folder.pattern)
    finally:
        folder.discard()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a reused DataFrame for the duration of the `with` block."""
    # For such a short-lived cache, compressing the rows takes longer than computing them.
    with fallback_settings(
        rows.sparkSession, {"spark.sql.inMemoryColumnarStorage.compressed": "false"}
    ):
        try:
            yield rows.persist()
        finally:
            rows.unpersist()


def observe_metrics(
    frame: DataFrame, **aggregates: str
) -> tuple[DataFrame, Observation]:
    """Attach an observation that computes the given SQL aggregates during the DataFrame's next action."""
    observation = Observation()
    return (
        frame.observe(
            observation, *(expr(f"{sql} AS {name}") for name, sql in aggregates.items())
        ),
        observation,
    )


def checkpoint_with_metrics(
    frame: DataFrame, **aggregates: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint a DataFrame and compute the given SQL aggregates in the same pass."""
    frame, observation = observe_metrics(frame, **aggregates)
    return checkpoint_frame(frame), observation.get


class IterationStore:
    """Stores the result of each iteration as Parquet, replacing the previous one.

    A checkpoint inherits Spark's size estimate, which for a join is the product of both sides. In iterative
    joins, the estimate's digit count multiplies with every pass until planning stalls. Files report their real size.
    """

    def __init__(self, spark: SparkSession, label: str):
        self.folder = new_run_folder(spark, label)
        self.stored = 0

    def store(
        self, frame: DataFrame, **aggregates: str
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Like `checkpoint_with_metrics`, but the previous iteration's result is deleted and can no longer be read."""
        frame, observation = observe_metrics(frame, **aggregates)
        target = self.folder / f"pass={self.stored}"
        frame.write.parquet(str(target))
        self.folder.discard_partition("pass", self.stored - 1)
        self.stored += 1
        return (
            frame.sparkSession.read.schema(frame.schema).parquet(target.pattern),
            observation.get,
        )
