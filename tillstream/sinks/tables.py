"""Parquet tables stored as sequentially numbered commits.

Each commit is staged under `<table>.staging` and then atomically renamed to
`<table>/<bucket>/batch-<number>`, so any Parquet reader sees only committed data in the table folder.
Streams use their batch ID as the commit number, which makes batch retries idempotent. A table
supports one writer at a time, and this module never deletes files.
"""

import datetime
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from itertools import takewhile
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tillstream.storage import PathLike, SharedPath

RECEIPT_FILE = "_receipt.json"

# File name marker for files whose rows have been rewritten to another file.
RETIRED_MARKER = ".retired-"

_COMMIT_PREFIX = "batch-"


def _format_commit_name(number: int) -> str:
    return f"{_COMMIT_PREFIX}{number:010d}"


class Commit(NamedTuple):
    number: int
    folder: SharedPath


class PendingCommit(NamedTuple):
    """Staging folder and metadata (`receipt`) of an in-progress commit."""

    folder: SharedPath
    receipt: dict[str, Any]


class CommittedTable:
    """Base class that manages commits for all table types.

    Writers can set `origin_of_commit` to map a commit number to a source identifier stored in its metadata.
    """

    def __init__(self, spark: SparkSession, folder: PathLike):
        self.spark = spark
        self.folder = SharedPath(spark, folder)
        self.staging = self.folder.sibling(".staging")
        self.origin_of_commit: Callable[[int], str | None] | None = None
        self._last_seen: Commit | None = None

    def bucket(self, number: int) -> str:
        """Return the bucket folder name for a commit. Names must be non-decreasing in commit order."""
        return f"group-{number // 1000:07d}"

    def commit_folder(self, number: int) -> SharedPath:
        return self.folder / f"{self.bucket(number)}/{_format_commit_name(number)}"

    def newest_first(self) -> Iterator[Commit]:
        for bucket in reversed(self.folder.names()):
            for name in reversed((self.folder / bucket).names()):
                if name.startswith(_COMMIT_PREFIX):
                    yield Commit(
                        int(name.removeprefix(_COMMIT_PREFIX)),
                        self.folder / f"{bucket}/{name}",
                    )

    def _may_be_followed(self, commit: Commit) -> bool:
        return self.commit_folder(commit.number + 1).exists()

    def newest(self) -> Commit | None:
        """Return the latest commit, listing the table only if the cached commit is missing or may be stale."""
        cached = self._last_seen
        if not cached or not cached.folder.exists() or self._may_be_followed(cached):
            self._last_seen = cached = next(self.newest_first(), None)
        return cached

    def last_number(self) -> int:
        """Return the latest commit number, or -1 for a new table."""
        return latest.number if (latest := self.newest()) else -1

    def receipt(self) -> dict[str, Any]:
        """Return the latest commit's metadata."""
        return (
            (latest.folder / RECEIPT_FILE).read_json()
            if (latest := self.newest())
            else {}
        )

    def origin(self, number: int) -> str | None:
        """Return a commit's source identifier, or None if the commit does not exist or has none recorded."""
        if (target := self.newest()) and target.number != number:
            target = next(
                (commit for commit in self.newest_first() if commit.number == number),
                None,
            )
        return target and (target.folder / RECEIPT_FILE).read_json().get("origin")

    @contextmanager
    def commit(self, number: int | None = None) -> Iterator[PendingCommit]:
        """Stage a commit and publish it if the block succeeds. Metadata is inherited from the previous commit."""
        number = self.last_number() + 1 if number is None else number
        pending = PendingCommit(
            self.staging / f"pending/{number}-{uuid.uuid4().hex}", self.receipt()
        )
        if self.origin_of_commit:
            pending.receipt["origin"] = self.origin_of_commit(number)
        yield pending
        (pending.folder / RECEIPT_FILE).write_json(pending.receipt)
        if self.last_number() != number - 1:
            raise RuntimeError(
                f"commit {number} does not follow the newest one in {self.folder}"
            )
        published = Commit(number, self.commit_folder(number))
        pending.folder.rename(published.folder)
        self._last_seen = published

    def rewind(self, number: int) -> None:
        """Roll back the commits after `number`, moving their files to `<table>.staging/rewound`."""
        later_commits = list(
            takewhile(lambda commit: commit.number > number, self.newest_first())
        )
        for commit in later_commits:
            if any(RETIRED_MARKER in name for name in commit.folder.names(hidden=True)):
                raise ValueError(
                    f"{commit.folder} cannot be taken back, since its rows were compacted with others"
                )
        for commit in later_commits:
            commit.folder.rename(
                self.staging / f"rewound/{commit.number}-{uuid.uuid4().hex}"
            )


class AppendTable(CommittedTable):
    """Append-only table containing the rows of all its commits."""

    def __init__(self, spark: SparkSession, folder: PathLike, schema: str):
        super().__init__(spark, folder)
        self.schema = schema

    def append(self, rows: DataFrame, number: int | None = None) -> None:
        """Append `rows` as the next commit. No-op if commit `number` already exists."""
        if number is None or number > self.last_number():
            with self.commit(number) as pending:
                rows.write.parquet(str(pending.folder))

    def read(self) -> DataFrame:
        folders = [self.folder.pattern] if self.folder.exists() else []
        return self.spark.read.schema(self.schema).parquet(
            *folders, recursiveFileLookup=True
        )


def current_hour() -> str:
    return datetime.datetime.now(datetime.UTC).strftime("%Y-%m-%d--%H")


class HourlyTable(AppendTable):
    """Append-only table with one folder per UTC processing hour, named `yyyy-MM-dd--HH`."""

    def bucket(self, number: int) -> str:
        # Preserve commit order even if the system clock moves backwards.
        return max(
            current_hour(),
            latest.folder.parent.name if (latest := self.newest()) else "",
        )

    def _may_be_followed(self, commit: Commit) -> bool:
        hour_folder = commit.folder.parent
        return (
            current_hour() != hour_folder.name
            or (hour_folder / _format_commit_name(commit.number + 1)).exists()
        )


class SingleBucketTable(AppendTable):
    """Append-only table with all commits in one folder."""

    BUCKET = "bucket-0"

    def bucket(self, number: int) -> str:
        return self.BUCKET


class SnapshotTable(CommittedTable):
    """Table where each commit is a full snapshot. In-flight reads of earlier snapshots are unaffected."""

    def replace(
        self,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        expected_rows: int | None = None,
    ) -> None:
        """Write `rows` as a new snapshot. If `expected_rows` is set, validate the row count before committing."""
        schema = ", ".join(f"`{name}` {data_type}" for name, data_type in rows.dtypes)
        with self.commit() as pending:
            rows.write.partitionBy(*partition_by).parquet(str(pending.folder))
            pending.receipt["schema"] = schema
            if expected_rows is not None:
                written_count = (
                    self.spark.read.schema(schema)
                    .parquet(pending.folder.pattern)
                    .count()
                )
                if written_count != expected_rows:
                    raise RuntimeError(
                        f"{written_count} rows were written for {self.folder} instead of {expected_rows}"
                    )

    def read(self) -> DataFrame:
        if commit := self.newest():
            schema = (commit.folder / RECEIPT_FILE).read_json()["schema"]
            return self.spark.read.schema(schema).parquet(commit.folder.pattern)
        raise FileNotFoundError(f"no table has been written to {self.folder}")


def save_table(
    rows: DataFrame,
    folder: PathLike,
    partition_by: Sequence[str] = (),
    expected_rows: int | None = None,
) -> DataFrame:
    """Overwrite a snapshot table with `rows` and read back the result."""
    table = SnapshotTable(rows.sparkSession, folder)
    table.replace(rows, partition_by, expected_rows)
    return table.read()
