"""Inspect a streaming checkpoint's progress and create consistent copies of it."""

from __future__ import annotations

import hashlib
import json
import uuid

from pyspark.sql import SparkSession

from tillstream.storage import PathLike, SharedPath


class Checkpoint:
    """The checkpoint directory of a single-source stream. Batch IDs are -1 before the first batch."""

    def __init__(self, spark: SparkSession, path: PathLike):
        self.folder = SharedPath(spark, path)

    def _entries(self, log_name: str) -> dict[int, str]:
        return {
            int(name.removesuffix(".compact")): name
            for name in (self.folder / log_name).names()
        }

    def last_planned(self) -> int:
        """Return the ID of the latest batch recorded in the offset log."""
        return max(self._entries("offsets"), default=-1)

    def last_completed(self) -> int:
        return max(self._entries("commits"), default=-1)

    def stream_id(self) -> str:
        return (self.folder / "metadata").read_json()["id"]

    def batch_digest(self, batch_id: int) -> str | None:
        """Hash a batch's offset log entry to distinguish batches that share an ID, e.g. after a rollback."""
        offsets_file = self.folder / f"offsets/{batch_id}"
        return (
            hashlib.sha256(offsets_file.read_bytes()).hexdigest()
            if offsets_file.exists()
            else None
        )

    def _source_entries(self, batch_id: int) -> list[str]:
        """Return the source log file names up to the given batch, starting from the last compaction."""
        if batch_id < 0:
            return []
        # A file source keeps its own log offsets, which run ahead of the batch IDs after a crash.
        log_offset = json.loads(
            (self.folder / f"offsets/{batch_id}").read_bytes().splitlines()[-1]
        ).get("logOffset", batch_id)
        entries = {
            entry_id: name
            for entry_id, name in self._entries("sources/0").items()
            if entry_id <= log_offset
        }
        last_compaction_id = max(
            (
                entry_id
                for entry_id, name in entries.items()
                if name.endswith(".compact")
            ),
            default=0,
        )
        return [
            name for entry_id, name in entries.items() if entry_id >= last_compaction_id
        ]

    def copy(self, target: SharedPath) -> Checkpoint:
        """Copy the checkpoint as of its last completed batch to a new directory.

        Safe while the stream is running: completed entries are immutable and any in-flight batch is excluded.
        """
        if (self.folder / "state").exists():
            raise ValueError(
                f"{self.folder} belongs to a stream with state; only reading positions can be copied"
            )
        if target.exists():
            raise FileExistsError(str(target))
        last_batch_id = self.last_completed()
        file_names = [
            name for name in self.folder.names() if (self.folder / name).is_file()
        ]
        # A restart reads only the latest entries, and a running stream may purge older ones at any time.
        for log_name in ("offsets", "commits"):
            file_names += [
                f"{log_name}/{name}"
                for batch_id, name in self._entries(log_name).items()
                if 0 <= last_batch_id - batch_id <= 1
            ]
        file_names += [
            f"sources/0/{name}" for name in self._source_entries(last_batch_id)
        ]
        staging_dir = target.parent / f".{target.name}.{uuid.uuid4().hex}"
        staging_dir.make_folder()
        for name in file_names:
            (self.folder / name).copy(staging_dir / name)
        staging_dir.rename(target)
        return Checkpoint(target.spark, target)
