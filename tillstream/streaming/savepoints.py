"""Create named savepoints of a stream's source offsets and restore jobs from them."""

from pyspark.sql import SparkSession

from tillstream.storage import PathLike, SharedPath
from tillstream.streaming.base import get_running_jobs
from tillstream.streaming.checkpoints import Checkpoint
from tillstream.streaming.jobs import TableJob


class SavepointStore:
    """A directory of immutable savepoints, stored separately from any active checkpoint."""

    def __init__(self, spark: SparkSession, path: PathLike):
        self.spark = spark
        self.folder = SharedPath(spark, path)

    def take(self, checkpoint: Checkpoint, name: str) -> int:
        """Create a savepoint after the last completed batch and return that batch's ID."""
        if not name or "/" in name or name.startswith((".", "_")):
            raise ValueError(f"not a usable savepoint name: {name!r}")
        if not checkpoint.folder.exists():
            raise FileNotFoundError(str(checkpoint.folder))
        return checkpoint.copy(self.folder / name).last_completed()

    def list(self) -> dict[str, int]:
        """Return a mapping of savepoint name to last completed batch ID."""
        return {
            name: Checkpoint(self.spark, self.folder / name).last_completed()
            for name in self.folder.names()
        }

    def restore(self, name: str, job: TableJob) -> None:
        """Prepare a job with a new checkpoint folder to go on from a savepoint, into its existing output.

        Commits made after the savepoint are taken back, since their messages will be read again, possibly
        in other batches. An interrupted restore can simply be repeated. Should the old job still run in
        another process, it fails before its next commit.
        """
        last_batch_ids = self.list()
        if name not in last_batch_ids:
            raise FileNotFoundError(
                f"no savepoint {name!r} in {self.folder}; there are {sorted(last_batch_ids)}"
            )
        if job.name in get_running_jobs(self.spark):
            raise RuntimeError(f"cancel {job.name} before restoring it")
        if job.checkpoint.folder.exists():
            raise FileExistsError(
                f"a restored job needs a new checkpoint folder, but {job.checkpoint.folder} exists"
            )
        savepoint = Checkpoint(self.spark, self.folder / name)
        for table in (job.table, *job.side_tables):
            if table.origin(last_batch_ids[name]) != savepoint.batch_digest(
                last_batch_ids[name]
            ):
                raise ValueError(
                    f"{table.folder} lacks batches that savepoint {name!r} includes"
                )
        for table in (job.table, *job.side_tables):
            table.rewind(last_batch_ids[name])
        savepoint.copy(job.checkpoint.folder)
