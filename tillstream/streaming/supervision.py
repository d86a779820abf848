"""Run a streaming job until it finishes or is cancelled, restarting it after checkpoint failures."""

import logging
import time
from dataclasses import dataclass, field
from threading import Event

from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import StreamingQuery

from tillstream.operators.codec import is_decode_error
from tillstream.streaming.base import CHECKPOINT_SECONDS, StreamJob

MAX_TOLERATED_FAILURES = 3
TIMEOUT_SECONDS = 60

_POLL_SECONDS = 0.5

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Supervisor:
    """Run a job, checkpointing every `interval` seconds. If `interval` is None, stop once it has caught up.

    The job is restarted after `pause` seconds for up to `tolerated_failures` consecutive checkpoint failures.
    A batch that exceeds `timeout` seconds counts as a failure. Decode errors are never retried because
    the same message would fail again. Setting the `cancelled` event stops the job.
    """

    interval: float | None = CHECKPOINT_SECONDS
    tolerated_failures: int = MAX_TOLERATED_FAILURES
    pause: float = 2
    timeout: float | None = TIMEOUT_SECONDS
    cancelled: Event = field(default_factory=Event)

    def run(self, job: StreamJob) -> None:
        """Run the job and block until it stops."""
        consecutive_failures = 0
        previous_batch_id = job.checkpoint.last_completed()
        while not self.cancelled.is_set():
            try:
                with job.running(self.interval) as query:
                    self._watch(job, query)
                log.info("%s has stopped", job.name)
                return
            except (StreamingQueryException, TimeoutError) as exc:
                completed_batch_id = job.checkpoint.last_completed()
                consecutive_failures, previous_batch_id = (
                    1
                    if completed_batch_id > previous_batch_id
                    else consecutive_failures + 1
                ), completed_batch_id
                if consecutive_failures > self.tolerated_failures or is_decode_error(
                    exc
                ):
                    raise
                log.warning(
                    "%s: checkpoint %d failed (%d in a row), restarting",
                    job.name,
                    completed_batch_id + 1,
                    consecutive_failures,
                )
                self.cancelled.wait(self.pause)

    def _watch(self, job: StreamJob, query: StreamingQuery) -> None:
        batch_id, batch_start_time = None, 0.0
        while not query.awaitTermination(_POLL_SECONDS) and not self.cancelled.is_set():
            if job.feeding and job.feeding.exception():
                raise job.feeding.exception()
            if self.timeout is None:
                continue
            if (planned_batch_id := job.checkpoint.last_planned()) != batch_id:
                batch_id = planned_batch_id
                batch_start_time = time.monotonic()
            elif (
                batch_id > job.checkpoint.last_completed()
                and time.monotonic() - batch_start_time > self.timeout
            ):
                raise TimeoutError(
                    f"batch {batch_id} of {job.name} took more than {self.timeout} seconds"
                )
