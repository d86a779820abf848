"""Progress logging for running writes."""

import logging

import pyarrow as pa
from pyspark import AccumulatorParam, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, lit

from tillstream.tasks import register_pickle_by_value

# Number of messages between progress log lines.
LOG_INTERVAL_ROWS = 50_000

log = logging.getLogger(__name__)


class ProgressLogger(AccumulatorParam):
    """Logs progress every `interval` rows written by completed tasks. Retried stages are counted again."""

    def __init__(self, interval: int = LOG_INTERVAL_ROWS):
        self.step = interval

    def counting(self, rows: DataFrame) -> DataFrame:
        """Return the rows unchanged, counting them with an accumulator. Row data is never sent to Python."""
        rows_written = rows.sparkSession.sparkContext.accumulator(0, self)

        def count_rows(flags: pa.Array) -> pa.Array:
            rows_written.add(len(flags))
            return flags

        return rows.where(
            arrow_udf(count_rows, "boolean").asNondeterministic()(lit(True))
        )

    def zero(self, value: int) -> int:
        return 0

    def addInPlace(self, total: int, increment: int) -> int:
        if TaskContext.get() is None:
            for interval_index in range(
                total // self.step, (total + increment) // self.step
            ):
                log.info("%d messages so far", (interval_index + 1) * self.step)
        return total + increment


register_pickle_by_value(__name__)
