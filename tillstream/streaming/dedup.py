"""Streaming ingest that deduplicates invoice lines, with no limit on how late a duplicate can arrive."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tillstream.operators.codec import decode_valid_lines
from tillstream.schema import FROM_SINK_NAMES, SINK_SCHEMA, TO_SINK_NAMES
from tillstream.sinks.tables import HourlyTable
from tillstream.sources.topics import Topic
from tillstream.storage import PathLike
from tillstream.streaming.jobs import TableJob
from tillstream.streaming.replay import run_on_snapshot


class DedupIngest(TableJob):
    """Appends each distinct cleaned line once, tracking its SHA-256 hash in Spark's state store."""

    name = "dedup-ingest"
    keeps_state = True

    def __init__(self, topic: Topic, output: PathLike, checkpoint: PathLike, **options):
        super().__init__(topic, checkpoint, **options)
        self.table = HourlyTable(self.spark, output, SINK_SCHEMA)

    def transform(self, messages_df: DataFrame) -> DataFrame:
        # Streaming deduplication has no map-side combine, so all copies of a heavily duplicated
        # message would shuffle to one task. Deduplicate each Arrow batch first to limit that skew.
        def deduplicate_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                pa.record_batch({"msg_value": batch["msg_value"].unique()})
                for batch in batches
            )

        return (
            decode_valid_lines(
                messages_df.select("msg_value").mapInArrow(
                    deduplicate_batches, "msg_value binary"
                )
            )
            # Normalize -0.0 to 0.0: they are the same price but serialize differently.
            .withColumn("unit_price", expr("if(unit_price = 0, 0, unit_price)"))
            # Two lines serialize to the same JSON only if all their fields are equal.
            .withColumn("digest", expr("unhex(sha2(to_json(struct(*)), 256))"))
            .dropDuplicates(["digest"])
            .drop("digest")
            .withColumnsRenamed(TO_SINK_NAMES)
        )

    def read(self) -> DataFrame:
        return self.table.read().withColumnsRenamed(FROM_SINK_NAMES)


def stream_dedup_ingest(
    spark: SparkSession, data_dir: str, num_waves: int = 1
) -> DataFrame:
    """Ingest the invoice topic and return the deduplicated lines."""
    return run_on_snapshot(spark, data_dir, DedupIngest, num_waves).read()
