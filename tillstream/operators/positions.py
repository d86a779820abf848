"""Reader offsets, derived from the history of checkpoints and savepoints."""

import math
from collections.abc import Collection, Mapping, Sequence
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillstream.operators.groups import get_latest_per_key

# Reader name under which the job that writes the landed table saves its offsets.
SINK_READER = "parquet_sink"

# Each filter term is evaluated for every message, and the JVM does not compile the code for a long filter.
_MAX_FILTER_TERMS = 16


def partition_lookup_sql(values_by_partition: Mapping[int | str, int]) -> str:
    """Return SQL that looks up the value for a row's `partition_no`, or null if there is none.

    Spark scans maps linearly, so the entries are bucketed into many small maps by a modulo of the partition number.
    """
    if not values_by_partition:
        return "CAST(NULL AS BIGINT)"
    entries = {
        int(partition): f"{int(partition)}L, {int(value)}L"
        for partition, value in values_by_partition.items()
    }
    # Evenly spaced partition numbers can collide in one bucket, so try a few bucket counts.
    bucket_counts = range(len(entries), len(entries) + 8)
    num_buckets = max(
        bucket_counts, key=lambda n: len({partition % n for partition in entries})
    )
    buckets = [[] for _ in range(num_buckets)]
    for partition, entry in entries.items():
        buckets[partition % num_buckets].append(entry)
    maps = ", ".join(f"map({', '.join(bucket)})" for bucket in buckets)
    return f"try_element_at(array({maps})[int(pmod(partition_no, {num_buckets}))], partition_no)"


def _partition_filter_sql(partitions: Collection[int]) -> str:
    return f"partition_no IN ({', '.join(f'{int(partition)}L' for partition in partitions)})"


def _pushdown_filter_sql(
    partitions: Collection[int],
    min_offsets: Mapping[int, int],
    max_offsets: Mapping[int, int],
) -> str:
    """Return a coarse predicate for Parquet pushdown that matches at least all messages in the offset ranges.

    When there are many partitions, adjacent ones are grouped and share their widest bounds.
    """

    def build_predicate(group: Sequence[int]) -> str:
        low, high = group[0], group[-1]
        terms = [
            (
                f"partition_no = {low}L"
                if low == high
                else f"partition_no >= {low}L AND partition_no <= {high}L"
            )
        ]
        for op, agg, bounds in ((">=", min, min_offsets), ("<=", max, max_offsets)):
            if all(partition in bounds for partition in group):
                terms.append(
                    f"offset_no {op} {agg(bounds[partition] for partition in group)}L"
                )
        return " AND ".join(terms)

    groups = batched(sorted(partitions), math.ceil(len(partitions) / _MAX_FILTER_TERMS))
    return " OR ".join(f"({build_predicate(group)})" for group in groups)


def offset_range_filter_sql(ranges: Mapping[int | str, Sequence[int | None]]) -> str:
    """Return a SQL filter for each given partition's inclusive offset range. A bound of None means unbounded.

    Bounds are looked up per message, so the cost per message doesn't grow with the number of partitions.
    """
    if not ranges:
        return "false"
    partitions = [int(partition) for partition in ranges]
    min_offsets = {
        int(partition): int(first)
        for partition, (first, _) in ranges.items()
        if first is not None
    }
    max_offsets = {
        int(partition): int(last)
        for partition, (_, last) in ranges.items()
        if last is not None
    }
    out_of_range = f"offset_no < {partition_lookup_sql(min_offsets)} OR offset_no > {partition_lookup_sql(max_offsets)}"
    return f"({_pushdown_filter_sql(partitions, min_offsets, max_offsets)}) AND {_partition_filter_sql(partitions)} AND ({out_of_range}) IS NOT TRUE"


def start_offset_filter_sql(start_offsets: Mapping[int, int]) -> str:
    """Return a SQL filter for messages at or after the start offsets. Unlisted partitions are kept in full."""
    if not start_offsets:
        return "true"
    min_offsets = {
        int(partition): int(start) for partition, start in start_offsets.items()
    }
    before_start = f"offset_no < {partition_lookup_sql(min_offsets)}"
    return f"({_pushdown_filter_sql(min_offsets.keys(), min_offsets, {})} OR NOT {_partition_filter_sql(min_offsets.keys())}) AND ({before_start}) IS NOT TRUE"


def get_saved_offsets(saves: DataFrame) -> DataFrame:
    """Return `next_offset` of the latest completed save per reader and partition. Restores can rewind offsets."""
    completed = saves.where("completed").select(
        "reader_name", "partition_no", "next_offset", "saved_at", "save_id"
    )
    order_by = ["saved_at", "save_id"]
    return get_latest_per_key(
        completed, ["reader_name", "partition_no"], order_by
    ).drop(*order_by)


def get_reader_offsets(saves: DataFrame, reader_name: str) -> DataFrame:
    """Return `partition_no` and `next_offset` for one reader."""
    return get_saved_offsets(saves.where(col("reader_name") == reader_name)).drop(
        "reader_name"
    )


def get_start_offsets(saves: DataFrame, reader_name: str) -> dict[int, int]:
    """Return the offset to resume from for each partition, based on the reader's latest completed savepoint."""
    return dict(
        get_reader_offsets(
            saves.where("save_kind = 'savepoint'"), reader_name
        ).collect()
    )
