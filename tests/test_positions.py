"""Tests that offset filters stay exact and cheap per message, regardless of the topic's partition count."""

import pytest

from tests.support.compare import assert_same_rows
from tests.support.formats import encode
from tests.support.jobs import check_job
from tests.support.samples import frame, plan_of, sale
from tests.support.shop import (
    START_OF_2022,
    Message,
    epoch_ms_to_datetime,
    write_dataset,
)
from tillstream.maintenance.gaps import get_consumed_messages, topic_table_gap_fill
from tillstream.operators.positions import (
    SINK_READER,
    start_offset_filter_sql,
    partition_lookup_sql,
    offset_range_filter_sql,
)
from tillstream.session import fallback_settings
from tillstream.sources.dataset import load
from tillstream.streaming.ingest import resume_from_saved_offsets

ID_DISTRIBUTIONS = {
    "few": range(3),
    "dense": range(100),
    "strided": range(-5000, 5000, 100),
    "scattered": [-(2**63), 2**63 - 1, *(i**9 for i in range(-20, 50))],
}


@pytest.fixture(scope="module")
def wide_shop(tmp_path_factory):
    """Write 300 four-message partitions. Each has its first message ingested, and all but one have a saved offset."""
    now = epoch_ms_to_datetime(START_OF_2022)
    partitions = range(300)
    return write_dataset(
        tmp_path_factory.mktemp("wide-shop"),
        topic_messages=[
            Message(offset // 4, offset, now, b"7", encode(sale(offset)))
            for offset in range(1200)
        ],
        saved_offsets=[
            (
                partition,
                SINK_READER,
                "savepoint",
                now,
                True,
                partition,
                4 * partition + 2,
            )
            for partition in partitions
            if partition != 7
        ],
        landed_lines=[
            (*sale(4 * partition), "2022-01-01--00", "part-0")
            for partition in partitions
        ],
    )


def test_offset_filters_are_pushed_down_without_per_partition_comparisons(
    spark, wide_shop
):
    messages, saved_offsets = (
        load(spark, wide_shop.folder, table)
        for table in ("topic_messages", "saved_offsets")
    )
    backlog_df = messages.where(
        start_offset_filter_sql({partition: 4 * partition for partition in range(300)})
    )
    batch_df = messages.where(
        offset_range_filter_sql(
            {
                str(partition): [4 * partition, 4 * partition + 1]
                for partition in range(300)
            }
        )
    )
    with fallback_settings(spark, {"spark.sql.maxMetadataStringLength": "99999"}):
        for plan in map(
            plan_of,
            (get_consumed_messages(messages, saved_offsets), backlog_df, batch_df),
        ):
            assert plan.partition("FileScan")[0].count("offset_no") < 50
            assert "OrEqual(offset_no," in plan.partition("PushedFilters:")[2]


def test_fills_gaps_across_many_partitions(spark, wide_shop):
    expected = [
        (partition, 4 * partition + 1, *sale(4 * partition + 1))
        for partition in range(300)
        if partition != 7
    ]
    assert_same_rows(topic_table_gap_fill(spark, wide_shop.folder), expected)


def test_stream_resumes_from_saved_offsets_across_many_partitions(spark, wide_shop):
    check_job(spark, resume_from_saved_offsets, wide_shop)


@pytest.mark.parametrize("numbering", ID_DISTRIBUTIONS)
def test_offset_bounds_apply_per_partition(spark, numbering):
    partitions = ID_DISTRIBUTIONS[numbering]
    rows = [
        (partition, offset)
        for partition in partitions
        for offset in (-(2**63), *range(8), 2**63 - 1)
    ]
    messages = frame(spark, rows, "partition_no bigint, offset_no bigint")
    start_offsets = {
        partition: i % 5 for i, partition in enumerate(partitions) if i % 9 != 1
    }
    ranges = {
        partition: (
            start if partition % 23 else None,
            start + 2 if partition % 19 else None,
        )
        for partition, start in start_offsets.items()
    }

    def is_in_range(offset, first, last):
        return (first is None or first <= offset) and (last is None or offset <= last)

    in_range_df = messages.where(
        offset_range_filter_sql(
            {str(partition): bounds for partition, bounds in ranges.items()}
        )
    )
    assert_same_rows(
        in_range_df,
        [
            (partition, offset)
            for partition, offset in rows
            if partition in ranges and is_in_range(offset, *ranges[partition])
        ],
    )
    backlog_df = messages.where(start_offset_filter_sql(start_offsets))
    assert_same_rows(
        backlog_df,
        [
            (partition, offset)
            for partition, offset in rows
            if is_in_range(offset, start_offsets.get(partition), None)
        ],
    )
    assert_same_rows(
        messages.selectExpr("*", partition_lookup_sql(start_offsets)),
        [(*row, start_offsets.get(row[0])) for row in rows],
    )
