"""Compare each job's output with an independent reference implementation."""

import inspect

import pytest

from tests.support.jobs import check_job, check_result
from tillstream.audits.saves import build_retention_plan
from tillstream.catalogue import discover_dataset_jobs
from tillstream.sources.dataset import load

JOBS = discover_dataset_jobs()

# Jobs whose lookup tables grow with the input and can become too large to broadcast.
LARGE_LOOKUP_JOBS = (
    "basket_pair_rules",
    "csv_atomic_backfill",
    "csv_publish_messages",
    "customer_erasure",
    "product_alias_groups",
    "product_dimension",
    "related_products_rank",
    "replayed_offset_ranges",
    "restore_duplicates_cleanup",
    "return_to_sale_matching",
    "star_schema_load",
    "stream_customer_sessions",
    "stream_price_check",
    "topic_table_gap_fill",
)


@pytest.mark.parametrize("name", JOBS)
def test_result_on_edge_cases(spark, odd_shop, name):
    check_job(spark, JOBS[name], odd_shop)


@pytest.mark.parametrize("name", JOBS)
def test_result_on_empty_tables(spark, empty_shop, name):
    check_job(spark, JOBS[name], empty_shop)


@pytest.mark.parametrize("name", LARGE_LOOKUP_JOBS)
def test_result_without_broadcasts(spark, odd_shop, no_broadcasts, name):
    check_job(spark, JOBS[name], odd_shop)


@pytest.mark.parametrize(
    "name",
    [
        name
        for name, job in JOBS.items()
        if "waves" in inspect.signature(job).parameters
    ],
)
def test_result_across_batches_and_restarts(spark, odd_shop, name):
    check_result(
        JOBS[name], odd_shop, JOBS[name](spark, odd_shop.folder, waves=3).toArrow()
    )


@pytest.mark.parametrize("name", JOBS)
def test_result_on_sample_data(spark, sample_shop, name):
    check_job(spark, JOBS[name], sample_shop)


def test_ignored_readers_do_not_block_message_deletion(spark, odd_shop):
    messages_df, offsets_df = (
        load(spark, odd_shop.folder, table)
        for table in ("topic_messages", "saved_offsets")
    )
    other_readers = {row[1] for row in odd_shop.rows("saved_offsets")} - {
        "parquet_sink"
    }
    assert (
        build_retention_plan(messages_df, offsets_df)
        .where("droppable_messages > 0")
        .isEmpty()
    )
    droppable_df = build_retention_plan(
        messages_df, offsets_df, ignored_readers=other_readers
    ).where("droppable_messages > 0")
    assert {row.held_by for row in droppable_df.collect()} == {"parquet_sink"}
