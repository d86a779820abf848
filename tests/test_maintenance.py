"""Crash recovery, idempotency and auditing of removed data in maintenance jobs."""

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import raise_error, xxhash64

from tests.support.compare import assert_same_rows, collect_rows
from tests.support.formats import encode
from tests.support.jobs import check_job
from tests.support.samples import (
    MALFORMED_PAYLOAD,
    FakeTopic,
    export,
    read_files_recursively,
    frame,
    plan_of,
    sale,
    make_sales,
    write_files,
)
from tests.support.shop import to_parquet_bytes, to_tuples
from tillstream.audits.topic import replayed_offset_ranges
from tillstream.functions.lines import LOAD_MONTH
from tillstream.maintenance import compaction
from tillstream.maintenance.backfill import backfill_exports
from tillstream.maintenance.compaction import Compactor
from tillstream.maintenance.gaps import (
    get_consumed_messages,
    backfill_missing_lines,
    topic_table_gap_fill,
)
from tillstream.maintenance.migration import migrate_layouts
from tillstream.maintenance.reshard import RESHARDED_SCHEMA, reshard_topic
from tillstream.maintenance.rewrites import (
    partition_by_invoice_month,
    deduplicate_across_files,
    restore_duplicates_cleanup,
)
from tillstream.maintenance.star import StarSchema
from tillstream.maintenance.tombstones import erase_customers
from tillstream.maintenance.upsert import CurrentLinesTable, invoice_line_upsert
from tillstream.operators.positions import start_offset_filter_sql
from tillstream.schema import LANDED_SCHEMA, LINE_COLUMNS, SINK_SCHEMA
from tillstream.session import fallback_settings
from tillstream.sinks.tables import AppendTable, CommittedTable, HourlyTable
from tillstream.sinks.working_copy import WorkingCopy
from tillstream.sources.csv_exports import list_exports
from tillstream.sources.dataset import load
from tillstream.sources.folders import create_roots_df
from tillstream.sources.landed import read_landed
from tillstream.streaming.dead_letters import recover_dead_letters
from tillstream.streaming.ingest import Ingest


def landed(spark, lines, hour="2022-01-01--00", file="part-0"):
    return frame(spark, [(*line, hour, file) for line in lines], LANDED_SCHEMA)


def read_committed_lines(root):
    return [
        line
        for file in root.rglob("part-[0-9]*")
        for line in to_tuples(pq.ParquetFile(file).read())
    ]


@pytest.fixture
def small_files(tmp_path):
    contents = {
        f"hour-{i % 3}/part-{i}": to_parquet_bytes(make_sales(i, i)) for i in range(12)
    }
    return write_files(
        tmp_path / "root", contents | {"part-cut": b"PAR1", "notes.txt": b"keep"}
    )


def test_backfill_deduplicates_files_by_content_across_reruns_and_crash(
    spark, tmp_path
):
    exports_dir = write_files(
        tmp_path / "exports", {"a": export(1, 1), "faulty": export(2, None)}
    )
    backfill_exports(list_exports(spark, exports_dir), tmp_path / "table")
    write_files(exports_dir, {"a resent": export(1, 1), "b": export(3)})
    backfill_exports(list_exports(spark, exports_dir), tmp_path / "table")
    # Simulate the second run crashing after writing its lines but before committing the ledger.
    CommittedTable(spark, tmp_path / "table/ledger").rewind(0)
    lines_df, ledger_df = backfill_exports(
        list_exports(spark, exports_dir), tmp_path / "table"
    )
    assert_same_rows(lines_df.drop("file_id"), make_sales(1, 1, 3))
    outcomes = dict(
        collect_rows(
            ledger_df.selectExpr("substring_index(file_id, '/', -1)", "outcome")
        )
    )
    assert outcomes == {
        "a": "loaded",
        "faulty": "rejected",
        "a resent": "duplicate",
        "b": "loaded",
    }


@pytest.mark.parametrize("tiny_file_bytes", [0, compaction.TINY_FILE_BYTES])
def test_compaction_uses_target_size_and_preserves_other_files(
    spark, small_files, monkeypatch, tiny_file_bytes
):
    monkeypatch.setattr(compaction, "TINY_FILE_BYTES", tiny_file_bytes)
    lines_before = read_committed_lines(small_files)
    target_bytes = 5 * (small_files / "hour-0/part-0").stat().st_size
    summary_df = Compactor(spark, small_files.parent / "journal", target_bytes).run(
        create_roots_df(spark, [small_files])
    )
    assert collect_rows(summary_df.drop("root")) == [(12, 3, 24, 24, 12)]
    assert_same_rows(read_committed_lines(small_files), lines_before)
    assert {
        "part-cut": b"PAR1",
        "notes.txt": b"keep",
    }.items() <= read_files_recursively(small_files).items()


@pytest.mark.parametrize("tiny_file_bytes", [0, compaction.TINY_FILE_BYTES])
def test_compaction_preserves_load_hour_and_source_file_lineage(
    spark, tmp_path, monkeypatch, tiny_file_bytes
):
    monkeypatch.setattr(compaction, "TINY_FILE_BYTES", tiny_file_bytes)
    root, expected = tmp_path / "a +50% [table]", []
    for day in (1, 2):
        for file_no, row_count in enumerate((700, 1, 0, 300, 40, 2)):
            source = f"2022-01-0{day}--0{file_no % 3}", f"a b/part-{file_no}"
            lines = make_sales(*range(file_no, file_no + row_count))
            write_files(
                root, {"/".join(source): to_parquet_bytes(lines, row_group_size=200)}
            )
            expected += [(*line, *source) for line in lines]
        Compactor(spark, tmp_path / "journal", 12_000).run(
            create_roots_df(spark, [root])
        )
    assert not list(root.glob("2022-*/*/part-*"))
    assert_same_rows(read_landed(spark, root), expected)


@pytest.mark.parametrize("renames_that_finish", [0, 1, 2])
def test_interrupted_swap_exposes_no_duplicates_and_can_resume(
    spark, small_files, monkeypatch, renames_that_finish
):
    lines_before = read_committed_lines(small_files)
    rename_files = compaction.rename_files
    call_counter = iter(range(3))

    def rename_or_fail(moves_df):
        if next(call_counter) < renames_that_finish:
            return rename_files(moves_df)
        rename_files(moves_df.limit(1))
        raise OSError("the cluster is lost")

    job = Compactor(spark, small_files.parent / "journal")
    with monkeypatch.context() as patches, pytest.raises(OSError, match="lost"):
        patches.setattr(compaction, "rename_files", rename_or_fail)
        job.run(create_roots_df(spark, [small_files]))
    assert all(
        read_committed_lines(small_files).count(line) <= 2 for line in set(lines_before)
    )
    job.swap()
    assert_same_rows(read_committed_lines(small_files), lines_before)
    assert len(list(small_files.rglob("part-[0-9]*"))) == 1


def test_compaction_keeps_source_files_on_row_count_mismatch(
    spark, small_files, monkeypatch
):
    files_before = read_files_recursively(small_files)
    read = compaction.read_row_groups
    monkeypatch.setattr(
        compaction,
        "read_row_groups",
        lambda *args, keep: read(*args, keep).where("invoice_no != '3'"),
    )
    with pytest.raises(RuntimeError, match="as many rows"):
        Compactor(spark, small_files.parent / "journal").run(
            create_roots_df(spark, [small_files])
        )
    assert read_files_recursively(small_files) == files_before


def test_table_accepts_appends_after_compaction_but_rejects_rollback_past_it(
    spark, tmp_path
):
    table = HourlyTable(spark, tmp_path / "table", SINK_SCHEMA)
    for invoice_no in (1, 2):
        table.append(frame(spark, make_sales(invoice_no), SINK_SCHEMA))
    Compactor(spark, tmp_path / "journal").run(create_roots_df(spark, [table.folder]))
    table.append(frame(spark, make_sales(3), SINK_SCHEMA), number=2)
    with pytest.raises(ValueError, match="compacted"):
        table.rewind(0)
    assert_same_rows(table.read(), make_sales(1, 2, 3))
    table.rewind(1)
    assert_same_rows(table.read(), make_sales(1, 2))


def test_migration_reports_skipped_files(spark, small_files, tmp_path):
    write_files(
        small_files, {"part-other": to_parquet_bytes([("x",)], {"other": "string"})}
    )
    skipped_df = migrate_layouts(
        create_roots_df(spark, [small_files]), tmp_path / "table"
    ).left_out
    skip_reasons_df = skipped_df.selectExpr("substring_index(path, '/', -1)", "problem")
    assert_same_rows(
        skip_reasons_df, [("part-cut", "unreadable"), ("part-other", "unknown_layout")]
    )


def test_gap_backfill_is_idempotent(spark, tmp_path):
    table = AppendTable(spark, tmp_path / "table", LANDED_SCHEMA)
    table.append(landed(spark, make_sales(1, 9)))
    files_before = read_files_recursively(tmp_path / "table")
    messages_df = FakeTopic(spark, tmp_path / "topic").send(*make_sales(1, 1, 2)).read()
    assert_same_rows(
        backfill_missing_lines(table, messages_df).select("offset_no"), [(1,), (2,)]
    )
    assert backfill_missing_lines(table, messages_df).isEmpty()
    assert_same_rows(table.read().select(*LINE_COLUMNS), make_sales(1, 1, 2, 9))
    assert files_before.items() < read_files_recursively(tmp_path / "table").items()


def test_upsert_is_idempotent_for_keyed_and_keyless_lines(spark, tmp_path):
    corrected = sale(1)._replace(quantity=5, country=None)
    keyless = sale(2)._replace(stock_code=None)
    messages_df = (
        FakeTopic(spark, tmp_path / "topic").send(corrected, keyless, sale(3)).read()
    )
    table = CurrentLinesTable(spark, tmp_path / "current")
    table.start_from(landed(spark, make_sales(1, 4)))
    for _ in range(2):
        table.merge(messages_df)
    assert_same_rows(table.read().drop("merge_action"), [corrected, *make_sales(3, 4)])
    assert collect_rows(table.keyless.read()) == [(0, 1, *keyless)]


def test_quarantining_keyless_lines_uses_partition_pruning(
    spark, tmp_path, monkeypatch
):
    table = CurrentLinesTable(spark, tmp_path / "current")
    plans = []
    table.start_from(landed(spark, make_sales(1)))
    monkeypatch.setattr(table.keyless, "append", lambda df: plans.append(plan_of(df)))
    table.merge(
        FakeTopic(spark, tmp_path / "topic")
        .send(sale(1), sale(2)._replace(stock_code=None))
        .read()
    )
    assert re.search(r"PartitionFilters: \[[^]]*NOT has_key", plans[0])


def test_upsert_without_keyed_lines_leaves_table_unchanged(spark, tmp_path):
    no_invoice = sale(2)._replace(invoice_no=None)
    no_code = sale(3)._replace(stock_code=None)
    blank_code = no_code._replace(stock_code=" ")
    messages_df = (
        FakeTopic(spark, tmp_path / "topic")
        .send(MALFORMED_PAYLOAD, None, no_invoice, blank_code)
        .read()
    )
    table = CurrentLinesTable(spark, tmp_path / "current")
    table.start_from(landed(spark, [*make_sales(1, 1), no_code, no_code]))
    for batch_df in (
        messages_df.where("offset_no < 2"),
        messages_df.union(messages_df),
    ):
        table.merge(batch_df)
        assert collect_rows(table.read()) == [(*sale(1), "kept")]
    assert_same_rows(
        table.keyless.read(),
        [(None, None, *no_code), (0, 2, *no_invoice), (0, 3, *no_code)] * 2,
    )


def test_deduplication_records_removed_rows_and_is_idempotent(spark, tmp_path):
    lines_df = landed(spark, make_sales(1, 1)).union(
        landed(spark, make_sales(1, 2), file="part-1")
    )
    deduplicated_df, removed_df = deduplicate_across_files(lines_df, tmp_path / "table")
    assert collect_rows(removed_df.select("invoice_no", "file_name")) == [
        ("1", "part-1")
    ]
    rerun_result = deduplicate_across_files(deduplicated_df, tmp_path / "table")
    assert (rerun_result.kept.count(), rerun_result.removed.count()) == (3, 0)


def test_repartitioning_overwrites_existing_month_partitions(spark, tmp_path):
    partition_by_invoice_month(
        landed(spark, [sale(1), sale(2)._replace(invoice_date=None)]),
        tmp_path / "table",
    )
    partitioned_df = partition_by_invoice_month(
        landed(spark, make_sales(1)), tmp_path / "table"
    )
    assert collect_rows(partitioned_df.select("invoice_no", "invoice_month")) == [
        ("1", "2022-01")
    ]
    assert all(
        "/invoice_month=2022-01/" in file for file in partitioned_df.inputFiles()
    )


def test_erased_rows_are_counted_and_purged_from_all_files(spark, tmp_path):
    guest_sale = sale(3)._replace(customer_id=None)
    other_sale = sale(4)._replace(customer_id="007")
    lines_df = landed(spark, [sale(1), guest_sale, other_sale]).union(
        landed(spark, make_sales(2), hour="2022-02-01--00")
    )
    table = WorkingCopy(lines_df, LOAD_MONTH)
    customers_df = spark.sql("SELECT '7' AS customer_id")
    assert collect_rows(
        erase_customers(table, customers_df, tmp_path / "first").erased
    ) == [("7", 2)]
    assert erase_customers(table, customers_df, tmp_path / "second").erased.isEmpty()
    all_rows_df = spark.read.parquet(table.folder.pattern, recursiveFileLookup=True)
    assert_same_rows(all_rows_df.select(*LINE_COLUMNS), [guest_sale, other_sale])
    table.hand_over(tmp_path / "erased")
    assert_same_rows(
        [line[:8] for line in read_committed_lines(tmp_path / "erased")],
        [guest_sale, other_sale],
    )


def test_dead_letter_recovery_is_idempotent_and_keeps_unrecoverable_messages_quarantined(
    spark, tmp_path
):
    framed_payload = b"\x00\x00\x00\x00\x01" + encode(sale(1))
    messages_df = (
        FakeTopic(spark, tmp_path / "topic")
        .send(framed_payload, MALFORMED_PAYLOAD, sale(2))
        .read()
    )
    recover_dead_letters(messages_df, tmp_path / "recovery")
    recovery = recover_dead_letters(messages_df, tmp_path / "recovery")
    assert collect_rows(recovery.recovered) == [(0, 0, "framed", *sale(1))]
    assert collect_rows(recovery.quarantine.select("msg_value")) == [
        (MALFORMED_PAYLOAD,)
    ]


@pytest.mark.parametrize(
    "job",
    [
        replayed_offset_ranges,
        restore_duplicates_cleanup,
        topic_table_gap_fill,
        invoice_line_upsert,
    ],
)
def test_results_are_correct_with_narrow_hash_collisions(
    spark, odd_shop, monkeypatch, job
):
    monkeypatch.setattr(
        f"{job.__module__}.narrow_hash",
        lambda *columns: (xxhash64(*columns) % 150).alias("hash"),
    )
    check_job(spark, job, odd_shop)


def test_offset_filters_are_pushed_down_to_scan(spark, odd_shop):
    messages_df, offsets_df = (
        load(spark, odd_shop.folder, table)
        for table in ("topic_messages", "saved_offsets")
    )
    with fallback_settings(spark, {"spark.sql.maxMetadataStringLength": "9999"}):
        consumed_df = get_consumed_messages(messages_df, offsets_df)
        backlog_df = messages_df.where(start_offset_filter_sql({0: 5, 7: 9}))
        pushed_filters = [
            plan_of(df).partition("PushedFilters:")[2]
            for df in (consumed_df, backlog_df)
        ]
    assert "LessThanOrEqual(offset_no," in pushed_filters[0]
    assert (
        "And(EqualTo(partition_no,7),GreaterThanOrEqual(offset_no,9))"
        in pushed_filters[1]
    )


def test_resharding_is_incremental_and_partitions_keys_consistently(spark, tmp_path):
    feed = FakeTopic(spark, tmp_path / "topic").send(*make_sales(1, 2))
    reshard_topic(feed.read(), tmp_path / "log", 50)
    log = reshard_topic(feed.send(sale(3)).read(), tmp_path / "log", 50)
    log.append(
        frame(spark, [("7", encode(sale(4)))], "msg_key string, msg_value binary")
    )
    resharded_df = log.read(RESHARDED_SCHEMA)
    assert_same_rows(
        resharded_df.select("old_offset_no", "offset_no"),
        [(0, 0), (1, 1), (2, 2), (None, 3)],
    )
    job = Ingest(log, tmp_path / "lines", tmp_path / "checkpoint")
    job.catch_up()
    assert_same_rows(job.read(), make_sales(1, 2, 3, 4))
    with pytest.raises(ValueError, match="50 partitions"):
        reshard_topic(feed.read(), tmp_path / "log", 60)


def test_surrogate_keys_and_facts_are_stable_across_incremental_failed_and_repeated_loads(
    spark, tmp_path
):
    star = StarSchema(spark, tmp_path)
    new_lines_df = landed(
        spark, [sale(2), sale(3)._replace(stock_code="0", country=None)]
    )
    star.load(landed(spark, make_sales(1)), "first")
    files_before = read_files_recursively(tmp_path / "facts")
    with pytest.raises(Exception, match="executors are lost"):
        star.load(
            new_lines_df.withColumn(
                "quantity", raise_error("the executors are lost").cast("int")
            ),
            "second",
        )
    assert (star.load(new_lines_df, "second"), star.load(new_lines_df, "second")) == (
        True,
        False,
    )
    keys_df = star.read().select(
        "invoice_no", "product_key", "country_key", "stock_code", "country"
    )
    assert_same_rows(
        keys_df,
        [("1", 1, 1, "A", "NA"), ("2", 1, 1, "A", "NA"), ("3", 2, 0, "0", None)],
    )
    assert files_before.items() < read_files_recursively(tmp_path / "facts").items()
