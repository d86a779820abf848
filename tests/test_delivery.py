"""Exactly-once delivery across stream restarts, crashes and savepoint restores."""

import os
import re
import time
from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import brute_force
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.formats import DAY_MS, encode
from tests.support.samples import (
    MALFORMED_PAYLOAD,
    FakeTopic,
    read_files_recursively,
    frame,
    plan_of,
    sale,
    make_sales,
)
from tests.support.shop import (
    CURRENT_SINK_SCHEMA,
    HEADER,
    MINUTE_MS,
    START_OF_2022,
    epoch_ms_to_datetime,
)
from tillstream.schema import MESSAGE_SCHEMA
from tillstream.sources import topics
from tillstream.sources.dataset import load
from tillstream.sources.topics import MessageLog, ParquetTopic
from tillstream.streaming.aggregates import CustomerAccounts, SlidingDemand
from tillstream.streaming.archive import Archive, archive_topic
from tillstream.streaming.backlog import BacklogIngest
from tillstream.streaming.base import drain, get_running_jobs
from tillstream.streaming.dead_letters import QuarantiningIngest
from tillstream.streaming.dedup import DedupIngest
from tillstream.streaming.drills import DrillCrash, crash_before_commit, run_until_crash
from tillstream.streaming.findings import LateArrivals
from tillstream.streaming.ingest import Ingest
from tillstream.streaming.readers import LengthProbe, SummaryReader, TypedRowReader
from tillstream.streaming.returns import ReturnsCheck
from tillstream.streaming.savepoints import SavepointStore
from tillstream.streaming.sessions import CustomerSessions
from tillstream.streaming.supervision import Supervisor


@pytest.fixture
def feed(spark, tmp_path):
    return FakeTopic(spark, tmp_path / "topic", file_messages=3)


@pytest.fixture
def places(feed, tmp_path):
    return feed, tmp_path / "table", tmp_path / "checkpoint"


def inject_crash_after_commit(job):
    """Patch the job to crash after committing a batch to its table but before checkpointing it."""
    write_batch = job.write_batch

    def write_then_crash(batch_df, batch_id):
        write_batch(batch_df, batch_id)
        raise DrillCrash

    job.write_batch = write_then_crash
    return job


def dated(invoice_no, delta_ms, quantity=1):
    return sale(invoice_no)._replace(
        invoice_date=START_OF_2022 + delta_ms, quantity=quantity
    )


def test_ingest_writes_sink_schema_to_hourly_partitions(feed, places, tmp_path):
    feed.send(sale(1), MALFORMED_PAYLOAD, None)
    Ingest(*places).catch_up()
    (file,) = tmp_path.glob("table/*/*/part-*")
    assert re.fullmatch(r"\d{4}-\d\d-\d\d--\d\d", file.parent.parent.name)
    assert [(field.name, field.type) for field in pq.read_schema(file)] == list(
        CURRENT_SINK_SCHEMA.items()
    )


def test_running_job_is_listed_updates_counters_and_triggers_every_five_seconds(
    spark, feed, places
):
    job = Ingest(*places)
    feed.send(sale(1), MALFORMED_PAYLOAD)
    with job.running() as query:
        while job.checkpoint.last_completed() < 0:
            assert not query.awaitTermination(0.1)
        assert job.name in get_running_jobs(spark)
        assert {
            "messages_read": 2,
            "rows_written": 1,
            "messages_dropped": 1,
        }.items() <= job.counters().items()
        assert query._jsq.streamingQuery().trigger().intervalMs() == 5000
    assert job.name not in get_running_jobs(spark)


def test_uncommitted_output_is_hidden_and_rewritten_on_restart(feed, places, tmp_path):
    job = Ingest(*places)
    feed.send(sale(1))
    job.catch_up()
    feed.send(sale(2))
    run_until_crash(Ingest(*places, before_commit=crash_before_commit))
    assert list(tmp_path.glob("table.staging/pending/*/part-*"))
    assert collect_rows(job.read()) == make_sales(1)

    feed.send(sale(2))
    job.catch_up()
    committed_files = read_files_recursively(tmp_path / "table")
    job.catch_up()
    assert_same_rows(job.read(), make_sales(1, 2, 2))
    assert read_files_recursively(tmp_path / "table") == committed_files


def test_batch_replay_is_idempotent_for_table_quarantine_and_counters(feed, places):
    feed.send(sale(1), MALFORMED_PAYLOAD)
    run_until_crash(QuarantiningIngest(*places, before_commit=crash_before_commit))
    run_until_crash(inject_crash_after_commit(QuarantiningIngest(*places)))
    feed.send(sale(2), None)
    job = QuarantiningIngest(*places)
    job.catch_up()
    assert_same_rows(job.read(), make_sales(1, 2))
    assert_same_rows(
        job.quarantine.read().select("offset_no", "msg_value"),
        [(1, MALFORMED_PAYLOAD), (3, None)],
    )
    assert job.counters()["messages_read"] == 4


@pytest.mark.parametrize(
    ("kind", "column", "values"),
    [
        (CustomerAccounts, "line_count", [4]),
        (SlidingDemand, "sale_lines", [4] * 7),
        (DedupIngest, "invoice_no", "123"),
    ],
)
def test_replayed_batch_updates_state_once(feed, places, kind, column, values):
    feed.send(*make_sales(1, 2))
    run_until_crash(inject_crash_after_commit(kind(*places)))
    feed.send(*make_sales(2, 3))
    job = kind(*places)
    job.catch_up()
    assert_same_rows(job.read().select(column), [(value,) for value in values])


def test_rejects_mismatched_checkpoint_and_table(feed, places, tmp_path):
    feed.send(sale(1))
    Ingest(*places).catch_up()
    for table, checkpoint in (("table", "new checkpoint"), ("new table", "checkpoint")):
        with pytest.raises(ValueError, match="lose or repeat"):
            Ingest(feed, tmp_path / table, tmp_path / checkpoint).catch_up()


@pytest.mark.parametrize(
    ("kind", "side"),
    [
        (QuarantiningIngest, "quarantine"),
        (CustomerSessions, "visits"),
        (ReturnsCheck, "purchases"),
        (BacklogIngest, "ledger"),
    ],
)
def test_rejects_mismatched_checkpoint_and_side_table(
    feed, places, tmp_path, kind, side
):
    feed.send(sale(1), MALFORMED_PAYLOAD)
    kind(*places).catch_up()
    (tmp_path / f"table.{side}").rename(tmp_path / f"new table.{side}")
    for table, checkpoint in (("new table", "new checkpoint"), ("table", "checkpoint")):
        with pytest.raises(ValueError, match=rf"\.{side} are not those of"):
            kind(feed, tmp_path / table, tmp_path / checkpoint).catch_up()


def test_running_job_fails_without_writing_after_concurrent_restore(
    spark, feed, places, tmp_path
):
    job = Ingest(*places, name="elsewhere")
    savepoints = SavepointStore(spark, tmp_path / "savepoints")
    restored_job = Ingest(feed, tmp_path / "table", tmp_path / "restored")
    with job.running(interval=0) as query:
        for invoice_no in (1, 2):
            feed.send(sale(invoice_no))
            drain(query)
            savepoints.take(job.checkpoint, f"after {invoice_no}")
        savepoints.restore("after 1", restored_job)
        feed.send(sale(3))
        with pytest.raises(StreamingQueryException, match="taken over"):
            drain(query)
    restored_job.catch_up()
    assert_same_rows(restored_job.read(), make_sales(1, 2, 3))


def test_multi_file_backlog_is_split_across_commits_by_default(
    feed, places, monkeypatch
):
    monkeypatch.setattr(topics, "BATCH_BYTES_PER_CORE", 1)
    for invoice_no in range(3):
        feed.send(sale(invoice_no))
    os.utime(feed.folder / "0.parquet", (1e9, 1e9))
    visible_counts = []
    job = Ingest(
        *places, before_commit=lambda _: visible_counts.append(job.read().count())
    )
    job.catch_up()
    assert visible_counts == [0, 1, 2]
    assert_same_rows(job.read(), make_sales(0, 1, 2))


def test_oversized_file_in_directory_is_split_across_commits_by_default(
    feed, places, monkeypatch
):
    monkeypatch.setattr(topics, "BATCH_BYTES_PER_CORE", 1)
    monkeypatch.setattr(topics, "BATCH_MESSAGES_PER_CORE", 1)
    feed.send(sale(0)).send(*make_sales(*range(1, 8)))
    visible_counts = []
    job = Ingest(
        *places, before_commit=lambda _: visible_counts.append(job.read().count())
    )
    job.catch_up()
    assert visible_counts == [0, 3, 6]
    assert_same_rows(job.read(), make_sales(*range(8)))


def test_large_file_is_ingested_in_chunks_across_crash_and_restore(
    spark, tmp_path, monkeypatch
):
    def crash_on_third_batch(batch_id):
        if batch_id == 2:
            crash_before_commit(batch_id)

    monkeypatch.setattr(topics, "BATCH_MESSAGES_PER_CORE", 1)
    feed = FakeTopic(spark, tmp_path / "50% of a [topic]").send(
        *make_sales(*range(7)), MALFORMED_PAYLOAD
    )
    topic = ParquetTopic(spark, feed.folder / "0.parquet")
    savepoints = SavepointStore(spark, tmp_path / "savepoints")
    job = BacklogIngest(
        topic,
        tmp_path / "table",
        tmp_path / "checkpoint",
        before_commit=crash_on_third_batch,
    )
    run_until_crash(job)
    committed_trace = [(0, offset, offset // 3 + 1, 1) for offset in range(6)]
    assert_same_rows(job.trace(), [*committed_trace, (0, 6, None, 0), (0, 7, None, 0)])

    savepoints.take(job.checkpoint, "midway")
    restored_job = BacklogIngest(topic, tmp_path / "table", tmp_path / "restored")
    savepoints.restore("midway", restored_job)
    restored_job.catch_up()
    assert_same_rows(
        restored_job.trace(), [*committed_trace, (0, 6, 3, 1), (0, 7, 3, 0)]
    )
    assert not list(tmp_path.glob("table.portions/**/*.parquet"))


def test_share_per_batch_uses_parquet_count_pushdown(spark, feed, monkeypatch):
    def count_spy(df):
        plans.append(plan_of(df.groupBy().count()))
        return original_count(df)

    plans = []
    original_count = type(feed.read()).count
    original_conf = spark.conf.getAll
    monkeypatch.setattr(type(feed.read()), "count", count_spy)
    assert feed.send(*make_sales(1, 2, 3)).share_per_batch(0.5) == 2
    assert "PushedAggregation: [COUNT(*)]" in plans[0]
    assert spark.conf.getAll == original_conf


def test_share_per_batch_counts_invalid_messages_and_handles_empty_files(
    spark, tmp_path
):
    feed = FakeTopic(spark, tmp_path / "50% of a [topic]")
    assert feed.share_per_batch(1) == 1
    frame(spark, [], MESSAGE_SCHEMA).write.parquet(str(feed.folder / "empty"))
    assert feed.share_per_batch(1) == 1
    frame(spark, [[None] * 5] * 2, MESSAGE_SCHEMA).write.parquet(
        str(feed.folder / "kind=null")
    )
    assert (
        feed.send(sale(1), sale(1)).send(None, MALFORMED_PAYLOAD).share_per_batch(1)
        == 6
    )


def test_backlog_counts_and_traces_duplicate_null_empty_and_malformed_payloads(
    spark, tmp_path
):
    records = [
        (0, encode(sale(1))),
        (0, encode(sale(1))),
        (1, None),
        (2, b""),
        (2**40, MALFORMED_PAYLOAD),
    ]
    messages_df = frame(
        spark,
        [(0, offset, None, None, payload) for offset, payload in records],
        MESSAGE_SCHEMA,
    )
    messages_df.write.parquet(str(tmp_path / "topic"))
    job = BacklogIngest(
        ParquetTopic(spark, tmp_path / "topic"),
        tmp_path / "table",
        tmp_path / "run",
        max_messages=3,
    )
    job.catch_up()
    assert_same_rows(
        job.trace(), [(0, 0, 1, 2), (0, 1, 1, 0), (0, 2, 2, 0), (0, 2**40, 2, 0)]
    )
    assert_same_rows(job.ledger.read(), [(0, 1, 0, 1, 3), (0, 2, 2, 2**40, 2)])
    assert [
        job.counters()[name]
        for name in ("messages_read", "rows_written", "messages_dropped")
    ] == [5, 2, 3]


def test_stateful_job_rejects_batch_limit_below_messages_per_file(places):
    with pytest.raises(ValueError, match="cannot keep to 2"):
        DedupIngest(*places, max_messages=2).catch_up()


def test_savepoint_can_be_restored_repeatedly_with_different_batch_sizes(
    spark, feed, places, tmp_path
):
    job = Ingest(*places, max_messages=3)
    savepoints = SavepointStore(spark, tmp_path / "savepoints")
    feed.send(sale(1))
    job.catch_up()
    savepoints.take(job.checkpoint, "early")
    feed.send(sale(2)).send(sale(2), sale(3))
    job.catch_up()
    savepoints.take(job.checkpoint, "late")
    assert savepoints.list() == {"early": 0, "late": 2}

    for attempt, batch_limit in enumerate((None, 3)):
        restored_job = Ingest(
            feed,
            tmp_path / "table",
            tmp_path / f"restored-{attempt}",
            max_messages=batch_limit,
        )
        savepoints.restore("early", restored_job)
        assert collect_rows(restored_job.read()) == make_sales(1)
        restored_job.catch_up()
        assert_same_rows(restored_job.read(), make_sales(1, 2, 2, 3))
        assert restored_job.counters()["rows_written"] == 4


def test_rejects_stale_checkpoint_and_savepoint_after_rollback(
    spark, feed, places, tmp_path
):
    job = Ingest(*places)
    savepoints = SavepointStore(spark, tmp_path / "savepoints")
    for invoice_no, name in enumerate(("early", "late")):
        feed.send(sale(invoice_no))
        job.catch_up()
        savepoints.take(job.checkpoint, name)
    feed.send(sale(2))
    restored_job = Ingest(feed, tmp_path / "table", tmp_path / "restored")
    savepoints.restore("early", restored_job)
    restored_job.catch_up()

    # The old checkpoint and the "late" savepoint would both replay a message now in the table's second batch.
    with pytest.raises(ValueError, match="lose or repeat"):
        job.catch_up()
    with pytest.raises(ValueError, match="lacks batches"):
        savepoints.restore("late", Ingest(feed, tmp_path / "table", tmp_path / "again"))
    assert_same_rows(restored_job.read(), make_sales(0, 1, 2))


def test_savepoint_tracks_all_processed_files_after_many_batches(
    spark, feed, places, tmp_path
):
    job = Ingest(*places, max_messages=3)
    savepoints = SavepointStore(spark, tmp_path / "savepoints")
    for invoice_no in range(12):
        feed.send(sale(invoice_no))
    job.catch_up()
    assert savepoints.take(job.checkpoint, "long") == 11
    feed.send(sale(12))
    restored_job = Ingest(feed, tmp_path / "table", tmp_path / "restored")
    savepoints.restore("long", restored_job)
    restored_job.catch_up()
    assert_same_rows(restored_job.read(), make_sales(*range(13)))


def test_savepoint_is_complete_after_crash_during_batch_planning(
    spark, feed, places, tmp_path
):
    job = Ingest(*places)
    savepoints = SavepointStore(spark, tmp_path / "savepoints")
    feed.send(sale(1))
    run_until_crash(Ingest(*places, before_commit=crash_before_commit))
    # Simulate a crash after the new file is recorded in the source log but before it is assigned to a batch.
    (tmp_path / "checkpoint/offsets/0").unlink()
    feed.send(sale(2))
    job.catch_up()
    assert savepoints.take(job.checkpoint, "after the crash") == 0
    feed.send(sale(3))
    restored_job = Ingest(feed, tmp_path / "table", tmp_path / "restored")
    savepoints.restore("after the crash", restored_job)
    restored_job.catch_up()
    assert_same_rows(restored_job.read(), make_sales(1, 2, 3))


def test_restore_rolls_back_quarantine_with_main_table(spark, feed, places, tmp_path):
    job = QuarantiningIngest(*places)
    savepoints = SavepointStore(spark, tmp_path / "savepoints")
    feed.send(MALFORMED_PAYLOAD)
    job.catch_up()
    savepoints.take(job.checkpoint, "early")
    feed.send(MALFORMED_PAYLOAD)
    job.catch_up()
    feed.send(MALFORMED_PAYLOAD)
    restored_job = QuarantiningIngest(feed, tmp_path / "table", tmp_path / "restored")
    savepoints.restore("early", restored_job)
    restored_job.catch_up()
    assert_same_rows(
        restored_job.quarantine.read().select("offset_no"), [(0,), (1,), (2,)]
    )


def test_savepoint_store_rejects_overwrites_and_invalid_or_unknown_names(
    spark, feed, places, tmp_path
):
    job = Ingest(*places)
    savepoints = SavepointStore(spark, tmp_path / "savepoints")
    feed.send(sale(1))
    job.catch_up()
    savepoints.take(job.checkpoint, "one")
    with pytest.raises(FileExistsError):
        savepoints.take(job.checkpoint, "one")
    with pytest.raises(ValueError, match="name"):
        savepoints.take(job.checkpoint, "../one")
    with pytest.raises(FileNotFoundError):
        savepoints.restore("other", job)
    with pytest.raises(FileExistsError, match="new checkpoint"):
        savepoints.restore("one", job)


@pytest.mark.parametrize("cap", [None, 2])
def test_start_offsets_apply_only_to_first_run(feed, places, cap):
    feed.send(*make_sales(0, 1))
    Ingest(*places, start_offsets={0: 3}, max_messages=cap).catch_up()
    feed.send(*make_sales(2, 3, 4))
    job = Ingest(*places, start_offsets={0: 99})
    job.catch_up()
    assert_same_rows(job.read(), make_sales(3, 4))


def test_archive_respects_batch_limit_and_writes_wire_column_names_to_one_bucket(
    feed, places, tmp_path
):
    for start in range(0, 15, 3):
        feed.send(*make_sales(*range(start, start + 3)))
    Archive(*places, max_messages=7).catch_up()
    commits = [
        pq.read_table(commit_dir)
        for commit_dir in sorted(tmp_path.glob("table/bucket-0/*"))
    ]
    assert [len(commit) for commit in commits] == [6, 6, 3]
    assert tuple(commits[0].column_names) == HEADER


def test_archive_pauses_between_commits(feed, places, tmp_path):
    feed.send(sale(1)).send(sale(2))
    Archive(*places, max_messages=3, min_pause=2).catch_up()
    first_mtime, second_mtime = sorted(
        file.stat().st_mtime for file in tmp_path.glob("table/bucket-0/*/part-*")
    )
    assert second_mtime - first_mtime >= 2


def test_running_archive_splits_new_files_into_batches_until_cancelled(
    spark, feed, places, tmp_path
):
    supervisor = Supervisor(interval=0.1)
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(archive_topic, *places, 2, supervisor)
        feed.send(*make_sales(1, 2, 3))
        deadline = time.monotonic() + 120
        while (
            len(list(tmp_path.glob("table/bucket-0/*"))) < 2
            and not future.done()
            and time.monotonic() < deadline
        ):
            time.sleep(0.1)
        supervisor.cancelled.set()
    assert_same_rows(future.result().read().drop("bucket"), make_sales(1, 2, 3))
    assert not get_running_jobs(spark)


def make_failing_archive(job_args, outcomes):
    """Return an archive job whose batch writes follow `outcomes`: "x" fails, anything else succeeds."""
    job, outcomes = Archive(*job_args, max_messages=3), iter(outcomes)
    write_batch = job.write_batch

    def write_or_fail(batch_df, batch_id):
        if next(outcomes) == "x":
            raise OSError("the storage is unavailable")
        write_batch(batch_df, batch_id)

    job.write_batch = write_or_fail
    return job


def test_supervisor_tolerates_at_most_three_consecutive_checkpoint_failures(
    feed, places
):
    feed.send(sale(1)).send(sale(2))
    job = make_failing_archive(places, "xxx.xx.")
    Supervisor(interval=None, pause=0).run(job)
    feed.send(sale(3))
    with pytest.raises(StreamingQueryException, match="unavailable"):
        Supervisor(interval=None, pause=0).run(make_failing_archive(places, "xxxx."))
    assert_same_rows(job.read().drop("bucket"), make_sales(1, 2))


def test_checkpoint_timeout_counts_as_failure(feed, places):
    feed.send(sale(1))
    job = Ingest(*places, before_commit=lambda _: time.sleep(2))
    with pytest.raises(TimeoutError):
        Supervisor(interval=None, tolerated_failures=0, timeout=0.4).run(job)
    assert Supervisor().timeout == 60


@pytest.mark.parametrize(
    "make_job",
    [
        lambda topic, output, checkpoint: SummaryReader(topic, checkpoint, output),
        lambda *job_args: Archive(*job_args, max_messages=3),
        TypedRowReader,
    ],
)
def test_strict_jobs_fail_fast_on_malformed_message_and_report_offset(
    feed, places, make_job, caplog
):
    feed.send(sale(1), MALFORMED_PAYLOAD)
    with pytest.raises(
        StreamingQueryException,
        match="partition 0 at offset 1: ends_early in invoice_no",
    ):
        Supervisor(interval=None, pause=0).run(make_job(*places))
    assert "restarting" not in caplog.text


def test_summary_reader_resumes_from_checkpoint_while_length_probe_rereads_topic(
    feed, tmp_path, capsys
):
    readers = SummaryReader(feed, tmp_path / "checkpoint"), LengthProbe(feed)
    for message in (sale(1)._replace(customer_id=None, country=""), bytes(9)):
        feed.send(message)
        for reader in readers:
            reader.catch_up()
    assert sorted(capsys.readouterr().out.splitlines()) == [
        "invoice=1, stock=A, qty=1, customer=null, country=",
        "invoice=null, stock=null, qty=null, customer=null, country=null",
        "len=34",
        "len=34",
        "len=9",
    ]


def test_late_event_merges_adjacent_sessions(feed, places):
    job = CustomerSessions(*places)
    feed.send(dated(1, -30 * MINUTE_MS), dated(2, 30 * MINUTE_MS))
    job.catch_up()
    assert job.read().count() == 2
    feed.send(dated(1, 0))
    job.catch_up()
    bounds = epoch_ms_to_datetime(START_OF_2022 - 30 * MINUTE_MS), epoch_ms_to_datetime(
        START_OF_2022 + 30 * MINUTE_MS
    )
    assert collect_rows(job.read()) == [("7", *bounds, 3, 2)]


def test_sessions_of_a_day_or_longer_are_matched_at_either_boundary(feed, places):
    def make_half_hourly_sales(*steps):
        return [dated(1, step * 30 * MINUTE_MS - 1) for step in steps]

    job = CustomerSessions(*places)
    # Start with sessions of exactly one day and four days, then extend them until they merge.
    for steps in ([*range(49), *range(52, 245)], [49], [245], [50, 51], [246]):
        feed.send(*make_half_hourly_sales(*steps))
        job.catch_up()
    bounds = (
        epoch_ms_to_datetime(line.invoice_date)
        for line in make_half_hourly_sales(0, 246)
    )
    assert collect_rows(job.read()) == [("7", *bounds, 247, 1)]


def test_late_arriving_sale_covers_its_return(feed, places):
    job = ReturnsCheck(*places)
    feed.send(dated(1, 30 * DAY_MS, quantity=-2))
    job.catch_up()
    assert collect_rows(job.read().select("bought_units", "covered")) == [(0, False)]
    feed.send(
        dated(2, 0, quantity=2),
        dated(3, -1, quantity=50),
        dated(4, 30 * DAY_MS + 1, quantity=50),
    )
    job.catch_up()
    assert collect_rows(job.read().select("bought_units", "covered")) == [(2, True)]


@pytest.mark.parametrize("cap", [None, 250, 400])
def test_late_arrivals_on_shuffled_input_are_independent_of_batch_size(
    spark, odd_shop, tmp_path, cap
):
    log = MessageLog(spark, tmp_path / "log", file_messages=100)
    log.seed(load(spark, odd_shop.folder, "topic_messages").repartition(4))
    job = LateArrivals(
        log, tmp_path / "late", tmp_path / "checkpoint", max_messages=cap
    )
    job.catch_up()
    assert job.table.last_number() >= len(odd_shop.topic) // (cap or 10**9)
    assert_same_rows(job.read(), brute_force.stream_late_arrivals(odd_shop))


def test_late_arrivals_rejects_out_of_order_offsets_within_partition(feed, places):
    job = LateArrivals(*places)
    feed.sent = 10
    feed.send(sale(1))
    job.catch_up()
    feed.sent = 0
    feed.send(sale(2))
    with pytest.raises(StreamingQueryException, match="offset order"):
        job.catch_up()
