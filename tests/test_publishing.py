"""Tests for the producer, the message log it writes, and its Kafka connector options."""

import json
import logging
import os

import pytest
from pyspark import TaskContext

from tests.support.compare import assert_same_rows, collect_rows
from tests.support.formats import encode, murmur2
from tests.support.samples import (
    export,
    read_files_recursively,
    frame,
    sale,
    make_sales,
    write_files,
)
from tillstream.functions import partitioners
from tillstream.operators.codec import encode_lines, decode_valid_lines
from tillstream.publishing import republish
from tillstream.publishing.exports import publish_exports, report_exports, scan_exports
from tillstream.publishing.landing_folder import FolderPublisher
from tillstream.publishing.records import validate_records
from tillstream.publishing.recovery import ExportRecovery
from tillstream.schema import LANDED_SCHEMA, LINE_SCHEMA
from tillstream.session import fallback_settings
from tillstream.sources.csv_exports import list_exports
from tillstream.sources.dataset import TABLE_SCHEMAS
from tillstream.sources.topics import (
    KafkaTopic,
    MessageLog,
    open_readable_topic,
    open_writable_topic,
)
from tillstream.streaming.drills import DrillCrash, run_until_crash
from tillstream.streaming.ingest import Ingest


def test_rerun_appends_in_file_order_without_overwriting(spark, tmp_path):
    exports = list_exports(
        spark,
        write_files(tmp_path / "exports", {"a.csv": export(*range(50), None, 99)}),
    )
    result = publish_exports(exports, MessageLog(spark, tmp_path / "log", partitions=5))
    assert result.sent == 50
    assert collect_rows(result.aborted) == [
        (f"file:{tmp_path}/exports/a.csv", 51, "quantity")
    ]

    files_before = read_files_recursively(tmp_path / "log")
    log = MessageLog(spark, tmp_path / "log", partitions=2)
    publish_exports(exports, log)
    assert log.partitions == 5
    assert files_before.items() < read_files_recursively(tmp_path / "log").items()
    published_df = decode_valid_lines(log.read(), ["invoice_no"], keep=["offset_no"])
    assert_same_rows(
        published_df, [(offset, str(offset % 50)) for offset in range(100)]
    )


def test_offsets_stay_contiguous_after_task_retries(spark, tmp_path):
    def fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("the executor is lost")

    lines = frame(spark, make_sales(*range(200)), LINE_SCHEMA).mapInArrow(
        fail_once, LINE_SCHEMA
    )
    log = MessageLog(spark, tmp_path / "log")
    assert log.append(encode_lines(lines)) == 200
    assert_same_rows(
        log.read().select("offset_no"), [(offset,) for offset in range(200)]
    )
    assert_same_rows(decode_valid_lines(log.read()), make_sales(*range(200)))


def test_progress_reports_count_only_complete_intervals(spark, tmp_path):
    exports = list_exports(
        spark, write_files(tmp_path, {"a.csv": export(*[1] * 100_001)})
    )
    assert collect_rows(report_exports(exports).select("sent", "progress_reports")) == [
        (100_001, 2)
    ]


def test_scan_reports_location_of_malformed_quoting(spark, tmp_path):
    write_files(
        tmp_path / "exports",
        {"whole.csv": export(1), "cut.csv": export(1, 2) + b'\n3,A,"cut off'},
    )
    scan = scan_exports(list_exports(spark, tmp_path / "exports"), tmp_path / "scan")
    assert scan.records.count() == 3
    assert collect_rows(scan.broken_files) == [(f"file:{tmp_path}/exports/cut.csv", 3)]


def test_invalid_records_are_quarantined_with_original_text(spark, tmp_path):
    valid_record = (" 1", "A", "TITLE", "+1", "1/1/2022 0:00", "1.50", "7", "NA")
    invalid_record = (" 2", "A", "", "1", "1/1/2022 0:00", "2,45 ", "7", "NA")
    records = frame(
        spark,
        [(1, *valid_record), (2, *invalid_record), (3, "", *valid_record[1:])],
        TABLE_SCHEMAS["export_rows"],
    )
    validated = validate_records(records, tmp_path / "records")
    assert collect_rows(validated.good) == [(1, "7", *sale(1))]
    assert collect_rows(validated.quarantine) == [(2, "unit_price", *invalid_record)]


def test_folder_publisher_sends_each_file_exactly_once_after_crash(spark, tmp_path):
    class CrashAfterSendPublisher(FolderPublisher):
        def publish_batch(self, files, batch_id):
            super().publish_batch(files, batch_id)
            raise DrillCrash

    log = MessageLog(spark, tmp_path / "log")
    landing_dir = write_files(
        tmp_path / "landing",
        {"50% of a day.csv": export(1, None), ".uploading": export(9)},
    )
    publisher_args = landing_dir, log, tmp_path / "aborted", tmp_path / "checkpoint"
    run_until_crash(CrashAfterSendPublisher(*publisher_args))
    os.utime(
        write_files(landing_dir, {"kept its old time.csv": export(2, 3)})
        / "kept its old time.csv",
        (1e9, 1e9),
    )
    job = FolderPublisher(*publisher_args)
    job.catch_up()
    assert_same_rows(decode_valid_lines(log.read()), make_sales(1, 2, 3))
    assert collect_rows(job.aborted.read().drop("file_id")) == [(2, "quantity")]


def test_folder_publisher_rejects_report_from_different_checkpoint(spark, tmp_path):
    landing_dir = write_files(tmp_path / "landing", {"a.csv": export(1, None)})
    log = MessageLog(spark, tmp_path / "log")
    FolderPublisher(
        landing_dir, log, tmp_path / "aborted", tmp_path / "checkpoint"
    ).catch_up()
    with pytest.raises(ValueError, match="lose or repeat"):
        FolderPublisher(
            landing_dir, log, tmp_path / "aborted", tmp_path / "new checkpoint"
        ).catch_up()


@pytest.mark.parametrize("dies_after_sending", [False, True])
def test_recovery_sends_unpublished_records_exactly_once_after_crash_and_new_files(
    spark, tmp_path, dies_after_sending
):
    class CrashingMessageLog(MessageLog):
        def append(self, *args):
            if dies_after_sending:
                super().append(*args)
            raise DrillCrash

    exports_dir = write_files(
        tmp_path / "exports",
        {"a.csv": export(1, None, 2, None, 3), "sound.csv": export(9)},
    )
    with pytest.raises(DrillCrash):
        ExportRecovery(
            list_exports(spark, exports_dir),
            CrashingMessageLog(spark, tmp_path / "log"),
            tmp_path / "held",
        ).run()
    write_files(exports_dir, {"b.csv": export(None, 4)})
    recovery = ExportRecovery(
        list_exports(spark, exports_dir),
        MessageLog(spark, tmp_path / "log"),
        tmp_path / "held",
    )
    assert (recovery.run(), recovery.run()) == (1 if dies_after_sending else 3, 0)
    published_df = decode_valid_lines(
        recovery.topic.read(), ["invoice_no"], keep=["offset_no"]
    )
    assert_same_rows(published_df, [(0, "2"), (1, "3"), (2, "4")])
    assert_same_rows(
        recovery.held.read().select("record_no", "fault"),
        [(record_no, "quantity") for record_no in (2, 4, 1)],
    )


def test_progress_is_logged_before_messages_are_committed(
    spark, tmp_path, caplog, monkeypatch
):
    monkeypatch.setenv(
        "DATASET_PATH",
        str(write_files(tmp_path / "exports", {"a.csv": export(None, *range(25))})),
    )
    log_entries = []

    def capture_log_record(record):
        log_entries.append((record.getMessage(), any(tmp_path.glob("log/*"))))

    caplog.set_level(logging.INFO, "tillstream")
    monkeypatch.setattr(caplog.handler, "emit", capture_log_record)
    ExportRecovery(
        list_exports(spark),
        MessageLog(spark, tmp_path / "log"),
        tmp_path / "held",
        progress_step=10,
    ).run()
    assert log_entries[-3:] == [
        ("10 messages so far", False),
        ("20 messages so far", False),
        ("sent 25 messages", True),
    ]


def test_republish_dry_run_counts_lines_altered_by_faulty_encoder(spark, monkeypatch):
    monkeypatch.setattr(
        republish,
        "encode_lines",
        lambda lines, keep: encode_lines(lines.replace("2", "two"), keep),
    )
    lines = frame(
        spark,
        [(*line, "2022-01-01--00", "part-0") for line in make_sales(1, 2, 3)],
        LANDED_SCHEMA,
    )
    assert collect_rows(
        republish.simulate_republish(lines).select("messages", "altered")
    ) == [(3, 1)]


def test_key_hashing_matches_kafka_producer(spark):
    keys = [
        b"abc",
        *(bytes(range(250, 250 - size, -1)) for size in range(14)),
        bytes(4),
        bytes(5),
        b"\xff" * 400,
    ]
    hashed_df = frame(spark, zip(keys), "key binary").selectExpr(
        partitioners.murmur2("key")
    )
    assert collect_rows(hashed_df) == [(murmur2(key),) for key in keys]
    assert murmur2(b"abc") == 479470107


def test_kafka_options_default_to_earliest_offsets_and_acks_all(spark, monkeypatch):
    topic = open_readable_topic(
        spark, "kafka://one.invalid:9092,two.invalid:9092/invoices"
    )
    read_options = topic.read_options("reader", max_messages=10)
    assert (
        read_options["kafka.bootstrap.servers"] == "one.invalid:9092,two.invalid:9092"
    )
    expected = {
        "subscribe": "invoices",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "10",
    }
    assert expected.items() <= read_options.items()
    assert int(topic.read_options("reader")["maxOffsetsPerTrigger"]) > 0
    monkeypatch.setenv("KAFKA_BOOTSTRAP_SERVERS", "three.invalid:9092")
    write_options = open_writable_topic(spark, "kafka:///invoices").write_options()
    assert write_options["kafka.bootstrap.servers"] == "three.invalid:9092"
    assert {
        "topic": "invoices",
        "kafka.acks": "all",
        "kafka.linger.ms": "50",
    }.items() <= write_options.items()


def test_kafka_partitions_without_saved_offset_start_at_earliest(spark):
    options = KafkaTopic(
        spark, "one.invalid:9092", "invoices", partitions=2
    ).read_options("reader", None, {1: 70})
    assert json.loads(options["startingOffsets"]) == {"invoices": {"0": -2, "1": 70}}


def test_jobs_read_and_write_kafka_connector_schema(spark, tmp_path, monkeypatch):
    """Stub the Kafka connector with Parquet and add the metadata columns that a broker would provide."""
    monkeypatch.setattr(KafkaTopic, "CONNECTOR", "parquet")
    producer_topic, consumer_topic = (
        KafkaTopic(spark, "", "invoices", options={"path": f"{tmp_path}/{subdir}"})
        for subdir in "ab"
    )
    exports = list_exports(
        spark, write_files(tmp_path / "exports", {"a.csv": export(3, 1, 2)})
    )
    assert publish_exports(exports, producer_topic).sent == 3
    records = spark.read.parquet(f"{tmp_path}/a")
    assert collect_rows(records.select("key", "value")) == [
        (b"7", encode(line)) for line in make_sales(3, 1, 2)
    ]

    metadata_exprs = (
        "0 AS partition",
        "monotonically_increasing_id() AS offset",
        "now() AS timestamp",
    )
    records.selectExpr("*", *metadata_exprs).write.parquet(f"{tmp_path}/b")
    job = Ingest(consumer_topic, tmp_path / "lines", tmp_path / "checkpoint")
    with fallback_settings(spark, {"spark.sql.streaming.schemaInference": "true"}):
        job.catch_up()
    assert_same_rows(job.read(), make_sales(1, 2, 3))
