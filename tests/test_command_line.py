"""End-to-end CLI tests that follow typical operator workflows."""

import json

import pyarrow.parquet as pq
import pytest

from tests.support.formats import encode
from tests.support.samples import (
    MALFORMED_PAYLOAD,
    FakeTopic,
    export,
    sale,
    make_sales,
    write_files,
)
from tests.support.shop import to_parquet_bytes
from tillstream.catalogue import discover_dataset_jobs
from tillstream.cli import main


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a CLI runner that checks the exit code and returns stdout lines. `@` stands for the temp directory."""

    def run_command(command, expected_exit_code=0):
        assert (
            main([arg.replace("@", f"{tmp_path}/") for arg in command.split()], spark)
            == expected_exit_code
        )
        return capsys.readouterr().out.replace(f"file:{tmp_path}/", "@").splitlines()

    return run_command


def test_publish_ingest_savepoint_restore_and_audit(run, tmp_path):
    write_files(tmp_path, {"first.csv": export(1, 2), "second.csv": export(3, None)})
    assert run("publish @first.csv @log") == ["messages sent: 2"]
    run("ingest @log @lines @checkpoint --once")
    assert (
        run("savepoint @checkpoint @savepoints monday")
        == run("savepoints @savepoints")
        == ["monday: up to batch 0"]
    )

    assert json.loads(*run("dry-run @second.csv"))["status"] == "aborted"
    assert run("publish @second.csv @log", 1) == [
        "@second.csv: aborted at record 2 (quantity)",
        "messages sent: 1",
    ]
    run("ingest @log @lines @checkpoint --once")
    run("ingest @log @lines @restored --once --restore @savepoints monday")
    assert {"batches_completed": 2, "rows_written": 3}.items() <= json.loads(
        *run("status @lines @restored")
    ).items()
    assert run("audit @lines")[-1] == "@lines: 3 rows"
    assert run("audit @nowhere", 1) == ["@nowhere: not_found"]


def test_runbook_and_backfill_commands_load_all_exports(run, tmp_path):
    write_files(tmp_path / "exports", {"a.csv": export(1, 2), "b.csv": export(3)})
    assert run("run-book @exports @run")[-1] == "messages sent and rows audited: 3"
    revenue = {
        row["grain"]: row["sales_amount"]
        for row in map(json.loads, run("report revenue @run/lines"))
    }
    assert revenue == {"country": 4.5, "month": 4.5, "total": 4.5}
    assert run("check-topic gaps @run/log") == []
    assert run("backfill @exports @table") == ['{"outcome":"loaded","count":2}']


def test_inspects_topic_messages_and_tracks_revenue(spark, run, tmp_path):
    FakeTopic(spark, tmp_path / "topic").send(sale(1))
    expected_summary = ["invoice=1, stock=A, qty=1, customer=7, country=NA"]
    assert run("lengths @topic --once") == [f"len={len(encode(sale(1)))}"]
    assert (
        run("summaries @topic @one --once")
        == run("typed-rows @topic @rows @two --once --echo")
        == expected_summary
    )
    run("track hourly-revenue @topic @revenue @three --once")
    assert pq.read_table(tmp_path / "revenue")["sales_amount"].to_pylist() == [1.5]


def test_archive_respects_rate_limit(run, tmp_path):
    write_files(tmp_path, {"a.csv": export(*range(5))})
    run("publish @a.csv @log")
    run("archive @log @archive @checkpoint 2 --once")
    assert [
        len(pq.read_table(commit_path))
        for commit_path in sorted(tmp_path.glob("archive/bucket-0/*"))
    ] == [2, 2, 1]
    run("publish @a.csv @log")
    run("archive @log @archive @checkpoint 5000000 --once")
    assert len(pq.read_table(tmp_path / "archive")) == 10


def test_quarantined_messages_can_be_recovered(spark, run, tmp_path):
    FakeTopic(spark, tmp_path / "topic").send(
        sale(1)._replace(invoice_date="1/1/2022 0:00"), MALFORMED_PAYLOAD
    )
    run("ingest @topic @lines @checkpoint --once --quarantine @bad")
    assert run("recover @bad @recovery") == ['{"repair":"text_date","count":1}']


def test_reports_leftovers_then_migrates_and_compacts_output(run, tmp_path):
    write_files(
        tmp_path / "root",
        {
            "part-0": to_parquet_bytes(make_sales(1)),
            "part-1": to_parquet_bytes(make_sales(2)),
            "x": b"x",
        },
    )
    write_files(tmp_path / "root", {"batch-0/_receipt.json": b"{}"})
    assert json.loads(*run("leftovers @root @manifest"))["kind"] == "foreign"
    assert run("migrate @root @table") == []
    assert json.loads(*run("compact @root --journal @journal"))["files_after"] == 1
    assert run("audit @root")[-1] == "@root: 2 rows"


def test_resumes_aborted_export_and_loads_star_schema(run, tmp_path, monkeypatch):
    monkeypatch.setenv(
        "DATASET_PATH",
        str(write_files(tmp_path, {"a.csv": export(1, None, 2)}) / "a.csv"),
    )
    assert run("publish @log", 1)[-1] == "messages sent: 1"
    assert run("finish @log @held") == [
        "@a.csv: record 2 is held (quantity)",
        "messages sent: 1",
    ]
    run("reshard @log @wider 24")
    run("catch-up @wider @lines @checkpoint --once")
    month = next(tmp_path.glob("lines/*")).name[:7]
    assert [run(f"load-star @lines @star {month}") for _ in range(2)] == [
        ["loaded"],
        ["loaded before"],
    ]
    assert sorted(pq.read_table(tmp_path / "star/facts")["invoice_no"].to_pylist()) == [
        "1",
        "2",
    ]


def test_second_scrub_reports_changed_files(run, tmp_path):
    for invoice_no, (expected_change, exit_code) in enumerate(
        [("new", 0), ("changed", 1)]
    ):
        write_files(
            tmp_path / "root", {"part-0": to_parquet_bytes(make_sales(invoice_no))}
        )
        assert (
            json.loads(*run("scrub @root @manifest", exit_code))["change"]
            == expected_change
        )


def test_dataset_jobs_are_listed_and_run_by_name(run, odd_shop, tmp_path):
    assert [line.partition(":")[0] for line in run("jobs")] == sorted(
        discover_dataset_jobs()
    )
    output_lines = run(f"run offset_gap_report {odd_shop.folder}")
    run(f"run offset_gap_report {odd_shop.folder} --save @gaps")
    assert len(output_lines) == len(pq.read_table(tmp_path / "gaps")) > 0
