"""CLI command handlers. A handler returns a non-zero exit code when it finds a problem."""

import inspect
import json
import signal
from argparse import Namespace
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tillstream.analytics import (
    baskets,
    customers,
    invoices,
    network,
    products,
    sketches,
)
from tillstream.audits import quality
from tillstream.audits import topic as topic_audits
from tillstream.audits.folders import audit_folders, find_leftover_files
from tillstream.audits.scrub import diff_manifests, build_content_manifest
from tillstream.catalogue import discover_dataset_jobs
from tillstream.functions.lines import LOAD_MONTH
from tillstream.maintenance.backfill import backfill_exports
from tillstream.maintenance.compaction import Compactor
from tillstream.maintenance.migration import migrate_layouts
from tillstream.maintenance.reshard import reshard_topic
from tillstream.maintenance.star import StarSchema
from tillstream.publishing.exports import publish_exports, report_exports
from tillstream.publishing.landing_folder import FolderPublisher
from tillstream.publishing.recovery import ExportRecovery
from tillstream.sinks.tables import (
    RECEIPT_FILE,
    CommittedTable,
    SnapshotTable,
    save_table,
)
from tillstream.sources.csv_exports import list_exports
from tillstream.sources.folders import create_roots_df
from tillstream.sources.landed import ORIGINS_FOLDER, read_landed
from tillstream.sources.topics import open_readable_topic, open_writable_topic
from tillstream.streaming.aggregates import (
    BadRateAlerts,
    CustomerAccounts,
    HourlyRevenue,
    SlidingDemand,
)
from tillstream.streaming.archive import archive_topic
from tillstream.streaming.backlog import BacklogIngest
from tillstream.streaming.base import StreamJob
from tillstream.streaming.checkpoints import Checkpoint
from tillstream.streaming.dead_letters import QuarantiningIngest, recover_dead_letters
from tillstream.streaming.dedup import DedupIngest
from tillstream.streaming.drills import execute_runbook
from tillstream.streaming.findings import LateArrivals
from tillstream.streaming.ingest import Ingest
from tillstream.streaming.readers import (
    LengthProbe,
    SummaryReader,
    TypedRowReader,
    print_lines,
)
from tillstream.streaming.returns import ReturnsCheck
from tillstream.streaming.savepoints import SavepointStore
from tillstream.streaming.sessions import CustomerSessions
from tillstream.streaming.supervision import Supervisor

TRACKED_JOBS = {
    job.name: job
    for job in (
        BadRateAlerts,
        CustomerAccounts,
        CustomerSessions,
        DedupIngest,
        HourlyRevenue,
        LateArrivals,
        ReturnsCheck,
        SlidingDemand,
    )
}

TABLE_REPORTS = {
    "alias-groups": network.alias_groups,
    "best-sellers": products.best_sellers,
    "cohorts": customers.cohort_retention,
    "field-quality": quality.profile_fields,
    "hours": quality.profile_hours,
    "invoices": invoices.headers,
    "pair-rules": baskets.pair_rules,
    "price-history": products.price_periods,
    "product-sets": baskets.product_sets,
    "products": products.product_table,
    "related-products": network.closeness_to_best_seller,
    "returns": invoices.match_returns,
    "revenue": invoices.revenue,
}

TOPIC_CHECKS = {
    "conformance": topic_audits.conformance_findings,
    "delays": sketches.delivery_delays,
    "gaps": topic_audits.offset_gaps,
    "hot-keys": sketches.hot_keys,
    "loads": topic_audits.partition_loads,
    "replays": topic_audits.replayed_ranges,
    "split-keys": topic_audits.split_keys,
    "stop-points": topic_audits.stop_points,
}

EXIT_PROBLEM_FOUND = 1


def _print_rows(df: DataFrame) -> None:
    print_lines(df, "to_json(struct(*), map('ignoreNullFields', 'false'))")


def _save_or_print(df: DataFrame, options: Namespace) -> None:
    if options.save:
        df.write.parquet(options.save)
    else:
        _print_rows(df)


@contextmanager
def _cancellable_supervisor(options: Namespace) -> Iterator[Supervisor]:
    """Yield a supervisor that is cancelled on SIGINT (Ctrl-C) or SIGTERM."""
    interval = None if options.once else options.interval
    supervisor = Supervisor(
        interval, options.tolerated_failures, timeout=options.timeout or None
    )
    with ExitStack() as stack:
        for signum in (signal.SIGINT, signal.SIGTERM):
            previous_handler = signal.signal(
                signum, lambda *_: supervisor.cancelled.set()
            )
            stack.callback(signal.signal, signum, previous_handler)
        yield supervisor


def _run_supervised(job: StreamJob, options: Namespace) -> None:
    with _cancellable_supervisor(options) as supervisor:
        supervisor.run(job)


def publish(spark: SparkSession, options: Namespace) -> int | None:
    """Validate CSV exports and publish their records to a topic."""
    result = publish_exports(
        list_exports(spark, options.exports), open_writable_topic(spark, options.topic)
    )
    print_lines(
        result.aborted,
        "format_string('%s: aborted at record %s (%s)', file_id, fault_record_no, fault)",
    )
    print(f"messages sent: {result.sent}")
    return None if result.aborted.isEmpty() else EXIT_PROBLEM_FOUND


def dry_run(spark: SparkSession, options: Namespace) -> None:
    """Show what publishing each CSV export would send and skip, and where it would abort."""
    _print_rows(report_exports(list_exports(spark, options.exports)))


def finish(spark: SparkSession, options: Namespace) -> None:
    """Publish the remaining valid records from aborted exports and list the invalid ones."""
    recovery = ExportRecovery(
        list_exports(spark, options.exports),
        open_writable_topic(spark, options.topic),
        options.held,
    )
    sent_count = recovery.run()
    print_lines(
        recovery.held.read(),
        "format_string('%s: record %s is held (%s)', file_id, record_no, fault)",
    )
    print(f"messages sent: {sent_count}")


def watch(spark: SparkSession, options: Namespace) -> None:
    """Watch a landing folder and publish each new CSV export once."""
    topic = open_writable_topic(spark, options.topic)
    _run_supervised(
        FolderPublisher(
            options.landing, topic, options.aborted_files, options.checkpoint
        ),
        options,
    )


def ingest(spark: SparkSession, options: Namespace) -> None:
    """Stream a topic into a cleaned Parquet table partitioned by hour."""
    job_args = (
        open_readable_topic(spark, options.topic),
        options.output,
        options.checkpoint,
    )
    if options.quarantine:
        job = QuarantiningIngest(
            *job_args, options.quarantine, max_messages=options.max_messages
        )
    else:
        job = Ingest(*job_args, max_messages=options.max_messages)
    if options.restore:
        savepoint_dir, savepoint_name = options.restore
        SavepointStore(spark, savepoint_dir).restore(savepoint_name, job)
    _run_supervised(job, options)


def catch_up(spark: SparkSession, options: Namespace) -> None:
    """Ingest a backlog in offset order using bounded commits, recording each commit's offsets in a ledger."""
    topic = open_readable_topic(spark, options.topic)
    _run_supervised(
        BacklogIngest(
            topic, options.output, options.checkpoint, max_messages=options.max_messages
        ),
        options,
    )


def archive(spark: SparkSession, options: Namespace) -> None:
    """Archive a topic to a single Parquet bucket, with rate limiting and no cleaning."""
    topic = open_readable_topic(spark, options.topic)
    with _cancellable_supervisor(options) as supervisor:
        archive_topic(
            topic, options.output, options.checkpoint, options.cap, supervisor
        )


def track(spark: SparkSession, options: Namespace) -> None:
    """Incrementally update a derived table from a topic."""
    topic = open_readable_topic(spark, options.topic)
    job = TRACKED_JOBS[options.table](
        topic, options.output, options.checkpoint, max_messages=options.max_messages
    )
    _run_supervised(job, options)


def lengths(spark: SparkSession, options: Namespace) -> None:
    """Print the size of each message in a topic without decoding it."""
    _run_supervised(LengthProbe(open_readable_topic(spark, options.topic)), options)


def summaries(spark: SparkSession, options: Namespace) -> None:
    """Print a one-line summary of each message in a topic, failing on malformed messages."""
    _run_supervised(
        SummaryReader(open_readable_topic(spark, options.topic), options.checkpoint),
        options,
    )


def typed_rows(spark: SparkSession, options: Namespace) -> None:
    """Write a topic's messages as typed rows exactly as sent, failing on malformed messages."""
    topic = open_readable_topic(spark, options.topic)
    _run_supervised(
        TypedRowReader(topic, options.output, options.checkpoint, echo=options.echo),
        options,
    )


def status(spark: SparkSession, options: Namespace) -> None:
    """Show the progress and counters of a running or stopped stream."""
    checkpoint = Checkpoint(spark, options.checkpoint)
    progress = {
        "batches_started": checkpoint.last_planned() + 1,
        "batches_completed": checkpoint.last_completed() + 1,
    }
    print(json.dumps(progress | CommittedTable(spark, options.output).receipt()))


def savepoint(spark: SparkSession, options: Namespace) -> None:
    """Create a named savepoint for a running or stopped stream."""
    batch_id = SavepointStore(spark, options.savepoints).take(
        Checkpoint(spark, options.checkpoint), options.name
    )
    print(f"{options.name}: up to batch {batch_id}")


def savepoints(spark: SparkSession, options: Namespace) -> None:
    """List the savepoints in a folder."""
    for name, batch_id in SavepointStore(spark, options.savepoints).list().items():
        print(f"{name}: up to batch {batch_id}")


def audit(spark: SparkSession, options: Namespace) -> int | None:
    """Decode each completed Parquet file under the root folders and print per-file and total row counts."""
    files_df, totals_df = audit_folders(spark, options.roots)
    print_lines(
        files_df,
        "concat(root, '/', rel_path, ': ', coalesce(string(row_count), 'unreadable'))",
    )
    print_lines(
        totals_df, "concat(root, ': ', coalesce(concat(total_rows, ' rows'), status))"
    )
    return None if totals_df.where("status != 'ok'").isEmpty() else EXIT_PROBLEM_FOUND


def scrub(spark: SparkSession, options: Namespace) -> int | None:
    """Save content checksums for the files under the root folders and print changes since the previous run."""
    manifests = SnapshotTable(spark, options.output)
    previous_df = manifests.read() if manifests.newest() else None
    manifests.replace(build_content_manifest(create_roots_df(spark, options.roots)))
    changes_df = diff_manifests(
        previous_df or manifests.read().limit(0), manifests.read()
    )
    _print_rows(changes_df)
    return (
        None
        if changes_df.where("change != 'new' OR now.status = 'unreadable'").isEmpty()
        else EXIT_PROBLEM_FOUND
    )


def run_book(spark: SparkSession, options: Namespace) -> None:
    """Publish CSV exports, ingest them across a savepoint and a restore, and audit the table."""
    result = execute_runbook(list_exports(spark, options.exports), options.output)
    print_lines(result.file_counts, "concat(rel_path, ': ', row_count)")
    print(f"messages sent and rows audited: {result.sent}")


def leftovers(spark: SparkSession, options: Namespace) -> None:
    """Save and print a manifest of incomplete, unrecognized, corrupt and duplicate files. Nothing is deleted."""
    leftovers_df = find_leftover_files(create_roots_df(spark, options.roots))
    is_metadata_file = f"endswith(rel_path, '/{RECEIPT_FILE}') OR contains(rel_path, '/{ORIGINS_FOLDER}/')"
    _print_rows(
        save_table(leftovers_df.where(f"NOT ({is_metadata_file})"), options.output)
    )


def compact(spark: SparkSession, options: Namespace) -> None:
    """Compact files under the root folders that are smaller than half the target size."""
    compactor = Compactor(spark, options.journal, options.target_bytes)
    _print_rows(
        compactor.run(
            create_roots_df(spark, options.roots),
            smaller_than=options.target_bytes // 2,
        )
    )


def migrate(spark: SparkSession, options: Namespace) -> None:
    """Migrate files in the current and legacy layouts into one table and print the skipped files."""
    _print_rows(
        migrate_layouts(create_roots_df(spark, options.roots), options.output).left_out
    )


def backfill(spark: SparkSession, options: Namespace) -> None:
    """Backfill a table directly from CSV exports, all-or-nothing per file, and print counts by outcome."""
    ledger_df = backfill_exports(
        list_exports(spark, options.exports), options.output
    ).ledger
    _print_rows(ledger_df.groupBy("outcome").count())


def recover(spark: SparkSession, options: Namespace) -> None:
    """Recover dead letters in known alternative formats from a topic or quarantine and print counts by repair type."""
    recovery = recover_dead_letters(
        open_readable_topic(spark, options.topic).read(), options.output
    )
    _print_rows(recovery.recovered.groupBy("repair").count())


def reshard(spark: SparkSession, options: Namespace) -> None:
    """Copy a topic to a message log with a different partition count, or update an existing copy."""
    reshard_topic(
        open_readable_topic(spark, options.topic).read(),
        options.output,
        options.partitions,
    )


def load_star(spark: SparkSession, options: Namespace) -> None:
    """Load one month of ingested data into the star schema's fact and dimension tables."""
    lines_df = read_landed(spark, options.lines).where(
        expr(LOAD_MONTH) == options.month
    )
    print(
        "loaded"
        if StarSchema(spark, options.output).load(lines_df, options.month)
        else "loaded before"
    )


def report(spark: SparkSession, options: Namespace) -> None:
    """Generate a report from an ingest job's output table."""
    _save_or_print(
        TABLE_REPORTS[options.report](read_landed(spark, options.lines)), options
    )


def check_topic(spark: SparkSession, options: Namespace) -> None:
    """Run a check on the messages currently in a topic."""
    _save_or_print(
        TOPIC_CHECKS[options.check](open_readable_topic(spark, options.topic).read()),
        options,
    )


def jobs(spark: SparkSession, options: Namespace) -> None:
    """List the jobs available to the `run` command."""
    for name, job in sorted(discover_dataset_jobs().items()):
        print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")


def run(spark: SparkSession, options: Namespace) -> None:
    """Run a job on a dataset folder, and print its result or save it as Parquet."""
    _save_or_print(
        discover_dataset_jobs()[options.job](spark, options.dataset), options
    )
