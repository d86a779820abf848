"""Tests that table commits are atomic and idempotent."""

import pytest

from tests.support.compare import assert_same_rows, collect_rows
from tillstream.sinks import merging, tables
from tillstream.sinks.merging import UpsertTable, AggregateTable, get_covering_commits
from tillstream.sinks.tables import (
    AppendTable,
    HourlyTable,
    SingleBucketTable,
    SnapshotTable,
)
from tillstream.storage import SharedPath


def ids(spark, *values):
    return spark.sql(
        f"SELECT explode(array({', '.join(f'{value}L' for value in values)})) AS id"
    )


def test_failed_commit_is_not_visible_to_readers(spark, tmp_path):
    table = AppendTable(spark, tmp_path / "a [table]", "id bigint")
    with pytest.raises(ZeroDivisionError), table.commit() as pending_commit:
        ids(spark, 1).write.parquet(str(pending_commit.folder))
        raise ZeroDivisionError
    assert (table.last_number(), collect_rows(table.read())) == (-1, [])
    table.append(ids(spark, 2))
    assert collect_rows(table.read()) == [(2,)]


def test_numbered_commits_are_idempotent_and_sequential(spark, tmp_path):
    table = AppendTable(spark, tmp_path / "table", "id bigint")
    table.append(ids(spark, 1), number=0)
    table.append(ids(spark, 2), number=0)
    with pytest.raises(RuntimeError, match="does not follow"):
        table.append(ids(spark, 3), number=2)
    assert collect_rows(table.read()) == [(1,)]


def test_rollback_hides_later_commits_but_keeps_their_files(spark, tmp_path):
    table = AppendTable(spark, tmp_path / "table", "id bigint")
    for value in range(3):
        table.append(ids(spark, value))
    table.rewind(0)
    assert collect_rows(table.read()) == [(0,)]
    assert len(list(tmp_path.glob("table.staging/rewound/*/part-*"))) == 2


def test_hourly_partitions_follow_wall_clock_monotonically(
    spark, tmp_path, monkeypatch
):
    table = HourlyTable(spark, tmp_path / "table", "id bigint")
    monkeypatch.setattr(tables, "current_hour", lambda: hour)
    for value, hour in enumerate(
        ["2022-01-01--09", "2022-01-01--10", "2022-01-01--08"]
    ):
        table.append(ids(spark, value))
    commits = [
        (commit.number, commit.folder.parent.name[-2:])
        for commit in table.newest_first()
    ]
    assert commits == [(2, "10"), (1, "10"), (0, "09")]


@pytest.mark.parametrize("kind", [AppendTable, HourlyTable, SingleBucketTable])
def test_writer_avoids_listing_commits_but_detects_external_changes(
    spark, tmp_path, monkeypatch, kind
):
    def make_empty_commit(table):
        with table.commit():
            pass

    monkeypatch.setattr(tables, "current_hour", lambda: "2022-01-01--09")
    writer, other_writer = (
        kind(spark, tmp_path / "table", "id bigint") for _ in range(2)
    )
    make_empty_commit(writer)
    with monkeypatch.context() as patches:
        patches.delattr(SharedPath, "names")
        make_empty_commit(writer)
        make_empty_commit(writer)
    make_empty_commit(other_writer)
    assert writer.last_number() == 3
    other_writer.rewind(1)
    assert writer.last_number() == 1


def test_snapshot_with_row_count_mismatch_is_not_published(spark, tmp_path):
    table = SnapshotTable(spark, tmp_path / "table")
    table.replace(ids(spark, 1))
    table.replace(ids(spark, 2, 3), expected_rows=2)
    with pytest.raises(RuntimeError, match="instead of 2"):
        table.replace(ids(spark, 4), expected_rows=2)
    assert_same_rows(table.read(), [(2,), (3,)])


def test_compaction_limits_commits_merged_on_read():
    assert get_covering_commits(0, 7) == [7]
    assert get_covering_commits(0, 73) == [73, 72, 71, 63]
    assert (
        max(len(get_covering_commits(0, last_commit)) for last_commit in range(8**4))
        == 7 * 4
    )


def test_compaction_preserves_upserts_and_deletes(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(merging, "FAN_IN", 2)
    table, expected = (
        UpsertTable(spark, tmp_path / "table", "id bigint, value int", ["id"]),
        {},
    )
    for commit_number, (upserted_id, deleted_id) in enumerate(
        [(1, 9), (2, 9), (3, 1), (2, 9), (1, 3), (4, 2), (4, 9)]
    ):
        table.upsert(
            ids(spark, upserted_id).selectExpr("id", f"{commit_number} AS value"),
            commit_number,
            ids(spark, deleted_id),
        )
        expected = {
            key: value for key, value in expected.items() if key != deleted_id
        } | {upserted_id: commit_number}
        assert_same_rows(table.read(), expected.items())


def test_aggregate_table_counts_each_commit_once(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(merging, "FAN_IN", 2)
    table = AggregateTable(
        spark, tmp_path / "table", "id bigint, units bigint", ["id"], {"units": "sum"}
    )
    for commit_number in (0, 1, 1, 2, 3, 4, 4, 5, 6):
        table.add(
            ids(spark, 7, 7).selectExpr("id", f"{10**commit_number}L AS units"),
            commit_number,
        )
    assert collect_rows(table.read()) == [(7, 2_222_222)]
