"""Block-based CSV reads, recursive file listing and directory audits."""

import io
import random
import tracemalloc

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from tests.support import formats
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.formats import Line
from tests.support.samples import (
    export,
    read_files_recursively,
    make_sales,
    write_files,
)
from tests.support.shop import (
    CSV_HEADER,
    CURRENT_SINK_SCHEMA,
    EdgeCaseGenerator,
    to_parquet_bytes,
    corrupt_row_group,
)
from tillstream.audits.folders import audit_folders, find_leftover_files
from tillstream.audits.scrub import diff_manifests, build_content_manifest
from tillstream.sources import folders, parquet_files
from tillstream.sources.csv_blocks import read_header_record
from tillstream.sources.csv_exports import list_exports, read_exports
from tillstream.sources.dataset import extract_files
from tillstream.sources.folders import list_files, create_roots_df, with_fingerprint
from tillstream.sources.landed import read_landed
from tillstream.sources.parquet_files import inspect_part
from tillstream.storage import SharedPath


@pytest.fixture(scope="module")
def awkward_exports(tmp_path_factory):
    """Write synthetic edge-case exports and fuzzed files of random quotes, commas and line breaks."""
    rng = random.Random(3)
    tokens = (
        b'"',
        b'""',
        b',"',
        b'",',
        b'"\n',
        b",",
        b"\n",
        b"\r\n",
        b"\r",
        b"ab",
        b" ",
    )
    contents = [content for *_, content in EdgeCaseGenerator(seed=3).export_files()]
    contents += [
        CSV_HEADER + b"\n" + b"".join(rng.choices(tokens, k=rng.randrange(40)))
        for _ in range(150)
    ]
    contents.append(
        CSV_HEADER + b'\n1,A,"' + b'looks,like,""a"",record\n' * 40 + b'",1\n2,B'
    )
    return write_files(
        tmp_path_factory.mktemp("exports"),
        {str(i): content for i, content in enumerate(contents)},
    )


@pytest.mark.parametrize("block_bytes", [3, 17, 200, 1_000_000])
def test_parsed_records_are_independent_of_block_size(
    spark, awkward_exports, block_bytes
):
    expected = [
        (
            f"file:{awkward_exports}/{name}",
            record_no,
            record is None,
            *(record or Line()),
        )
        for name, content in read_files_recursively(awkward_exports).items()
        for record_no, record in enumerate(formats.scan(content), 1)
    ]
    assert_same_rows(
        read_exports(list_exports(spark, awkward_exports), block_bytes), expected
    )


def test_large_export_is_distributed_across_tasks(spark, tmp_path):
    write_files(tmp_path, {"large [1].csv": export(*range(3000))})
    records_df = read_exports(
        list_exports(spark, tmp_path / "large [1].csv"), block_bytes=2000
    )
    rows_per_task = dict(
        collect_rows(
            records_df.selectExpr("spark_partition_id() AS task")
            .groupBy("task")
            .count()
        )
    )
    assert sum(rows_per_task.values()) == 3000
    assert max(rows_per_task.values()) < 1800


def test_list_exports_skips_hidden_files(spark, tmp_path):
    write_files(
        tmp_path,
        dict.fromkeys(["a b.csv", "deep/c.csv", ".upload", "_tmp/d.csv"], export(1)),
    )
    paths_df = list_exports(spark, tmp_path).frame.select("path")
    assert_same_rows(
        paths_df, [(f"file:{tmp_path}/a b.csv",), (f"file:{tmp_path}/deep/c.csv",)]
    )
    with pytest.raises(FileNotFoundError):
        list_exports(spark, tmp_path / "missing")


def test_listing_is_complete_when_tree_exceeds_walk_limit(spark, tmp_path):
    contents = {
        f"{a}/{b}/.hidden/file": b"x" * a for a in range(4) for b in range(3)
    } | {"top": b""}
    listing = list_files(
        create_roots_df(spark, [write_files(tmp_path, contents)]), folders_per_walk=2
    )
    expected = [(name, len(content)) for name, content in contents.items()]
    assert_same_rows(listing.files.frame.select("rel_path", "size_bytes"), expected)
    assert (
        listing.files.file_count,
        listing.files.total_bytes,
        listing.files.largest_bytes,
    ) == (13, 18, 3)


def test_fingerprints_cover_every_block_in_order(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(folders, "FINGERPRINT_BLOCK_BYTES", 2)
    write_files(
        tmp_path,
        {
            "a": b"aabbc",
            "copy": b"aabbc",
            "swapped": b"bbaac",
            "other end": b"aabbd",
            "empty": b"",
        },
    )
    files = list_files(create_roots_df(spark, [tmp_path])).files
    fingerprints = dict(
        collect_rows(with_fingerprint(files).select("name", "fingerprint"))
    )
    assert fingerprints["a"] == fingerprints["copy"]
    assert len(set(fingerprints.values())) == 4


def test_audits_report_corrupt_pages_as_unreadable_without_modifying_files(
    spark, tmp_path
):
    valid_bytes = to_parquet_bytes(make_sales(1, 2, 3))
    contents = {
        "part-0": valid_bytes,
        "part-1": corrupt_row_group(valid_bytes),
        "part-2.inprogress": valid_bytes,
    }
    audit = audit_folders(spark, [write_files(tmp_path, contents)])
    assert collect_rows(audit.totals.drop("root")) == [("unreadable", 2, None)]
    assert_same_rows(
        audit.files.select("file_name", "row_count"), [("part-0", 3), ("part-1", None)]
    )
    assert_same_rows(
        find_leftover_files(create_roots_df(spark, [tmp_path])).select("kind"),
        [("unfinished",), ("unreadable",)],
    )
    assert read_files_recursively(tmp_path) == contents


def test_large_file_inspection_is_split_across_tasks(spark, tmp_path, monkeypatch):
    valid_bytes = to_parquet_bytes(make_sales(*range(50)), row_group_size=10)
    corrupt_bytes = corrupt_row_group(valid_bytes, row_group=4)
    assert [
        inspect_part(pa.BufferReader(corrupt_bytes), part, 3)[0] for part in range(3)
    ] == [[10] * 5, None, [10] * 5]
    monkeypatch.setattr(parquet_files, "INSPECTION_BYTES", len(valid_bytes) // 7)
    audit = audit_folders(
        spark, [write_files(tmp_path, {"part-0": valid_bytes, "part-1": corrupt_bytes})]
    )
    assert_same_rows(
        audit.files.select("file_name", "row_count"), [("part-0", 50), ("part-1", None)]
    )


def test_storage_outage_is_not_treated_as_corruption():
    class FailingDataPageStream(io.BytesIO):
        def read(self, size=-1):
            if 0 < self.tell() < 100:
                raise OSError("the storage is unavailable")
            return super().read(size)

    with pytest.raises(OSError, match="unavailable"):
        inspect_part(
            pa.PythonFile(FailingDataPageStream(to_parquet_bytes(make_sales(1))), "r"),
            0,
            1,
        )


def test_manifest_diff_detects_content_changes_and_ignores_equivalent_rewrites(
    spark, tmp_path
):
    def build_manifest(dir_name, contents):
        roots_df = create_roots_df(spark, [write_files(tmp_path / dir_name, contents)])
        return build_content_manifest(roots_df).withColumn("root", lit("lake"))

    original = to_parquet_bytes(make_sales(1, 2))
    reversed_schema = dict(reversed(CURRENT_SINK_SCHEMA.items()))
    rewritten = to_parquet_bytes(
        [line[::-1] for line in make_sales(2, 1)], reversed_schema, compression="zstd"
    )
    old_df = build_manifest(
        "monday",
        dict.fromkeys(
            ["part-same", "part-changed", "part-lost", "part-damaged"], original
        ),
    )
    new_files = {
        "part-same": rewritten,
        "part-changed": to_parquet_bytes(make_sales(1, 3)),
        "part-new": original,
    }
    diff_df = diff_manifests(
        old_df,
        build_manifest(
            "friday", new_files | {"part-damaged": corrupt_row_group(original)}
        ),
    )
    expected = {
        "part-changed": "changed",
        "part-lost": "lost",
        "part-new": "new",
        "part-damaged": "no_longer_readable",
    }
    assert dict(collect_rows(diff_df.select("rel_path", "change"))) == expected


@pytest.mark.parametrize("header", [b'"Invoice"No,StockCode', b'"InvoiceNo,StockCode'])
def test_malformed_header_is_rejected_without_buffering_entire_file(tmp_path, header):
    write_files(tmp_path, {"a.csv": header + b"\n1,A" * 2_000_000})
    tracemalloc.start()
    header_record, (_, peak_bytes) = (
        read_header_record(f"file:{tmp_path}/a.csv"),
        tracemalloc.get_traced_memory(),
    )
    tracemalloc.stop()
    assert header_record is None
    assert peak_bytes < 500_000


def test_long_header_is_not_truncated(tmp_path):
    header = b"a," * 20_000 + b'"b\n' + b'c""' * 30_000 + b'" ,d'
    write_files(tmp_path, {"a.csv": b"\n" * 17_000 + header + b"\n1,A" * 200_000})
    assert read_header_record(f"file:{tmp_path}/a.csv") == header


def test_read_landed_includes_only_finalized_part_files(spark, tmp_path):
    names = [
        "2022-01-01--09/part-0",
        "2022-01-01--10/batch-7/part-1",
        "compacted/part-2",
    ]
    write_files(
        tmp_path,
        {
            name: to_parquet_bytes(make_sales(invoice_no))
            for invoice_no, name in enumerate(names)
        },
    )
    write_files(
        tmp_path / "2022-01-01--09",
        {"part-3.inprogress": b"PAR1", "part-4": b"", "notes": b"text"},
    )
    sources = [
        ("2022-01-01--09", "part-0"),
        ("2022-01-01--10", "batch-7/part-1"),
        ("unknown", "part-2"),
    ]
    assert_same_rows(
        read_landed(spark, tmp_path),
        [(*line, *source) for line, source in zip(make_sales(0, 1, 2), sources)],
    )


def test_extract_files_rejects_path_traversal(spark, tmp_path):
    archive_df = spark.sql("SELECT '../escaped' AS name, X'00' AS file_bytes")
    with pytest.raises(Exception, match="not a plain path"):
        extract_files(archive_df, SharedPath(spark, tmp_path / "unpacked"), "name")
    assert not read_files_recursively(tmp_path)
