"""Brute-force reference implementations. Each computes the expected output of the same-named job for a `Dataset`."""

import datetime
import io
import math
import zlib
from collections import Counter, defaultdict
from itertools import combinations

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import formats
from tests.support.formats import (
    DAY_MS,
    HEADER,
    DecodeFailure,
    Line,
    clean,
    decode,
    encode,
    judge,
    trim,
)
from tests.support.shop import (
    CURRENT_SINK_SCHEMA,
    MINUTE_MS,
    LEGACY_SINK_SCHEMA,
    epoch_ms_to_datetime,
    to_tuples,
)

HOUR_MS = 60 * MINUTE_MS


def group_by_key(pairs):
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def csv_publish_messages(data):
    return [
        (file_id, record_no, line.key, encode(line))
        for file_id, record_no, line in data.published
    ]


def csv_to_audited_table(data):
    return [clean(line) for _, _, line in data.published]


def csv_scan_by_header(data):
    for file_id, _, _, content in data.rows("export_files"):
        yield from (
            (file_id, record_no, *record)
            for record_no, record in enumerate(formats.scan(content), 1)
            if record
        )


def publish_run_report(data):
    for file_id, run in data.file_runs.items():
        counts = Counter(status for _, status, _, _ in run)
        run_result = (
            ("aborted", run[-1][0], run[-1][2])
            if counts["faulty"]
            else ("finished", None, None)
        )
        yield file_id, run_result[0], counts["good"], counts["skipped"], counts[
            "good"
        ] // 50_000, *run_result[1:]


def aborted_export_recovery(data):
    for file_id, _, _, content in data.rows("export_files"):
        aborted = False
        for record_no, record in enumerate(formats.scan(content), 1):
            status, _, line = judge(record or Line())
            aborted |= status == "faulty"
            if aborted and status != "skipped":
                yield file_id, record_no, *(
                    ("sent", line.key, encode(line))
                    if status == "good"
                    else ("held", None, None)
                )


def csv_atomic_backfill(data):
    files_by_content = group_by_key(
        (content, (arrival_time, file_id))
        for file_id, _, arrival_time, content in data.rows("export_files")
    )
    deduplicated_ids = {min(duplicates)[1] for duplicates in files_by_content.values()}
    loaded_ids = {
        file_id
        for file_id in deduplicated_ids
        if all(result[1] != "faulty" for result in data.file_runs[file_id])
    }
    return [
        (file_id, *clean(line))
        for file_id, _, line in data.published
        if file_id in loaded_ids
    ]


def stream_csv_folder_publish(data):
    for key, messages in group_by_key(
        (line.key, (file_id, len(encode(line)))) for file_id, _, line in data.published
    ).items():
        yield key, len(messages), len({file_id for file_id, _ in messages}), sum(
            size for _, size in messages
        )


def export_header_report(data):
    files = data.rows("export_files")
    headers = (
        (tuple((formats.parse_csv_records(content) or [None])[0] or ()), arrival_time)
        for _, _, arrival_time, content in files
    )
    for columns, arrival_times in group_by_key(headers).items():
        missing = [name for name in HEADER if name not in columns]
        extra = [name for name in dict.fromkeys(columns) if name not in HEADER]
        yield list(columns), len(arrival_times), min(arrival_times), max(
            arrival_times
        ), missing, extra


def republish_dry_run(data):
    lines = ((row[8][:7], clean(Line(*row[:8]))) for row in data.rows("landed_lines"))
    for month, valid_lines in group_by_key(
        pair for pair in lines if None not in pair[1][:2]
    ).items():
        sizes = [len(encode(line)) for line in valid_lines]
        yield month, len(valid_lines), sum(
            len(line.key.encode()) for line in valid_lines
        ), sum(sizes), max(sizes), 0


def export_rows_validate(data):
    for row_id, *record in data.rows("export_rows"):
        status, error, line = judge(record)
        yield row_id, status, error, line.key, *line


def invoice_date_parse(data):
    for row_id, *record in data.rows("export_rows"):
        text = trim(Line(*record).invoice_date)
        millis, adjusted = formats.date(text)
        if millis is None:
            yield row_id, "invalid" if text else "blank", None, None
        else:
            yield row_id, (
                "adjusted" if adjusted else "exact"
            ), millis, epoch_ms_to_datetime(millis)


def lenient_number_coercion(data):
    for row_id, *record in data.rows("export_rows"):
        trimmed_line = Line(*map(trim, record))
        quantities = (
            formats.parse_integer(trimmed_line.quantity, bits) for bits in (32, 64)
        )
        yield row_id, *quantities, formats.finite_or_none(
            formats.price(trimmed_line.unit_price)
        )


def export_topic_reconcile(data):
    validation_results = (judge(record) for _, *record in data.rows("export_rows"))
    exported = Counter(
        clean(line) for status, _, line in validation_results if status == "good"
    )
    published = Counter(
        clean(line) for _, line in data.trusted if isinstance(line, Line)
    )
    for line in exported.keys() | published.keys():
        if exported[line] != published[line]:
            mismatch_type = (
                "lost"
                if published[line] < exported[line]
                else "duplicated" if exported[line] else "unexpected"
            )
            yield *line, exported[line], published[line], mismatch_type


def topic_to_parquet_ingest(data):
    return [line for _, line in data.topic_lines]


def ingest_restart_after_crash(data):
    return [(*message.position, *line) for message, line in data.topic_lines]


def ingest_savepoint_restore(data):
    return [
        (*line, count) for line, count in Counter(topic_to_parquet_ingest(data)).items()
    ]


def stream_dedup_ingest(data):
    return set(topic_to_parquet_ingest(data))


def format_summary_line(line):
    fields = (
        line.invoice_no,
        line.stock_code,
        line.quantity,
        line.customer_id,
        line.country,
    )
    return "invoice={}, stock={}, qty={}, customer={}, country={}".format(
        *("null" if v is None else v for v in fields)
    )


def topic_debug_lines(data):
    return [
        (*message.position, format_summary_line(line)) for message, line in data.trusted
    ]


def topic_typed_rows(data):
    return [(*message.position, *line) for message, line in data.trusted]


def throttled_passthrough_archive(data):
    return [(*line, "bucket-0") for _, line in data.trusted]


def topic_payload_lengths(data):
    return [
        (*m.position, None if m.msg_value is None else f"len={len(m.msg_value)}")
        for m in data.topic
    ]


def independent_readers(data):
    all_offsets = group_by_key(message.position for message in data.topic)
    decodable_offsets = group_by_key(
        message.position for message, _ in data.topic_lines
    )
    for partition in all_offsets:
        for consumer, offsets in (
            ("parquet_sink", decodable_offsets[partition]),
            ("length_probe", all_offsets[partition]),
        ):
            yield consumer, partition, len(offsets), min(offsets, default=None), max(
                offsets, default=None
            )


def _get_sink_offsets(data, snapshot_types):
    saved_offsets = sorted(data.rows("saved_offsets"), key=lambda row: (row[3], row[0]))
    return {
        partition: offset
        for _, consumer, snapshot_type, _, completed, partition, offset in saved_offsets
        if consumer == "parquet_sink" and snapshot_type in snapshot_types and completed
    }


def resume_from_saved_offsets(data):
    starting_offsets = _get_sink_offsets(data, {"savepoint"})
    return [
        row
        for row in ingest_restart_after_crash(data)
        if row[1] >= starting_offsets.get(row[0], -math.inf)
    ]


def _needs_text_cleaning(line):
    return any(
        isinstance(raw, str) and raw != cleaned
        for raw, cleaned in zip(line, clean(line))
    )


def ingest_progress_metrics(data):
    lines = [line for _, line in data.decoded if isinstance(line, Line)]
    total_bytes = sum(len(message.msg_value or b"") for message in data.topic)
    non_finite_count = sum(
        line.unit_price is not None and not math.isfinite(line.unit_price)
        for line in lines
    )
    return [
        (
            len(data.topic),
            total_bytes,
            len(lines),
            len(data.topic) - len(lines),
            non_finite_count,
            sum(map(_needs_text_cleaning, lines)),
        )
    ]


def dead_letter_quarantine(data):
    return [
        (*m.position, m.msg_key, m.msg_value, *result)
        for m, result in data.decoded
        if isinstance(result, DecodeFailure)
    ]


def dead_letter_replay(data):
    for message, result in data.decoded:
        if isinstance(result, Line) or not message.msg_value:
            continue
        framed = decode(message.msg_value[5:])
        legacy = decode(message.msg_value, formats.TEXT_DATE_FIELD_TYPES)
        if message.msg_value[0] == 0 and isinstance(framed, Line):
            yield *message.position, "framed", *clean(framed)
        elif isinstance(legacy, Line):
            millis, _ = formats.date(trim(legacy.invoice_date))
            if millis is not None or not trim(legacy.invoice_date):
                yield *message.position, "text_date", *clean(
                    legacy._replace(invoice_date=millis)
                )


def strict_reader_stop_points(data):
    results_by_partition = group_by_key(
        (m.partition_no, (m.offset_no, isinstance(result, DecodeFailure)))
        for m, result in data.decoded
    )
    for partition, messages in results_by_partition.items():
        failed_offsets = [offset for offset, failed in messages if failed]
        counts_by_blocked = Counter(
            offset > min(failed_offsets, default=math.inf)
            for offset, failed in messages
            if not failed
        )
        yield partition, min(failed_offsets, default=None), counts_by_blocked[
            False
        ], counts_by_blocked[True], len(failed_offsets)


def producer_conformance_audit(data):
    for message, raw_line in data.decoded:
        if isinstance(raw_line, Line):
            line = clean(raw_line)
            findings = {
                "missing_required": line.invoice_no is None or line.stock_code is None,
                "unclean_text": _needs_text_cleaning(raw_line),
                "wrong_key": message.msg_key != (line.key and line.key.encode()),
                "not_canonical": encode(raw_line) != message.msg_value,
            }
            yield from (
                (*message.position, finding)
                for finding, applies in findings.items()
                if applies
            )


def topic_table_gap_fill(data):
    committed_offsets = _get_sink_offsets(data, {"savepoint", "checkpoint"})
    unmatched_counts = Counter(data.landed)
    for message, line in data.topic_lines:
        if message.offset_no < committed_offsets.get(message.partition_no, -math.inf):
            unmatched_counts[line] -= 1
            if unmatched_counts[line] < 0:
                yield *message.position, *line


def invoice_line_upsert(data):
    def get_sort_key(value):
        return (
            (0,)
            if value is None
            else (2,) if isinstance(value, float) and math.isnan(value) else (1, value)
        )

    landed_rows = sorted(
        data.rows("landed_lines"),
        key=lambda row: [get_sort_key(value) for value in (*row[8:], *row[2:8])],
    )
    target = {row[:2]: row[:8] for row in landed_rows}
    changes = {
        line[:2]: line
        for _, line in sorted(data.topic_lines, key=lambda pair: pair[0].send_order)
    }
    for key, line in (target | changes).items():
        if None not in key:
            yield *line, (
                "kept"
                if key not in changes
                else "updated" if key in target else "inserted"
            )


def _read_data_files(data):
    for file_id, root, path, _, content in data.rows("sink_files"):
        name = path.rpartition("/")[2]
        if name.startswith("part-") and ".inprogress" not in name and content:
            try:
                yield file_id, root, path, pq.ParquetFile(io.BytesIO(content)).read()
            except (pa.ArrowException, OSError):
                yield file_id, root, path, None


def _classify_schema(table):
    if table is None:
        return "unreadable"
    schema = dict(zip(table.column_names, table.schema.types))
    return (
        "current"
        if schema == CURRENT_SINK_SCHEMA
        else "older" if schema == LEGACY_SINK_SCHEMA else "other"
    )


def parquet_content_scrub(data):
    for _, root, path, table in _read_data_files(data):
        status = _classify_schema(table)
        checksum = (
            sum(zlib.crc32(encode(row)) for row in to_tuples(table))
            if status in ("current", "older")
            else None
        )
        yield root, path, status, None if table is None else len(table), checksum


def parquet_folder_audit(data):
    roots = dict(data.rows("sink_roots"))
    for _, root, path, table in _read_data_files(data):
        if root in roots:
            yield root, path, path.rpartition("/")[2], (
                None if table is None else len(table)
            )


def parquet_folder_totals(data):
    row_counts = group_by_key(
        (root, row_count) for root, _, _, row_count in parquet_folder_audit(data)
    )
    existing_roots = {row[1] for row in data.rows("sink_files")}
    for root, label in data.rows("sink_roots"):
        error_conditions = {
            "not_found": root not in existing_roots,
            "no_data_files": not row_counts[root],
            "unreadable": None in row_counts[root],
        }
        status = next(
            (name for name, applies in error_conditions.items() if applies), "ok"
        )
        yield root, label, status, len(row_counts[root]), (
            sum(row_counts[root]) if status == "ok" else None
        )


def sink_leftover_files(data):
    tables = {file_id: table for file_id, _, _, table in _read_data_files(data)}
    seen = set()
    for file_id, root, path, _, content in sorted(
        data.rows("sink_files"), key=lambda row: row[2]
    ):
        name = path.rpartition("/")[2]
        categories = {
            "unfinished": ".inprogress" in name,
            "foreign": not name.startswith("part-"),
            "zero_bytes": not content,
            "unreadable": tables.get(file_id) is None,
            "zero_rows": not tables.get(file_id),
            "copy": (root, content) in seen,
        }
        if any(categories.values()):
            yield root, path, next(
                category for category, applies in categories.items() if applies
            ), len(content)
        else:
            seen.add((root, content))


def mixed_layout_migration(data):
    for file_id, _, _, table in _read_data_files(data):
        schema_version = _classify_schema(table)
        for line in map(
            Line._make,
            to_tuples(table) if schema_version in ("current", "older") else [],
        ):
            if schema_version == "current":
                yield file_id, "current", *clean(line), False
            else:
                millis, _ = formats.date(trim(line.invoice_date))
                is_invalid_date = millis is None and bool(trim(line.invoice_date))
                yield file_id, "older", *clean(
                    line._replace(invoice_date=millis)
                ), is_invalid_date


def small_file_compaction(data):
    current_schema_tables = (
        (root, table)
        for _, root, _, table in _read_data_files(data)
        if _classify_schema(table) == "current"
    )
    for root, tables in group_by_key(current_schema_tables).items():
        lines = [Line(*row) for table in tables for row in to_tuples(table)]
        invoices = {line.invoice_no for line in lines} - {None}
        units = sum(line.quantity or 0 for line in lines)
        yield root, len(tables), min(len(lines), 1), len(lines), units, len(invoices)


def stream_hourly_revenue(data):
    sales = (line for _, line in data.topic_lines if line.is_sale and line.dated)
    for (hour, country), lines in group_by_key(
        ((line.invoice_date // HOUR_MS, line.country), line) for line in sales
    ).items():
        yield epoch_ms_to_datetime(hour * HOUR_MS), country, len(lines), sum(
            x.quantity for x in lines
        ), sum(x.amount for x in lines)


def stream_sliding_product_demand(data):
    sales = (
        line
        for _, line in data.topic_lines
        if line.is_sale and line.dated and line.stock_code is not None
    )
    windows = group_by_key(
        ((x.invoice_date // DAY_MS - day_offset, x.stock_code), x.quantity)
        for x in sales
        for day_offset in range(7)
    )
    for (start_day, code), quantities in windows.items():
        yield datetime.date(1970, 1, 1) + datetime.timedelta(start_day), code, sum(
            quantities
        ), len(quantities)


def stream_customer_sessions(data):
    valid_lines = (
        line
        for _, line in data.topic_lines
        if line.dated and line.customer_id is not None
    )
    for customer, lines in group_by_key(
        (line.customer_id, line) for line in valid_lines
    ).items():
        sessions = []
        for line in sorted(lines, key=lambda line: line.invoice_date):
            if (
                not sessions
                or line.invoice_date - sessions[-1][-1].invoice_date > 30 * MINUTE_MS
            ):
                sessions.append([])
            sessions[-1].append(line)
        for session in sessions:
            invoices = {line.invoice_no for line in session} - {None}
            start = epoch_ms_to_datetime(session[0].invoice_date)
            end = epoch_ms_to_datetime(session[-1].invoice_date)
            yield customer, start, end, len(session), len(invoices)


def stream_customer_totals_upsert(data):
    for customer, events in group_by_key(
        (line.customer_id, (message, line)) for message, line in data.topic_lines
    ).items():
        if customer is not None:
            latest_message, latest_line = max(
                events, key=lambda pair: pair[0].send_order
            )
            sales = math.fsum(line.amount for _, line in events if line.is_sale)
            returns = math.fsum(line.amount for _, line in events if line.is_return)
            yield customer, len(
                events
            ), sales, returns, latest_line.invoice_no, latest_line.country, latest_message.sent_at


def stream_bad_rate_alerts(data):
    decode_results = (
        (m.sent_ms // HOUR_MS, isinstance(result, DecodeFailure))
        for m, result in data.decoded
        if m.msg_value is not None
    )
    for hour, error_flags in group_by_key(decode_results).items():
        yield epoch_ms_to_datetime(hour * HOUR_MS), len(error_flags), sum(
            error_flags
        ), sum(error_flags) / len(error_flags), len(error_flags) >= 10 and 10 * sum(
            error_flags
        ) > len(
            error_flags
        )


def stream_late_arrivals(data):
    max_event_times = defaultdict(int)
    for message, line in data.topic_lines:
        if line.invoice_date is not None and 0 <= line.invoice_date <= message.sent_ms:
            max_event_time = max_event_times[message.partition_no]
            if max_event_time - line.invoice_date > DAY_MS:
                yield *message.position, line.invoice_no, line.invoice_date, max_event_time, max_event_time - line.invoice_date
            max_event_times[message.partition_no] = max(
                max_event_time, line.invoice_date
            )


def stream_price_check(data):
    prices_by_product = group_by_key(
        (line.stock_code, line.unit_price) for line in data.landed if line.is_sale
    )
    medians = {
        code: sorted(prices)[math.ceil(len(prices) / 2) - 1]
        for code, prices in prices_by_product.items()
    }
    for message, line in data.topic_lines:
        if line.is_sale and line.stock_code is not None:
            median_price = medians.get(line.stock_code)
            price = line.unit_price
            if (
                median_price is None
                or not median_price / 4 <= price <= median_price * 4
            ):
                finding = (
                    "unknown_product"
                    if median_price is None
                    else "too_high" if price > median_price else "too_low"
                )
                yield *message.position, line.stock_code, price, median_price, finding


def stream_returns_join(data):
    valid_events = [
        (m, x)
        for m, x in data.topic_lines
        if x.dated and None not in (x.customer_id, x.stock_code)
    ]
    sales = group_by_key(
        ((line.customer_id, line.stock_code), line)
        for _, line in valid_events
        if line.is_sale
    )
    for message, line in valid_events:
        if line.is_return:
            join_key = line.customer_id, line.stock_code
            purchased_units = sum(
                x.quantity
                for x in sales[join_key]
                if 0 <= line.invoice_date - x.invoice_date <= 720 * HOUR_MS
            )
            yield *message.position, *join_key, -line.quantity, purchased_units, purchased_units >= -line.quantity


def _build_baskets(data):
    sales = (
        line
        for line in data.landed
        if line.is_sale and None not in (line.invoice_no, line.stock_code)
    )
    return [
        sorted(set(codes))
        for codes in group_by_key(
            (line.invoice_no, line.stock_code) for line in sales
        ).values()
    ]


def basket_pair_rules(data):
    baskets = _build_baskets(data)
    support = Counter(code for basket in baskets for code in basket)
    for (a, b), pair_count in Counter(
        pair for basket in baskets for pair in combinations(basket, 2)
    ).items():
        if pair_count >= 5:
            yield a, b, pair_count, pair_count / support[a], pair_count / support[
                b
            ], pair_count * len(baskets) / (support[a] * support[b])


def frequent_product_sets(data):
    baskets = _build_baskets(data)
    basket_ids_by_product = group_by_key(
        (code, basket_id) for basket_id, basket in enumerate(baskets) for code in basket
    )

    def mine_itemsets(prefix, candidates):
        candidates = [
            (code, basket_ids)
            for code, basket_ids in candidates
            if len(basket_ids) >= 10 and 200 * len(basket_ids) >= len(baskets)
        ]
        for i, (code, basket_ids) in enumerate(candidates):
            if prefix:
                yield [*prefix, code], len(prefix) + 1, len(basket_ids), len(
                    basket_ids
                ) / len(baskets)
            yield from mine_itemsets(
                [*prefix, code],
                [
                    (other_code, basket_ids & other_ids)
                    for other_code, other_ids in candidates[i + 1 :]
                ],
            )

    return mine_itemsets(
        [],
        [
            (code, set(basket_ids))
            for code, basket_ids in sorted(basket_ids_by_product.items())
        ],
    )


def product_alias_groups(data):
    sales = [
        line for line in data.landed if line.is_sale and line.stock_code is not None
    ]
    components = {line.stock_code: {line.stock_code} for line in sales}
    for codes in group_by_key(
        (x.description, x.stock_code) for x in sales if x.description is not None
    ).values():
        merged = set().union(*(components[code] for code in set(codes)))
        components.update(dict.fromkeys(merged, merged))
    return [
        (code, min(component), len(component)) for code, component in components.items()
    ]
