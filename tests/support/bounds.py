"""Invariant and error-bound checks for jobs with no single correct output. Each takes a `Dataset` and the output rows."""

import datetime
import math
from collections import Counter

import numpy as np

from tests.support.brute_force import group_by_key
from tests.support.compare import assert_same_rows
from tests.support.formats import DAY_MS, Line, clean, encode, murmur2
from tests.support.shop import START_OF_2022, epoch_ms_to_datetime

START_OF_OCTOBER_2022 = START_OF_2022 + 273 * DAY_MS
START_OF_2023 = START_OF_2022 + 365 * DAY_MS


def table_republish_messages(data, rows):
    lines = [line for line in map(clean, data.landed) if None not in line[:2]]
    assert_same_rows(
        [row[2:] for row in rows], [(line.key, encode(line)) for line in lines]
    )
    assert all(
        len(set(partitions)) == 1
        for partitions in group_by_key((row[2], row[0]) for row in rows).values()
    )
    assert all(
        sorted(offsets) == list(range(len(offsets)))
        for offsets in group_by_key(row[:2] for row in rows).values()
    )


def approx_distinct_by_month(data, rows):
    lines_by_month = group_by_key(
        (row[8][:7], row) for row in data.rows("landed_lines")
    )
    assert_same_rows(
        [row[:2] for row in rows],
        [(month, len(lines)) for month, lines in lines_by_month.items()],
    )
    for month, _, *estimates in rows:
        cumulative_lines = [
            line
            for line_month, lines in lines_by_month.items()
            if line_month <= month
            for line in lines
        ]
        exact_counts = [
            len({x[field] for x in lines} - {None})
            for lines in (lines_by_month[month], cumulative_lines)
            for field in (0, 6)
        ]
        for estimate, exact_count in zip(estimates, exact_counts, strict=True):
            assert abs(estimate - exact_count) <= (
                max(0.05 * exact_count, 2) if exact_count else 0
            )


def approx_delivery_delay_quantiles(data, rows):
    delays_by_month = group_by_key(
        (f"{m.sent_at:%Y-%m}", m.sent_ms - x.invoice_date)
        for m, x in data.topic_lines
        if x.dated
    )
    assert_same_rows(
        [row[:4] for row in rows],
        [(month, len(d), min(d), max(d)) for month, d in delays_by_month.items()],
    )
    for month, count, _, _, *quantiles in rows:
        delays = sorted(delays_by_month[month])
        assert quantiles == sorted(quantiles)
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            min_rank = max(math.floor((probability - 0.005) * count), 1)
            max_rank = min(math.ceil((probability + 0.005) * count + 1), count)
            assert delays[min_rank - 1] <= estimate <= delays[max_rank - 1]


def approx_hot_message_keys(data, rows):
    counts = Counter(
        message.msg_key for message in data.topic if message.msg_key is not None
    )
    total = counts.total()
    reported_keys = {row[0] for row in rows}
    assert len(reported_keys) == len(rows)
    assert reported_keys >= {
        key for key, count in counts.items() if 200 * count >= total
    }
    for key, estimate, reported_total in rows:
        assert reported_total == total
        assert 400 * counts[key] >= total
        assert 400 * abs(estimate - counts[key]) <= total


def approx_landed_invoice_filter(data, rows):
    counts = Counter(
        line.invoice_no for _, line in data.topic_lines if line.invoice_no is not None
    )
    assert_same_rows([row[:2] for row in rows], counts.items())
    landed_invoices = {line.invoice_no for line in data.landed}
    assert all(
        might_contain
        for invoice, _, might_contain in rows
        if invoice in landed_invoices
    )
    false_positive_flags = [
        might_contain
        for invoice, _, might_contain in rows
        if invoice not in landed_invoices
    ]
    assert sum(false_positive_flags) <= 0.01 * len(false_positive_flags) + 5


def related_products_rank(data, rows):
    sales = {
        (line.customer_id, line.stock_code) for line in data.landed if line.is_sale
    }
    edges = {edge for edge in sales if None not in edge}
    if not edges:
        assert not rows
        return
    customer_index, product_index = (
        {node: i for i, node in enumerate(sorted(set(nodes)))} for nodes in zip(*edges)
    )
    adjacency = np.zeros((len(product_index), len(customer_index)))
    for customer, code in edges:
        adjacency[product_index[code], customer_index[customer]] = 1
    degree = adjacency.sum(axis=1)
    transition_matrix = (adjacency / adjacency.sum(axis=0)) @ (adjacency.T / degree)
    scores = np.linalg.solve(
        np.eye(len(product_index)) - 0.85 * transition_matrix,
        0.15 * np.eye(len(product_index))[degree.argmax()],
    )
    assert_same_rows(
        rows, zip(product_index, map(int, degree), map(float, scores)), tolerance=0.001
    )


def _get_customer_sales(data):
    return [
        line
        for line in data.landed
        if line.is_sale and line.dated and line.customer_id is not None
    ]


def customer_segments(data, rows):
    sales_by_customer = group_by_key(
        (line.customer_id, line)
        for line in _get_customer_sales(data)
        if line.invoice_date < START_OF_2023
    )
    expected_rfm = [
        (
            customer,
            START_OF_2023 // DAY_MS
            - max(line.invoice_date for line in lines) // DAY_MS,
            len({line.invoice_no for line in lines} - {None}),
            math.fsum(line.amount for line in lines),
        )
        for customer, lines in sales_by_customer.items()
    ]
    assert_same_rows([row[:4] for row in rows], expected_rfm)
    labels = np.array([row[4] for row in rows])
    assert set(labels) <= set(range(5))
    if len({row[1:4] for row in rows}) >= 100:
        features = np.log1p([row[1:4] for row in rows])
        features = (features - features.mean(axis=0)) / features.std(axis=0)
        assert set(labels) == set(range(5))
        squared_distances = np.array(
            [
                ((features - features[labels == label].mean(axis=0)) ** 2).sum(axis=1)
                for label in range(5)
            ]
        )
        assert (
            squared_distances[labels, np.arange(len(rows))].sum()
            <= (features**2).sum() / 2
        )
        assert (squared_distances.argmin(axis=0) == labels).mean() >= 0.9


def product_recommendations(data, rows):
    sales = [line for line in _get_customer_sales(data) if line.stock_code is not None]
    train_pairs = {
        (line.customer_id, line.stock_code)
        for line in sales
        if line.invoice_date < START_OF_OCTOBER_2022
    }
    holdout_pairs = {
        (line.customer_id, line.stock_code)
        for line in sales
        if line.invoice_date >= START_OF_OCTOBER_2022
    }
    buyer_counts = Counter(code for _, code in train_pairs)
    purchases_by_customer = group_by_key(train_pairs)
    popular_codes = sorted(buyer_counts, key=lambda code: (-buyer_counts[code], code))
    recommendations = group_by_key((row[0], row[1:]) for row in rows)
    baseline_hits = 0
    assert recommendations.keys() <= purchases_by_customer.keys()
    for customer, codes in purchases_by_customer.items():
        baseline_codes = [
            code
            for code in popular_codes[: len(codes) + 10]
            if (customer, code) not in train_pairs
        ][:10]
        baseline_hits += sum(
            (customer, code) in holdout_pairs for code in baseline_codes
        )
        ranked = sorted(recommendations[customer])
        assert [rank for rank, _, _ in ranked] == list(
            range(1, len(baseline_codes) + 1)
        )
        unseen_codes = {
            code
            for _, code, _ in ranked
            if code in buyer_counts and (customer, code) not in train_pairs
        }
        assert len(unseen_codes) == len(baseline_codes)
        scores = [score for _, _, score in ranked]
        assert scores == sorted(filter(math.isfinite, scores), reverse=True)
    if len(purchases_by_customer) >= 100:
        assert (
            sum((row[0], row[2]) in holdout_pairs for row in rows)
            >= 0.8 * baseline_hits
        )


def repeat_purchase_model(data, rows):
    purchase_times = group_by_key(
        (line.customer_id, line.invoice_date) for line in _get_customer_sales(data)
    )
    existing_customers = {
        customer: times
        for customer, times in purchase_times.items()
        if min(times) < START_OF_OCTOBER_2022
    }
    expected_labels = [
        (
            customer,
            any(
                START_OF_OCTOBER_2022 <= ts < START_OF_OCTOBER_2022 + 90 * DAY_MS
                for ts in times
            ),
        )
        for customer, times in existing_customers.items()
    ]
    assert_same_rows([row[:2] for row in rows], expected_labels)
    assert all(0 <= row[2] <= 1 for row in rows)
    positive_scores, negative_scores = (
        np.array([row[2] for row in rows if row[1] is label]) for label in (True, False)
    )
    if len(rows) >= 100 and len(positive_scores) and len(negative_scores):
        assert (
            np.sign(positive_scores[:, None] - negative_scores).mean() + 1
        ) / 2 >= 0.65
        assert abs(
            positive_scores.sum() + negative_scores.sum() - len(positive_scores)
        ) <= 0.15 * len(rows)


def weekly_demand_forecast(data, rows):
    forecast_start_ms = START_OF_OCTOBER_2022 + 2 * DAY_MS
    weekly_units = Counter()
    for line in data.landed:
        if (
            line.is_sale
            and line.dated
            and line.stock_code is not None
            and line.quantity <= 10_000
        ):
            weekly_units[
                line.stock_code, (line.invoice_date - forecast_start_ms) // (7 * DAY_MS)
            ] += line.quantity
    codes = {code for code, week in weekly_units if week < 0}
    week_starts = {
        week: epoch_ms_to_datetime(forecast_start_ms).date()
        + datetime.timedelta(7 * week)
        for week in range(4)
    }
    observed_demand = [
        (code, week_start, weekly_units[code, week])
        for code in codes
        for week, week_start in week_starts.items()
    ]
    assert_same_rows([row[:3] for row in rows], observed_demand)
    assert all(0 <= row[3] < math.inf for row in rows)
    if len(codes) >= 300:
        assert sum(abs(row[2] - row[3]) for row in rows) <= sum(
            abs(row[2] - weekly_units[row[0], -1]) for row in rows
        )
        assert 0.5 <= sum(row[3] for row in rows) / sum(row[2] for row in rows) <= 2


def invoice_line_anomalies(data, rows):
    assert not Counter(repr(row[1:9]) for row in rows) - Counter(
        repr(tuple(line)) for line in data.landed
    )
    flagged_lines = {row[1:9] for row in rows}
    prices_by_product = group_by_key(
        (line.stock_code, line.unit_price)
        for line in data.landed
        if line.is_sale and line.stock_code
    )
    for line in data.landed:
        prices = sorted(prices_by_product[line.stock_code])
        is_price_outlier = (
            line.is_sale
            and len(prices) > 4
            and line.unit_price >= 50 * prices[len(prices) * 3 // 4]
        )
        if (
            is_price_outlier
            and prices[len(prices) * 3 // 4] < 2 * prices[0]
            or (line.unit_price or 0) < 0
        ):
            assert line in flagged_lines
    scores = sorted((row[-1] for row in rows), reverse=True)
    assert all(row[0] == scores.index(row[-1]) + 1 and row[-1] >= 4 for row in rows)


def ingest_backlog_catch_up(data, rows):
    expected = [
        (*message.position, int(isinstance(line, Line)))
        for message, line in data.decoded
    ]
    assert_same_rows([(*row[:2], row[3]) for row in rows], expected)
    batch_sizes = Counter(row[2] for row in rows)
    assert sorted(batch_sizes) == list(range(1, len(batch_sizes) + 1))
    assert max(batch_sizes.values(), default=0) <= math.ceil(len(rows) / 4)
    assert all(
        commits == sorted(commits)
        for commits in group_by_key((row[0], row[2]) for row in sorted(rows)).values()
    )


def topic_reshard(data, rows):
    num_partitions = 2 * len({message.partition_no for message in data.topic})
    target_partitions = [
        (m.partition_no if m.msg_key is None else murmur2(m.msg_key)) % num_partitions
        for m in data.topic
    ]
    assert_same_rows(
        [(*row[:2], *row[4:], row[2]) for row in rows],
        [(*m, partition) for m, partition in zip(data.topic, target_partitions)],
    )
    assert all(
        sorted(offsets) == list(range(len(offsets)))
        for offsets in group_by_key(row[2:4] for row in rows).values()
    )
    source_ordered_rows = sorted(row[:4] for row in rows)
    assert all(
        offsets == sorted(offsets)
        for offsets in group_by_key(
            ((row[0], row[2]), row[3]) for row in source_ordered_rows
        ).values()
    )


def star_schema_load(data, rows):
    expected = [
        (x.invoice_no, *x[3:6], x.stock_code, x.customer_id, x.country)
        for x in data.landed
    ]
    assert_same_rows([(*row[:4], *row[7:]) for row in rows], expected)
    for key_index in (4, 5, 6):
        key_pairs = {(row[key_index], row[key_index + 3]) for row in rows}
        assert (
            len(key_pairs)
            == len({surrogate_key for surrogate_key, _ in key_pairs})
            == len({natural_key for _, natural_key in key_pairs})
        )
        assert all(
            surrogate_key == 0 if natural_key is None else surrogate_key > 0
            for surrogate_key, natural_key in key_pairs
        )
