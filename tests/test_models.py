"""Tests that models avoid leakage past the cutoff, detect injected patterns, and work after a save and load."""

import datetime

import pytest
from pyspark.ml import PipelineModel

from tests.support.compare import assert_same_rows, collect_rows
from tests.support.formats import DAY_MS, Line
from tests.support.samples import frame, sale
from tests.support.shop import START_OF_2022
from tillstream.analytics.customers import REPORT_DAY, compute_rfm_metrics
from tillstream.functions.dates import midnight_ms
from tillstream.models.anomalies import AnomalyBaseline, rank_anomalies
from tillstream.models.demand import forecast_demand
from tillstream.models.recommendations import Recommender, backtest
from tillstream.models.repeat_purchase import (
    buying_days,
    train_repeat_purchase_model,
    predict_repeat_purchase,
)
from tillstream.models.segments import assign_segments, fit_segments
from tillstream.schema import LINE_SCHEMA
from tillstream.sources.dataset import load

CUTOFF = datetime.date(2022, 10, 3)


@pytest.fixture
def with_and_without_future(spark, sample_shop):
    lines = load(spark, sample_shop.folder, "landed_lines")
    return lines, lines.where(f"invoice_date < {midnight_ms(CUTOFF)}")


def test_forecast_ignores_data_after_cutoff(with_and_without_future):
    full_df, pre_cutoff_df = (
        forecast_demand(lines, CUTOFF)[0].drop("actual_units")
        for lines in with_and_without_future
    )
    assert_same_rows(full_df, collect_rows(pre_cutoff_df), tolerance=1e-9)


def test_constant_demand_has_zero_forecast_error(spark):
    weekly_sales = [
        sale(week)._replace(invoice_date=START_OF_2022 + week * 7 * DAY_MS, quantity=6)
        for week in range(20, 50)
    ]
    forecast, report = forecast_demand(frame(spark, weekly_sales, LINE_SCHEMA), CUTOFF)
    assert_same_rows(
        forecast.select("actual_units", "forecast_units"),
        [(6, 6.0)] * 4,
        tolerance=1e-9,
    )
    assert report["error"] == pytest.approx(0, abs=1e-6)


def test_forecast_includes_sales_older_than_one_year(spark):
    old_sale = sale(1)._replace(
        stock_code="OLD",
        quantity=900,
        invoice_date=midnight_ms(CUTOFF) - 53 * 7 * DAY_MS,
    )
    forecast, _ = forecast_demand(
        frame(spark, [old_sale, sale(2)], LINE_SCHEMA), CUTOFF
    )
    assert forecast.where("stock_code = 'OLD' AND forecast_units > 0").count() == 4


def test_repeat_purchase_probabilities_ignore_data_after_cutoff(
    with_and_without_future,
):
    full_df, pre_cutoff_df = (
        predict_repeat_purchase(
            train_repeat_purchase_model(history, CUTOFF), history, CUTOFF
        ).drop("bought_again")
        for history in map(buying_days, with_and_without_future)
    )
    assert_same_rows(full_df, collect_rows(pre_cutoff_df), tolerance=1e-9)


def test_recommendations_use_customer_purchases_before_cutoff(spark, tmp_path):
    def make_basket(customer_id, *stock_codes, timestamp_ms=START_OF_2022):
        return [
            sale(f"{customer_id}{timestamp_ms}")._replace(
                stock_code=code, customer_id=customer_id, invoice_date=timestamp_ms
            )
            for code in stock_codes
        ]

    lines = [line for i in range(12) for line in make_basket(f"tea{i}", "POT", "LID")]
    lines += [line for i in range(15) for line in make_basket(f"other{i}", "POPULAR")]
    lines += make_basket("new", "POT") + make_basket(
        "new", "LID", "UNSEEN", timestamp_ms=midnight_ms(CUTOFF)
    )
    recommendations, metrics = backtest(
        frame(spark, lines, LINE_SCHEMA), CUTOFF, tmp_path / "model", offers=1
    )
    assert collect_rows(
        recommendations.where("customer_id = 'new'").select("stock_code")
    ) == [("LID",)]
    assert metrics == {"hits": 1, "baseline_hits": 0}

    unseen_customer_df = spark.sql(
        "SELECT 'stranger' AS customer_id, 'LID' AS stock_code"
    )
    ranked_df = (
        Recommender.load(spark, tmp_path / "model")
        .recommend(unseen_customer_df)
        .select("product_rank", "stock_code")
    )
    assert_same_rows(ranked_df, [(1, "POT"), (2, "POPULAR")])


def test_reloaded_model_assigns_same_segments(spark, sample_shop, tmp_path):
    customers = compute_rfm_metrics(
        load(spark, sample_shop.folder, "landed_lines"), REPORT_DAY
    )
    model = fit_segments(customers)
    model.save(str(tmp_path / "model"))
    loaded_model = PipelineModel.load(str(tmp_path / "model"))
    assert_same_rows(
        assign_segments(loaded_model, customers),
        collect_rows(assign_segments(model, customers)),
    )


@pytest.mark.parametrize("quantities", [(1,), (1, 1, 50)])
def test_fewer_distinct_customers_than_segments_get_one_segment_each(spark, quantities):
    lines = [
        sale(1)._replace(customer_id=str(i), quantity=units)
        for i, units in enumerate(quantities)
    ]
    customers = compute_rfm_metrics(frame(spark, lines, LINE_SCHEMA), REPORT_DAY)
    assignments = set(
        collect_rows(
            assign_segments(fit_segments(customers), customers).select(
                "monetary", "segment"
            )
        )
    )
    assert (
        len(assignments)
        == len({segment for _, segment in assignments})
        == len(set(quantities))
    )


def test_ranks_injected_anomalies_but_not_regular_wholesale_orders(spark, tmp_path):
    normal_lines = [
        sale(i)._replace(customer_id=str(i % 9), quantity=1 + i % 3) for i in range(90)
    ]
    wholesale_lines = [
        sale("bulk")._replace(customer_id="wholesaler", quantity=400)
    ] * 6
    anomalous_lines = [
        sale("price")._replace(unit_price=150.0),
        sale("quantity")._replace(quantity=4000),
        sale("return")._replace(quantity=-400),
    ]
    AnomalyBaseline.learn(
        frame(spark, normal_lines + wholesale_lines, LINE_SCHEMA)
    ).save(tmp_path)
    scored_df = AnomalyBaseline.load(spark, tmp_path).score(
        frame(spark, normal_lines + wholesale_lines + anomalous_lines, LINE_SCHEMA)
    )
    expected = [
        (1, "price", "price"),
        (2, "quantity", "quantity"),
        (3, "return", "return"),
    ]
    assert_same_rows(
        rank_anomalies(scored_df).select("review_rank", "invoice_no", "anomaly"),
        expected,
    )


def test_scores_rare_products_non_positive_prices_and_unmatched_returns(spark):
    normal_lines = [
        sale(i)._replace(customer_id=str(i % 9), quantity=50) for i in range(90)
    ]
    normal_lines += [
        sale("rare")._replace(stock_code="RARE"),
        sale("covered")._replace(quantity=-400),
        Line(),
    ]
    anomalies = {
        "price": [
            sale("second of two")._replace(stock_code="RARE", unit_price=150.0),
            sale("only one")._replace(stock_code="SINGLE", unit_price=9000.0),
            sale("negative")._replace(unit_price=-1.5),
            sale("free")._replace(unit_price=0.0, stock_code=None),
        ],
        "return": [sale("never bought")._replace(customer_id="stranger", quantity=-1)],
    }
    lines = frame(
        spark, [*normal_lines, *anomalies["price"], *anomalies["return"]], LINE_SCHEMA
    )
    scored_df = AnomalyBaseline.learn(lines).score(lines)
    assert scored_df.where("score >= 0").count() == lines.count()
    expected = [
        (line.invoice_no, anomaly_type)
        for anomaly_type, anomalous_lines in anomalies.items()
        for line in anomalous_lines
    ]
    assert_same_rows(
        rank_anomalies(scored_df).select("invoice_no", "anomaly"), expected
    )
