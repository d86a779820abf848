"""Forecast weekly demand per product as an exponentially weighted mean of earlier weeks."""

import datetime
import logging
from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, expr

from tillstream.analytics.products import filter_product_sales
from tillstream.functions.dates import to_epoch_day
from tillstream.functions.lines import INVOICE_DAY, IS_DATED
from tillstream.plans.scratch import checkpoint_with_metrics, new_run_folder
from tillstream.sources.dataset import load

TEST_CUTOFF = datetime.date(2022, 10, 3)
HORIZON_WEEKS = 4

# Line quantities above this limit are treated as data entry errors.
MAX_QUANTITY = 10_000

# Candidate half-lives, in weeks, evaluated in the backtest.
HALF_LIVES = (16, 8, 4, 2, 1)

log = logging.getLogger(__name__)


def _aggregate_weekly_units(lines: DataFrame, start_date: datetime.date) -> DataFrame:
    """Sum units per product and week through the forecast horizon. Week 0 begins on `start_date`."""
    return (
        filter_product_sales(lines)
        .where(f"{IS_DATED} AND quantity <= {MAX_QUANTITY}")
        .withColumn(
            "week", expr(f"floor(({INVOICE_DAY} - {to_epoch_day(start_date)}) / 7)")
        )
        .where(f"week < {HORIZON_WEEKS}")
        .groupBy("stock_code", "week")
        .agg(F.sum("quantity").alias("units"))
    )


def _sum_units_in_week(week: int) -> Column:
    return expr(f"sum(if(week = {week}, units, 0))")


def _estimate_level(
    origin: int, half_life: int, trading_weeks: Collection[int]
) -> Column:
    """Return a product's exponentially weighted mean over the shop's trading weeks before `origin`."""
    weeks = sorted(week for week in trading_weeks if week < origin) or [origin]
    total_weight = sum(0.5 ** ((weeks[-1] - week) / half_life) for week in weeks)
    weight_sql = f"if(week < {origin}, pow(0.5, ({weeks[-1]} - week) / {half_life}), 0)"
    return expr(f"sum(units * {weight_sql})") / total_weight


def _build_horizon_forecasts(
    weekly_units: DataFrame, origin: int, forecasts: Mapping[str, Column]
) -> DataFrame:
    """Return `actual_units` and the forecasts per horizon week for each product sold before week `origin`."""
    actuals = array(
        *(_sum_units_in_week(origin + step) for step in range(HORIZON_WEEKS))
    )
    forecast_cols = [forecast.alias(name) for name, forecast in forecasts.items()]
    return (
        weekly_units.groupBy("stock_code")
        .agg(
            F.min("week").alias("first_week"), actuals.alias("actuals"), *forecast_cols
        )
        .where(f"first_week < {origin}")
        .selectExpr(
            "stock_code", "posexplode(actuals) AS (ahead, actual_units)", *forecasts
        )
    )


def _absolute_error_sql(forecast: str) -> str:
    return f"coalesce(sum(abs(actual_units - {forecast})), 0)"


def _select_best_half_life(
    weekly_units: DataFrame, trading_weeks: Collection[int]
) -> int:
    """Return the half-life with the lowest backtest error on the weeks just before week 0."""
    origin = -HORIZON_WEEKS
    candidates = {
        f"level_{half_life}": _estimate_level(origin, half_life, trading_weeks)
        for half_life in HALF_LIVES
    }
    errors = dict(
        zip(
            HALF_LIVES,
            _build_horizon_forecasts(weekly_units, origin, candidates)
            .selectExpr(*map(_absolute_error_sql, candidates))
            .first(),
        )
    )
    return min(HALF_LIVES, key=lambda half_life: round(errors[half_life], 3))


def forecast_demand(
    lines: DataFrame, start_date: datetime.date
) -> tuple[DataFrame, dict[str, float]]:
    """Return forecast and actual units for the four weeks from `start_date`, for each product sold before it.

    Also returns metrics: the `half_life` selected by the backtest, the total absolute `error`, and the
    `baseline_error` of a naive forecast that repeats the last week.
    """
    weekly_units, weekly_metrics = checkpoint_with_metrics(
        _aggregate_weekly_units(lines, start_date), weeks="collect_set(week)"
    )
    trading_weeks = set(weekly_metrics["weeks"])
    half_life = _select_best_half_life(weekly_units, trading_weeks)
    forecast, errors = checkpoint_with_metrics(
        _build_horizon_forecasts(
            weekly_units,
            0,
            {
                "forecast_units": _estimate_level(0, half_life, trading_weeks),
                "last_week": _sum_units_in_week(-1),
            },
        ),
        error=_absolute_error_sql("forecast_units"),
        baseline_error=_absolute_error_sql("last_week"),
    )
    week_start_sql = f"date_add(DATE '{start_date}', 7 * ahead) AS week_start"
    metrics = {"half_life": half_life, **errors}
    return (
        forecast.selectExpr(
            "stock_code", week_start_sql, "actual_units", "forecast_units"
        ),
        metrics,
    )


def weekly_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual units for the four weeks from 3 October 2022, and save the error metrics."""
    run_dir = new_run_folder(spark, "forecast")
    forecast, metrics = forecast_demand(
        load(spark, data_dir, "landed_lines"), TEST_CUTOFF
    )
    (run_dir / "quality.json").write_json(metrics)
    log.info("demand forecast in %s: %s", run_dir, metrics)
    return forecast
