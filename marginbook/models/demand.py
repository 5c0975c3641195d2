"""Two-week forecast of daily unit sales per product.

Most products have too few sales to fit individually, so one model is pooled across all of them:

    forecast = weekday factor x (blend of the product's short, medium and long-run daily rates)

The blend weights are fitted by backtesting from earlier forecast origins. Rates are exponentially
weighted sums with a closed-form denominator, so zero-sales days never need to be generated.
"""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    datediff,
    explode,
    expr,
    get,
    lit,
    map_from_entries,
    struct,
    try_divide,
    weekday,
    when,
)

from marginbook.defaults import FORECAST_CUTOFF
from marginbook.functions.dates import explode_date_range
from marginbook.functions.numbers import sum_or_zero, sum_if, sum_columns
from marginbook.models.fitting import (
    linear_combination_sql,
    report_metrics,
    fit_ridge,
    save_parameters,
)
from marginbook.operators.ledger import get_product_lines
from marginbook.schemas import PRODUCT_KEY
from marginbook.session import run_concurrently
from marginbook.sources.feeds import read_table
from marginbook.sources.files import materialize
from marginbook.sources.store import OutputStore

HORIZON_DAYS = 14
HALF_LIVES = {"short_rate": 3, "medium_rate": 10, "long_rate": 30}

# Backtest origins in days before the cutoff: same weekday, with the full horizon observed.
_BACKTEST_OFFSET_DAYS = (14, 21, 28)
_WEEKDAY_HISTORY_DAYS = 56
# With little history, these priors keep the blend weights and weekday factors close to uniform.
_BLEND_PRIOR_STRENGTH = 5.0
_WEEKDAY_PRIOR_UNITS = 20


@dataclass(frozen=True)
class DemandModel:
    """Fitted blend weights per rate and seasonality factors per weekday, starting on Monday."""

    blend: dict[str, float]
    weekday_factors: list[float]


def daily_units(lines: DataFrame) -> DataFrame:
    """Sum units sold per product and day, omitting days without sales."""
    sales = get_product_lines(lines.filter("quantity > 0"), "sale")
    return sales.groupBy(*PRODUCT_KEY, "load_date").agg(
        sum_or_zero("sold_qty").alias("units")
    )


def _weighted_rate_aggregates(origin: Column) -> list[Column]:
    """Build aggregates for exponentially weighted daily rates from first sale through origin."""
    age_days = datediff(origin, "load_date")
    rates = []
    for name, half_life in HALF_LIVES.items():
        decay = 0.5 ** (1 / half_life)
        weighted_units = F.sum(
            when(age_days >= 0, col("units") * F.pow(decay, age_days))
        )
        weighted_days = (1 - F.pow(decay, F.max(age_days) + 1)) / (1 - decay)
        rates.append(try_divide(weighted_units, weighted_days).alias(name))
    return rates


def _fit_blend_weights(history: DataFrame, cutoff: date) -> dict[str, float]:
    origins = array(
        *(lit(cutoff - timedelta(days=offset)) for offset in _BACKTEST_OFFSET_DAYS)
    )
    in_horizon = datediff("load_date", "origin").between(1, HORIZON_DAYS)
    backtests = (
        history.withColumn("origin", explode(origins))
        .groupBy(*PRODUCT_KEY, "origin")
        .agg(
            *_weighted_rate_aggregates(col("origin")),
            sum_if(in_horizon, "units").alias("units_after"),
        )
        .withColumn("outcome", col("units_after") / HORIZON_DAYS)
        .filter("long_rate IS NOT NULL")
        # Count variance grows with the mean; inverse weighting stops best sellers from dominating.
        .withColumn("weight", expr("1 / (long_rate + 0.2)"))
    )
    uniform_prior = dict.fromkeys(HALF_LIVES, 1 / len(HALF_LIVES))
    return fit_ridge(
        backtests, "outcome", "weight", uniform_prior, _BLEND_PRIOR_STRENGTH
    )


def _fit_weekday_factors(history: DataFrame, cutoff: date) -> list[float]:
    """Fit weekday factors against a centred 7-day mean, so trend isn't mistaken for seasonality."""
    recent = history.filter(
        datediff(lit(cutoff), "load_date") < _WEEKDAY_HISTORY_DAYS + 6
    )
    units_by_date = dict(recent.groupBy("load_date").agg(F.sum("units")).collect())
    observed = [_WEEKDAY_PRIOR_UNITS] * 7
    expected = [_WEEKDAY_PRIOR_UNITS] * 7
    for age_days in range(3, _WEEKDAY_HISTORY_DAYS + 3):
        day = cutoff - timedelta(days=age_days)
        week_units = [
            units_by_date.get(day + timedelta(days=offset), 0)
            for offset in range(-3, 4)
        ]
        observed[day.weekday()] += week_units[3]
        expected[day.weekday()] += sum(week_units) / 7
    return [
        observed_units / expected_units
        for observed_units, expected_units in zip(observed, expected)
    ]


def fit_demand(units: DataFrame, cutoff: date) -> DemandModel:
    """Fit the demand model on daily units up to and including the cutoff."""
    history = units.filter(col("load_date") <= lit(cutoff))
    return DemandModel(
        _fit_blend_weights(history, cutoff), _fit_weekday_factors(history, cutoff)
    )


def forecast_demand(model: DemandModel, units: DataFrame, cutoff: date) -> DataFrame:
    """Forecast daily units after the cutoff, alongside actuals and a two-week-lag baseline."""
    near_cutoff = F.abs(datediff("load_date", lit(cutoff))) <= HORIZON_DAYS
    units_by_date = map_from_entries(
        collect_list(when(near_cutoff, struct("load_date", "units")))
    )
    products = units.groupBy(*PRODUCT_KEY).agg(
        *_weighted_rate_aggregates(lit(cutoff)), units_by_date.alias("units_on")
    )
    forecast_dates = explode_date_range(
        *(lit(cutoff + timedelta(days=n)) for n in (1, HORIZON_DAYS))
    )
    weekday_factor = get(lit(model.weekday_factors), weekday("forecast_date"))
    return (
        products.filter("long_rate IS NOT NULL")
        .withColumn("forecast_date", forecast_dates)
        .withColumn("factor", weekday_factor)
        .selectExpr(
            *PRODUCT_KEY,
            "forecast_date",
            "coalesce(units_on[forecast_date], 0) AS actual_units",
            f"coalesce(units_on[forecast_date - {HORIZON_DAYS}], 0) AS baseline_units",
            f"round(greatest({linear_combination_sql(model.blend)}, 0) * factor, 6) AS forecast_units",
        )
    )


def sku_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = FORECAST_CUTOFF,
) -> DataFrame:
    """Forecast each product's daily units for two weeks and evaluate against actuals.

    Writes the tables ``demand_model``, ``demand_forecast`` and ``demand_forecast_errors``.
    """
    output = OutputStore(spark, output_dir)
    units = materialize(daily_units(read_table(spark, data_dir, "ledger_lines")))
    model = fit_demand(units, cutoff)
    model_params = {
        "cutoff": cutoff,
        **model.blend,
        "weekday_factors": model.weekday_factors,
    }
    forecast_table, _ = run_concurrently(
        spark,
        lambda: output.table("demand_forecast").overwrite(
            forecast_demand(model, units, cutoff)
        ),
        lambda: save_parameters(output, "demand_model", [model_params]),
    )
    forecast = forecast_table.read()
    errors = forecast.agg(
        expr("sum(abs(forecast_units - actual_units)) AS forecast_error"),
        expr("sum(abs(baseline_units - actual_units)) AS baseline_error"),
        *sum_columns("forecast_units", "actual_units"),
    )
    report_metrics(output, "demand_forecast_errors", errors)
    return forecast
