"""Forecast daily revenue a few weeks ahead as a recent level multiplied by day-of-week seasonality."""

from datetime import date, timedelta

from pyspark.sql import DataFrame

from funnelmart.functions.literals import literal
from funnelmart.functions.numbers import percent, ratio
from funnelmart.operators.frames import aggregate, derive, project, union_all


def forecast_revenue(
    lines: DataFrame,
    start: date,
    days: int = 28,
    level_half_life: int = 28,
    seasonal_half_life: int = 182,
) -> DataFrame:
    """Return one row per day from ``start``, with the ``forecast`` and the ``actual`` revenue from ``lines``.

    The model is fitted only on days before ``start``, with exponentially decaying weights (half-lives in days). Days
    with no lines are excluded as missing data, since gaps in the invoice store do not imply the business was closed.
    """
    sales = project(
        lines.filter(f"invoice_date < {literal(start + timedelta(days))}"),
        "revenue",
        day="invoice_date",
    )
    horizon = project(
        lines.sparkSession.range(days, numPartitions=1),
        day=f"date_add({literal(start)}, int(id))",
    )
    # The unpartitioned windows below are safe: this aggregation leaves one row per calendar day.
    series = derive(
        aggregate(union_all(sales, horizon), ["day"], revenue="sum(revenue)"),
        past=f"IF(day < {literal(start)}, double(revenue), NULL)",
    )
    series = derive(
        series,
        age="datediff(max(IF(past IS NULL, NULL, day)) OVER (), IF(past IS NULL, NULL, day))",
    )

    def weighted_sum(value: str, half_life: int, window: str = "") -> str:
        return f"sum({value} * pow(0.5, age / {half_life})) OVER ({window})"

    def weighted_mean(window: str) -> str:
        return ratio(
            weighted_sum("past", seasonal_half_life, window),
            weighted_sum("1", seasonal_half_life, window),
        )

    seasonal = derive(
        series,
        usual=f"coalesce({weighted_mean('PARTITION BY weekday(day)')}, {weighted_mean('')})",
    )
    fitted = derive(
        seasonal,
        level=ratio(
            weighted_sum("past", level_half_life),
            weighted_sum("usual", level_half_life),
        ),
    )
    return project(
        fitted.filter(f"day >= {literal(start)}"),
        "day",
        actual="coalesce(revenue, 0L)",
        forecast="greatest(usual * level, 0D)",
    )


def compute_forecast_error(forecast: DataFrame) -> DataFrame:
    """Return one row with total absolute error (WAPE) and signed error (bias) as percentages of actual revenue."""
    return aggregate(
        forecast,
        days="count(*)",
        error_pct=percent("sum(abs(forecast - actual))", "sum(actual)"),
        bias_pct=percent("sum(forecast - actual)", "sum(actual)"),
    )
