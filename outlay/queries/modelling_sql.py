"""DuckDB reference SQL for the ``modelling`` queries that have closed-form results."""

from outlay.queries.reporting_sql import TYPE_MONTHS


def _with_forecasts(months_held_out: int) -> str:
    return f"""
WITH spent AS (
    SELECT expense_type, year * 12 + month - 1 AS step, monthly_spend FROM {TYPE_MONTHS}),
span AS (SELECT min(step) AS start, max(step) - {months_held_out} AS stop FROM spent),
history AS (
    SELECT expense_type, unnest((SELECT generate_series(start, stop) FROM span)) AS step
    FROM (SELECT DISTINCT expense_type FROM spent WHERE step <= (SELECT stop FROM span))),
lines AS (
    SELECT expense_type, max(step) AS latest, avg(step) AS middle,
        avg(coalesce(monthly_spend, 0)) AS level,
        if(count(*) = 1, 0, regr_slope(coalesce(monthly_spend, 0), step)) AS slope
    FROM history LEFT JOIN spent USING (expense_type, step) GROUP BY expense_type),
forecasts AS (
    SELECT *, level + slope * (step - middle) AS forecast
    FROM (SELECT *, latest + unnest([1, 2, 3]) AS step FROM lines))"""


SPEND_FORECAST = f"""{_with_forecasts(months_held_out=0)}
SELECT expense_type, (step // 12)::INT AS year, (step % 12 + 1)::INT AS month,
    forecast AS forecast_spend, slope AS monthly_trend
FROM forecasts"""

SPEND_FORECAST_BACKTEST = f"""{_with_forecasts(months_held_out=3)}
SELECT expense_type, sum(actual) AS actual_spend, sum(forecast) AS forecast_spend,
    avg(abs(forecast - actual)) AS trend_error, avg(abs(level - actual)) AS flat_error
FROM (
    SELECT *, coalesce(monthly_spend, 0) AS actual
    FROM forecasts LEFT JOIN spent USING (expense_type, step))
GROUP BY expense_type"""
