"""DuckDB reference queries for the rate-based forecasts and their backtests."""

from supplycast.plans.tables_sql import (
    CUTOFF,
    FEED_RECEIPTS,
    RECEIPTS,
    SPAN_DAYS,
    TASKS,
    loss,
    elapsed_days_sql,
    with_actual_sql,
)

_NOVEMBER_END = "TIMESTAMP '2024-11-30'"
_DECEMBER_ACTUALS = f"""
    SELECT rm_id, sum(kg) AS actual_weight FROM ({RECEIPTS})
    WHERE day BETWEEN DATE '2024-12-01' AND DATE '2024-12-31' GROUP BY rm_id"""


def _run_rate_columns_sql(cutoff: str) -> str:
    return f"""
        coalesce(sum(kg) FILTER (t > {cutoff} - INTERVAL 90 DAY) / 90, sum(kg) / ({SPAN_DAYS} + 1)) AS rate,
        CASE WHEN max(t) > {cutoff} - INTERVAL 30 DAY THEN 1 ELSE 0.5 END AS damping"""


def _run_rates_sql(cutoff: str) -> str:
    return f"SELECT rm_id, {_run_rate_columns_sql(cutoff)} FROM ({RECEIPTS}) WHERE t <= {cutoff} GROUP BY rm_id"


def _quantile_rates_sql(cutoff: str) -> str:
    def delivery_stats_sql(start: str) -> str:
        return f"""
            SELECT rm_id, quantile_cont(total, 0.2) AS p20, count(*) AS n_days, sum(total) AS total,
                   {elapsed_days_sql('min(opened)', 'max(closed)')} AS span
            FROM (SELECT rm_id, sum(kg) AS total, min(t) AS opened, max(t) AS closed FROM ({RECEIPTS})
                  WHERE t > {start} AND t <= {cutoff} GROUP BY rm_id, day)
            GROUP BY rm_id"""

    return f"""
        SELECT rm_id,
               CASE WHEN recent.p20 > 0 THEN recent.p20 * recent.n_days / 90
                    WHEN ever.p20 > 0 THEN ever.p20 * ever.n_days / (ever.span + 1) ELSE 0 END AS rate,
               CASE WHEN coalesce(recent.total, 0) = 0 THEN 0.3 ELSE 1 END AS damping
        FROM ({delivery_stats_sql("TIMESTAMP '-infinity'")}) ever
        LEFT JOIN ({delivery_stats_sql(f'{cutoff} - INTERVAL 90 DAY')}) recent USING (rm_id)"""


RUN_RATE_FORECAST = f"""
    SELECT id, rm_id, horizon_days, greatest(coalesce(rate * horizon_days * 0.65 * damping, 0), 0) AS predicted_weight
    FROM ({TASKS}) LEFT JOIN ({_run_rates_sql(CUTOFF)}) USING (rm_id)"""

QUANTILE_RATE_FORECAST = f"""
    SELECT id, rm_id, horizon_days, greatest(coalesce(rate * horizon_days * 0.8 * damping, 0), 0) AS predicted_weight
    FROM ({TASKS}) LEFT JOIN ({_quantile_rates_sql(CUTOFF)}) USING (rm_id)"""

DELIVERY_DAY_QUANTILES = f"""
    WITH history AS (FROM ({RECEIPTS}) WHERE t <= {CUTOFF}),
    days AS (SELECT rm_id, day, sum(kg) AS kg FROM history GROUP BY ALL),
    recent AS (SELECT rm_id, day, sum(kg) AS late FROM history WHERE t > {CUTOFF} - INTERVAL 90 DAY GROUP BY ALL),
    spans AS (SELECT rm_id, {SPAN_DAYS} AS span FROM history GROUP BY rm_id)
    SELECT rm_id, quantile_cont(kg, 0.2) AS daily_p20, quantile_cont(kg, 0.5) AS daily_p50, avg(kg) AS daily_mean,
           count(*) AS n_delivery_days, count(*) / (span + 1) AS delivery_frequency,
           coalesce(quantile_cont(late, 0.2), 0) AS recent_daily_p20, count(late) / 90 AS recent_frequency,
           coalesce(sum(late), 0) AS recent_weight, coalesce(sum(kg) FILTER (year(day) = 2024), 0) AS weight_this_year
    FROM days LEFT JOIN recent USING (rm_id, day) JOIN spans USING (rm_id) GROUP BY rm_id, span"""

FORECAST_SCORECARD = f"""
    SELECT f.*, actual AS weight, {loss('actual', 'predicted_weight')} AS loss
    FROM ({QUANTILE_RATE_FORECAST}) f JOIN ({with_actual_sql(TASKS, FEED_RECEIPTS)}) USING (id)"""

RUN_RATE_BACKTEST = f"""
    SELECT rm_id, actual_weight, greatest(coalesce(rate * 31 * 0.65 * damping, 0), 0) AS predicted_weight,
           {loss('actual_weight', 'predicted_weight')} AS loss, avg(loss) OVER () AS mean_loss
    FROM ({_DECEMBER_ACTUALS}) LEFT JOIN ({_run_rates_sql(_NOVEMBER_END)}) USING (rm_id)"""

QUANTILE_RATE_BACKTEST = f"""
    SELECT rm_id, actual_weight, rate * 31 * 0.8 * damping AS predicted_weight,
           {loss('actual_weight', 'predicted_weight')} AS loss, avg(loss) OVER () AS mean_loss,
           avg(CAST(predicted_weight < actual_weight AS INT)) OVER () AS under_rate
    FROM ({_DECEMBER_ACTUALS}) JOIN ({_quantile_rates_sql(_NOVEMBER_END)}) USING (rm_id)
    WHERE actual_weight > 0"""

ROLLING_ORIGIN_BACKTEST = f"""
    WITH receipts AS ({RECEIPTS}),
    active AS (
        SELECT DISTINCT rm_id, origin, origin - INTERVAL 1 DAY AS cutoff
        FROM generate_series(TIMESTAMP '2020-01-01', TIMESTAMP '2024-06-01', INTERVAL 1 MONTH) o(origin)
        JOIN receipts ON t >= origin - INTERVAL 365 DAY AND t < origin),
    rates AS (
        SELECT a.rm_id, origin, {_run_rate_columns_sql('cutoff')}
        FROM active a LEFT JOIN receipts r ON r.rm_id = a.rm_id AND t <= cutoff
        GROUP BY a.rm_id, origin, cutoff),
    cases AS (
        SELECT origin, h, greatest(coalesce(rate * h * 0.65 * damping, 0), 0) AS forecast,
               (SELECT coalesce(sum(kg), 0) FROM receipts r
                WHERE r.rm_id = q.rm_id AND t >= origin AND t < origin + to_days(h)) AS actual
        FROM (SELECT *, unnest([7, 14, 30, 60, 90, 120, 151]) AS h FROM rates) q)
    SELECT CAST(origin AS DATE) AS origin_date, CAST(h AS BIGINT) AS horizon_days, count(*) AS n_materials,
           sum(actual) AS total_actual, sum(forecast) AS total_forecast,
           avg({loss('actual', 'forecast')}) AS mean_loss, avg(CAST(forecast < actual AS INT)) AS under_rate
    FROM cases GROUP BY origin, h"""

_HISTORICAL_WINDOWS = f"""
    SELECT rm_id, horizon_days, DATE '2024-12-31' - CAST(age AS INT) AS forecast_start_date,
           forecast_start_date + CAST(horizon_days - 1 AS INT) AS forecast_end_date
    FROM (SELECT DISTINCT rm_id, horizon_days FROM ({TASKS}) WHERE horizon_days > 0)
    JOIN (SELECT rm_id, min(day) AS debut FROM ({RECEIPTS}) GROUP BY rm_id) USING (rm_id)
    JOIN range(730) ages(age) ON age BETWEEN horizon_days - 1 AND DATE '2024-12-31' - debut"""

SHORTFALL_RISK = f"""
    WITH days AS (
        SELECT rm_id, day, sum(kg) AS kg FROM ({RECEIPTS}) WHERE DATE '2024-12-31' - day < 730
        GROUP BY rm_id, day HAVING isfinite(sum(kg))),
    runs AS (
        SELECT r.rm_id, horizon_days, coalesce(sum(kg), 0) AS brought
        FROM ({_HISTORICAL_WINDOWS}) r
        LEFT JOIN days d ON d.rm_id = r.rm_id AND day BETWEEN forecast_start_date AND forecast_end_date
        GROUP BY r.rm_id, horizon_days, forecast_start_date)
    SELECT id, rm_id, horizon_days, predicted_weight, CAST(count(brought) AS INT) AS n_runs,
           avg(CAST(predicted_weight - brought > 1e-4 AS INT)) AS shortfall_share,
           avg(CAST(predicted_weight - brought > 1e-4 AS INT) * (predicted_weight - brought)) AS mean_shortfall
    FROM ({RUN_RATE_FORECAST}) LEFT JOIN runs USING (rm_id, horizon_days)
    GROUP BY id, rm_id, horizon_days, predicted_weight"""
