"""DuckDB reference queries for task risk exposure and bootstrapped holdout losses."""

from supplycast.plans.orders_sql import MODAL_ORDERS
from supplycast.plans.tables_sql import CUTOFF, RECEIPTS, TASKS, loss, with_actual_sql

FORECAST_EXPOSURE = f"""
    WITH days AS (
        SELECT rm_id, sum(kg) AS weight FROM ({RECEIPTS}) WHERE day > {CUTOFF} - INTERVAL 365 DAY AND day <= {CUTOFF}
        GROUP BY rm_id, day HAVING weight > 0 AND isfinite(weight)),
    habits AS (
        SELECT rm_id, sum(weight) AS total, stddev_pop(weight) / avg(weight) AS cv, count(*) AS n
        FROM days GROUP BY rm_id),
    rated AS (
        SELECT id, rm_id,
               (SELECT coalesce(sum(quantity), 0) FROM ({MODAL_ORDERS}) o
                WHERE o.rm_id = q.rm_id AND quantity > 0 AND isfinite(quantity)
                  AND CAST(delivery_date AS DATE) BETWEEN forecast_start_date AND forecast_end_date
               ) AS ordered_quantity,
               coalesce(total, 0) / 365 * greatest(horizon_days, 0) AS usual_supply,
               coalesce(cv / (1 + cv), 1) AS volatility, 1 - coalesce(n, 0) / 365 AS sparsity
        FROM ({TASKS}) q LEFT JOIN habits USING (rm_id))
    SELECT id, rm_id, ordered_quantity, usual_supply, ordered_quantity - usual_supply AS order_gap, volatility,
           sparsity, CASE WHEN order_gap > 0 THEN order_gap / ordered_quantity ELSE 0 END AS order_pressure,
           (volatility + sparsity + order_pressure) / 3 AS exposure,
           row_number() OVER (ORDER BY round(exposure, 6) DESC, id) AS exposure_rank
    FROM rated"""

LEADERBOARD_CONFIDENCE = f"""
    WITH outcomes AS ({with_actual_sql('FROM holdout_forecasts')}),
    forecasts AS (
        SELECT rm_id, actual, unnest(['a', 'b', 'mean', 'lower']) AS model,
               unnest([pred_a, pred_b, (pred_a + pred_b) / 2, least(pred_a, pred_b)]) AS raw FROM outcomes),
    steps AS (SELECT round(2 ** 32 * sum(exp(-1) / gamma(k + 1)) OVER (ORDER BY k)) AS step FROM range(12) t(k)),
    lots AS (
        SELECT *, CAST('0x' || md5(concat_ws(':', 42, replicate, rm_id))[:8] AS BIGINT) AS lot
        FROM (SELECT DISTINCT rm_id FROM outcomes), range(1001) t(replicate)),
    weights AS (SELECT *, if(replicate = 0, 1, (SELECT count(*) FROM steps WHERE lot >= step)) AS weight FROM lots),
    means AS (
        SELECT model, replicate, sum(weight * {loss('actual', 'greatest(raw, 0)')}) / sum(weight) AS mean
        FROM forecasts JOIN weights USING (rm_id) GROUP BY model, replicate HAVING sum(weight) > 0),
    leader AS (
        SELECT replicate, mean AS lead FROM means
        WHERE model = (SELECT model FROM means WHERE replicate = 0 ORDER BY round(mean, 6), model LIMIT 1)),
    compared AS (
        SELECT *, mean - lead AS behind, rank() OVER (PARTITION BY replicate ORDER BY round(mean, 6)) = 1 AS wins,
               count(*) OVER (PARTITION BY replicate, round(mean, 6)) AS n_tied
        FROM means JOIN leader USING (replicate))
    SELECT model, max(mean) FILTER (replicate = 0) AS loss,
           quantile_cont(mean, 0.05) FILTER (replicate > 0) AS loss_low,
           quantile_cont(mean, 0.95) FILTER (replicate > 0) AS loss_high,
           max(behind) FILTER (replicate = 0) AS gap,
           quantile_cont(behind, 0.05) FILTER (replicate > 0) AS gap_low,
           quantile_cont(behind, 0.95) FILTER (replicate > 0) AS gap_high,
           avg(if(wins, 1 / n_tied, 0)) FILTER (replicate > 0) AS win_share
    FROM compared GROUP BY model"""
