"""DuckDB SQL equivalents of the forecast post-processing jobs."""

from supplycast.plans.tables_sql import TASKS, submitted_forecast_sql

# Max-min formula for isotonic regression: fitted[i] = max over j <= i of (min over k >= i of mean(values[j..k])).
MONOTONE_FORECASTS = f"""
    WITH points AS (
        SELECT submission, id, rm_id, horizon_days, greatest(avg(predicted_weight), 0) AS raw_weight,
               dense_rank() OVER (ORDER BY submission, rm_id, forecast_start_date) AS curve
        FROM submissions JOIN ({TASKS}) USING (id) WHERE isfinite(predicted_weight)
        GROUP BY submission, id, rm_id, horizon_days, forecast_start_date),
    steps AS (SELECT curve, horizon_days, sum(raw_weight) AS total, count(*) AS n FROM points GROUP BY ALL),
    means AS (
        SELECT a.curve, a.horizon_days AS first, b.horizon_days, sum(b.total) OVER onward / sum(b.n) OVER onward AS mean
        FROM steps a JOIN steps b ON a.curve = b.curve AND a.horizon_days <= b.horizon_days
        WINDOW onward AS (PARTITION BY a.curve, a.horizon_days ORDER BY b.horizon_days)),
    least_means AS (SELECT *, min(mean) OVER (PARTITION BY curve, first ORDER BY horizon_days DESC) AS low FROM means),
    fitted AS (SELECT curve, horizon_days, max(low) AS predicted_weight FROM least_means GROUP BY ALL)
    SELECT submission, id, rm_id, horizon_days, raw_weight, predicted_weight
    FROM points JOIN fitted USING (curve, horizon_days)"""

SUBMISSION_FILE_EXPORT = f"""
    SELECT id, 1 + row_number() OVER (ORDER BY id) AS line_no, greatest({submitted_forecast_sql('model_a')}, 0) AS predicted_weight
    FROM prediction_mapping q"""
