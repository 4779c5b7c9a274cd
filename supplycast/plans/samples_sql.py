"""DuckDB reference queries for labels, rolling-origin samples and chronological splits."""

from supplycast.plans.scoring_sql import histogram_sql, linear_and_log_scales_sql
from supplycast.plans.tables_sql import RECEIPTS, with_actual_sql

WINDOW_LABELS = f"""
    SELECT sample_id, w.rm_id, coalesce(sum(kg), 0) AS target, count(t) AS n_receipts
    FROM training_windows w LEFT JOIN ({RECEIPTS}) r
      ON r.rm_id = w.rm_id AND day BETWEEN forecast_start_date AND forecast_end_date
    GROUP BY sample_id, w.rm_id"""

LABEL_HISTOGRAMS = histogram_sql(
    f"""SELECT CAST(year(anchor_date) AS INT) AS year, {linear_and_log_scales_sql('actual')}
        FROM ({with_actual_sql('FROM training_windows')}) WHERE actual > 0""",
    by="year, scale",
)

ELIGIBLE_MATERIALS = f"""
    SELECT rm_id, count(*) AS n_receipts, count(*) FILTER (DATE '2024-06-01' - day BETWEEN 1 AND 365) AS n_recent,
           n_recent > 0 AS is_active, n_receipts >= 20 AS has_enough_receipts
    FROM ({RECEIPTS}) GROUP BY rm_id"""

_ORIGIN_RANGES = f"""
    SELECT rm_id, origin AS forecast_start_date, CAST(h AS BIGINT) AS horizon_days, origin + h - 1 AS forecast_end_date
    FROM (
        SELECT rm_id, origin, unnest([7, 14, 30, 60, 90, 120, 151]) AS h
        FROM (SELECT CAST(unnest(generate_series(DATE '2020-01-01', DATE '2024-06-01', INTERVAL 1 MONTH)) AS DATE)
            AS origin)
        JOIN ({RECEIPTS}) ON day BETWEEN origin - 365 AND origin + 150
        GROUP BY rm_id, origin HAVING min(day) < origin AND max(day) >= origin)"""

ROLLING_ORIGIN_SAMPLES = f"SELECT * EXCLUDE (actual), actual AS target FROM ({with_actual_sql(_ORIGIN_RANGES)})"

_NUMBERED_WINDOWS = """
    SELECT sample_id, anchor_date, row_number() OVER (ORDER BY anchor_date, sample_id) - 1 AS position,
           count(*) OVER () AS n
    FROM training_windows"""

CHRONOLOGICAL_SPLIT = f"""
    SELECT sample_id, anchor_date, position, if(position < 4 * n // 5, 'train', 'validation') AS split
    FROM ({_NUMBERED_WINDOWS})"""

EXPANDING_FOLDS = f"""
    SELECT fold, sample_id, position, if(position < n - (4 - fold) * (n // 4), 'train', 'test') AS role
    FROM (SELECT *, unnest([1, 2, 3]) AS fold FROM ({_NUMBERED_WINDOWS}))
    WHERE n >= 4 AND position < n - (3 - fold) * (n // 4)"""
