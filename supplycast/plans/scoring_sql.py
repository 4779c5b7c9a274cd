"""DuckDB reference queries for the scoring jobs."""

from supplycast.plans.tables_sql import (
    FEED_RECEIPTS,
    TASKS,
    known,
    loss,
    with_actual_sql,
)

TASK_ACTUALS = (
    f"SELECT id, rm_id, actual AS weight FROM ({with_actual_sql(TASKS, FEED_RECEIPTS)})"
)

SCORE_SUBMISSIONS = f"""
    WITH solution AS ({TASK_ACTUALS}),
    entries AS (SELECT submission, id, {known('predicted_weight')} AS forecast FROM submissions),
    expected AS (SELECT id, weight, unnest((SELECT list(DISTINCT submission) FROM entries)) AS submission
    FROM solution),
    per_task AS (
        SELECT submission, id, weight, count(e.id) AS n_rows, max(forecast) AS forecast,
               count(*) FILTER (forecast < 0) AS n_below
        FROM expected LEFT JOIN entries e USING (submission, id) GROUP BY submission, id, weight),
    files AS (
        SELECT submission, count(*) FILTER (n_rows > 1) AS n_repeated, count(*) - count(forecast) AS n_missing,
               array_to_string(list_sort(list(id) FILTER (forecast IS NULL))[:5], ',') AS first_missing,
               CAST(sum(n_below) AS BIGINT) AS n_negative, min(weight) AS least_actual,
               avg({loss('weight', 'forecast')}) AS mean_loss
        FROM per_task GROUP BY submission)
    SELECT submission,
           CASE WHEN n_repeated > 0 THEN 'repeated_ids' WHEN n_missing > 0 THEN 'missing_ids'
                WHEN n_negative > 0 OR least_actual < 0 THEN 'negative'
                WHEN NOT isfinite(mean_loss) THEN 'not_finite' ELSE 'ok' END AS status,
           CASE WHEN status = 'ok' THEN mean_loss END AS score,
           (SELECT count(*) FROM entries e ANTI JOIN solution USING (id) WHERE e.submission = f.submission) AS n_extra,
           n_repeated, n_missing, coalesce(first_missing, '') AS first_missing, n_negative
    FROM files f"""

DESCRIBE_SUBMISSIONS = """
    SELECT submission, count(*) AS n_rows, count(x) AS n_values, count(*) FILTER (x = 0) AS n_zero,
           avg(x) AS mean_value, stddev_samp(x) AS std_value, min(x) AS min_value, quantile_cont(x, 0.25) AS p25,
           quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, max(x) AS max_value,
           n_zero / nullif(n_values, 0) AS zero_share
    FROM (SELECT submission, CASE WHEN isfinite(predicted_weight) THEN predicted_weight END AS x FROM submissions)
    GROUP BY submission"""


def histogram_sql(query: str, by: str) -> str:
    """Return SQL for a 50-bin histogram of column ``x`` for each group in ``query``."""
    return f"""
        WITH scaled AS ({query}),
        ranges AS (SELECT {by}, min(x) AS lo, max(x) AS hi FROM scaled GROUP BY ALL),
        counts AS (
            SELECT {by}, if(lo = hi, 25, least(49, floor(50 * (x - lo) / (hi - lo)))) AS bin, count(*) AS n
            FROM scaled JOIN ranges USING ({by}) GROUP BY ALL),
        bins AS (
            SELECT {by}, CAST(unnest(range(50)) AS INT) AS bin,
                   if(lo = hi, lo - 0.5, lo) AS low, if(lo = hi, hi + 0.5, hi) AS high
            FROM ranges)
        SELECT {by}, bins.bin, low + bins.bin * (high - low) / 50 AS lower_edge,
               low + (bins.bin + 1) * (high - low) / 50 AS upper_edge, coalesce(n, 0) AS n_values
        FROM bins LEFT JOIN counts USING ({by}, bin)"""


def linear_and_log_scales_sql(expr: str) -> str:
    """Return SQL that unnests ``expr`` into linear and log1p rows with columns ``scale`` and ``x``."""
    return f"unnest(['linear', 'log']) AS scale, unnest([{expr}, ln(1 + {expr})]) AS x"


FORECAST_HISTOGRAMS = histogram_sql(
    f"""SELECT submission, {linear_and_log_scales_sql('predicted_weight')}
        FROM submissions WHERE isfinite(predicted_weight) AND predicted_weight > 0""",
    by="submission, scale",
)
