"""DuckDB reference queries for the calibration, blending and shrinkage jobs."""

from supplycast.plans.scoring_sql import histogram_sql
from supplycast.plans.tables_sql import (
    CUTOFF,
    RECEIPTS,
    SPAN_DAYS,
    TASKS,
    TYPED_RECEIVALS,
    submitted_forecast_sql,
    loss,
    elapsed_days_sql,
    with_actual_sql,
)

_FORECASTS = f"SELECT *, {submitted_forecast_sql('model_a')} AS a, {submitted_forecast_sql('model_b')} AS b FROM ({TASKS}) q"

HOLDOUT_OUTCOMES = with_actual_sql("SELECT * FROM holdout_forecasts")

BLEND_SHRINK_VARIANTS = f"""
    SELECT weight_a_pct, shrink_pct, id,
           greatest(0, (weight_a_pct / 100 * a + (1 - weight_a_pct / 100) * b) * shrink_pct / 100) AS predicted_weight
    FROM (SELECT *, unnest([50, 50, 50, 50, 50, 50, 50, 50, 60, 70, 55, 60, 100, 0]) AS weight_a_pct,
                    unnest([88, 90, 92, 93, 94, 95, 96, 97, 95, 95, 96, 96, 95, 95]) AS shrink_pct
          FROM ({_FORECASTS}))"""

SHRINK_SWEEP_VARIANTS = f"""
    SELECT 'blend_60_shrink_' || unnest(['96', '97', '98', '99', '99_5', '100']) AS variant, id,
           greatest(0, (0.6 * a + 0.4 * b) * unnest([0.96, 0.97, 0.98, 0.99, 0.995, 1])) AS predicted_weight
    FROM ({_FORECASTS})"""

BLEND_BY_VALIDATION = f"""
    SELECT id, loss_a, loss_b, CAST(if(loss_a < loss_b, 0.7, 0.3) AS DOUBLE) AS weight_a,
           greatest(0, weight_a * a + (1 - weight_a) * b) AS predicted_weight
    FROM (SELECT *, (SELECT avg({loss('actual', 'pred_a')}) FROM ({HOLDOUT_OUTCOMES})) AS loss_a,
                    (SELECT avg({loss('actual', 'pred_b')}) FROM ({HOLDOUT_OUTCOMES})) AS loss_b
          FROM ({_FORECASTS}))"""

CONFORMAL_CALIBRATION = f"""
    SELECT id, offset_a, offset_b, greatest(0, a - offset_a) AS calibrated_a, greatest(0, b - offset_b) AS calibrated_b
    FROM (SELECT *, (SELECT coalesce(quantile_cont(pred_a - actual, 0.8), 0) FROM ({HOLDOUT_OUTCOMES})) AS offset_a,
                    (SELECT coalesce(quantile_cont(pred_b - actual, 0.8), 0) FROM ({HOLDOUT_OUTCOMES})) AS offset_b
          FROM ({_FORECASTS}))"""

ADAPTIVE_SHRINK_FACTORS = f"""
    WITH histories AS (
        SELECT rm_id, count(*) AS n, count(net_weight) AS n_weights,
               0.35 * least(stddev_samp(net_weight) / (avg(net_weight) + 0.000001), 2)
                   + 0.3 * count(*) FILTER (net_weight = 0) / count(*) AS v,
               least(10 * count(*) / ({SPAN_DAYS} + 1), 1) AS f
        FROM ({RECEIPTS}) WHERE t <= {CUTOFF} GROUP BY rm_id),
    received AS (SELECT DISTINCT rm_id FROM ({TYPED_RECEIVALS}) WHERE rm_id IS NOT NULL)
    SELECT rm_id, coalesce(n, 0) AS n_receipts,
           CASE WHEN rm_id NOT IN (FROM received) THEN 0.90 WHEN n IS NULL THEN 0.8075 WHEN n_weights < 2 THEN 0.76
                ELSE least(0.98, greatest(0.80, 0.95 * (1 - 0.1 * v + 0.05 * f))) END AS shrink_factor
    FROM (FROM received UNION SELECT rm_id FROM prediction_mapping) LEFT JOIN histories USING (rm_id)"""

CALIBRATED_STRATEGY_VARIANTS = f"""
    SELECT unnest(['conformal_material_60', 'conformal_material_65', 'conformal_material_55',
                   'conformal_only_60', 'material_only_60']) AS variant, id,
           greatest(0, unnest([(0.60 * calibrated_a + 0.40 * calibrated_b) * shrink_factor,
                               (0.65 * calibrated_a + 0.35 * calibrated_b) * shrink_factor,
                               (0.55 * calibrated_a + 0.45 * calibrated_b) * shrink_factor,
                               (0.60 * calibrated_a + 0.40 * calibrated_b) * 0.95,
                               (0.60 * a + 0.40 * b) * shrink_factor])) AS predicted_weight
    FROM ({_FORECASTS}) JOIN ({CONFORMAL_CALIBRATION}) USING (id) JOIN ({ADAPTIVE_SHRINK_FACTORS}) USING (rm_id)"""


def _tertile_case_sql(
    measure: str, low_label: str, middle_label: str, high_label: str
) -> str:
    def boundary_sql(tertile: int) -> str:
        index_expr = f"{tertile} * (count({measure}) - 1) // 3 + 1"
        return f"(SELECT list_sort(list({measure}), 'ASC', 'NULLS LAST')[{index_expr}] FROM profiles)"

    return f"""CASE WHEN {measure} IS NULL THEN NULL WHEN {measure} <= {boundary_sql(1)} THEN '{low_label}'
                    WHEN {measure} <= {boundary_sql(2)} THEN '{middle_label}' ELSE '{high_label}' END"""


MATERIAL_SEGMENTS = f"""
    WITH profiles AS MATERIALIZED (
        SELECT rm_id, count(*) AS num_deliveries, sum(kg) AS total_weight, avg(net_weight) AS avg_delivery,
               CASE WHEN avg_delivery > 0 THEN stddev_samp(net_weight) / avg_delivery ELSE 0 END AS cv,
               {elapsed_days_sql('max(t)', CUTOFF)} AS days_since_last, if({SPAN_DAYS} = 0, 0, count(*) / {SPAN_DAYS}) AS frequency
        FROM ({RECEIPTS}) WHERE rm_id IN (SELECT rm_id FROM prediction_mapping) GROUP BY rm_id)
    SELECT *, {_tertile_case_sql('cv', 'stable', 'moderate', 'volatile')} AS volatility_group,
              {_tertile_case_sql('frequency', 'rare', 'regular', 'frequent')} AS frequency_group
    FROM profiles"""

SEGMENT_SUMMARY = f"""
    SELECT measure, segment, count(*) AS n_materials, avg(x) AS mean_value, min(x) AS min_value,
           quantile_cont(x, 0.5) AS median_value, max(x) AS max_value
    FROM (SELECT unnest(['cv', 'frequency']) AS measure, unnest([volatility_group, frequency_group]) AS segment,
                 unnest([cv, frequency]) AS x
          FROM ({MATERIAL_SEGMENTS}))
    WHERE segment IS NOT NULL GROUP BY measure, segment"""

SEGMENT_SHRINK_VARIANTS = f"""
    WITH classified AS (
        SELECT id, 0.6 * a + 0.4 * b AS blend,
               CASE WHEN num_deliveries IS NULL THEN 1 WHEN frequency_group = 'rare' THEN 2
                    WHEN volatility_group = 'stable' THEN 3 WHEN volatility_group = 'volatile' THEN 4
                    ELSE 5 END AS class,
               CASE WHEN horizon_days <= 30 THEN 1 WHEN horizon_days <= 90 THEN 2 ELSE 3 END AS reach
        FROM ({_FORECASTS}) LEFT JOIN ({MATERIAL_SEGMENTS}) USING (rm_id))
    SELECT variant, id, 0.94 * CAST(multiplier AS DOUBLE) AS factor, greatest(0, blend * factor) AS predicted_weight
    FROM (SELECT *, unnest(['standard', 'lighter', 'boost_rare', 'horizon', 'combined']) AS variant,
                 unnest([[0.90, 0.92, 0.95, 0.98, 1][class], [0.95, 0.96, 0.98, 1, 1][class],
                 [1, 1.02, 1, 0.98, 1][class],
                         [1, 0.98, 0.95][reach], [0.90, 0.92, 0.95, 0.98, 1][class] * [1, 0.98, 0.96][reach]])
                             AS multiplier
          FROM classified)"""

BLEND_GRID_SEARCH = f"""
    WITH forecasts AS (
        SELECT *, (weight_a_pct / 100 * pred_a + (1 - weight_a_pct / 100) * pred_b) * (shrink_pct / 100) AS forecast
        FROM (SELECT *, unnest([85, 88, 90, 93, 95, 98, 100]) AS shrink_pct
              FROM (SELECT *, unnest([30, 40, 50, 60, 70]) AS weight_a_pct FROM ({HOLDOUT_OUTCOMES})))),
    scores AS (
        SELECT weight_a_pct, shrink_pct, avg({loss('actual', 'forecast')}) AS mean_loss,
               avg(CAST(forecast < actual AS INT)) AS under_rate,
               CAST(row_number() OVER (ORDER BY mean_loss, weight_a_pct, shrink_pct) AS INT) AS loss_rank,
               abs(5 * count(*) FILTER (forecast < actual) - 4 * count(*)) AS miss
        FROM forecasts GROUP BY weight_a_pct, shrink_pct)
    SELECT * EXCLUDE (miss), row_number() OVER (ORDER BY miss, loss_rank) = 1 AS is_best_under FROM scores"""

RESIDUAL_HISTOGRAMS = histogram_sql(
    f"SELECT unnest(['a', 'b']) AS model, actual - unnest([pred_a, pred_b]) AS x FROM ({HOLDOUT_OUTCOMES})",
    by="model",
)

MODEL_LEADERBOARD = f"""
    WITH outcomes AS (
        SELECT *, avg({loss('actual', 'pred_a')}) OVER () < avg({loss('actual', 'pred_b')}) OVER () AS a_wins
        FROM ({HOLDOUT_OUTCOMES})),
    scores AS (
        SELECT model, count(*) AS n_rows, sum({loss('actual', 'forecast')}) AS total_loss,
               total_loss / n_rows AS mean_loss,
               avg(abs(actual - forecast)) AS mae, count(*) FILTER (forecast < actual) AS n_under,
               count(*) FILTER (forecast > actual) AS n_over, n_under / n_rows AS under_rate,
               count(*) FILTER (forecast = 0) / n_rows AS zero_share,
               mean_loss + 1000 * abs(under_rate - 0.8) AS objective
        FROM (SELECT actual, unnest(['a', 'b', 'even', 'cautious', 'weighted']) AS model,
                     unnest([pred_a, pred_b, (pred_a + pred_b) / 2, 0.95 * (pred_a + pred_b) / 2,
                             if(a_wins, 0.6 * pred_a + 0.4 * pred_b, 0.4 * pred_a + 0.6 * pred_b)]) AS forecast
              FROM outcomes)
        GROUP BY model)
    SELECT model, CAST(row_number() OVER (ORDER BY mean_loss, model) AS INT) AS loss_rank, * EXCLUDE (model)
    FROM scores"""
