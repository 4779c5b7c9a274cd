"""DuckDB reference queries for the delivery history reports."""

from supplycast.plans.tables_sql import (
    CUTOFF,
    RECEIPTS,
    SPAN_DAYS,
    TYPED_RECEIVALS,
    comma_join,
)

ARRIVAL_TOTALS = f"""
    SELECT rm_id, date_arrival, sum(kg) AS weight, count(*) AS n_receipts, count(DISTINCT purchase_order_id) AS n_orders
    FROM ({RECEIPTS}) GROUP BY rm_id, date_arrival"""

DAILY_TOTALS = f"""
    SELECT rm_id, day AS date, sum(kg) AS daily_weight, count(*) AS n_receipts,
           count(DISTINCT purchase_order_id) AS daily_num_pos
    FROM ({RECEIPTS}) GROUP BY rm_id, day"""

MONTHLY_TOTALS = f"""
    WITH receipts AS ({RECEIPTS}),
    months AS (
        SELECT rm_id, last_day(unnest(generate_series(date_trunc('month', min(t)), max(t), INTERVAL 1 MONTH)))
               AS month_end
        FROM receipts GROUP BY rm_id)
    SELECT m.rm_id, month_end, coalesce(sum(kg), 0) AS total_weight
    FROM months m LEFT JOIN receipts r ON r.rm_id = m.rm_id AND last_day(day) = month_end
    GROUP BY m.rm_id, month_end"""

YEARLY_STATS = f"""
    SELECT rm_id, CAST(year(t) AS INT) AS year, sum(kg) AS total_weight, count(net_weight) AS num_deliveries,
           avg(net_weight) AS avg_weight, stddev_samp(net_weight) AS std_weight
    FROM ({RECEIPTS}) GROUP BY ALL"""

_RECENT = comma_join(
    f"""coalesce(sum(kg) FILTER (t > {CUTOFF} - INTERVAL {days} DAY), 0) AS weight_last_{days}d,
        count(*) FILTER (t > {CUTOFF} - INTERVAL {days} DAY) AS deliveries_last_{days}d"""
    for days in (30, 60, 90)
)
MATERIAL_HISTORY_SUMMARY = f"""
    SELECT rm_id, sum(kg) AS total_historical_weight, count(*) AS num_historical_deliveries,
           avg(net_weight) AS avg_delivery_weight, stddev_samp(net_weight) AS std_delivery_weight,
           quantile_cont(net_weight, 0.5) AS median_delivery_weight,
           quantile_cont(net_weight, 0.2) AS q20_delivery_weight,
           sum(kg) / ({SPAN_DAYS} + 1) AS daily_avg_weight, {_RECENT},
           sum(kg) / count(DISTINCT month(t)) AS monthly_avg_weight,
           coalesce(sum(kg) FILTER (year(t) = 2024), 0) AS weight_2024,
           count(*) FILTER (year(t) = 2024) AS deliveries_2024
    FROM ({RECEIPTS}) WHERE t <= {CUTOFF} GROUP BY rm_id"""

TOP_MATERIALS = f"""
    WITH totals AS (
        SELECT rm_id, coalesce(sum(net_weight), 0) AS total_weight, count(*) AS n_receipts
        FROM ({TYPED_RECEIVALS}) WHERE rm_id IS NOT NULL GROUP BY rm_id)
    SELECT 'weight' AS ranking, CAST(row_number() OVER (ORDER BY total_weight DESC, rm_id) AS INT) AS place, *
    FROM totals QUALIFY place <= 10
    UNION ALL
    SELECT 'receipts', CAST(row_number() OVER (ORDER BY n_receipts DESC, rm_id) AS INT) AS place, *
    FROM totals QUALIFY place = 1"""

TOP_CUMULATIVE_CURVES = f"""
    WITH period AS (SELECT * FROM ({RECEIPTS}) WHERE t >= TIMESTAMP '2014-01-01' AND t < TIMESTAMP '2014-05-31'),
    leaders AS (
        SELECT rm_id, CAST(row_number() OVER (ORDER BY sum(kg) DESC, rm_id) AS INT) AS material_rank
        FROM period GROUP BY rm_id QUALIFY material_rank <= 5)
    SELECT rm_id, date_arrival, material_rank, sum(kg) AS weight,
           sum(sum(kg)) OVER (PARTITION BY rm_id ORDER BY date_arrival) AS cumulative_weight
    FROM period JOIN leaders USING (rm_id) GROUP BY rm_id, date_arrival, material_rank"""

QUANTILE_RATIO_REPORT = f"""
    SELECT count(*) AS n_materials, avg(mean) AS avg_mean, avg(q[1]) AS avg_p10, avg(q[2]) AS avg_p20,
           avg(q[3]) AS avg_p30, avg(q[4]) AS avg_median,
           avg_p10 / nullif(avg_mean, 0) AS p10_ratio, avg_p20 / nullif(avg_mean, 0) AS p20_ratio
    FROM (SELECT avg(net_weight) AS mean, quantile_cont(net_weight, [0.1, 0.2, 0.3, 0.5]) AS q
          FROM ({TYPED_RECEIVALS}) WHERE rm_id IS NOT NULL GROUP BY rm_id HAVING count(*) > 10)"""

_MONTH_PARTS = comma_join(
    f"count(*) FILTER ({condition}) AS n_{bucket}, coalesce(sum(kg) FILTER ({condition}), 0) AS weight_{bucket}"
    for bucket, condition in (
        ("first_10", "day(t) <= 10"),
        ("first_20", "day(t) <= 20"),
        ("after_20", "day(t) > 20"),
    )
)
MONTH_DRILLDOWN = f"""
    WITH receipts AS ({RECEIPTS})
    SELECT * FROM (
        SELECT rm_id, CAST(month(t) AS INT) AS month, count(*) AS n_receipts, avg(net_weight) AS avg_weight,
               {_MONTH_PARTS}
        FROM receipts GROUP BY 1, 2)
    JOIN (SELECT rm_id, max(t) AS last_arrival, 365 * count(*) / nullif({SPAN_DAYS}, 0) AS receipts_per_year
          FROM receipts GROUP BY rm_id) USING (rm_id)"""

UNCOVERED_MATERIALS = f"""
    SELECT rm_id, count(*) AS n_tasks,
           CASE WHEN rm_id IN (SELECT rm_id FROM receivals) THEN 'no_history' ELSE 'never_received' END AS reason
    FROM prediction_mapping WHERE rm_id NOT IN (SELECT rm_id FROM ({RECEIPTS}) WHERE t <= {CUTOFF})
    GROUP BY rm_id"""
