"""DuckDB reference queries for the daily time series and its rolling statistics."""

from supplycast.plans.tables_sql import RECEIPTS, comma_join

_ROLLING_WINDOW_DAYS = (7, 14, 28, 56, 84, 112, 168, 224)
_EWM_SPANS = (7, 14, 30, 90)

_DAILY_GRID = f"""
    WITH receipts AS ({RECEIPTS}),
    calendar AS (
        SELECT rm_id, opening, CAST(unnest(range(DATE '2024-12-31' - opening + 1)) AS INT) AS age
        FROM (SELECT DISTINCT rm_id, min(day) OVER () AS opening FROM receipts))
    SELECT c.rm_id, opening + age AS date, age, coalesce(sum(kg), 0) AS x
    FROM calendar c LEFT JOIN receipts r ON r.rm_id = c.rm_id AND day = opening + age
    GROUP BY c.rm_id, opening, age"""


def _last(window_days: int | None) -> str:
    return f"OVER (PARTITION BY rm_id ORDER BY date ROWS {'UNBOUNDED' if window_days is None else window_days - 1} PRECEDING)"


def _guarded_rolling_stat_sql(
    agg_expr: str, window_days: int, min_periods: int, value_if_constant: int
) -> str:
    over_clause = _last(window_days)
    return f"""CASE WHEN age + 1 < {min_periods} THEN NULL WHEN min(x) {over_clause} = max(x) {over_clause} THEN {value_if_constant}
                    ELSE {agg_expr} {over_clause} END"""


DENSE_DAILY_SERIES = f"""
    SELECT rm_id, date, x AS net_weight, CAST(x > 0 AS INT) AS has_delivery,
           sum(x) {_last(None)} AS cumulative_net_weight,
           CAST(age - max(CASE WHEN x > 0 THEN age END) {_last(None)} AS BIGINT) AS days_since_last_delivery,
           coalesce(days_since_last_delivery, age) AS zero_streak_length
    FROM ({_DAILY_GRID})"""

_MOMENTS = comma_join(
    f"""sum(x) {_last(w)} AS roll_sum_{w}d, avg(x) {_last(w)} AS roll_mean_{w}d,
        stddev_samp(x) {_last(w)} AS roll_std_{w}d, avg(CAST(x > 0 AS INT)) {_last(w)} AS delivery_freq_{w}d"""
    for w in _ROLLING_WINDOW_DAYS
)
ROLLING_MOMENTS = f"""
    SELECT rm_id, date, {_MOMENTS}, roll_std_56d / (roll_mean_56d + 0.001) AS roll_cv_56d,
           {_guarded_rolling_stat_sql('skewness(x)', 84, 10, 0)} AS roll_skew_84d,
           {_guarded_rolling_stat_sql('kurtosis(x)', 84, 10, -3)} AS roll_kurt_84d
    FROM ({_DAILY_GRID})"""

_QUANTILES = comma_join(
    f"quantile_cont(x, {p / 100}) {_last(w)} AS roll_p{p}_{w}d"
    for w in _ROLLING_WINDOW_DAYS
    for p in (10, 20, 50)
)
ROLLING_QUANTILES = f"SELECT rm_id, date, {_QUANTILES} FROM ({_DAILY_GRID})"


def _ewm_columns_sql(span: int) -> str:
    """Return SQL columns for the exponentially weighted mean and standard deviation.

    Only nonzero days are summed. The smoothing weights of the remaining days, and their squares, are accounted
    for in closed form.
    """
    alpha = f"(2 / {span + 1})"
    decay = f"(1 - 2 / {span + 1})"
    ewm_weight = f"if(d.age = 0, 1, {alpha}) * pow({decay}, g.age - d.age)"
    sum_squared_weights = f"pow({decay}, 2 * g.age) + {alpha} * (1 - pow({decay}, 2 * g.age)) / (2 - {alpha})"
    biased_variance = f"greatest(coalesce(sum({ewm_weight} * d.x * d.x), 0) - pow(ewm_mean_span{span}, 2), 0)"
    return f"""coalesce(sum({ewm_weight} * d.x), 0) AS ewm_mean_span{span},
        CASE WHEN g.age > 0 THEN sqrt({biased_variance} / (1 - ({sum_squared_weights}))) END AS ewm_std_span{span}"""


EXPONENTIAL_SMOOTHING = f"""
    WITH grid AS ({_DAILY_GRID})
    SELECT g.rm_id, g.date, {comma_join(map(_ewm_columns_sql, _EWM_SPANS))}
    FROM grid g LEFT JOIN (SELECT * FROM grid WHERE x != 0) d ON d.rm_id = g.rm_id AND d.age <= g.age
    GROUP BY g.rm_id, g.date, g.age"""

_SLOPES = comma_join(
    f"{_guarded_rolling_stat_sql('regr_slope(x, age)', w, w // 3, 0)} AS trend_slope_{w}d"
    for w in (30, 60, 90)
)
ROLLING_TREND = f"SELECT rm_id, date, {_SLOPES}, trend_slope_30d - trend_slope_60d AS trend_acceleration FROM ({_DAILY_GRID})"

SERIES_SNAPSHOTS = f"""
    SELECT rm_id, date, coalesce(COLUMNS(* EXCLUDE (rm_id, date)), 0) FROM (
        SELECT * EXCLUDE (has_delivery, days_since_last_delivery, zero_streak_length),
               days_since_last_delivery, zero_streak_length
        FROM ({DENSE_DAILY_SERIES})
        JOIN ({ROLLING_MOMENTS}) USING (rm_id, date) JOIN ({ROLLING_QUANTILES}) USING (rm_id, date)
        JOIN ({EXPONENTIAL_SMOOTHING}) USING (rm_id, date) JOIN ({ROLLING_TREND}) USING (rm_id, date)
        WHERE date IN (DATE '2024-03-31', DATE '2024-06-30', DATE '2024-09-30', DATE '2024-12-31'))"""
