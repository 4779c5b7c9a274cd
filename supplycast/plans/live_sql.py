"""DuckDB SQL equivalent of the daily series merge, fully recomputed from the receipts and the feed."""

from supplycast.plans.tables_sql import FEED_RECEIPTS, RECEIPTS

MERGE_FEED_INTO_SERIES = f"""
    SELECT rm_id, day AS date, sum(kg) AS daily_weight, sum(sum(kg)) OVER so_far AS cumulative_weight,
           CASE WHEN bool_and(from_feed) THEN 'inserted'
                WHEN bool_or(bool_or(from_feed)) OVER so_far THEN 'updated' ELSE 'unchanged' END AS change_type
    FROM (SELECT *, false AS from_feed FROM ({RECEIPTS}) UNION ALL SELECT *, true FROM ({FEED_RECEIPTS}))
    GROUP BY rm_id, day WINDOW so_far AS (PARTITION BY rm_id ORDER BY day)"""
