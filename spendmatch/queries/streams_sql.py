"""DuckDB reference SQL for the expected output of each streaming job after all input is processed."""

from spendmatch.queries.shared_sql import (
    CPM_BUYS_SQL,
    DAILY_IMPRESSIONS_SQL,
    NAMED_FILES_SQL,
    RESOLVED_RUNS_SQL,
)

_METRICS_SQL = """
count(*) AS row_count, coalesce(sum(impressions), 0)::BIGINT AS impressions, coalesce(sum(clicks), 0)::BIGINT AS clicks,
coalesce(sum(media_cost), 0)::DECIMAL(28,6) AS media_cost
"""

ROLLING_TOTALS_SQL = f"""
SELECT campaign_id, window_end, {_METRICS_SQL}
FROM (SELECT *, delivery_date + unnest(range(7))::INT AS window_end FROM delivery)
WHERE campaign_id IS NOT NULL AND delivery_date IS NOT NULL GROUP BY ALL
"""

LATEST_METRICS_SQL = f"""
SELECT placement_id, delivery_date, business_date, versions, {_METRICS_SQL}
FROM (SELECT DISTINCT * FROM delivery) JOIN (
    SELECT placement_id, delivery_date, max(business_date) AS business_date, count(DISTINCT business_date) AS versions
    FROM delivery GROUP BY 1, 2
) USING (placement_id, delivery_date, business_date)
GROUP BY ALL
"""

GOAL_ALERTS_SQL = f"""
FROM (
    SELECT buy_type, buy_id, month_label, goal, delivery_date AS reached_on,
           (sum(impressions) OVER (PARTITION BY buy_type, buy_id, month_label ORDER BY delivery_date))::BIGINT
               AS impressions_to_date
    FROM ({CPM_BUYS_SQL})
    JOIN (SELECT *, placement_id AS adserver_placement_id FROM ({DAILY_IMPRESSIONS_SQL}))
    USING (adserver_placement_id, month_label)
)
WHERE impressions_to_date >= goal
QUALIFY row_number() OVER (PARTITION BY buy_type, buy_id, month_label ORDER BY reached_on) = 1
"""

PLAN_REGISTER_SQL = """
SELECT placement_number, month_label,
       min(snapshot_date) OVER (PARTITION BY placement_number, month_label) AS first_seen,
       snapshot_date AS last_seen, planned_cost, placement_rate, adserver_placement_id,
       snapshot_date < (SELECT max(snapshot_date) FROM plan_snapshots) AS cancelled
FROM plan_snapshots WHERE placement_number IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY placement_number, month_label
    ORDER BY snapshot_date DESC, planned_cost DESC NULLS LAST, placement_rate DESC NULLS LAST,
             adserver_placement_id DESC NULLS LAST) = 1
"""

STREAMING_OUTCOMES_SQL = (
    f"SELECT file_id, report_id, outcome, elapsed_seconds FROM ({RESOLVED_RUNS_SQL})"
)

DOWNLOAD_DELAYS_SQL = f"""
SELECT file_id, landed_name, (epoch_us(landed_at) - epoch_us(ready_at)) // 1000000 AS delay_seconds
FROM (SELECT file_id, min(polled_at) AS ready_at FROM file_polls WHERE status = 'REPORT_AVAILABLE' GROUP BY ALL)
JOIN ({NAMED_FILES_SQL}) USING (file_id)
JOIN raw_reports ON raw_reports.file_name = landed_name
WHERE landed_at BETWEEN ready_at AND ready_at + INTERVAL 24 HOUR
"""
