"""DuckDB reference SQL for the delivery queries."""

from spendmatch import schemas
from spendmatch.queries.shared_sql import (
    DAILY_IMPRESSIONS_SQL,
    LOADED_DELIVERY_SQL,
    daily_delivery_sql,
)

_DUPLICATE_ROW_NUMBER_SQL = (
    f"row_number() OVER (PARTITION BY {', '.join(schemas.DELIVERY.names)})"
)

DAILY_DELIVERY_SQL = daily_delivery_sql("FROM delivery")

UPSERTED_DELIVERY_SQL = f"""
SELECT * EXCLUDE (is_new)
FROM (SELECT *, false AS is_new FROM delivery UNION ALL SELECT *, true FROM ({LOADED_DELIVERY_SQL}))
WHERE delivery_date IS NOT NULL AND placement_id IS NOT NULL
QUALIFY rank() OVER (PARTITION BY delivery_date, placement_id ORDER BY business_date DESC, is_new DESC) = 1
"""

QUALITY_SUMMARY_SQL = f"""
SELECT business_date, count(*) AS row_count,
       count(*) FILTER (delivery_date IS NULL OR placement_id IS NULL) AS missing_key,
       count(*) FILTER (campaign IS NULL) AS missing_campaign,
       count(*) FILTER ({" OR ".join(f"{name} < 0" for name in schemas.MEASURES)}) AS negative_measure,
       count(*) FILTER (viewable_impressions > impressions) AS excess_viewable,
       count(*) FILTER (clicks > impressions) AS excess_clicks,
       count(*) FILTER (video_completions > video_plays) AS excess_completions,
       count(*) FILTER (copy_no > 1) AS repeated_rows
FROM (SELECT *, {_DUPLICATE_ROW_NUMBER_SQL} AS copy_no FROM delivery) GROUP BY ALL
"""

OVERCOUNT_SQL = f"""
SELECT campaign_id, date_trunc('month', delivery_date)::DATE AS month_start,
       coalesce(sum(impressions), 0)::BIGINT AS stored_impressions,
       coalesce(sum(impressions) FILTER (copy_no > 1), 0)::BIGINT AS repeated_impressions,
       coalesce(sum(impressions) FILTER (copy_no = 1 AND business_date < newest), 0)::BIGINT AS superseded_impressions,
       coalesce(sum(impressions) FILTER (copy_no = 1 AND business_date = newest), 0)::BIGINT AS clean_impressions
FROM (
    SELECT *, {_DUPLICATE_ROW_NUMBER_SQL} AS copy_no, max(business_date) OVER (PARTITION BY delivery_date, placement_id) AS newest
    FROM delivery WHERE delivery_date IS NOT NULL AND placement_id IS NOT NULL
)
GROUP BY ALL
"""

ARRIVAL_LAG_SQL = """
SELECT month_start, lag_days, count(*) AS row_count, coalesce(sum(impressions), 0)::BIGINT AS impressions, arrived_share
FROM (
    SELECT impressions, date_trunc('month', delivery_date)::DATE AS month_start,
           (business_date - delivery_date)::INT AS lag_days,
           cume_dist() OVER (PARTITION BY month_start ORDER BY lag_days) AS arrived_share
    FROM delivery WHERE delivery_date IS NOT NULL
)
GROUP BY ALL
"""

ANOMALIES_SQL = f"""
WITH days AS ({DAILY_IMPRESSIONS_SQL}), judged AS (
    SELECT d.placement_id, d.delivery_date, d.impressions, median(r.impressions::DOUBLE) AS baseline
    FROM days d JOIN days r
      ON r.placement_id = d.placement_id AND r.delivery_date BETWEEN d.delivery_date - 14 AND d.delivery_date - 1
    GROUP BY ALL HAVING count(*) >= 7 AND baseline > 0
)
SELECT *, CASE WHEN impressions > 4 * baseline THEN 'spike' WHEN impressions < baseline / 4 THEN 'drop' END AS anomaly
FROM judged WHERE anomaly IS NOT NULL
"""

NAME_HISTORY_SQL = """
WITH days AS (
    SELECT placement_id, delivery_date, lower(rtrim(placement, ' ')) AS name FROM delivery
    WHERE placement_id IS NOT NULL AND delivery_date IS NOT NULL AND placement IS NOT NULL
    GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (
        PARTITION BY placement_id, delivery_date ORDER BY sum(coalesce(impressions, 0)) DESC, name) = 1
), runs AS (
    SELECT placement_id, name, min(delivery_date) AS first_date, max(delivery_date) AS last_date
    FROM (
        SELECT *, row_number() OVER (PARTITION BY placement_id ORDER BY delivery_date)
                - row_number() OVER (PARTITION BY placement_id, name ORDER BY delivery_date) AS run
        FROM days
    )
    GROUP BY placement_id, name, run
)
SELECT placement_id, (row_number() OVER life)::INT AS version, name AS placement, first_date, last_date,
       lead(first_date) OVER life IS NULL AS is_current
FROM runs WINDOW life AS (PARTITION BY placement_id ORDER BY first_date)
"""

FLIGHTS_SQL = f"""
WITH runs AS (
    SELECT placement_id, min(delivery_date) AS start_date, max(delivery_date) AS end_date,
           sum(impressions)::BIGINT AS impressions
    FROM (
        SELECT *, delivery_date - (row_number() OVER (PARTITION BY placement_id ORDER BY delivery_date))::INT AS run
        FROM ({DAILY_IMPRESSIONS_SQL})
    )
    GROUP BY placement_id, run
)
SELECT placement_id, (row_number() OVER life)::INT AS flight_no, start_date, end_date,
       (end_date - start_date + 1)::INT AS live_days, impressions,
       (start_date - lag(end_date) OVER life - 1)::INT AS dark_days_before
FROM runs WINDOW life AS (PARTITION BY placement_id ORDER BY start_date)
"""


def _rate_sql(numerator: str, denominator: str) -> str:
    denominator_sum = f"sum({denominator}) FILTER ({numerator} IS NOT NULL)"
    return f"CASE WHEN {denominator_sum} > 0 THEN (sum({numerator}) FILTER ({denominator} IS NOT NULL))::DOUBLE / {denominator_sum} END"


WEEKLY_PERFORMANCE_SQL = f"""
WITH weeks AS (
    SELECT campaign_id, date_trunc('week', delivery_date)::DATE AS week_start,
           count(DISTINCT placement_id) AS placements, coalesce(sum(impressions), 0)::BIGINT AS impressions,
           {_rate_sql("clicks", "impressions")} AS click_rate,
           {_rate_sql("viewable_impressions", "impressions")} AS viewable_rate,
           {_rate_sql("video_completions", "video_plays")} AS completion_rate,
           1000 * {_rate_sql("media_cost", "impressions")} AS server_cpm
    FROM delivery WHERE campaign_id IS NOT NULL AND delivery_date IS NOT NULL GROUP BY 1, 2
)
SELECT w.*, w.impressions - earlier.impressions AS impressions_change
FROM weeks w LEFT JOIN weeks earlier ON earlier.campaign_id = w.campaign_id AND earlier.week_start = w.week_start - 7
"""

HEAVY_PLACEMENTS_SQL = """
SELECT *, (sum(impressions) OVER (PARTITION BY month_start))::BIGINT AS month_impressions
FROM (
    SELECT date_trunc('month', delivery_date)::DATE AS month_start, placement_id,
           sum(impressions)::BIGINT AS impressions
    FROM delivery WHERE delivery_date IS NOT NULL AND placement_id IS NOT NULL AND impressions > 0 GROUP BY ALL
)
QUALIFY impressions * 200 >= month_impressions
"""
