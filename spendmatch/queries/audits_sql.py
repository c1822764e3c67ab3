"""DuckDB reference SQL for the audit queries."""

from spendmatch.queries.billing_sql import STORED_PLAN_BILL_SQL
from spendmatch.queries.shared_sql import (
    BUY_ROWS_SQL,
    CPM_BUYS_SQL,
    CURRENT_BILL_SQL,
    CURRENT_PLAN_SQL,
    MONTHLY_IMPRESSIONS_SQL,
    CURRENT_BILL_WITH_RULE_SQL,
    adjustments_sql,
    bill_sql,
    decimal_divide_sql,
)

_UNPLANNED_ROWS_SQL = f"""
SELECT * FROM (SELECT *, strftime(delivery_date, '%b-%Y') AS month_label FROM delivery) d
WHERE placement_id IS NOT NULL AND delivery_date IS NOT NULL AND NOT EXISTS (
    FROM ({CURRENT_PLAN_SQL}) p WHERE p.adserver_placement_id = d.placement_id AND p.month_label = d.month_label)
"""

UNPLANNED_DELIVERY_SQL = f"""
SELECT placement_id, month_label,
       CASE WHEN EXISTS (FROM plan_snapshots p
                         WHERE p.adserver_placement_id = d.placement_id AND p.month_label = d.month_label)
            THEN 'dropped_from_plan'
            WHEN placement_id IN (SELECT adserver_placement_id FROM ({CURRENT_PLAN_SQL})) THEN 'outside_planned_months'
            ELSE 'not_in_plan' END AS reason,
       count(DISTINCT delivery_date) AS delivery_days, coalesce(sum(impressions), 0)::BIGINT AS impressions,
       coalesce(sum(media_cost), 0)::DECIMAL(28,6) AS media_cost
FROM ({_UNPLANNED_ROWS_SQL}) d WHERE campaign NOT ILIKE '%DART Search%' GROUP BY placement_id, month_label
"""

UNDELIVERED_PLAN_SQL = f"""
SELECT month_label, publisher, campaign, placement, placement_number, package_id, adserver_placement_id, planned_cost,
       CASE WHEN adserver_placement_id IS NULL THEN 'not_trafficked' WHEN impressions IS NULL THEN 'no_delivery'
            WHEN impressions <= 0 THEN 'no_impressions' END AS reason
FROM ({CURRENT_PLAN_SQL}) LEFT JOIN ({MONTHLY_IMPRESSIONS_SQL}) USING (adserver_placement_id, month_label)
WHERE strptime(month_label, '%b-%Y') < DATE '2020-03-01' AND reason IS NOT NULL
"""

_WORDS_SQL = r"list_distinct([lower(run) FOR run IN regexp_extract_all(placement, '[\p{L}\p{N}]+')])"

SUGGESTED_MATCHES_SQL = f"""
SELECT placement_id, month_label, placement_number,
       len(list_intersect(d.words, p.words)) / greatest(len(list_distinct(d.words || p.words)), 1) AS similarity
FROM (
    SELECT DISTINCT placement_id, month_label, lower(rtrim(campaign, ' ')) AS campaign, {_WORDS_SQL} AS words
    FROM ({_UNPLANNED_ROWS_SQL})
) d JOIN (
    SELECT placement_number, month_label, lower(rtrim(campaign, ' ')) AS campaign, {_WORDS_SQL} AS words
    FROM ({CURRENT_PLAN_SQL}) WHERE adserver_placement_id IS NULL AND placement_number IS NOT NULL
) p USING (campaign, month_label)
WHERE similarity >= 0.5
QUALIFY row_number() OVER (PARTITION BY placement_id, month_label ORDER BY similarity DESC, placement_number) = 1
"""

TERMS_MISMATCHES_SQL = f"""
WITH terms AS (
    SELECT *, regexp_replace(lower(rtrim(delivery_placement_cost_structure, ' ')), '^flat rate$', 'flat') AS served,
           lower(rtrim(plan_cost_method, ' ')) AS bought
    FROM ({CURRENT_BILL_SQL}) WHERE plan_month IS NOT NULL
)
SELECT delivery_placement_id AS placement_id, delivery_month AS month_label, issue, min(delivery_date) AS first_date,
       max(delivery_date) AS last_date, count(*) AS row_count,
       coalesce(sum(delivery_impressions), 0)::BIGINT AS impressions
FROM (
    SELECT *, 'method' AS issue FROM terms WHERE served IS DISTINCT FROM bought
    UNION ALL SELECT *, 'rate' FROM terms
    WHERE served = 'cpm' AND bought = 'cpm' AND delivery_placement_rate IS DISTINCT FROM plan_placement_rate
)
GROUP BY ALL
"""

DOUBLE_CHARGES_SQL = f"""
SELECT delivery_placement_id AS placement_id, delivery_date, count(*) AS charged_rows,
       count(*) FILTER (starts_with(pricing_rule, 'flat')) AS flat_rows,
       count(DISTINCT (delivery_campaign_id, delivery_campaign, delivery_placement, delivery_placement_cost_structure,
                       delivery_placement_rate)) AS delivery_groups,
       sum(delivered_cost)::DECIMAL(28,6) AS charged
FROM ({CURRENT_BILL_WITH_RULE_SQL}) WHERE delivered_cost <> 0
GROUP BY 1, 2 HAVING flat_rows > 1 OR charged_rows > delivery_groups
"""

AUDIT_SAMPLE_SQL = f"""
WITH running AS (
    SELECT *, (sum(charged) OVER (ORDER BY delivery_date, placement_id))::DECIMAL(28,6) AS running_total,
           (sum(charged) OVER ())::DECIMAL(28,6) AS grand_total
    FROM (
        SELECT delivery_date, delivery_placement_id AS placement_id, sum(delivered_cost)::DECIMAL(28,6) AS charged
        FROM ({CURRENT_BILL_SQL}) GROUP BY ALL HAVING charged > 0
    )
)
SELECT delivery_date, placement_id, charged, running_total,
       len(list_filter(range(1, 400, 2), lambda odd: grand_total * odd::INT > 400 * (running_total - charged)
                                                 AND grand_total * odd::INT <= 400 * running_total))::INT AS hits
FROM running WHERE hits > 0
"""

FLAT_FEE_RECOVERY_SQL = f"""
SELECT buy_type, buy_id, month_label, fee, coalesce(sum(delivered_cost), 0)::DECIMAL(28,6) AS billed,
       count(DISTINCT delivery_date) AS billed_days, (fee - billed)::DECIMAL(28,6) AS unbilled
FROM (
    SELECT buy_type, buy_id, month_label, max(planned_cost) AS fee
    FROM ({BUY_ROWS_SQL}) WHERE method = 'flat' GROUP BY ALL
) LEFT JOIN (
    SELECT CASE WHEN plan_package_id IS NULL THEN 'placement' ELSE 'package' END AS buy_type,
           coalesce(plan_package_id, plan_adserver_placement_id) AS buy_id, plan_month AS month_label, delivery_date,
           delivered_cost
    FROM ({CURRENT_BILL_SQL}) WHERE lower(rtrim(plan_cost_method, ' ')) = 'flat' AND delivered_cost IS NOT NULL
) USING (buy_type, buy_id, month_label)
GROUP BY buy_type, buy_id, month_label, fee
"""

FEE_ALLOCATION_SQL = f"""
WITH members AS (
    SELECT package_id, month_label, (round(max(planned_cost), 2) * 100)::HUGEINT AS fee,
           unnest(list(DISTINCT adserver_placement_id)) AS adserver_placement_id
    FROM ({BUY_ROWS_SQL}) WHERE method = 'flat' AND package_id IS NOT NULL GROUP BY package_id, month_label
), weights AS (
    SELECT package_id, month_label, adserver_placement_id AS placement_id, fee,
           greatest(coalesce(impressions, 0), 0) AS served,
           CASE WHEN sum(served) OVER (PARTITION BY package_id, month_label) = 0 THEN 1 ELSE served END AS weight
    FROM members LEFT JOIN ({MONTHLY_IMPRESSIONS_SQL}) USING (adserver_placement_id, month_label)
    WHERE fee > 0 AND adserver_placement_id IS NOT NULL
), shares AS (
    SELECT *, sum(weight) OVER (PARTITION BY package_id, month_label) AS whole, fee * weight // whole AS cents,
           fee * weight % whole AS remainder
    FROM weights
)
SELECT package_id, month_label, placement_id, served AS impressions,
       ((cents + (row_number() OVER (PARTITION BY package_id, month_label ORDER BY remainder DESC, placement_id)
                  <= fee - sum(cents) OVER (PARTITION BY package_id, month_label))::INT
        )::DECIMAL(24,0) * 0.01)::DECIMAL(24,2) AS allocated
FROM shares
"""

_CPM_PROGRESS_SQL = f"""
SELECT buy_type, buy_id, month_label, goal, rate, coalesce(sum(impressions), 0)::BIGINT AS delivered
FROM ({CPM_BUYS_SQL}) LEFT JOIN ({MONTHLY_IMPRESSIONS_SQL}) USING (adserver_placement_id, month_label) GROUP BY ALL
"""

OVERDELIVERY_SQL = f"""
SELECT *, delivered - goal AS excess, {decimal_divide_sql("excess * rate", "1000")}::DECIMAL(28,6) AS excess_cost
FROM ({_CPM_PROGRESS_SQL}) WHERE delivered > goal
"""

SHORTFALL_CARRYOVER_SQL = f"""
WITH RECURSIVE months AS (
    SELECT buy_type, buy_id, strptime(month_label, '%b-%Y')::DATE AS month_start, goal, delivered,
           row_number() OVER (PARTITION BY buy_type, buy_id ORDER BY month_start) AS step
    FROM ({_CPM_PROGRESS_SQL}) WHERE month_start < DATE '2020-03-01'
), carried AS (
    SELECT *, 0::BIGINT AS owed_in, greatest(0, goal - delivered) AS owed_out FROM months WHERE step = 1
    UNION ALL
    SELECT m.*, c.owed_out, greatest(0, c.owed_out + m.goal - m.delivered)
    FROM carried c JOIN months m ON m.buy_type = c.buy_type AND m.buy_id = c.buy_id AND m.step = c.step + 1
)
SELECT * EXCLUDE (step) FROM carried
"""

CAPPED_SPEND_SQL = f"""
WITH days AS (
    SELECT if(plan_package_id IS NULL, 'placement', 'package') AS buy_type,
           coalesce(plan_package_id, plan_adserver_placement_id) AS buy_id, plan_month AS month_label, delivery_date,
           sum(delivered_cost)::DECIMAL(28,6) AS charged
    FROM ({CURRENT_BILL_SQL}) WHERE lower(rtrim(plan_cost_method, ' ')) = 'cpm' AND delivered_cost IS NOT NULL
    GROUP BY ALL
), caps AS (
    SELECT buy_type, buy_id, month_label, max(planned_cost) AS cap
    FROM ({BUY_ROWS_SQL}) WHERE method = 'cpm' AND planned_cost > 0 GROUP BY ALL
), paid AS (
    SELECT *, least(cap, sum(charged) OVER (PARTITION BY buy_type, buy_id, month_label ORDER BY delivery_date)) AS total
    FROM days LEFT JOIN caps USING (buy_type, buy_id, month_label)
)
SELECT * EXCLUDE (total), (total - lag(total, 1, 0) OVER by_day)::DECIMAL(28,6) AS payable
FROM paid WINDOW by_day AS (PARTITION BY buy_type, buy_id, month_label ORDER BY delivery_date)
"""

_VALID_KEY_DELIVERY_SQL = (
    "FROM delivery WHERE placement_id IS NOT NULL AND delivery_date IS NOT NULL"
)

_CORRECTED_DELIVERY_SQL = f"""
SELECT DISTINCT * {_VALID_KEY_DELIVERY_SQL} QUALIFY business_date = max(business_date) OVER (PARTITION BY placement_id, delivery_date)
"""

RESTATEMENT_CREDITS_SQL = adjustments_sql(
    bill_sql(_VALID_KEY_DELIVERY_SQL, CURRENT_PLAN_SQL, "package_id, month_label"),
    bill_sql(_CORRECTED_DELIVERY_SQL, CURRENT_PLAN_SQL, "package_id, month_label"),
)

_ON_TIME_DELIVERY_SQL = "FROM delivery WHERE delivery_date IS NULL OR business_date - last_day(delivery_date) <= 3"

LATE_TRUE_UPS_SQL = adjustments_sql(
    bill_sql(_ON_TIME_DELIVERY_SQL, CURRENT_PLAN_SQL, "package_id, month_label"),
    CURRENT_BILL_SQL,
)

OVERBILLING_SQL = adjustments_sql(STORED_PLAN_BILL_SQL, CURRENT_BILL_SQL)
