"""DuckDB reference SQL for the billing queries."""

from spendmatch.queries.planning_sql import CLIENT_PLANS_SQL
from spendmatch.queries.shared_sql import (
    CURRENT_BILL_SQL,
    CURRENT_PLAN_SQL,
    FISCAL_PLAN_SQL,
    LOADED_DELIVERY_SQL,
    CURRENT_BILL_WITH_RULE_SQL,
    adjustments_sql,
    bill_sql,
)

STORED_PLAN_BILL_SQL = bill_sql("FROM delivery", "FROM plan_snapshots", "package_id")

FRESH_EXTRACT_BILL_SQL = bill_sql(
    f"FROM delivery UNION ALL {LOADED_DELIVERY_SQL}", FISCAL_PLAN_SQL, "package_id"
)

_AS_OF_SNAPSHOT_SQL = """(
    SELECT max(s.snapshot_date) FROM (SELECT DISTINCT snapshot_date FROM plan_snapshots) s
    WHERE s.snapshot_date <= delivery_date
)"""

_AS_OF_BILL_BASE_SQL = bill_sql(
    "FROM delivery",
    "SELECT DISTINCT * FROM plan_snapshots",
    "snapshot_date, package_id, month_label",
    _AS_OF_SNAPSHOT_SQL,
)

AS_OF_BILL_SQL = (
    f"SELECT *, {_AS_OF_SNAPSHOT_SQL} AS snapshot_date FROM ({_AS_OF_BILL_BASE_SQL})"
)

_PREVIOUS_PLAN_SQL = """
SELECT DISTINCT * FROM plan_snapshots
WHERE snapshot_date = (SELECT DISTINCT snapshot_date FROM plan_snapshots ORDER BY 1 DESC LIMIT 1 OFFSET 1)
"""

_PREVIOUS_BILL_SQL = bill_sql(
    "FROM delivery", _PREVIOUS_PLAN_SQL, "package_id, month_label"
)

ADJUSTMENTS_SQL = adjustments_sql(_PREVIOUS_BILL_SQL, CURRENT_BILL_SQL)

RULE_SUMMARY_SQL = f"""
SELECT delivery_month AS month_label, pricing_rule, count(*) AS row_count,
       count(*) - count(plan_month) AS unmatched_rows, count(*) - count(delivered_cost) AS unpriced_rows,
       coalesce(sum(delivery_impressions), 0)::BIGINT AS impressions,
       sum(delivered_cost)::DECIMAL(28,6) AS delivered_cost
FROM ({CURRENT_BILL_WITH_RULE_SQL}) GROUP BY 1, 2
"""

PUBLISHER_STATEMENTS_SQL = f"""
SELECT lower(rtrim(plan_publisher, ' ')) AS publisher, lower(rtrim(plan_product, ' ')) AS product,
       delivery_month AS month_label, count(DISTINCT delivery_placement_id) AS placements,
       count(*) - count(delivered_cost) AS unpriced_rows, round(sum(delivered_cost), 2)::DECIMAL(24,2) AS amount_due,
       round(sum(delivery_media_cost) FILTER (delivered_cost IS NOT NULL), 2)::DECIMAL(24,2) AS server_cost,
       (amount_due - server_cost)::DECIMAL(24,2) AS cost_gap
FROM ({CURRENT_BILL_SQL}) WHERE plan_month IS NOT NULL GROUP BY 1, 2, 3
"""

FISCAL_SUBTOTALS_SQL = f"""
SELECT (3 - grouping(fiscal_year) - grouping(fiscal_quarter) - grouping(product))::INT AS depth,
       fiscal_year, fiscal_quarter, product, count(*) AS row_count,
       coalesce(sum(delivery_impressions), 0)::BIGINT AS impressions, sum(delivered_cost)::DECIMAL(28,6) AS spend
FROM (
    SELECT *, (year(delivery_date) + (month(delivery_date) >= 7)::INT)::INT AS fiscal_year,
           ((quarter(delivery_date) + 1) % 4 + 1)::INT AS fiscal_quarter, lower(rtrim(plan_product, ' ')) AS product
    FROM ({CURRENT_BILL_SQL}) WHERE delivery_date IS NOT NULL
)
GROUP BY ROLLUP (fiscal_year, fiscal_quarter, product)
"""

TOP_PLACEMENTS_SQL = f"""
SELECT publisher, month_label,
       (row_number() OVER (PARTITION BY publisher, month_label ORDER BY spend DESC, placement_id))::INT AS cost_rank,
       placement_id, spend, spend::DOUBLE / sum(spend) OVER (PARTITION BY publisher, month_label) AS spend_share
FROM (
    SELECT lower(rtrim(plan_publisher, ' ')) AS publisher, delivery_month AS month_label,
           delivery_placement_id AS placement_id, sum(delivered_cost)::DECIMAL(28,6) AS spend
    FROM ({CURRENT_BILL_SQL}) WHERE plan_month IS NOT NULL GROUP BY ALL HAVING spend > 0
)
QUALIFY cost_rank <= 10
"""

BUDGET_PACING_SQL = f"""
WITH named AS (
    SELECT lower(rtrim(campaign, ' ')) AS campaign, strptime(month_label, '%b-%Y')::DATE AS month_start, package_id,
           planned_cost
    FROM ({CURRENT_PLAN_SQL}) WHERE campaign IS NOT NULL
), budgets AS (
    SELECT campaign, month_start, coalesce(sum(planned_cost), 0)::DECIMAL(28,6) AS budget
    FROM (
        FROM named WHERE package_id IS NULL
        UNION ALL SELECT campaign, month_start, package_id, max(planned_cost) FROM named WHERE package_id IS NOT NULL
        GROUP BY ALL
    )
    GROUP BY ALL
), days AS (
    SELECT *, unnest(generate_series(month_start, last_day(month_start), INTERVAL 1 DAY))::DATE AS pace_date
    FROM budgets
), costs AS (
    SELECT lower(rtrim(plan_campaign, ' ')) AS campaign, delivery_date AS pace_date, sum(delivered_cost) AS cost
    FROM ({CURRENT_BILL_SQL}) GROUP BY ALL
)
SELECT campaign, pace_date, budget, coalesce(cost, 0)::DECIMAL(28,6) AS spend,
       (sum(spend) OVER (PARTITION BY campaign, month_start ORDER BY pace_date))::DECIMAL(28,6) AS spend_to_date,
       CASE WHEN budget > 0
            THEN spend_to_date / (budget::DOUBLE * day(pace_date) / day(last_day(pace_date))) END AS pace
FROM days LEFT JOIN costs USING (campaign, pace_date) WHERE pace_date <= (SELECT max(delivery_date) FROM delivery)
"""

# The bill has no client or close date column, so encode them in the publisher and campaign columns, respectively.
_CLIENT_AS_PUBLISHER_SQL = f"SELECT * REPLACE (client_key AS publisher) FROM (SELECT DISTINCT * FROM ({CLIENT_PLANS_SQL}))"

CLIENT_CLAIMS_SQL = f"""
SELECT client_key, placement_id, month_label,
       CASE count(client_key) OVER (PARTITION BY placement_id, month_label)
           WHEN 0 THEN 'unclaimed' WHEN 1 THEN 'invoiced' ELSE 'contested' END AS state,
       impressions, coalesce(bill_rows, 0) AS bill_rows, cost
FROM (
    SELECT placement_id, strftime(delivery_date, '%b-%Y') AS month_label,
           sum(coalesce(impressions, 0))::BIGINT AS impressions
    FROM delivery WHERE campaign NOT ILIKE '%DART Search%' GROUP BY ALL
) LEFT JOIN (
    SELECT plan_publisher AS client_key, delivery_placement_id AS placement_id, plan_month AS month_label,
           count(*) AS bill_rows, sum(delivered_cost)::DECIMAL(28,6) AS cost
    FROM ({bill_sql("FROM delivery", _CLIENT_AS_PUBLISHER_SQL, "client_key, package_id, month_label")}) GROUP BY ALL
) USING (placement_id, month_label)
"""

_DELIVERY_AS_OF_CLOSES_SQL = """
SELECT delivery.* REPLACE (close_date || campaign AS campaign)
FROM delivery JOIN closes ON business_date <= close_date AND delivery_date < date_trunc('month', close_date)
"""
_SNAPSHOT_AS_OF_CLOSE_SQL = _AS_OF_SNAPSHOT_SQL.replace(
    "delivery_date", "campaign[:10]::DATE"
)
_BILLS_AS_OF_CLOSES_SQL = bill_sql(
    _DELIVERY_AS_OF_CLOSES_SQL,
    "SELECT DISTINCT * FROM plan_snapshots",
    "snapshot_date, package_id, month_label",
    _SNAPSHOT_AS_OF_CLOSE_SQL,
)

LEDGER_SQL = f"""
WITH closes AS (
    SELECT unnest(generate_series(date_trunc('month', min(business_date)), DATE '2020-03-01', INTERVAL 1 MONTH))::DATE
           + 2 AS close_date
    FROM delivery
), balances AS (
    SELECT delivery_campaign[:10]::DATE AS close_date, delivery_placement_id AS placement_id,
           delivery_month AS month_label, sum(delivered_cost) AS cost
    FROM ({_BILLS_AS_OF_CLOSES_SQL}) GROUP BY ALL
)
SELECT close_date, placement_id, month_label,
       if(month_label = strftime(close_date - 3, '%b-%Y'), 'invoice', 'adjustment') AS entry_type,
       (coalesce(cost, 0) - coalesce(lag(cost) OVER (PARTITION BY placement_id, month_label ORDER BY close_date), 0))
           ::DECIMAL(28,6) AS amount,
       coalesce(cost, 0)::DECIMAL(28,6) AS balance
FROM (SELECT *, unnest((SELECT list(close_date) FROM closes)) AS close_date
      FROM (SELECT DISTINCT placement_id, month_label FROM balances))
LEFT JOIN balances USING (close_date, placement_id, month_label)
QUALIFY amount <> 0
"""
