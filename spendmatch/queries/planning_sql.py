"""DuckDB reference SQL for the planning queries."""

from spendmatch.queries.shared_sql import (
    CURRENT_PLAN_SQL,
    FISCAL_PLAN_SQL,
    MONTHLY_PLAN_SQL,
    PLAN_COLUMNS,
    inherited_terms_sql,
)

CLIENT_PLANS_SQL = f"""
SELECT client_key, {PLAN_COLUMNS} FROM ({inherited_terms_sql("month_start >= DATE '2018-07-01'")})
"""

MONTHLY_OVERVIEW_SQL = """
SELECT month_start, count(*) FILTER (kind = 'package') AS header_rows, count(*) FILTER (kind <> 'package') AS line_rows,
       count(*) FILTER (kind IS NULL) AS untyped_rows,
       coalesce(sum(planned_cost) FILTER (kind = 'package'), 0)::DECIMAL(28,6) AS header_cost,
       coalesce(sum(planned_cost) FILTER (kind <> 'package'), 0)::DECIMAL(28,6) AS line_cost
FROM (SELECT *, lower(rtrim(package_type, ' ')) AS kind FROM plan_source)
WHERE lower(rtrim(client, ' ')) = 'l''orvanne & co' AND lower(rtrim(media, ' ')) = 'interactive'
  AND month_start >= DATE '2018-07-01'
GROUP BY month_start
"""

REFRESHED_PLAN_SQL = f"""
SELECT * FROM plan_snapshots
WHERE snapshot_date = (SELECT max(snapshot_date) FROM plan_snapshots) AND month_label <> 'Feb-2020'
UNION ALL {MONTHLY_PLAN_SQL}
"""


def _timeline_sql(plan_query: str) -> str:
    """Build CTEs ending in ``timeline``, which has one row per plan line and snapshot date."""
    return f"""
    WITH piled AS ({plan_query}), versions AS (
        SELECT placement_number, month_label, snapshot_date, true AS present, planned_cost, planned_impressions,
               placement_rate, lower(rtrim(cost_method, ' ')) AS method
        FROM piled WHERE placement_number IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY placement_number, month_label, snapshot_date
            ORDER BY planned_cost DESC NULLS LAST, planned_impressions DESC NULLS LAST,
                     placement_rate DESC NULLS LAST, method DESC NULLS LAST) = 1
    ), grid AS (
        SELECT *, unnest((SELECT list(DISTINCT snapshot_date) FROM piled)) AS snapshot_date
        FROM (SELECT DISTINCT placement_number, month_label FROM versions)
    ), timeline AS (
        SELECT *, (present, planned_cost, planned_impressions, placement_rate, method)::VARCHAR AS state,
               state IS DISTINCT FROM lag(state) OVER line AS differs, lag(present) OVER line AS was_present,
               lag(snapshot_date) OVER line AS previous_date, lag(planned_cost) OVER line AS old_cost,
               lag(placement_rate) OVER line AS old_rate
        FROM grid LEFT JOIN versions USING (placement_number, month_label, snapshot_date)
        WINDOW line AS (PARTITION BY placement_number, month_label ORDER BY snapshot_date)
    )
    """


_CHANGES_SQL = """
SELECT snapshot_date, placement_number, month_label, previous_date,
       CASE WHEN was_present IS NULL THEN 'added' WHEN present IS NULL THEN 'removed' ELSE 'changed' END AS change_type,
       old_cost, planned_cost AS new_cost, old_rate, placement_rate AS new_rate
FROM timeline WHERE differs AND previous_date IS NOT NULL
"""

SNAPSHOT_DIFF_SQL = _timeline_sql("FROM plan_snapshots") + _CHANGES_SQL

_PRICING_COLUMNS = """
placement_number, month_label, planned_cost, planned_impressions, placement_rate,
lower(rtrim(cost_method, ' ')) AS method, adserver_placement_id, package_id, lower(rtrim(package_type, ' ')) AS kind
"""


def _representative_row_sql(relation: str, other_relation: str) -> str:
    return f"""
    FROM (SELECT *, true AS differs FROM (FROM {relation} EXCEPT FROM {other_relation}) UNION ALL SELECT *, false FROM {relation})
    QUALIFY row_number() OVER (
        PARTITION BY placement_number, month_label
        ORDER BY differs DESC, planned_cost DESC NULLS LAST, planned_impressions DESC NULLS LAST,
                 placement_rate DESC NULLS LAST, method DESC NULLS LAST, adserver_placement_id DESC NULLS LAST,
                 package_id DESC NULLS LAST) = 1
    """


PENDING_CHANGES_SQL = f"""
WITH previous AS (SELECT max(snapshot_date) FROM plan_snapshots WHERE snapshot_date < DATE '2020-03-21'),
     stored AS (SELECT {_PRICING_COLUMNS} FROM plan_snapshots WHERE snapshot_date = (FROM previous)),
     fresh AS (SELECT {_PRICING_COLUMNS} FROM ({FISCAL_PLAN_SQL}))
SELECT DATE '2020-03-21' AS snapshot_date, coalesce(o.placement_number, n.placement_number) AS placement_number,
       coalesce(o.month_label, n.month_label) AS month_label, (FROM previous) AS previous_date,
       CASE WHEN o.differs IS NULL THEN 'added' WHEN n.differs IS NULL THEN 'removed' ELSE 'changed' END AS change_type,
       o.planned_cost AS old_cost, n.planned_cost AS new_cost, o.placement_rate AS old_rate,
       n.placement_rate AS new_rate, o.adserver_placement_id AS old_adserver_id,
       n.adserver_placement_id AS new_adserver_id, o.package_id AS old_package_id, n.package_id AS new_package_id
FROM ({_representative_row_sql("stored", "fresh")}) o FULL JOIN ({_representative_row_sql("fresh", "stored")}) n
    ON o.placement_number IS NOT DISTINCT FROM n.placement_number AND o.month_label = n.month_label
WHERE o.differs OR n.differs
"""

TERMS_HISTORY_SQL = f"""
{_timeline_sql("FROM plan_snapshots")}
SELECT placement_number, month_label, snapshot_date AS valid_from,
       lead(snapshot_date) OVER (PARTITION BY placement_number, month_label ORDER BY snapshot_date) AS valid_to,
       method AS cost_method, planned_cost, planned_impressions, placement_rate
FROM timeline WHERE differs QUALIFY present
"""

INTEGRITY_FINDINGS_SQL = """
WITH dated AS (
    SELECT *, lower(rtrim(package_type, ' ')) AS kind, count(*) OVER (PARTITION BY placement_key, month_start) AS copies
    FROM plan_source WHERE month_start IS NOT NULL
), headers AS (FROM dated WHERE kind = 'package'), lines AS (FROM dated WHERE kind <> 'package')
SELECT placement_key, month_start, issue, count(*) AS row_count
FROM (
    SELECT *, 'no_type' AS issue FROM dated WHERE kind IS NULL
    UNION ALL SELECT *, 'child_without_package' FROM dated WHERE kind = 'child' AND package_id IS NULL
    UNION ALL SELECT *, 'unknown_package' FROM lines
        WHERE package_id IS NOT NULL AND package_id NOT IN (SELECT placement_key FROM headers)
    UNION ALL SELECT *, 'header_in_other_month' FROM lines l
        WHERE package_id IN (SELECT placement_key FROM headers)
          AND NOT EXISTS (FROM headers h WHERE h.placement_key = l.package_id AND h.month_start = l.month_start)
    UNION ALL SELECT *, 'repeated_key' FROM dated WHERE copies > 1
    UNION ALL SELECT *, 'shared_adserver_id' FROM lines l
        WHERE EXISTS (FROM lines o WHERE o.adserver_placement_id = l.adserver_placement_id
                      AND o.month_start = l.month_start AND o.placement_key <> l.placement_key)
    UNION ALL SELECT *, 'negative_cost' FROM dated WHERE planned_cost < 0
)
GROUP BY ALL
"""

CHILD_COUNT_DILUTION_SQL = f"""
SELECT package_id, month_label, count(*) AS month_children, count(adserver_placement_id) AS trafficked_children,
       table_children, table_children / count(*) AS dilution
FROM ({CURRENT_PLAN_SQL})
JOIN (SELECT package_id, count(*) AS table_children FROM plan_snapshots GROUP BY ALL) USING (package_id)
GROUP BY package_id, month_label, table_children
"""

BUDGET_BY_QUARTER_SQL = """
WITH typed AS (
    SELECT DISTINCT *, lower(rtrim(package_type, ' ')) = 'package' AS is_header
    FROM plan_source WHERE month_start IS NOT NULL AND package_type IS NOT NULL
)
SELECT lower(rtrim(client, ' ')) AS client, lower(rtrim(media, ' ')) AS media, lower(rtrim(product, ' ')) AS product,
       (year(month_start) + (month(month_start) >= 7)::INT)::INT AS fiscal_year,
       coalesce(sum(planned_cost) FILTER (quarter(month_start) = 3), 0)::DECIMAL(28,6) AS q1_cost,
       coalesce(sum(planned_cost) FILTER (quarter(month_start) = 4), 0)::DECIMAL(28,6) AS q2_cost,
       coalesce(sum(planned_cost) FILTER (quarter(month_start) = 1), 0)::DECIMAL(28,6) AS q3_cost,
       coalesce(sum(planned_cost) FILTER (quarter(month_start) = 2), 0)::DECIMAL(28,6) AS q4_cost,
       coalesce(sum(planned_cost), 0)::DECIMAL(28,6) AS total_cost
FROM typed r
WHERE is_header
   OR NOT EXISTS (FROM typed h WHERE h.is_header AND h.placement_key = r.package_id AND h.month_start = r.month_start)
GROUP BY 1, 2, 3, 4
"""

LINKED_GROUPS_SQL = """
WITH RECURSIVE lines AS (
    SELECT DISTINCT placement_key, package_id, adserver_placement_id FROM plan_source
), links AS (
    SELECT a.placement_key AS one, b.placement_key AS other FROM lines a JOIN lines b ON a.package_id = b.placement_key
    UNION SELECT b.placement_key, a.placement_key FROM lines a JOIN lines b ON a.package_id = b.placement_key
    UNION SELECT a.placement_key, b.placement_key FROM lines a JOIN lines b USING (adserver_placement_id)
), reached AS (
    SELECT placement_key, placement_key AS origin FROM lines
    UNION SELECT other, origin FROM reached JOIN links ON one = placement_key WHERE origin < other
), members AS (
    SELECT placement_key, min(origin) AS group_key FROM reached GROUP BY ALL
)
SELECT placement_key, group_key, group_size, adserver_ids
FROM members JOIN (
    SELECT group_key, count(DISTINCT placement_key) AS group_size, count(DISTINCT adserver_placement_id) AS adserver_ids
    FROM members JOIN lines USING (placement_key) GROUP BY ALL
) USING (group_key)
"""
