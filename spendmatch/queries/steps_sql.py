"""DuckDB reference SQL for the expected results of the single-step queries."""

from spendmatch import schemas
from spendmatch.queries.catalog_sql import READABLE_PAGES_SQL
from spendmatch.queries.loads_sql import PLAN_RECORDS_SQL
from spendmatch.queries.shared_sql import (
    DATA_LINES_SQL,
    FISCAL_PLAN_SQL,
    LOADED_DELIVERY_SQL,
    NAMED_FILES_SQL,
    PARSED_LINES_SQL,
    PLAN_COLUMNS,
    RAW_REPORTS_SQL,
    SPLIT_FILES_SQL,
    inherited_terms_sql,
    delivery_plan_join_sql,
    bill_with_rule_sql,
)

TRIMMED_LINES_SQL = f"""
SELECT file_name, unnest(range(13, len(lines))) AS line_no, unnest(lines[13:len(lines) - 1]) AS line
FROM ({SPLIT_FILES_SQL}) WHERE len(lines) > 13
"""

TYPED_LINES_SQL = f"""
SELECT file_name, line_no, {", ".join(schemas.REPORT_ROW.names)} FROM ({PARSED_LINES_SQL}) WHERE reason IS NULL
"""

REPORT_DATES_SQL = f"SELECT file_name, business_date + 1 AS run_date, business_date FROM ({RAW_REPORTS_SQL})"

STAGED_LINES_SQL = f"""
SELECT line, business_date, report || '_' || business_date || '.csv' AS clean_name FROM ({DATA_LINES_SQL})
"""

APPENDED_DELIVERY_SQL = f"SELECT * FROM delivery UNION ALL {LOADED_DELIVERY_SQL}"

HEADERLESS_RECORDS_SQL = (
    f"SELECT file_name, record_no, record FROM ({PLAN_RECORDS_SQL})"
)

_CLIENT_FILTER = (
    "lower(rtrim(client, ' ')) = 'acme' AND lower(rtrim(media, ' ')) = 'interactive'"
)
_CLIENT_DATE_RANGE_FILTER = f"{_CLIENT_FILTER} AND month_start >= DATE '2018-07-01'"
_LINE_COLUMNS = ", ".join(schemas.PLAN_SOURCE.names[2:])

MONTH_SELECTION_SQL = f"SELECT * FROM plan_source WHERE {_CLIENT_FILTER} AND month_start = DATE '2020-02-01'"

RANGE_SELECTION_SQL = f"SELECT * FROM plan_source WHERE {_CLIENT_DATE_RANGE_FILTER}"

PACKAGE_HEADERS_SQL = f"""
SELECT {_LINE_COLUMNS} FROM ({RANGE_SELECTION_SQL}) WHERE lower(rtrim(package_type, ' ')) = 'package'
"""

PLAN_LINES_SQL = f"""
SELECT {_LINE_COLUMNS} FROM ({RANGE_SELECTION_SQL}) WHERE lower(rtrim(package_type, ' ')) <> 'package'
"""

LINES_PER_HEADER_SQL = f"""
SELECT placement_key, month_start, planned_cost,
       (SELECT count(*) FROM ({PLAN_LINES_SQL}) l
        WHERE l.package_id = h.placement_key AND l.month_start = h.month_start) AS lines
FROM ({PACKAGE_HEADERS_SQL}) h
"""

FLAT_COST_BY_PUBLISHER_SQL = f"""
SELECT lower(rtrim(publisher, ' ')) AS publisher, month_start, count(*) AS row_count,
       sum(planned_cost)::DECIMAL(28,6) AS planned_cost
FROM ({RANGE_SELECTION_SQL}) WHERE lower(rtrim(cost_method, ' ')) = 'flat' GROUP BY 1, 2
"""

STAMPED_LINES_SQL = f"""
SELECT {PLAN_COLUMNS} FROM (
    SELECT *, DATE '2020-03-21' AS snapshot_date, strftime(month_start, '%b-%Y') AS month_label FROM ({PLAN_LINES_SQL})
)
"""

SNAPSHOT_SIZES_SQL = f"""
SELECT snapshot_date, month_label, count(*) AS lines FROM (FROM plan_snapshots UNION ALL {STAMPED_LINES_SQL})
GROUP BY ALL
"""

INHERITED_TERMS_SQL = (
    f"SELECT {_LINE_COLUMNS} FROM ({inherited_terms_sql(_CLIENT_DATE_RANGE_FILTER)})"
)

PLAN_PREVIEW_SQL = f"SELECT * FROM ({FISCAL_PLAN_SQL}) ORDER BY ALL NULLS FIRST LIMIT 5"

EXPORT_NAMES_SQL = f"""
SELECT month_start, strftime(month_start, 'monthly_plan_%Y-%m_2020-03-21') AS export_name, count(*) AS lines
FROM ({PLAN_LINES_SQL}) GROUP BY ALL
"""

STORED_DELIVERY_SQL = "SELECT * FROM delivery"

BILLABLE_DELIVERY_SQL = (
    "SELECT * FROM delivery WHERE campaign NOT ILIKE '%DART Search%'"
)

BILLING_CALENDAR_SQL = """
SELECT DISTINCT placement_id, delivery_date, strftime(delivery_date, '%b-%Y') AS month_label,
       day(last_day(delivery_date))::INT AS days_in_month
FROM delivery
"""

PACKAGE_SIZES_SQL = """
SELECT package_id, count(*) AS child_num FROM plan_snapshots WHERE package_id IS NOT NULL GROUP BY ALL
"""

PLAN_WITH_CHILD_COUNT_SQL = (
    f"SELECT * FROM plan_snapshots LEFT JOIN ({PACKAGE_SIZES_SQL}) USING (package_id)"
)

TRAFFICKED_PLAN_SQL = (
    f"{PLAN_WITH_CHILD_COUNT_SQL} WHERE adserver_placement_id IS NOT NULL"
)

PLAN_SIDE_SQL = f"""
SELECT month_label AS plan_month, {", ".join(f"{name} AS plan_{name}" for name in schemas.PLAN.names[2:])}, child_num
FROM ({TRAFFICKED_PLAN_SQL})
"""

MATCHED_DELIVERY_SQL = delivery_plan_join_sql(
    "FROM delivery", "FROM plan_snapshots", "package_id"
)

COST_BREAKDOWN_SQL = f"""
SELECT delivery_date, delivery_placement_id, delivery_impressions, plan_planned_cost, plan_placement_rate, child_num,
       pricing_rule, delivered_cost
FROM ({bill_with_rule_sql(MATCHED_DELIVERY_SQL)})
"""

ZERO_COST_DAYS_SQL = f"{COST_BREAKDOWN_SQL} WHERE pricing_rule IN ('zero_plan', 'cpa')"
CPM_DAYS_SQL = f"{COST_BREAKDOWN_SQL} WHERE pricing_rule = 'cpm'"
FLAT_CHILD_DAYS_SQL = f"{COST_BREAKDOWN_SQL} WHERE pricing_rule = 'flat_child'"
FLAT_STANDALONE_DAYS_SQL = (
    f"{COST_BREAKDOWN_SQL} WHERE pricing_rule = 'flat_standalone'"
)

PAGE_ITEMS_SQL = f"""
SELECT page_id, listing_id, kind, page_no, (generate_subscripts(items, 1) - 1)::INT AS position,
       coalesce(unnest(items) ->> '$.id', unnest(items) ->> '$.profileId') AS item_id
FROM ({READABLE_PAGES_SQL})
"""

_FILES_SQL = f"SELECT file_id, report_id, file_name, status, file_format, end_date, list_pos FROM ({NAMED_FILES_SQL})"

REQUESTED_PROFILES_SQL = "SELECT * FROM user_profiles WHERE account_id IN (SELECT account_id FROM report_requests)"
REQUESTED_REPORTS_SQL = "SELECT * FROM reports WHERE report_name IN (SELECT report_name FROM report_requests)"
REQUESTED_FILES_SQL = (
    f"{_FILES_SQL} WHERE end_date IN (SELECT run_date - 1 FROM report_requests)"
)
AVAILABLE_FILES_SQL = f"{_FILES_SQL} WHERE status = 'REPORT_AVAILABLE'"

FILE_NAMES_SQL = f"""
SELECT file_id, stem || extension AS local_name, stem || '_2020-03-21' || extension AS download_name, landed_name
FROM ({NAMED_FILES_SQL})
"""
