"""Shared fragments of the DuckDB reference SQL that tests use to validate the named queries."""

from pyspark.sql.types import StructType

from spendmatch import schemas

PLAN_COLUMNS = ", ".join(schemas.PLAN.names)

CURRENT_PLAN_SQL = """
SELECT DISTINCT * FROM plan_snapshots WHERE snapshot_date = (SELECT max(snapshot_date) FROM plan_snapshots)
"""


def inherited_terms_sql(condition: str) -> str:
    """Build SQL for the planning view's interactive lines matching ``condition``, with terms inherited from package headers."""
    term_columns = (
        "cost_method",
        "planned_cost",
        "planned_impressions",
        "placement_rate",
    )
    inherited_exprs = ", ".join(
        f"if(h.placement_key IS NULL, l.{name}, h.{name}) AS {name}"
        for name in term_columns
    )
    return f"""
    WITH selected AS MATERIALIZED (
        SELECT *, lower(rtrim(client, ' ')) AS client_key, lower(rtrim(package_type, ' ')) AS kind,
               row_number() OVER () AS row_no
        FROM plan_source WHERE client IS NOT NULL AND lower(rtrim(media, ' ')) = 'interactive' AND {condition}
    )
    SELECT l.* REPLACE ({inherited_exprs}),
           DATE '2020-03-21' AS snapshot_date, strftime(l.month_start, '%b-%Y') AS month_label
    FROM selected l LEFT JOIN (FROM selected WHERE kind = 'package') h
      ON h.client_key = l.client_key AND h.placement_key = l.package_id
    WHERE l.kind <> 'package'
    QUALIFY row_number() OVER (
        PARTITION BY l.row_no
        ORDER BY h.month_start = l.month_start DESC, h.month_start DESC, h.planned_cost DESC NULLS LAST,
                 h.planned_impressions DESC NULLS LAST, h.placement_rate DESC NULLS LAST, h.cost_method DESC NULLS LAST
    ) = 1
    """


def _client_extract_sql(month_filter: str) -> str:
    condition = f"lower(rtrim(client, ' ')) = 'acme' AND {month_filter}"
    return f"SELECT {PLAN_COLUMNS} FROM ({inherited_terms_sql(condition)})"


MONTHLY_PLAN_SQL = _client_extract_sql("month_start = DATE '2020-02-01'")
FISCAL_PLAN_SQL = _client_extract_sql("month_start >= DATE '2018-07-01'")


def daily_delivery_sql(delivery_query: str) -> str:
    """Build SQL that aggregates a delivery query to the billing grain."""
    return f"""
    SELECT delivery_date, strftime(delivery_date, '%b-%Y') AS month_label, campaign_id, min(d.campaign) AS campaign,
           placement_id, min(d.placement) AS placement, min(d.placement_cost_structure) AS placement_cost_structure,
           placement_rate, sum(impressions)::BIGINT AS impressions,
           sum(viewable_impressions)::BIGINT AS viewable_impressions, sum(clicks)::BIGINT AS clicks,
           sum(video_plays)::BIGINT AS video_plays, sum(video_completions)::BIGINT AS video_completions,
           sum(media_cost)::DECIMAL(18,6) AS media_cost
    FROM ({delivery_query}) d
    GROUP BY delivery_date, campaign_id, lower(rtrim(d.campaign, ' ')), placement_id, lower(rtrim(d.placement, ' ')),
             lower(rtrim(d.placement_cost_structure, ' ')), placement_rate
    """


def decimal_divide_sql(amount: str, divisor: str) -> str:
    """Build SQL for exact division, rounded half away from zero to six places; DuckDB would divide decimals as doubles."""
    amount_micros = f"(({amount})::DECIMAL(30,6) * 1000000)::HUGEINT"
    quotient_micros = f"sign({amount_micros}) * ((2 * abs({amount_micros}) + ({divisor})) // (2 * ({divisor})))"
    return f"(({quotient_micros})::DECIMAL(30,0) * 0.000001)"


def delivery_plan_join_sql(
    delivery_query: str,
    plan_query: str,
    child_count_keys: str,
    snapshot_expr: str | None = None,
) -> str:
    """Build SQL that left joins daily delivery aggregates to their plan rows.

    ``snapshot_expr``, if given, evaluates to the only snapshot date that a delivery day may join to.
    """
    delivery_columns = ", ".join(
        f"d.{name} AS delivery_{name}" for name in schemas.REPORT_ROW.names[1:]
    )
    plan_columns = ", ".join(
        f"p.{name} AS plan_{name}" for name in schemas.PLAN.names[2:]
    )
    return f"""
    SELECT d.delivery_date, d.month_label AS delivery_month, {delivery_columns},
           p.month_label AS plan_month, {plan_columns}, p.child_num
    FROM (SELECT *, {snapshot_expr or "NULL"} AS in_force FROM ({daily_delivery_sql(delivery_query)})) d
    LEFT JOIN (
        SELECT *, CASE WHEN package_id IS NOT NULL THEN count(*) OVER (PARTITION BY {child_count_keys}) END AS child_num
        FROM ({plan_query})
    ) p ON p.adserver_placement_id = d.placement_id AND p.month_label = d.month_label
        {"AND p.snapshot_date = d.in_force" if snapshot_expr else ""}
    """


def bill_with_rule_sql(joined_query: str) -> str:
    """Build SQL that prices joined delivery and plan rows, including each row's ``pricing_rule``."""
    return f"""
    SELECT *,
           CASE WHEN plan_planned_cost = 0 THEN 'zero_plan'
                WHEN lower(rtrim(delivery_placement_cost_structure, ' ')) = 'cpa' THEN 'cpa'
                WHEN lower(rtrim(delivery_placement_cost_structure, ' ')) = 'cpm' THEN 'cpm'
                WHEN lower(rtrim(plan_cost_method, ' ')) = 'flat'
                 AND lower(rtrim(plan_package_type, ' ')) IN ('child', 'standalone')
                THEN 'flat_' || lower(rtrim(plan_package_type, ' '))
                ELSE 'no_rule' END AS pricing_rule,
           (CASE WHEN pricing_rule IN ('zero_plan', 'cpa') THEN 0
                 WHEN pricing_rule = 'cpm' THEN {decimal_divide_sql("delivery_impressions * plan_placement_rate", "1000")}
                 WHEN pricing_rule = 'flat_child'
                 THEN {decimal_divide_sql("plan_planned_cost", "day(last_day(delivery_date)) * child_num")}
                 WHEN pricing_rule = 'flat_standalone'
                 THEN {decimal_divide_sql("plan_planned_cost", "day(last_day(delivery_date))")}
            END)::DECIMAL(18,6) AS delivered_cost
    FROM ({joined_query}) WHERE delivery_campaign NOT ILIKE '%DART Search%'
    """


def bill_sql(
    delivery_query: str,
    plan_query: str,
    child_count_keys: str,
    snapshot_expr: str | None = None,
) -> str:
    joined_query = delivery_plan_join_sql(
        delivery_query, plan_query, child_count_keys, snapshot_expr
    )
    return f"SELECT * EXCLUDE (pricing_rule) FROM ({bill_with_rule_sql(joined_query)})"


def adjustments_sql(old_bill_query: str, new_bill_query: str) -> str:
    """Build SQL for the placement months whose cost differs between two bills."""
    return f"""
    SELECT delivery_placement_id AS placement_id, delivery_month AS month_label,
           (sum(delivered_cost) FILTER (NOT is_new))::DECIMAL(28,6) AS old_cost,
           (sum(delivered_cost) FILTER (is_new))::DECIMAL(28,6) AS new_cost,
           (coalesce(new_cost, 0) - coalesce(old_cost, 0))::DECIMAL(28,6) AS adjustment
    FROM (SELECT *, true AS is_new FROM ({new_bill_query}) UNION ALL SELECT *, false FROM ({old_bill_query}))
    GROUP BY 1, 2 HAVING old_cost IS DISTINCT FROM new_cost
    """


CURRENT_BILL_WITH_RULE_SQL = bill_with_rule_sql(
    delivery_plan_join_sql("FROM delivery", CURRENT_PLAN_SQL, "package_id, month_label")
)
CURRENT_BILL_SQL = bill_sql(
    "FROM delivery", CURRENT_PLAN_SQL, "package_id, month_label"
)

DAILY_IMPRESSIONS_SQL = """
SELECT placement_id, delivery_date, strftime(delivery_date, '%b-%Y') AS month_label,
       sum(coalesce(impressions, 0))::BIGINT AS impressions
FROM delivery WHERE placement_id IS NOT NULL AND delivery_date IS NOT NULL GROUP BY ALL
"""

MONTHLY_IMPRESSIONS_SQL = f"""
SELECT placement_id AS adserver_placement_id, month_label, sum(impressions)::BIGINT AS impressions
FROM ({DAILY_IMPRESSIONS_SQL}) GROUP BY ALL
"""

BUY_ROWS_SQL = f"""
SELECT *, CASE WHEN package_id IS NULL THEN 'placement' ELSE 'package' END AS buy_type,
       coalesce(package_id, adserver_placement_id) AS buy_id, lower(rtrim(cost_method, ' ')) AS method
FROM ({CURRENT_PLAN_SQL}) WHERE buy_id IS NOT NULL
"""

CPM_BUYS_SQL = f"""
SELECT buy_type, buy_id, month_label, max(planned_impressions) AS goal, max(placement_rate) AS rate,
       unnest(list(DISTINCT adserver_placement_id)) AS adserver_placement_id
FROM ({BUY_ROWS_SQL}) WHERE method = 'cpm' AND planned_impressions > 0 GROUP BY buy_type, buy_id, month_label
"""

SPLIT_FILES_SQL = r"""
SELECT *, CASE WHEN content = '' THEN []
               ELSE regexp_split_to_array(regexp_replace(content, '\r?\n$', ''), '\r?\n') END AS lines,
       regexp_extract(file_name, '^(.+)_\d{4}-\d{2}-\d{2}_raw\.csv$', 1) AS report,
       try_cast(regexp_extract(file_name, '^.+_(\d{4}-\d{2}-\d{2})_raw\.csv$', 1) AS DATE) - 1 AS business_date
FROM raw_reports
"""

RAW_REPORTS_SQL = f"SELECT * FROM ({SPLIT_FILES_SQL}) WHERE business_date IS NOT NULL"

DATA_LINES_SQL = f"""
SELECT file_name, report, business_date, unnest(range(13, len(lines))) AS line_no,
       unnest(lines[13:len(lines) - 1]) AS line
FROM ({RAW_REPORTS_SQL}) WHERE len(lines) > 13
"""

_CSV_FIELD_PATTERN = r'(?:"(?:[^"]|"")*"|[^",][^,]*|)'


def csv_fields_sql(record_expr: str) -> str:
    """Build SQL that splits a well-formed CSV record into a list of field values."""
    return f"""list_transform(
        regexp_extract_all(',' || {record_expr}, ',({_CSV_FIELD_PATTERN})', 1),
        lambda f: CASE WHEN f[1] = '"' THEN replace(f[2:-2], '""', '"') ELSE f END)"""


def cast_field_sql(field_expr: str, data_type: str) -> str:
    """Build SQL that casts a field to ``data_type``, yielding null if it is empty or invalid."""
    if data_type == "string":
        return f"nullif({field_expr}, '')"
    pattern = {"date": r"\d{4}-\d{2}-\d{2}", "bigint": r"[+-]?\d+(\.0)?"}.get(
        data_type, r"[+-]?(\d+\.?\d*|\.\d+)"
    )
    return f"CASE WHEN regexp_full_match({field_expr}, '{pattern}') THEN try_cast({field_expr} AS {data_type}) END"


def parse_csv_sql(source_query: str, record_expr: str, schema: StructType) -> str:
    """Build SQL that parses each row's CSV record into typed columns and adds a rejection ``reason`` if it is invalid."""
    columns_by_expr = {
        f"f[{position}]": (column.name, column.dataType.simpleString())
        for position, column in enumerate(schema, 1)
    }
    cast_exprs = ", ".join(
        f"{cast_field_sql(field_expr, data_type)} AS {name}"
        for field_expr, (name, data_type) in columns_by_expr.items()
    )
    cast_error_clauses = " ".join(
        f"WHEN {field_expr} <> '' AND {name} IS NULL THEN '{'bad_date' if data_type == 'date' else 'bad_number'}'"
        for field_expr, (name, data_type) in columns_by_expr.items()
    )
    return f"""
    SELECT *, CASE WHEN NOT regexp_full_match({record_expr}, '{_CSV_FIELD_PATTERN}(,{_CSV_FIELD_PATTERN}){{{len(schema) - 1}}}') THEN 'field_count'
                   {cast_error_clauses} END AS reason
    FROM (SELECT *, {cast_exprs} FROM (SELECT *, {csv_fields_sql(record_expr)} AS f FROM ({source_query})))
    """


PARSED_LINES_SQL = parse_csv_sql(DATA_LINES_SQL, "line", schemas.REPORT_ROW)

LOADED_DELIVERY_SQL = f"SELECT {', '.join(schemas.DELIVERY.names)} FROM ({PARSED_LINES_SQL}) WHERE reason IS NULL"

POLL_OUTCOMES_SQL = """
SELECT *, CASE WHEN status = 'REPORT_AVAILABLE' THEN 'ready' WHEN status IS DISTINCT FROM 'PROCESSING' THEN 'failed'
               WHEN elapsed_seconds > 3600 THEN 'overdue' ELSE 'pending' END AS outcome
FROM file_polls
"""

RESOLVED_RUNS_SQL = f"""
SELECT *, row_number() OVER (PARTITION BY file_id ORDER BY polled_at) AS polls,
       min(polled_at) OVER (PARTITION BY file_id) AS first_polled_at
FROM (SELECT DISTINCT * FROM ({POLL_OUTCOMES_SQL}))
QUALIFY polled_at = coalesce(
    min(CASE WHEN outcome <> 'pending' THEN polled_at END) OVER (PARTITION BY file_id),
    max(polled_at) OVER (PARTITION BY file_id))
"""

NAMED_FILES_SQL = """
SELECT *, date_range.end_date AS end_date, coalesce(nullif(file_name, ''), file_id::VARCHAR) AS stem,
       CASE WHEN file_format = 'CSV' THEN '.csv' ELSE '.xml' END AS extension,
       stem || '_' || strftime(date_range.end_date + 1, '%Y-%m-%d') || '_raw' || extension AS landed_name
FROM report_files
"""
