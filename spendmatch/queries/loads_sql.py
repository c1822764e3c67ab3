"""DuckDB reference SQL for the load queries."""

from spendmatch import schemas
from spendmatch.queries.shared_sql import (
    DATA_LINES_SQL,
    FISCAL_PLAN_SQL,
    LOADED_DELIVERY_SQL,
    PARSED_LINES_SQL,
    RAW_REPORTS_SQL,
    csv_fields_sql,
    parse_csv_sql,
    cast_field_sql,
)


def _records_sql(files_query: str) -> str:
    """Build SQL that splits well-formed CSV files into records, starting one at each line preceded by an even number of quotes."""
    return rf"""
    SELECT file_name, record_no, count(*) OVER (PARTITION BY file_name) AS record_count,
           regexp_replace(string_agg(line, chr(10) ORDER BY line_no), '\r$', '') AS record
    FROM (
        SELECT *, (count_if(quotes_before % 2 = 0) OVER (PARTITION BY file_name ORDER BY line_no))::BIGINT AS record_no
        FROM (
            SELECT *, length(line) - length(replace(line, '"', '')) AS quotes,
                   sum(quotes) OVER (PARTITION BY file_name ORDER BY line_no) - quotes AS quotes_before
            FROM (
                SELECT file_name, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
                FROM (
                    SELECT file_name, string_split(regexp_replace(content, '\n$', ''), chr(10)) AS lines
                    FROM ({files_query}) WHERE content <> ''
                )
            )
        )
    )
    GROUP BY file_name, record_no
    """


PLAN_RECORDS_SQL = _records_sql(
    r"SELECT file_name, regexp_replace(content, '^[^\n]*\n?', '') AS content FROM raw_plans"
)

PLAN_AFTER_LOAD_SQL = f"SELECT * FROM plan_snapshots UNION ALL {FISCAL_PLAN_SQL}"

IMPORTED_PLAN_SQL = f"""
SELECT {", ".join(schemas.PLAN.names)}
FROM ({parse_csv_sql(PLAN_RECORDS_SQL, "record", schemas.PLAN)}) WHERE reason IS NULL
"""

CONTROL_TOTALS_SQL = f"""
SELECT table_name, load_date, count(*) AS row_count, coalesce(sum(impressions), 0)::BIGINT AS impressions,
       coalesce(sum(amount), 0)::DECIMAL(28,6) AS amount
FROM (
    SELECT 'delivery' AS table_name, business_date AS load_date, impressions, media_cost AS amount
    FROM (FROM delivery UNION ALL FROM ({LOADED_DELIVERY_SQL}) WHERE business_date = DATE '2020-03-20')
    UNION ALL
    SELECT 'plan_snapshots', snapshot_date, planned_impressions, planned_cost FROM ({PLAN_AFTER_LOAD_SQL})
)
GROUP BY ALL
"""

CLEAN_LINES_SQL = f"""
SELECT report || '_' || business_date || '.csv' AS clean_name, business_date, line_no - 12 AS line_no, line
FROM ({DATA_LINES_SQL})
"""

TRIMMED_RECORDS_SQL = rf"""
SELECT file_name, record_no - 11 AS record_no, len(fields)::INT AS field_count,
       coalesce(array_to_string(list_transform(fields, lambda f:
           CASE WHEN regexp_matches(f, '[",\r\n]') THEN '"' || replace(f, '"', '""') || '"' ELSE f END
       ), ','), '') AS record
FROM (
    SELECT file_name, record_no, CASE WHEN record = '' THEN [] ELSE {csv_fields_sql("record")} END AS fields
    FROM ({_records_sql("FROM raw_reports WHERE ends_with(file_name, '.csv')")})
    WHERE record_no > 11 AND record_no < record_count
)
"""

REJECTED_LINES_SQL = f"SELECT file_name, line_no, reason, line FROM ({PARSED_LINES_SQL}) WHERE reason IS NOT NULL"

FOOTER_CHECK_SQL = f"""
WITH sums AS (
    SELECT file_name, count(*) AS n, sum(impressions) AS served, sum(media_cost) AS cost
    FROM ({PARSED_LINES_SQL}) WHERE reason IS NULL GROUP BY ALL
), last_lines AS (
    SELECT file_name, len(lines) AS line_count, {csv_fields_sql("lines[-1]")} AS f FROM ({RAW_REPORTS_SQL})
), footers AS (
    SELECT file_name, {cast_field_sql("f[8]", "bigint")} AS footer_impressions,
           {cast_field_sql("f[13]", "decimal(28,6)")} AS footer_media_cost
    FROM last_lines
    WHERE line_count >= 13 AND len(f) = 13 AND f[1] = 'Total'
      AND footer_impressions IS NOT NULL AND footer_media_cost IS NOT NULL
)
SELECT file_name, coalesce(n, 0) AS good_rows, coalesce(served, 0)::BIGINT AS impressions,
       coalesce(cost, 0)::DECIMAL(28,6) AS media_cost, footer_impressions, footer_media_cost,
       CASE WHEN line_count < 13 THEN 'too_short' WHEN footer_impressions IS NULL THEN 'no_footer'
            WHEN impressions <> footer_impressions OR media_cost <> footer_media_cost THEN 'mismatch'
            ELSE 'ok' END AS verdict
FROM last_lines LEFT JOIN sums USING (file_name) LEFT JOIN footers USING (file_name)
"""

MISSING_DAYS_SQL = f"""
WITH files AS ({RAW_REPORTS_SQL}), expected AS (
    SELECT report, unnest(generate_series(
        (SELECT min(business_date) FROM files), (SELECT max(business_date) FROM files), INTERVAL 1 DAY))::DATE AS day
    FROM (SELECT DISTINCT report FROM files)
), missing AS (
    SELECT *, day - (row_number() OVER (PARTITION BY report ORDER BY day))::INT AS run
    FROM (FROM expected EXCEPT SELECT report, business_date FROM files WHERE content <> '')
)
SELECT report, min(day) AS first_missing, max(day) AS last_missing, count(*)::INT AS missing_days
FROM missing GROUP BY report, run
"""
