"""DuckDB reference SQL for the catalog queries."""

from spendmatch.queries.shared_sql import (
    NAMED_FILES_SQL,
    PARSED_LINES_SQL,
    RAW_REPORTS_SQL,
    RESOLVED_RUNS_SQL,
    cast_field_sql,
)

FIRST_PROFILES_SQL = """
SELECT account_id, profile_id FROM user_profiles
QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY list_pos, profile_id) = 1
"""


def _deduplicated_reports_sql(sort_direction: str) -> str:
    return f"""
    SELECT profile_id, report_name, report_id, report_type FROM reports WHERE report_name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY profile_id, report_name ORDER BY list_pos {sort_direction}, report_id) = 1
    """


LAST_REPORTS_SQL = _deduplicated_reports_sql("DESC")

_LATEST_FILES_BASE_SQL = f"""
FROM ({NAMED_FILES_SQL}) WHERE end_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY report_id, end_date ORDER BY list_pos, file_id) = 1
"""

LATEST_FILES_SQL = f"SELECT report_id, end_date, file_id, file_name, status, file_format {_LATEST_FILES_BASE_SQL}"

RESOLVED_REQUESTS_SQL = f"""
SELECT request_id, profile_id, report_id, file_id,
       CASE WHEN profile_id IS NULL THEN 'no_profile' WHEN report_id IS NULL THEN 'no_report'
            WHEN file_id IS NULL THEN 'no_file' WHEN status = 'REPORT_AVAILABLE' THEN 'ready'
            ELSE 'not_ready' END AS outcome,
       CASE WHEN outcome = 'ready' THEN stem || '_' || run_date || extension END AS download_name
FROM (SELECT *, run_date - 1 AS end_date FROM report_requests)
LEFT JOIN ({FIRST_PROFILES_SQL}) USING (account_id)
LEFT JOIN ({LAST_REPORTS_SQL}) USING (profile_id, report_name)
LEFT JOIN ({_LATEST_FILES_BASE_SQL}) USING (report_id, end_date)
"""

RUN_LIST_SQL = f"""
SELECT profile_id, report_id, run_date, report_type, run_date - 1 AS business_date, count(*) AS requests
FROM report_requests JOIN ({FIRST_PROFILES_SQL}) USING (account_id)
JOIN ({_deduplicated_reports_sql("ASC")}) USING (profile_id, report_name) GROUP BY ALL
"""

RUN_OUTCOMES_SQL = f"SELECT file_id, report_id, outcome, status, elapsed_seconds, polls FROM ({RESOLVED_RUNS_SQL})"

REQUESTED_LOADS_SQL = f"""
WITH states AS (
    SELECT report_id, run_date, file_id, landed_name,
           CASE WHEN file_id IS NULL THEN 'no_run' WHEN outcome IS NULL THEN 'not_polled'
                WHEN outcome <> 'ready' THEN outcome
                WHEN landed_name IN (SELECT file_name FROM ({RAW_REPORTS_SQL})) THEN 'loaded'
                WHEN landed_name IN (SELECT file_name FROM raw_reports) THEN 'skipped' ELSE 'not_landed' END AS state
    FROM (SELECT DISTINCT report_id, run_date, business_date AS end_date FROM ({RUN_LIST_SQL}))
    LEFT JOIN ({_LATEST_FILES_BASE_SQL}) USING (report_id, end_date)
    LEFT JOIN (SELECT file_id, outcome FROM ({RESOLVED_RUNS_SQL})) USING (file_id)
)
SELECT states.*, count(line_no) - count(reason) AS loaded_rows, count(reason) AS rejected_lines,
       coalesce(sum(impressions) FILTER (reason IS NULL), 0)::BIGINT AS impressions
FROM states LEFT JOIN ({PARSED_LINES_SQL}) ON file_name = if(state = 'loaded', landed_name, NULL)
GROUP BY ALL
"""

WAIT_TIMES_SQL = f"""
SELECT * EXCLUDE (waits), waits[(ready_runs + 1) // 2] AS median_seconds,
       waits[(95 * ready_runs + 99) // 100] AS p95_seconds
FROM (
    SELECT report_type, date_trunc('week', first_polled_at)::DATE AS week_start, count(*) AS runs,
           count(*) FILTER (outcome = 'ready') AS ready_runs, count(*) FILTER (outcome = 'failed') AS failed_runs,
           count(*) FILTER (outcome = 'overdue') AS overdue_runs,
           list(elapsed_seconds ORDER BY elapsed_seconds) FILTER (outcome = 'ready') AS waits
    FROM ({RESOLVED_RUNS_SQL})
    LEFT JOIN (SELECT report_id, min(report_type) AS report_type FROM reports GROUP BY ALL) USING (report_id)
    GROUP BY ALL
)
"""

POLLING_EFFICIENCY_SQL = f"""
SELECT first_polled_at::DATE AS run_date, count(*) AS runs, sum(all_checks)::BIGINT AS checks,
       sum(all_checks - polls)::BIGINT AS wasted_checks,
       coalesce(sum(waited) FILTER (outcome = 'ready'), 0)::BIGINT AS unnoticed_seconds
FROM ({RESOLVED_RUNS_SQL})
JOIN (
    SELECT *, count(*) OVER (PARTITION BY file_id) AS all_checks,
           date_sub('second', lag(polled_at) OVER (PARTITION BY file_id ORDER BY polled_at), polled_at) AS waited
    FROM (SELECT DISTINCT file_id, polled_at FROM file_polls)
) USING (file_id, polled_at)
GROUP BY ALL
"""

STALE_STATUSES_SQL = """
SELECT file_id, f.report_id, f.status AS catalog_status, p.status AS checked_status, polled_at AS checked_at
FROM report_files f
JOIN (FROM file_polls QUALIFY row_number() OVER (PARTITION BY file_id ORDER BY polled_at DESC) = 1) p USING (file_id)
WHERE p.status <> 'PROCESSING' AND p.status IS DISTINCT FROM f.status
"""

DOWNLOAD_MANIFEST_SQL = f"""
SELECT file_id, report_id, end_date, stem || extension AS local_name,
       count(*) OVER (PARTITION BY local_name) AS same_name_files
FROM ({NAMED_FILES_SQL}) WHERE status = 'REPORT_AVAILABLE'
"""

READABLE_PAGES_SQL = """
SELECT *, json_extract(page, '$.items[*]') AS items
FROM (SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS page FROM catalog_pages)
WHERE json_type(page, '$.items') = 'ARRAY'
"""

_LATEST_PAGE_FILTER = (
    "QUALIFY page_id = max(page_id) OVER (PARTITION BY listing_id, page_no)"
)


def _items_sql(kind: str, copies: str = _LATEST_PAGE_FILTER) -> str:
    pages_sql = f"FROM ({READABLE_PAGES_SQL}) WHERE kind = '{kind}' {copies}"
    return f"SELECT *, unnest(items) AS item, generate_subscripts(items, 1) AS place FROM ({pages_sql})"


def _text_sql(json_path: str) -> str:
    return f"CASE WHEN json_type(item, '$.{json_path}') = 'VARCHAR' THEN json_extract_string(item, '$.{json_path}') END"


def _id_sql(json_path: str) -> str:
    return rf"try_cast(regexp_extract({_text_sql(json_path)}, '^\d+$') AS BIGINT)"


_LISTING_COLUMNS = "listing_id, row_number() OVER (PARTITION BY listing_id ORDER BY page_no, place) AS list_pos"

_FILE_COLUMNS = f"""
report_id, {_id_sql("id")} AS file_id, {_text_sql("fileName")} AS file_name, {_text_sql("status")} AS status,
{_text_sql("format")} AS file_format, {cast_field_sql(_text_sql("dateRange.startDate"), "date")} AS start_date,
{cast_field_sql(_text_sql("dateRange.endDate"), "date")} AS end_date
"""

LISTED_PROFILES_SQL = f"""
SELECT {_LISTING_COLUMNS}, {_id_sql("profileId")} AS profile_id, {_text_sql("userName")} AS user_name,
       {_text_sql("accountId")} AS account_id
FROM ({_items_sql("profiles")})
"""

LISTED_REPORTS_SQL = f"""
SELECT {_LISTING_COLUMNS}, profile_id, {_id_sql("id")} AS report_id, {_text_sql("name")} AS report_name,
       {_text_sql("type")} AS report_type
FROM ({_items_sql("reports")})
"""

LISTED_FILES_SQL = (
    f"SELECT {_LISTING_COLUMNS}, {_FILE_COLUMNS} FROM ({_items_sql('files')})"
)

MERGED_FILES_SQL = f"""
WITH stored AS (
    SELECT file_id, report_id, file_name, status, file_format, date_range.end_date AS end_date FROM report_files
), winners AS (
    SELECT *, min(fetched_at) OVER (PARTITION BY listing_id) AS walked_at
    FROM (SELECT fetched_at, listing_id, page_no, page_id, place, {_FILE_COLUMNS} FROM ({_items_sql("files", "")}))
    QUALIFY row_number() OVER (PARTITION BY file_id ORDER BY fetched_at DESC, page_id DESC, place DESC) = 1
), crawled AS (
    SELECT file_id, coalesce(w.report_id, s.report_id) AS report_id, w.file_name, w.status, w.file_format, w.end_date
    FROM winners w LEFT JOIN stored s USING (file_id)
    WHERE file_id IS NOT NULL AND coalesce(w.report_id, s.report_id) IS NOT NULL
), positions AS (
    SELECT file_id, list_pos FROM report_files
    UNION ALL
    SELECT file_id, (SELECT coalesce(min(list_pos), 0) FROM report_files) - row_number() OVER (
        PARTITION BY report_id ORDER BY walked_at, listing_id, page_no DESC, place DESC, file_id)
    FROM winners ANTI JOIN stored USING (file_id) WHERE file_id IS NOT NULL
), changed AS (FROM crawled EXCEPT FROM stored)
FROM (
    SELECT *, if(file_id IN (SELECT file_id FROM stored), 'updated', 'inserted') AS action FROM changed
    UNION ALL SELECT *, 'unchanged' FROM stored ANTI JOIN changed USING (file_id)
) JOIN positions USING (file_id)
"""


def _paging_sql(predicate: str) -> str:
    """Build the pagination check SQL for pages matching `predicate`."""
    readable_sql = f"FROM ({READABLE_PAGES_SQL}) WHERE {predicate}"
    return f"""
    SELECT listing_id, saved_pages, saved_pages - coalesce(readable, 0) AS unreadable_pages,
           coalesce(item_total, 0)::BIGINT AS item_count, last_page,
           last_page IS NOT NULL AND list_has_all(page_numbers, generate_series(1, last_page)) AS complete
    FROM (SELECT listing_id, count(*) AS saved_pages FROM catalog_pages WHERE {predicate} GROUP BY ALL)
    LEFT JOIN (SELECT listing_id, count(*) AS readable {readable_sql} GROUP BY ALL) USING (listing_id)
    LEFT JOIN (
        SELECT listing_id, sum(len(items)) AS item_total, list(page_no) AS page_numbers,
               min(page_no) FILTER (len(items) = 0 OR coalesce(json_extract_string(page, '$.nextPageToken'), '') = '')
                   AS last_page
        FROM ({readable_sql} {_LATEST_PAGE_FILTER}) GROUP BY ALL
    ) USING (listing_id)
    """


PAGING_CHECK_SQL = _paging_sql("true")

REPORT_CHANGES_SQL = f"""
WITH walks AS (
    SELECT profile_id, listing_id FROM catalog_pages
    WHERE kind = 'reports' AND listing_id IN (SELECT listing_id FROM ({_paging_sql("kind = 'reports'")}) WHERE complete)
    QUALIFY row_number() OVER (PARTITION BY profile_id ORDER BY fetched_at DESC, listing_id DESC) = 1
), crawled AS (
    SELECT * FROM (
        SELECT profile_id, {_id_sql("id")} AS report_id, {_text_sql("name")} AS new_name,
               {_text_sql("type")} AS new_type, page_id, place
        FROM ({_items_sql("reports", copies="")}) SEMI JOIN walks USING (profile_id, listing_id)
    )
    WHERE report_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY profile_id, report_id ORDER BY page_id DESC, place DESC) = 1
)
SELECT profile_id, report_id,
       CASE WHEN list_pos IS NULL THEN 'new' WHEN page_id IS NULL THEN 'gone' ELSE 'changed' END AS change_type,
       report_name AS old_name, new_name, report_type AS old_type, new_type
FROM (FROM reports SEMI JOIN walks USING (profile_id)) FULL JOIN crawled USING (profile_id, report_id)
WHERE change_type <> 'changed' OR old_name IS DISTINCT FROM new_name OR old_type IS DISTINCT FROM new_type
"""

LANDING_CHECK_SQL = f"""
SELECT landed_name,
       CASE WHEN content IS NULL THEN 'missing' WHEN expected IS NULL THEN 'unlisted' ELSE 'landed' END AS state,
       coalesce(expected, 0) AS catalog_files, strlen(content) AS content_bytes
FROM (
    SELECT landed_name, count(*) AS expected FROM ({NAMED_FILES_SQL})
    WHERE status = 'REPORT_AVAILABLE' AND end_date BETWEEN DATE '2020-03-13' AND DATE '2020-03-20' GROUP BY ALL
) FULL JOIN (SELECT file_name AS landed_name, content FROM raw_reports) USING (landed_name)
"""
