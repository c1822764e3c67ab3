"""Tests for catalog pages, lookups and report runs. The malformed pages are synthetic."""

import json

from spendmatch.operators.catalog import get_latest_files, report_changes, resolve_files
from spendmatch.operators.listings import (
    flatten_listings,
    paging_check,
    parse_pages,
    filter_unreadable_pages,
)
from spendmatch.operators.report_runs import run_outcomes
from spendmatch.plans.catalog import (
    import_file_catalog,
    load_requested_reports,
    merge_file_catalog,
)
from spendmatch.queries.standard import get_table_paths
from spendmatch.sources import stores
from tests.faults import stopped_before_commit
from tests.rows import (
    collect_multiset,
    write_data_dir,
    make_df,
    make_rows,
    write_landing_files,
    make_report,
    make_report_line,
    write_parquet,
)


def make_page(
    page_id: int, items: list, next_page_token: str | None = None, **columns: object
) -> dict:
    return {
        "page_id": page_id,
        "body": json.dumps({"items": items, "nextPageToken": next_page_token}),
        **columns,
    }


def test_page_must_be_single_json_object_with_items_array(spark):
    valid = [
        '{"items": [{"a": 1, "a": 2}]}',
        '\n{"x": {"items": 1}, "items": [1, null], "nextPageToken": {}} ',
    ]
    malformed = [
        None,
        "",
        "null",
        "{}",
        '{"items": {}}',
        '{"items": [1]',
        "{'items': []}",
        '[{"items": []}]',
    ]
    with_trailing_data = [
        '{"items": []} x',
        '{"items": []}}',
        '{"items": []}]',
        '{"items": []},{"items": []}',
    ]
    pages = [
        {"page_id": page_id, "body": body}
        for page_id, body in enumerate(valid + malformed + with_trailing_data)
    ]
    parsed = parse_pages(make_df(spark, "catalog_pages", *pages))
    assert collect_multiset(
        filter_unreadable_pages(parsed), "body"
    ) == collect_multiset(zip(malformed + with_trailing_data))


def test_invalid_value_nulls_only_its_own_column(spark):
    pages = [
        make_page(1, [{"id": "99"}]),
        make_page(
            2,
            [
                {
                    "id": "007",
                    "fileName": 'é "x"\n',
                    "dateRange": {"endDate": "2020-02-30"},
                },
                None,
            ],
        ),
        {"page_id": 3, "body": '{"items": [{"id"'},
        make_page(
            4,
            [{"id": "1x", "fileName": "", "dateRange": {"endDate": "2020-02-29"}}],
            page_no=3,
        ),
        make_page(
            5,
            [{"id": "5", "fileName": ["x"], "dateRange": "soon"}, '{"id": "6"}'],
            page_no=10,
        ),
    ]
    files = flatten_listings(
        parse_pages(make_df(spark, "catalog_pages", *pages)), "files"
    )
    assert collect_multiset(
        files, "list_pos", "file_id", "file_name", "end_date"
    ) == collect_multiset(
        [
            (1, 7, 'é "x"\n', None),
            (2, None, None, None),
            (3, None, "", "2020-02-29"),
            (4, 5, None, None),
            (5, None, None, None),
        ]
    )


def test_complete_listing_requires_final_page_and_no_gaps(spark):
    pages = [
        make_page(1, [1], "more", listing_id=1),
        make_page(2, [], "more", listing_id=1, page_no=2),
        make_page(3, [1], "more", listing_id=2),
        make_page(4, [1], "", listing_id=2, page_no=3),
        make_page(5, [1], "more", listing_id=3),
        {"page_id": 6, "listing_id": 4},
    ]
    paging_status = paging_check(parse_pages(make_df(spark, "catalog_pages", *pages)))
    expected = [(1, 2, True), (2, 3, False), (3, None, False), (4, None, False)]
    assert collect_multiset(
        paging_status, "listing_id", "last_page", "complete"
    ) == collect_multiset(expected)


def test_detects_deleted_reports_only_from_latest_complete_listing_per_profile(spark):
    latest_items = [
        {"id": "1", "name": "Daily"},
        {"id": "2", "name": "daily"},
        {"id": "4"},
        {"name": "no id"},
    ]
    pages = [
        make_page(1, [], listing_id=1, profile_id=1, fetched_at="2020-03-01T00:00"),
        make_page(2, latest_items, listing_id=2, profile_id=1),
        make_page(3, [{"id": "5"}], "more", listing_id=3, profile_id=2),
    ]
    existing_reports = make_rows("profile_id report_id", (1, 1), (1, 2), (1, 3), (2, 6))
    changes = report_changes(
        parse_pages(
            make_df(
                spark, "catalog_pages", *(row | {"kind": "reports"} for row in pages)
            )
        ),
        make_df(
            spark,
            "reports",
            *(row | {"report_name": "Daily"} for row in existing_reports),
        ),
    )
    assert collect_multiset(changes, "report_id", "change_type") == collect_multiset(
        [(2, "changed"), (3, "gone"), (4, "new")]
    )


def test_catalog_merge_is_idempotent(spark, tmp_path):
    existing_files = make_rows(
        "file_id status list_pos",
        (1, "PROCESSING", 4),
        (2, None, 5),
        (10**9, "FAILED", 6),
    )
    items = [
        {"id": "1", "status": "FAILED"},
        {"id": "1", "status": "CANCELLED"},
        {"id": "2", "format": "CSV"},
    ]
    pages = [
        make_page(1, [*items, {"id": "3"}, {}]),
        make_page(2, [{"id": "1"}], fetched_at="2020-03-01T00:00"),
    ]
    pages_path = write_parquet(
        make_df(spark, "catalog_pages", *pages), tmp_path / "pages"
    )
    table = stores.file_catalog_table(spark, str(tmp_path / "table"))
    quarantine_dir = str(tmp_path / "bad")
    import_file_catalog(
        spark,
        write_parquet(
            make_df(spark, "report_files", *existing_files), tmp_path / "files"
        ),
        table.path,
    )

    with stopped_before_commit():
        merge_file_catalog(spark, pages_path, table.path, quarantine_dir)
    assert table.read().count() == 3
    merged = merge_file_catalog(spark, pages_path, table.path, quarantine_dir)
    assert collect_multiset(
        merged, "file_id", "status", "list_pos", "action"
    ) == collect_multiset(
        [
            (1, "CANCELLED", 4, "updated"),
            (2, None, 5, "unchanged"),
            (3, None, 3, "inserted"),
            (10**9, "FAILED", 6, "unchanged"),
        ]
    )
    assert collect_multiset(
        merge_file_catalog(spark, pages_path, table.path, quarantine_dir), "action"
    ) == collect_multiset([("unchanged",)] * 4)
    assert collect_multiset(table.read()) == collect_multiset(merged.drop("action"))
    assert collect_multiset(
        spark.read.parquet(f"{quarantine_dir}/items_without_id"), "item_json"
    ) == collect_multiset([("{}",)])


def test_new_files_precede_existing_files_in_listing_order(spark, tmp_path):
    def make_items(*file_ids: int) -> list[dict]:
        return [
            {"id": str(file_id), "dateRange": {"endDate": "2020-03-20"}}
            for file_id in file_ids
        ]

    pages = [
        make_page(1, make_items(9), page_no=2),
        make_page(2, make_items(11, 10)),
        make_page(3, make_items(1, 50), listing_id=2, report_id=None),
    ]
    data_dir = write_data_dir(
        tmp_path, catalog_pages=pages, report_files=[{"file_id": 1, "list_pos": -4}]
    )
    (pages_path, files_path), table_path = get_table_paths(
        data_dir, "catalog_pages", "report_files"
    ), str(tmp_path / "table")
    import_file_catalog(spark, files_path, table_path)
    merged = merge_file_catalog(spark, pages_path, table_path, data_dir)
    assert [row[:2] for row in merged.orderBy("list_pos").collect()] == [
        (11, 1),
        (10, 1),
        (9, 1),
        (1, 1),
    ]
    assert collect_multiset(get_latest_files(merged), "file_id") == collect_multiset(
        [(11,)]
    )
    assert collect_multiset(
        spark.read.parquet(f"{data_dir}/files_without_report"), "file_id"
    ) == collect_multiset([(50,)])


def test_loads_only_completed_and_landed_runs_exactly_once(spark, tmp_path):
    runs = make_rows(
        "file_id file_name",
        (2, "A"),
        (3, "A"),
        (4, "Lost"),
        (5, "A"),
        (6, "A"),
        (7, "A"),
    )
    file_defaults = {"date_range": {"end_date": "2020-03-20"}}
    statuses = {3: "FAILED"} | dict.fromkeys(range(4, 8), "REPORT_AVAILABLE")
    request_defaults = {"account_id": "1", "run_date": "2020-03-21"}
    tables = {
        "report_requests": [
            request_defaults | {"request_id": n, "report_name": f"R{min(n, 7)}"}
            for n in range(9)
        ],
        "user_profiles": [{"profile_id": 1, "account_id": "1", "list_pos": 1}],
        "reports": [
            {"report_id": n, "profile_id": 1, "report_name": f"R{n}", "list_pos": n}
            for n in range(1, 8)
        ],
        "report_files": [
            run | file_defaults | {"report_id": run["file_id"]} for run in runs
        ],
        "file_polls": [
            {"file_id": n, "status": status, "polled_at": "2020-03-21"}
            for n, status in statuses.items()
        ],
    }
    tables["report_files"][3]["file_format"] = "EXCEL"
    report_text = make_report(make_report_line(1, 40), make_report_line(2, 2), "torn")
    landing_dir = write_landing_files(
        tmp_path / "in",
        {
            f"{n}_2020-03-21_raw.{ext}": report_text
            for n in "AB"
            for ext in ("csv", "xml")
        },
    )
    paths = (
        *get_table_paths(write_data_dir(tmp_path, **tables), *tables),
        landing_dir,
        str(tmp_path / "table"),
        str(tmp_path),
    )
    expected_unloaded = [
        (n, state, 0, 0, 0)
        for n, state in enumerate(
            "no_run not_polled failed not_landed skipped".split(), 1
        )
    ]
    for _ in range(2):
        states = load_requested_reports(spark, *paths).drop(
            "run_date", "file_id", "landed_name"
        )
        assert collect_multiset(states) == collect_multiset(
            [*expected_unloaded, (6, "loaded", 2, 1, 42), (7, "loaded", 2, 1, 42)]
        )
    assert [
        spark.read.parquet(str(tmp_path / name)).count()
        for name in ("table", "unloaded_reports")
    ] == [2, 5]


def test_request_outcome_identifies_first_failed_lookup(spark):
    profiles = make_rows("profile_id account_id list_pos", (2, "007", 1), (1, "007", 2))
    reports = make_rows(
        "report_id profile_id report_name list_pos",
        (5, 2, "Daily", 1),
        (7, 2, "Daily", 2),
        (6, 2, "Daily", 2),
    )
    files = make_rows(
        "file_id report_id file_name file_format status date_range list_pos",
        (11, 6, "", "csv", "REPORT_AVAILABLE", {"end_date": "2020-03-20"}, 3),
        (12, 6, "d", "CSV", "FAILED", {"end_date": "2020-03-19"}, 4),
        (13, 6, "d", "CSV", "REPORT_AVAILABLE", {"end_date": "2020-03-19"}, 5),
    )
    requests = make_rows(
        "request_id account_id report_name run_date",
        (1, "7", "Daily", "2020-03-21"),
        (2, "007", "daily", "2020-03-21"),
        (3, "007", "Daily", "2020-03-22"),
        (4, "007", "Daily", "2020-03-20"),
        (5, "007", "Daily", "2020-03-21"),
    )
    tables = {
        "report_requests": requests,
        "user_profiles": profiles,
        "reports": reports,
        "report_files": files,
    }
    inputs = (make_df(spark, name, *rows) for name, rows in tables.items())
    resolved = resolve_files(*inputs).orderBy("request_id").collect()
    assert [row.outcome for row in resolved] == [
        "no_profile",
        "no_report",
        "no_file",
        "not_ready",
        "ready",
    ]
    assert [row.download_name for row in resolved] == [None] * 4 + ["11_2020-03-21.xml"]


def test_first_terminal_poll_determines_run_outcome(spark):
    poll_events = [
        (1, 10, "PROCESSING"),
        (1, 10, "PROCESSING"),
        (1, 90, "REPORT_AVAILABLE"),
        (2, 61, "PROCESSING"),
        (2, 70, "REPORT_AVAILABLE"),
        (3, 10, None),
        (4, 10, "processing"),
        (5, 10, "PROCESSING"),
        (5, 60, "PROCESSING"),
    ]
    timestamped_events = (
        (
            file_id,
            f"2020-01-01T00:{elapsed // 60:02}:{elapsed % 60:02}",
            elapsed,
            status,
        )
        for file_id, elapsed, status in poll_events
    )
    polls = make_rows("file_id polled_at elapsed_seconds status", *timestamped_events)
    outcomes = run_outcomes(make_df(spark, "file_polls", *polls), deadline_seconds=60)
    assert collect_multiset(
        outcomes, "file_id", "outcome", "elapsed_seconds", "polls"
    ) == collect_multiset(
        [
            (1, "ready", 90, 2),
            (2, "overdue", 61, 1),
            (3, "failed", 10, 1),
            (4, "failed", 10, 1),
            (5, "pending", 60, 2),
        ]
    )
