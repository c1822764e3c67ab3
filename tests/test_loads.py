"""Tests that loads neither drop nor duplicate records after failures or late-arriving files."""

import os
from datetime import date

import pytest

from spendmatch import schemas
from spendmatch.operators.report_review import missing_days
from spendmatch.plans import loads
from spendmatch.plans.billing import load_and_bill
from spendmatch.plans.report_files import check_footers, stage_reports
from spendmatch.sources.stores import read_table
from spendmatch.sources.text_files import open_files
from tests.faults import stopped_before_commit
from tests.rows import (
    collect_multiset,
    make_df,
    write_landing_files,
    make_report,
    make_report_line,
    write_parquet,
)

SINCE = date(2019, 7, 1)
RUN_DATE = date(2020, 3, 21)
TODAY_FILE_NAME = "North_2020-03-21_raw.csv"


@pytest.fixture
def plan_source(spark, tmp_path) -> str:
    plan_line = {
        "placement_key": 1,
        "month_start": "2020-03-01",
        "adserver_placement_id": 1,
        "placement_rate": 10,
    }
    return write_parquet(make_df(spark, "plan_source", plan_line), tmp_path / "source")


def test_loads_valid_lines_and_quarantines_invalid_lines_and_files(spark, tmp_path):
    files = {
        TODAY_FILE_NAME: make_report(
            make_report_line(1), "", make_report_line(1), make_report_line(2, "n/a")
        ),
        "South_2020-03-01_raw.csv": make_report(make_report_line(3))
        .replace("\n", "\r\n")
        .rstrip(),
        "Short_2020-03-21_raw.csv": "a\n" * 13,
        "North_2020-03-21_raw (1).csv": make_report(make_report_line(4)),
        "North_2020-02-30_raw.csv": make_report(make_report_line(5)),
    }
    table = loads.load_reports(
        spark,
        write_landing_files(tmp_path / "in", files),
        str(tmp_path / "table"),
        str(tmp_path / "bad"),
    )
    assert collect_multiset(
        table.read(), "placement_id", "business_date"
    ) == collect_multiset([(1, "2020-03-20")] * 2 + [(3, "2020-02-29")])
    assert list(tmp_path.glob("table/*/business_date=2020-02-29"))
    rejects_df = spark.read.parquet(str(tmp_path / "bad" / "rejected_lines"))
    expected_rejects = [
        (TODAY_FILE_NAME, 14, "field_count"),
        (TODAY_FILE_NAME, 16, "bad_number"),
    ]
    assert collect_multiset(
        rejects_df, "file_name", "line_no", "reason"
    ) == collect_multiset(expected_rejects)
    assert collect_multiset(
        spark.read.parquet(str(tmp_path / "bad" / "skipped_files"))
    ) == collect_multiset(zip(list(files)[3:]))


@pytest.mark.parametrize("job", [loads.load_reports, loads.load_plan_files])
def test_load_raises_on_missing_directory_and_accepts_empty_directory(
    spark, tmp_path, job
):
    with pytest.raises(FileNotFoundError):
        job(spark, str(tmp_path / "in"), str(tmp_path / "table"))
    assert (
        job(spark, write_landing_files(tmp_path / "in", {}), str(tmp_path / "table"))
        .read()
        .isEmpty()
    )


def test_late_arriving_file_is_loaded_regardless_of_modification_time(spark, tmp_path):
    table_path = str(tmp_path / "table")
    late_file_name = "Late_2020-03-21_raw.csv"
    loads.load_reports(
        spark,
        write_landing_files(
            tmp_path / "in", {TODAY_FILE_NAME: make_report(make_report_line(1))}
        ),
        table_path,
    )
    landing_dir = write_landing_files(
        tmp_path / "in", {late_file_name: make_report(make_report_line(2))}
    )
    os.utime(tmp_path / "in" / late_file_name, (0, 0))
    assert collect_multiset(
        loads.load_reports(spark, landing_dir, table_path).read(), "placement_id"
    ) == collect_multiset([(1,), (2,)])


@pytest.mark.parametrize("whole_file_bytes", [0, 100], ids=["in blocks", "whole"])
def test_files_older_than_selected_files_are_not_opened(
    spark, tmp_path, whole_file_bytes
):
    write_landing_files(tmp_path, {"old": "a", "new": "b", "newer": "c"})
    os.utime(tmp_path / "old", (0, 0))
    files = open_files(spark, str(tmp_path), whole_file_bytes=whole_file_bytes)
    (tmp_path / "old").unlink()
    assert collect_multiset(
        files.only(files.listing.filter("file_name = 'new'")).lines(), "line"
    ) == collect_multiset([("b",)])


def test_archive_replay_skips_already_loaded_files(spark, tmp_path):
    files = {
        TODAY_FILE_NAME: make_report(make_report_line(1)),
        "South_2020-03-21_raw.csv": make_report(make_report_line(2)),
    }
    rows = ({"file_name": name, "content": text} for name, text in files.items())
    archive_path = write_parquet(
        make_df(spark, "raw_reports", *rows), tmp_path / "archive.parquet"
    )
    table_path = str(tmp_path / "table")
    loads.load_reports(
        spark,
        write_landing_files(tmp_path / "in", {TODAY_FILE_NAME: files[TODAY_FILE_NAME]}),
        table_path,
    )
    assert collect_multiset(
        loads.load_reports(spark, archive_path, table_path).read(), "placement_id"
    ) == collect_multiset([(1,), (2,)])


def test_report_is_loaded_once_across_raw_and_staged_loads(spark, tmp_path):
    table_path = str(tmp_path / "table")
    staging_dir = str(tmp_path / "staging")
    loads.load_reports(
        spark,
        write_landing_files(
            tmp_path / "in", {TODAY_FILE_NAME: make_report(make_report_line(1))}
        ),
        table_path,
    )
    landing_dir = write_landing_files(
        tmp_path / "in", {"A_B_2020-03-01_raw.csv": make_report(make_report_line(2))}
    )
    stage_reports(spark, landing_dir, staging_dir)
    for _ in range(2):
        assert collect_multiset(
            loads.load_staged_reports(spark, staging_dir, table_path).read(),
            "placement_id",
        ) == collect_multiset([(1,), (2,)])
    assert loads.load_reports(spark, landing_dir, table_path).read().count() == 2


def test_raw_and_staged_reports_with_special_characters_in_names_are_loaded_once(
    spark, tmp_path
):
    files = {
        f"{name}_2020-03-21_raw.csv": make_report(make_report_line(n))
        for n, name in enumerate(["A", "_B", ".C", "US: D"])
    }
    landing_dir = write_landing_files(tmp_path / "in", files)
    staging_dir = str(tmp_path / "staging")
    stage_reports(spark, landing_dir, staging_dir)
    loads.load_staged_reports(spark, staging_dir, str(tmp_path / "staged"))
    for table_name in ("raw", "staged"):
        table = loads.load_reports(spark, landing_dir, str(tmp_path / table_name))
        assert (
            collect_multiset(table.read(), "placement_id")
            == collect_multiset(zip(range(4)))
            and len(table.finished_loads()) == 1
        )


def test_empty_file_is_flagged_too_short_and_loaded_after_redownload(spark, tmp_path):
    landing_dir = write_landing_files(
        tmp_path / "in",
        {
            TODAY_FILE_NAME: "",
            "South_2020-03-21_raw.csv": make_report(make_report_line(1)),
        },
    )
    assert (TODAY_FILE_NAME, "too_short") in collect_multiset(
        check_footers(spark, landing_dir, str(tmp_path)), "file_name", "verdict"
    )
    table = loads.load_reports(spark, landing_dir, str(tmp_path / "table"))
    write_landing_files(
        tmp_path / "in", {TODAY_FILE_NAME: make_report(make_report_line(2))}
    )
    assert collect_multiset(
        loads.load_reports(spark, landing_dir, table.path).read(), "placement_id"
    ) == collect_multiset([(1,), (2,)])


def test_header_and_footer_lengths_media_and_campaign_exclusion_are_configurable(
    spark, tmp_path
):
    report_lines = [
        make_report_line(1),
        make_report_line(1, 500).replace("Brand", "DART Search"),
    ]
    landing_dir = write_landing_files(
        tmp_path / "in", {TODAY_FILE_NAME: "\n".join(["header", *report_lines])}
    )
    plan_line = {
        "placement_key": 1,
        "month_start": "2020-03-01",
        "adserver_placement_id": 1,
    }
    source_df = make_df(
        spark,
        "plan_source",
        plan_line | {"placement_rate": 10},
        plan_line | {"media": "Radio", "placement_rate": 2},
    )
    paths = [
        write_parquet(source_df, tmp_path / "source"),
        *(str(tmp_path / name) for name in ("delivery", "plan", "out")),
    ]
    options = {"media": "radio", "exclude": "brand", "leading": 1, "trailing": 0}
    bill_df = load_and_bill(
        spark, landing_dir, *paths, "ACME", SINCE, RUN_DATE, **options
    )
    assert collect_multiset(
        bill_df, "delivery_campaign", "delivered_cost"
    ) == collect_multiset([("DART Search", 1)])


def test_load_raises_when_run_date_has_no_report(spark, tmp_path):
    landing_dir = write_landing_files(
        tmp_path / "in",
        {
            "North_2020-03-20_raw.csv": make_report(make_report_line()),
            TODAY_FILE_NAME: "",
        },
    )
    with pytest.raises(loads.MissingReportError):
        loads.load_reports(
            spark, landing_dir, str(tmp_path / "table"), run_date=RUN_DATE
        )


@pytest.mark.parametrize("loads_finished", [0, 1])
def test_daily_load_resumes_idempotently_after_failure(
    spark, tmp_path, plan_source, loads_finished
):
    landing_dir = write_landing_files(
        tmp_path / "in",
        {
            TODAY_FILE_NAME: make_report(make_report_line(1)),
            "Old_2020-03-20_raw.csv": make_report(make_report_line(9)),
        },
    )
    delivery_path, plan_path, staging_dir = (
        str(tmp_path / name) for name in ("delivery", "plan", "staging")
    )

    def run_daily_load() -> None:
        loads.daily_load(
            spark,
            landing_dir,
            plan_source,
            delivery_path,
            plan_path,
            staging_dir,
            "ACME",
            SINCE,
            RUN_DATE,
        )

    with stopped_before_commit(loads_finished):
        run_daily_load()
    assert read_table(spark, delivery_path, schemas.DELIVERY).count() == loads_finished
    write_landing_files(
        tmp_path / "in", {"Late_2020-03-21_raw.csv": make_report(make_report_line(2))}
    )
    run_daily_load()
    run_daily_load()
    assert collect_multiset(
        spark.read.parquet(delivery_path), "placement_id"
    ) == collect_multiset([(1,), (2,)])
    assert collect_multiset(
        spark.read.parquet(plan_path), "snapshot_date"
    ) == collect_multiset([("2020-03-21",)])
    assert sorted(subdir.name for subdir in (tmp_path / "staging").iterdir()) == [
        "delivery",
        "plan",
    ]


def test_no_bill_is_written_if_a_load_fails(spark, tmp_path, plan_source):
    landing_dir = write_landing_files(
        tmp_path / "in", {TODAY_FILE_NAME: make_report(make_report_line(1, 500))}
    )
    paths = [str(tmp_path / name) for name in ("delivery", "plan", "out")]
    with pytest.raises(FileNotFoundError):
        load_and_bill(
            spark,
            landing_dir,
            str(tmp_path / "nowhere"),
            *paths,
            "ACME",
            SINCE,
            RUN_DATE,
        )
    assert not (tmp_path / "out").exists() and not (tmp_path / "plan").exists()

    load_and_bill(spark, landing_dir, plan_source, *paths, "ACME", SINCE, RUN_DATE)
    exported_df = spark.read.csv(
        str(tmp_path / "out" / "cost_match_20200320"), schemas.BILL, header=True
    )
    assert collect_multiset(
        exported_df, "delivery_impressions", "delivered_cost"
    ) == collect_multiset([(500, 5)])


def test_plan_file_columns_are_mapped_by_position(spark, tmp_path):
    valid_record = '2020-03-13,Feb-2020,Pub,,Brand,"two\r\nlines",P1,Flat,Child,30.0,,12.5,1000.0,0'
    text = '"an unclosed, header\r\n' + "\r\n".join(
        [
            valid_record,
            "",
            valid_record.replace("12.5", "TBD"),
            valid_record + ",extra",
            valid_record,
        ]
    )
    table = loads.load_plan_files(
        spark,
        write_landing_files(tmp_path / "in", {"p.csv": text}),
        str(tmp_path / "table"),
    )
    columns = (
        "product",
        "placement",
        "package_id",
        "adserver_placement_id",
        "planned_impressions",
    )
    assert collect_multiset(table.read(), *columns) == collect_multiset(
        [(None, "two\r\nlines", 30, None, 1000)] * 2
    )
    rejects_df = spark.read.parquet(f"{table.path}/_quarantine/rejected_records")
    assert collect_multiset(rejects_df, "file_name", "reason") == collect_multiset(
        [("p.csv", "bad_number"), ("p.csv", "field_count")]
    )
    assert (
        loads.load_plan_files(spark, str(tmp_path / "in"), table.path).read().count()
        == 2
    )


def test_footer_validation_classifies_reports(spark, tmp_path):
    report_lines = make_report_line(1, 100), make_report_line(2, 50)
    cases = [
        ("ok", make_report(*report_lines, footer="Total,,,,,,,150,,,,,0.5")),
        ("ok", make_report()),
        ("mismatch", make_report(*report_lines, footer="Total,,,,,,,150,,,,,0.500001")),
        ("no_footer", make_report(*report_lines)[:-10]),
        ("too_short", "a\n" * 12),
        ("too_short", ""),
    ]
    files = [
        {"file_name": f"R{n}_2020-03-21_raw.csv", "content": text}
        for n, (_, text) in enumerate(cases)
    ]
    archive_path = write_parquet(
        make_df(spark, "raw_reports", *files), tmp_path / "archive.parquet"
    )
    results_df = check_footers(spark, archive_path, str(tmp_path))
    assert [row.verdict for row in results_df.orderBy("file_name").collect()] == [
        expected for expected, _ in cases
    ]
    assert spark.read.parquet(str(tmp_path / "fetch_again")).count() == 4


def test_missing_days_include_leading_and_trailing_gaps_and_empty_files(
    spark, tmp_path
):
    content_by_stem = {
        "A_2020-03-01": "x",
        "A_2020-03-05": "x",
        "B_2020-03-03": "x",
        "C_2020-03-02": "",
    }
    files = [
        {"file_name": f"{stem}_raw.csv", "content": text}
        for stem, text in content_by_stem.items()
    ]
    archive_path = write_parquet(
        make_df(spark, "raw_reports", *files), tmp_path / "archive.parquet"
    )
    assert collect_multiset(
        missing_days(open_files(spark, archive_path).listing)
    ) == collect_multiset(
        [
            ("A", "2020-03-01", "2020-03-03", 3),
            ("B", "2020-02-29", "2020-03-01", 2),
            ("B", "2020-03-03", "2020-03-04", 2),
            ("C", "2020-02-29", "2020-03-04", 5),
        ]
    )
