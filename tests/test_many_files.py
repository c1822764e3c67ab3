"""Tests that many small reports do not incur a task, listing or commit per file. All reports are synthetic."""

from pyspark.sql import functions as F

from spendmatch.functions import csv_text
from spendmatch.plans.report_files import (
    read_staged_reports,
    stage_reports,
    trim_reports,
)
from spendmatch.sources.folders import LISTING_PARALLELISM_KEY, Location
from spendmatch.sources.single_parts import SINGLE_PART_FILE_NAME
from spendmatch.sources.text_files import open_files
from spendmatch.streaming import batches, ingest
from tests.rows import (
    collect_multiset,
    write_landing_files,
    make_report,
    make_report_line,
)

REPORTS = {
    f"R{n}_2020-03-21_raw.csv": make_report(make_report_line(n)) for n in range(40)
}


def test_report_backlog_is_ingested_in_one_micro_batch(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(batches.watch, "__defaults__", (25,))
    landing_dir = write_landing_files(tmp_path / "in", REPORTS)
    table_path = tmp_path / "table"
    ingest.stream_reports(
        spark, landing_dir, str(table_path), str(tmp_path / "checkpoint")
    ).awaitTermination()
    assert len(list(table_path.glob("load=*"))) == 1
    assert spark.read.parquet(str(table_path)).count() == len(REPORTS)


def test_small_file_read_and_listing_parallelism_default_to_shuffle_partitions(
    spark, tmp_path, configure
):
    configure(
        {
            "spark.sql.files.openCostInBytes": "128m",
            "spark.sql.shuffle.partitions": "5",
            LISTING_PARALLELISM_KEY: "7",
        }
    )
    landing_dir = write_landing_files(tmp_path, REPORTS)
    assert open_files(spark, landing_dir).lines().rdd.getNumPartitions() == 5
    batches.watch(spark, landing_dir)
    assert spark.conf.get(LISTING_PARALLELISM_KEY) == "7"
    spark.conf.unset(LISTING_PARALLELISM_KEY)
    batches.watch(spark, landing_dir)
    assert spark.conf.get(LISTING_PARALLELISM_KEY) == "5"


def test_staged_reports_keep_their_names_without_partition_discovery(spark, tmp_path):
    names = ["A", "a+b %20 é春", "US: [x]=1#?", "clean_name=B"]
    landing_dir = write_landing_files(
        tmp_path / "in",
        {f"{name}_2020-03-21_raw.csv": make_report(name) for name in names},
    )
    stage_reports(spark, landing_dir, str(tmp_path))
    staged_df = read_staged_reports(spark, str(tmp_path))
    assert collect_multiset(staged_df) == collect_multiset(
        (name, "2020-03-20", f"{name}_2020-03-20.csv") for name in names
    )
    assert (
        staged_df._jdf.queryExecution()
        .analyzed()
        .collectLeaves()
        .head()
        .relation()
        .partitionSchema()
        .isEmpty()
    )


def test_staged_report_read_parallelism_matches_shuffle_partitions(
    spark, tmp_path, configure
):
    stage_reports(spark, write_landing_files(tmp_path / "in", REPORTS), str(tmp_path))
    configure(
        {"spark.sql.files.openCostInBytes": "128m", "spark.sql.shuffle.partitions": "5"}
    )
    assert read_staged_reports(spark, str(tmp_path)).rdd.getNumPartitions() == 5


def test_staging_small_report_writes_one_part_file_and_overwrites_existing_output(
    spark, tmp_path
):
    partition_dir = tmp_path / "clean_reports" / "business_date=2020-03-20"
    write_landing_files(
        partition_dir / "clean_name=B%3D_2020-03-20.csv",
        {"part-00000-old.txt": "old\n", "part-00001-old.txt": "old\n"},
    )
    for lines in (["first", "run"], ["second"]):
        files = {
            f"{name}_2020-03-21_raw.csv": make_report(*lines) for name in ("A=", "B=")
        }
        stage_reports(spark, write_landing_files(tmp_path / "in", files), str(tmp_path))
    assert [
        part_file.name
        for part_file in (partition_dir / "clean_name=A%3D_2020-03-20.csv").iterdir()
    ] == [SINGLE_PART_FILE_NAME]
    assert collect_multiset(read_staged_reports(spark, str(tmp_path)), "line") == {
        ("second",): 2
    }


def test_trim_reports_writes_one_part_file_per_report(spark, tmp_path):
    trim_reports(spark, write_landing_files(tmp_path / "in", REPORTS), str(tmp_path))
    part_files = (
        tmp_path / "trimmed_reports" / f"file_name={name}" / SINGLE_PART_FILE_NAME
        for name in REPORTS
    )
    assert [part_file.read_text().splitlines() for part_file in part_files] == [
        text.splitlines()[11:-1] for text in REPORTS.values()
    ]


def test_field_parsing_is_skipped_when_no_requoting_is_needed(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        csv_text, "_unquote", lambda field: F.raise_error(field).cast("string")
    )
    field_counts = {'1,"a, b",': 3, '"a ""b""","c\r\nd"': 2, "a,b": 2, "": 0}
    records_df = trim_reports(
        spark,
        write_landing_files(tmp_path / "in", {"r.csv": make_report(*field_counts)}),
        str(tmp_path),
        leading=12,
    )
    assert collect_multiset(records_df, "record", "field_count") == collect_multiset(
        field_counts.items()
    )


def test_list_status_is_called_only_when_a_file_name_matches_glob(
    spark, tmp_path, monkeypatch
):
    location = Location(spark, write_landing_files(tmp_path / "a b%20", REPORTS))
    pattern = "{_*,.*,*:*}"
    calls = []
    original_list_status = location._files.listStatus
    monkeypatch.setattr(
        location._files,
        "listStatus",
        lambda *args: calls.append(args) or original_list_status(*args),
    )
    assert location.files_like(pattern) == [] and not calls
    write_landing_files(tmp_path / "a b%20", {"_two\nlines.csv": "abc"})
    assert [(file.name, file.size) for file in location.files_like(pattern)] == [
        ("_two\nlines.csv", 3)
    ]
