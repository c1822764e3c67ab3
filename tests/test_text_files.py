"""Tests that compare line, record and field parsing with Python's csv module on randomly generated text."""

import csv
import io
import random
import re
from decimal import Decimal
from itertools import product

import pytest
from pyspark.sql import functions as F

from spendmatch import schemas
from spendmatch.functions.csv_text import (
    count_fields,
    join_fields,
    normalize_quoting,
    split_fields,
)
from spendmatch.operators.parsing import parse_csv
from spendmatch.plans.report_files import stage_reports, trim_reports
from spendmatch.sources.archive import unpack_archive
from spendmatch.sources.text_files import open_files
from spendmatch.sources.writers import export_csv, read_export, write_ordered_text
from tests.rows import (
    collect_multiset,
    make_df,
    write_landing_files,
    make_report,
    make_report_line,
)

CSV_FRAGMENTS = ["a", "bé", " ", "\\", ",", ",", '"', '"', '""', "\n", "\n", "\r\n"]
TRUNCATED_FILES = {
    "cut.csv": "a\r\nb\r",
    "cut mark.csv": "\ufeffa\r",
    "whole mark.csv": "\ufeffa\r\n",
    "open.csv": 'a\n"b\r\nc\r',
}


@pytest.fixture(scope="module")
def texts() -> dict[str, str]:
    rng = random.Random(3)
    files = {
        f"f{n}.csv": "".join(rng.choices(CSV_FRAGMENTS, k=rng.randrange(150)))
        for n in range(25)
    }
    return files | {
        "empty.csv": "",
        "blank.csv": "\n",
        "odd name (1)+%20[x].csv": "x",
        "unclosed.csv": 'a\n"b\nc',
    }


@pytest.fixture(params=[10**6, 100, 0], ids=["whole", "mixed", "in blocks"])
def whole_file_bytes(request, configure) -> int:
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "24",
            "spark.sql.files.maxPartitionNum": "8",
        }
    )
    return request.param


def test_line_numbers_are_consistent_across_read_modes(
    spark, tmp_path, texts, whole_file_bytes
):
    texts = texts | TRUNCATED_FILES | {"mark.csv": "\ufeffa\rb\r\n\r\nc"}
    expected = []
    for name, text in texts.items():
        lines = re.split(r"\r?\n", text.removeprefix("\ufeff"))
        lines = lines if lines[-1] else lines[:-1]
        expected += [
            (name, line_no, len(lines), line) for line_no, line in enumerate(lines, 1)
        ]
    assert collect_multiset(
        open_files(
            spark,
            write_landing_files(tmp_path, texts),
            whole_file_bytes=whole_file_bytes,
        ).lines()
    ) == collect_multiset(expected)


@pytest.mark.parametrize("skip_lines", [0, 1])
def test_records_and_fields_match_csv_module(
    spark, tmp_path, texts, whole_file_bytes, skip_lines
):
    expected = []
    for name, text in texts.items():
        body = text.partition("\n")[2] if skip_lines else text
        records = list(csv.reader(io.StringIO(body, newline="")))
        # Our reader drops a file's trailing newline even inside an unclosed quote, where the csv module keeps it.
        stripped_records = list(
            csv.reader(io.StringIO(re.sub(r"\r?\n\Z", "", body), newline=""))
        )
        records[: len(stripped_records)] = stripped_records
        expected += [
            (name, record_no, len(records), tuple(fields))
            for record_no, fields in enumerate(records, 1)
        ]
    records = open_files(
        spark, write_landing_files(tmp_path, texts), whole_file_bytes=whole_file_bytes
    ).records(skip_lines=skip_lines)
    actual = records.withColumn("record", split_fields(F.col("record"))).collect()
    assert collect_multiset(
        (*row[:3], tuple(row.record)) for row in actual
    ) == collect_multiset(expected)


@pytest.mark.parametrize("cut_unclosed", [False, True])
def test_truncated_file_records_are_consistent_across_read_modes(
    spark, tmp_path, texts, configure, cut_unclosed
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "24",
            "spark.sql.files.maxPartitionNum": "8",
        }
    )
    landing_dir = write_landing_files(
        tmp_path,
        texts
        | TRUNCATED_FILES
        | {f"cut {name}": f"{text}\r" for name, text in texts.items()},
    )
    whole_file_records, block_records = (
        collect_multiset(
            open_files(spark, landing_dir, whole_file_bytes=threshold).records(
                cut_unclosed=cut_unclosed
            )
        )
        for threshold in (10**6, 0)
    )
    assert whole_file_records == block_records
    assert {
        ("cut.csv", 2, 2, "b\r"),
        ("open.csv", 2, 2, '"b' if cut_unclosed else '"b\r\nc\r'),
    } <= whole_file_records.keys()


def test_open_files_includes_special_names_and_empty_files(
    spark, tmp_path, whole_file_bytes
):
    files = {
        name: f"{name}\nend"
        for name in ("plain", "_under", ".dot", "US: Daily", "_a:b %3A+é")
    }
    files |= {"empty": "", "_empty": "", "empty: too": ""}
    partial_files = {f".draft-{'0' * 32}": "half", "next._COPYING_": "half"}
    reader = open_files(
        spark,
        write_landing_files(tmp_path, files | partial_files),
        whole_file_bytes=whole_file_bytes,
    )
    assert collect_multiset(
        reader.listing, "file_name", "file_bytes"
    ) == collect_multiset((name, len(files[name].encode())) for name in files)
    assert collect_multiset(reader.lines(), "file_name", "line") == collect_multiset(
        (name, line) for name in files for line in files[name].splitlines()
    )


def test_staging_and_trimming_preserve_reports_from_previous_runs(spark, tmp_path):
    for day in (20, 21):
        landing_dir = write_landing_files(
            tmp_path / f"in-{day}",
            {f"A_2020-03-{day}_raw.csv": make_report(make_report_line(day))},
        )
        stage_reports(spark, landing_dir, str(tmp_path))
        trim_reports(spark, landing_dir, str(tmp_path))
    assert sorted(map(_read_part_files, tmp_path.glob("clean_reports/*/*"))) == [
        f"{make_report_line(day)}\n" for day in (20, 21)
    ]
    assert len(list(tmp_path.glob("trimmed_reports/file_name=*"))) == 2


def test_join_and_split_fields_round_trip(spark):
    values = ["plain", "", 'a "b"', "c,d", "e\nf", "g\rh", " i ", "\\", '"' * 50_001]
    fields_df = spark.createDataFrame([(values,)], "fields array<string>")
    joined_df = fields_df.select(join_fields(F.col("fields")).alias("text"))
    assert joined_df.select(split_fields(F.col("text"))).first()[0] == values


def test_count_fields_and_normalize_quoting_match_split_fields_for_all_short_records(
    spark,
):
    records = [
        ("".join(chars),)
        for length in range(7)
        for chars in product('é,"\r\n', repeat=length)
    ]
    record = F.col("record")
    fields = split_fields(F.col("record"))
    is_consistent = (count_fields(record) == F.size(fields)) & (
        normalize_quoting(record) == join_fields(fields)
    )
    assert spark.createDataFrame(records, "record string").filter(
        is_consistent
    ).count() == len(records)


def test_parse_csv_reports_first_rejection_reason(spark):
    expected_reasons = {
        make_report_line(): None,
        make_report_line(placement_id="123.0", impressions="-5"): None,
        "," * 12: None,
        "": "field_count",
        make_report_line() + ",": "field_count",
        make_report_line().replace(",0.25", ',"0.25'): "field_count",
        make_report_line(day="2020-02-30"): "bad_date",
        make_report_line(day="2020-3-1", impressions="n/a"): "bad_date",
        make_report_line(day="0000-01-01"): "bad_date",
        make_report_line(impressions='"1,234"'): "bad_number",
        make_report_line(impressions="1.5"): "bad_number",
        make_report_line(impressions=" 1"): "bad_number",
        make_report_line(impressions=2**63): "bad_number",
        make_report_line().replace("2.5", "1e3"): "bad_number",
        make_report_line().replace("2.5", "1" * 13): "bad_number",
    }
    lines_df = spark.createDataFrame(
        [(line,) for line in expected_reasons], "line string"
    )
    assert collect_multiset(
        parse_csv(lines_df, "line", schemas.REPORT_ROW), "line", "reason"
    ) == collect_multiset(expected_reasons.items())


def test_parse_csv_preserves_exact_values(spark):
    line = f'2020-03-20,{2**63 - 1}.0,"A ""b"", c ",7,back\\,"",0.000001,,,,,,-12.5'
    row = parse_csv(
        spark.createDataFrame([(line,)], "line string"), "line", schemas.REPORT_ROW
    ).first()
    assert (row.campaign_id, row.campaign, row.placement) == (
        2**63 - 1,
        'A "b", c ',
        "back\\",
    )
    assert (row.placement_cost_structure, row.impressions) == (None, None)
    assert (row.placement_rate, row.media_cost) == (
        Decimal("0.000001"),
        Decimal("-12.5"),
    )


def _read_part_files(folder) -> str:
    return "".join(part.read_bytes().decode() for part in sorted(folder.glob("part-*")))


def test_staged_part_files_preserve_line_order(spark, tmp_path):
    lines = [make_report_line(i) if i % 50 else "" for i in range(400)]
    landing_dir = write_landing_files(
        tmp_path / "in",
        {
            "A_B_2020-03-01_raw.csv": make_report(*lines),
            "A_2020-02-30_raw.csv": make_report("x"),
        },
    )
    for _ in range(2):
        stage_reports(spark, landing_dir, str(tmp_path))
    (staged_dir,) = (tmp_path / "clean_reports").glob("*/*")
    assert staged_dir.parts[-2:] == (
        "business_date=2020-02-29",
        "clean_name=A_B_2020-02-29.csv",
    )
    assert _read_part_files(staged_dir) == "\n".join(lines) + "\n"


def test_large_file_is_written_in_order_by_multiple_tasks(spark, tmp_path, configure):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "2k",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    files = {
        "large": "".join(f"{make_report_line(i)}\n" for i in range(400)),
        "small": "b\n\na\n",
    }
    lines_df = open_files(
        spark, write_landing_files(tmp_path / "in", files), whole_file_bytes=100
    ).lines(in_order=True)
    write_ordered_text(
        lines_df,
        str(tmp_path),
        "out",
        partition_by=["file_name"],
        order_by="line_no",
        text="line",
    )
    assert len(list(tmp_path.glob("out/file_name=large/part-*"))) > 1
    assert {
        name: _read_part_files(tmp_path / "out" / f"file_name={name}") for name in files
    } == files


def test_csv_export_round_trip(spark, tmp_path, texts):
    placement_names = [*texts.values(), None, '""', "a\rb", "#c", "null"]
    plan_df = make_df(
        spark,
        "plan_snapshots",
        *({"placement": name, "planned_cost": "-0.000001"} for name in placement_names),
    )
    export_csv(plan_df, str(tmp_path), "plan")
    assert collect_multiset(
        read_export(spark, str(tmp_path / "plan"), schemas.PLAN)
    ) == collect_multiset(plan_df)


def test_trim_reports_preserves_newlines_in_quoted_fields(spark, tmp_path):
    landing_dir = write_landing_files(
        tmp_path / "in",
        {"r.csv": '"two\nlines"\r\nDate,"Name"\r\n\r\n1,"a\r\nb"\r\nTotal'},
    )
    records_df = trim_reports(spark, landing_dir, str(tmp_path), leading=1)
    assert collect_multiset(records_df, "record_no", "field_count") == collect_multiset(
        [(1, 2), (2, 0), (3, 2)]
    )
    assert (
        _read_part_files(tmp_path / "trimmed_reports" / "file_name=r.csv")
        == 'Date,Name\n\n1,"a\r\nb"\n'
    )


def test_unpack_archive_preserves_exact_bytes(spark, tmp_path, texts):
    output_dir = tmp_path / "with space"
    rows = [{"file_name": name, "content": text} for name, text in texts.items()]
    unpack_archive(make_df(spark, "raw_reports", *rows), str(output_dir))
    assert {
        file.name: file.read_bytes().decode() for file in output_dir.iterdir()
    } == texts


def test_unpack_archive_rejects_path_traversal(spark, tmp_path):
    with pytest.raises(Exception, match="Not a plain file name"):
        unpack_archive(
            make_df(spark, "raw_reports", {"file_name": "../escape.csv"}),
            str(tmp_path / "in"),
        )
    assert not (tmp_path / "escape.csv").exists()
