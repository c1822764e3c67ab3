"""Tests for the command-line interface."""

import inspect

import pytest

from spendmatch.cli import main
from spendmatch.plans.billing import store_bill
from spendmatch.plans.reports import REPORTS
from spendmatch.queries.standard import get_table_path
from tests.rows import (
    collect_multiset,
    make_df,
    write_landing_files,
    make_report,
    make_report_line,
    write_parquet,
)


def test_exports_bill_from_streamed_table(spark, tmp_path, capsys):
    landing_dir = write_landing_files(
        tmp_path / "in", {"R_2020-03-21_raw.csv": make_report(make_report_line(1, 500))}
    )
    plan_path = write_parquet(
        make_df(
            spark, "plan_snapshots", {"month_label": "Mar-2020", "placement_rate": 3}
        ),
        tmp_path / "plan",
    )
    table_path = str(tmp_path / "delivery")
    output_dir = str(tmp_path / "out")
    main(
        [
            "stream-reports",
            "--landing",
            landing_dir,
            "--table",
            table_path,
            "--checkpoint",
            str(tmp_path / "checkpoint"),
        ]
    )
    options = [
        "--delivery",
        table_path,
        "--plan",
        plan_path,
        "--out",
        output_dir,
        "--run-date",
        "2020-03-21",
        "--snapshots",
        "latest",
    ]
    main(["--show", "5", "export-bill", *options])
    assert "1.500000" in capsys.readouterr().out
    assert list((tmp_path / "out" / "cost_match_20200320").glob("*.csv"))


@pytest.fixture(scope="module")
def report_inputs(spark, small_data, tmp_path_factory) -> dict[str, str]:
    tables = {
        "delivery": "delivery",
        "plan": "plan_snapshots",
        "source": "plan_source",
        "polls": "file_polls",
        "reports": "reports",
        "files": "report_files",
        "pages": "catalog_pages",
        "landed": "raw_reports",
    }
    input_paths = {
        option: get_table_path(small_data, table) for option, table in tables.items()
    }
    bill_path = str(tmp_path_factory.mktemp("bill"))
    store_bill(spark, input_paths["delivery"], input_paths["plan"], bill_path)
    date_options = dict.fromkeys(
        ["run_date", "cutoff", "first_day", "last_day"], "2020-03-20"
    )
    return (
        input_paths
        | date_options
        | {"bill": bill_path, "client": "ACME", "since": "2018-07-01"}
    )


@pytest.mark.parametrize("function", REPORTS, ids=lambda function: function.__name__)
def test_every_report_runs_on_stored_tables(tmp_path, report_inputs, function):
    param_names = report_inputs.keys() & inspect.signature(function).parameters
    options = [
        f"--{name.replace('_', '-')}={report_inputs[name]}" for name in param_names
    ]
    main(["report", function.__name__.replace("_", "-"), *options, f"--out={tmp_path}"])
    assert (tmp_path / function.__name__ / "_SUCCESS").exists()


def test_report_accepts_custom_options_and_exports_csv(spark, tmp_path):
    delivery_path = write_parquet(
        make_df(spark, "delivery", {}, {"placement_id": 2, "impressions": 10}),
        tmp_path / "delivery",
    )
    options = [
        f"--delivery={delivery_path}",
        "--one-in=2",
        f"--out={tmp_path}",
        "--file-format=csv",
    ]
    main(["report", "heavy-placements", *options])
    assert collect_multiset(
        spark.read.csv(str(tmp_path / "heavy_placements"), header=True), "placement_id"
    ) == collect_multiset([("1",)])


@pytest.mark.parametrize(
    "arguments",
    [
        "",
        "load-reports",
        "store-listings --pages=p --out=o --kind=x",
        "report flights --delivery=d",
    ],
)
def test_rejects_missing_or_unknown_options(arguments):
    with pytest.raises(SystemExit):
        main(arguments.split())
