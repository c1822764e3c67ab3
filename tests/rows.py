"""Helpers for building small test tables and files. All names and figures are synthetic."""

from collections import Counter
from collections.abc import Iterable
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    StructType,
    TimestampNTZType,
)

from spendmatch import schemas

_DEFAULTS = {
    "delivery": {
        "delivery_date": "2020-02-10",
        "campaign_id": 1,
        "campaign": "Brand",
        "placement_id": 1,
        "placement": "Banner",
        "placement_cost_structure": "Flat Rate",
        "impressions": 100,
        "business_date": "2020-02-10",
    },
    "plan_source": {
        "client": "ACME",
        "media": "Interactive",
        "month_start": "2020-02-01",
        "package_type": "Standalone",
    },
    "plan_snapshots": {
        "snapshot_date": "2020-02-01",
        "month_label": "Feb-2020",
        "campaign": "Brand",
        "placement_number": "P1",
        "cost_method": "Flat",
        "package_type": "Standalone",
        "adserver_placement_id": 1,
        "planned_cost": 290,
    },
    "file_polls": {
        "file_id": 1,
        "report_id": 1,
        "elapsed_seconds": 0,
        "status": "PROCESSING",
    },
    "report_files": {
        "report_id": 1,
        "status": "REPORT_AVAILABLE",
        "file_format": "CSV",
        "list_pos": 1,
    },
    "catalog_pages": {
        "listing_id": 1,
        "kind": "files",
        "report_id": 1,
        "page_no": 1,
        "fetched_at": "2020-03-22T09:00",
    },
    "raw_reports": {"landed_at": "2020-03-21T06:00", "content": ""},
}


def _cast_value(value: object, data_type: DataType) -> object:
    if value is None:
        return None
    if isinstance(data_type, StructType):
        return {
            field.name: _cast_value(value.get(field.name), field.dataType)
            for field in data_type
        }
    parsers = {
        DateType: date.fromisoformat,
        TimestampNTZType: datetime.fromisoformat,
        DecimalType: Decimal,
    }
    return parsers[type(data_type)](str(value)) if type(data_type) in parsers else value


def _make_arrow_table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    schema, rows = schemas.TABLES[table_name], list(rows)
    assert all(row.keys() <= set(schema.names) for row in rows)
    records = [_cast_value(_DEFAULTS.get(table_name, {}) | row, schema) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(spark: SparkSession, table_name: str, *rows: dict) -> DataFrame:
    """Build a DataFrame from partial rows and the table's defaults. Dates, timestamps and decimals may be strings."""
    return spark.createDataFrame(
        _make_arrow_table(table_name, rows), schemas.TABLES[table_name]
    )


def write_data_dir(folder: Path, **tables: Iterable[dict]) -> str:
    """Write one Parquet file per table to ``folder`` and return its path. Rows use the same format as ``make_df``."""
    for table_name, rows in tables.items():
        pq.write_table(
            _make_arrow_table(table_name, rows), folder / f"{table_name}.parquet"
        )
    return str(folder)


def make_rows(columns: str, *rows: tuple) -> list[dict]:
    """Convert tuples to dicts keyed by the space-separated names in ``columns``."""
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def write_parquet(df: DataFrame, path: Path) -> str:
    df.write.mode("append").parquet(str(path))
    return str(path)


def collect_multiset(rows: DataFrame | Iterable[tuple], *columns: str) -> Counter:
    """Collect rows into a multiset of tuples, converting dates and timestamps to strings."""
    if isinstance(rows, DataFrame):
        rows = rows.select(*(columns or rows.columns)).collect()
    return Counter(
        tuple(str(value) if isinstance(value, date) else value for value in row)
        for row in rows
    )


def make_report_line(
    placement_id: object = 1, impressions: object = 100, day: str = "2020-03-20"
) -> str:
    return f"{day},1,Brand,{placement_id},Banner,CPM,2.5,{impressions},,,,,0.25"


def make_report(*lines: str, footer: str = "Total,,,,,,,0,0,0,0,0,0") -> str:
    """Build raw report text by wrapping the data lines in a preamble, header and footer."""
    return (
        "\n".join(
            ["Daily Delivery", *[""] * 10, "Date,Campaign ID,Campaign", *lines, footer]
        )
        + "\n"
    )


def write_landing_files(folder: Path, files: dict[str, str]) -> str:
    folder.mkdir(parents=True, exist_ok=True)
    for name, content in files.items():
        (folder / name).write_bytes(content.encode())
    return str(folder)
