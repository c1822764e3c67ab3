"""Inject synthetic key skew, nulls and duplicate rows into the sample tables without violating their schemas."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from spendmatch import schemas

_NULLABLE_COLUMNS = {
    "delivery": schemas.REPORT_ROW.names,
    "plan_source": [
        name for name in schemas.PLAN_SOURCE.names if name != "placement_key"
    ],
    "plan_snapshots": schemas.PLAN.names[2:],
    "reports": ["report_name", "report_type"],
    "report_files": ["file_name", "status", "file_format", "date_range"],
    "report_requests": ["account_id", "report_name"],
    "catalog_pages": ["profile_id", "report_id", "body"],
}
_TABLES_ALLOWING_DUPLICATES = (
    "delivery",
    "plan_source",
    "plan_snapshots",
    "file_polls",
)
_HOT_KEYS = {
    "delivery": "placement_id",
    "plan_source": "package_id",
    "plan_snapshots": "package_id",
    "report_files": "file_name",
    "catalog_pages": "listing_id",
}


def write_edge_case_tables(data_dir: str, output_dir: Path) -> None:
    rng = random.Random(7)
    for name in schemas.TABLES:
        table = pq.read_table(f"{data_dir}/{name}.parquet")
        rows = table.to_pylist()
        if key := _HOT_KEYS.get(name):
            hot_value = next(row[key] for row in rows if row[key])
            for row in rng.sample(rows, len(rows) // 3):
                row[key] = hot_value
        for column in _NULLABLE_COLUMNS.get(name, ()):
            for row in rng.sample(rows, len(rows) // 40):
                row[column] = None
        if name in _TABLES_ALLOWING_DUPLICATES:
            rows += rng.choices(rows, k=len(rows) // 20)
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), output_dir / f"{name}.parquet"
        )
