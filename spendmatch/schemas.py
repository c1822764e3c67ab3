"""Explicit schemas. The library never uses schema inference, and CSV columns are mapped by position."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

DATE = DateType()
LONG = LongType()
TEXT = StringType()
TIME = TimestampNTZType()
MONEY = DecimalType(18, 6)
MONEY_SUM = DecimalType(28, 6)
CENTS = DecimalType(24, 2)


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def get_column_types(
    schema: StructType, *, prefix: str = "", skip: int = 0
) -> dict[str, DataType]:
    """Map prefixed column names to types for reuse in another schema, omitting the first ``skip`` columns."""
    return {prefix + field.name: field.dataType for field in schema.fields[skip:]}


MEASURES = (
    "impressions",
    "viewable_impressions",
    "clicks",
    "video_plays",
    "video_completions",
    "media_cost",
)

REPORT_ROW = build_schema(
    delivery_date=DATE,
    campaign_id=LONG,
    campaign=TEXT,
    placement_id=LONG,
    placement=TEXT,
    placement_cost_structure=TEXT,
    placement_rate=MONEY,
    impressions=LONG,
    viewable_impressions=LONG,
    clicks=LONG,
    video_plays=LONG,
    video_completions=LONG,
    media_cost=MONEY,
)

DELIVERY = build_schema(**get_column_types(REPORT_ROW), business_date=DATE)

DAILY_DELIVERY = build_schema(
    delivery_date=DATE, month_label=TEXT, **get_column_types(REPORT_ROW, skip=1)
)

PLAN_SOURCE = build_schema(
    client=TEXT,
    media=TEXT,
    month_start=DATE,
    publisher=TEXT,
    product=TEXT,
    campaign=TEXT,
    placement=TEXT,
    placement_number=TEXT,
    cost_method=TEXT,
    package_type=TEXT,
    package_id=LONG,
    adserver_placement_id=LONG,
    placement_key=LONG,
    planned_cost=MONEY,
    planned_impressions=LONG,
    placement_rate=MONEY,
)

PLAN = build_schema(
    snapshot_date=DATE,
    month_label=TEXT,
    publisher=TEXT,
    product=TEXT,
    campaign=TEXT,
    placement=TEXT,
    placement_number=TEXT,
    cost_method=TEXT,
    package_type=TEXT,
    package_id=LONG,
    adserver_placement_id=LONG,
    planned_cost=MONEY,
    planned_impressions=LONG,
    placement_rate=MONEY,
)

BILL = build_schema(
    delivery_date=DATE,
    delivery_month=TEXT,
    **get_column_types(REPORT_ROW, prefix="delivery_", skip=1),
    plan_month=TEXT,
    **get_column_types(PLAN, prefix="plan_", skip=2),
    child_num=LONG,
    delivered_cost=MONEY,
)

ADJUSTMENTS = build_schema(
    placement_id=LONG,
    month_label=TEXT,
    old_cost=MONEY_SUM,
    new_cost=MONEY_SUM,
    adjustment=MONEY_SUM,
)

LEDGER = build_schema(
    close_date=DATE,
    placement_id=LONG,
    month_label=TEXT,
    entry_type=TEXT,
    amount=MONEY_SUM,
    balance=MONEY_SUM,
)

FILE_ARCHIVE = build_schema(file_name=TEXT, landed_at=TIME, content=TEXT)

USER_PROFILES = build_schema(
    profile_id=LONG, user_name=TEXT, account_id=TEXT, list_pos=LONG
)

REPORTS = build_schema(
    report_id=LONG, profile_id=LONG, report_name=TEXT, report_type=TEXT, list_pos=LONG
)

REPORT_FILES = build_schema(
    file_id=LONG,
    report_id=LONG,
    file_name=TEXT,
    status=TEXT,
    file_format=TEXT,
    date_range=build_schema(start_date=DATE, end_date=DATE),
    list_pos=LONG,
)

REPORT_REQUESTS = build_schema(
    request_id=LONG, account_id=TEXT, report_name=TEXT, run_date=DATE
)

FILE_POLLS = build_schema(
    file_id=LONG, report_id=LONG, polled_at=TIME, elapsed_seconds=LONG, status=TEXT
)

CATALOG_PAGES = build_schema(
    page_id=LONG,
    listing_id=LONG,
    kind=TEXT,
    profile_id=LONG,
    report_id=LONG,
    page_no=IntegerType(),
    fetched_at=TIME,
    body=TEXT,
)

TABLES = {
    "delivery": DELIVERY,
    "plan_source": PLAN_SOURCE,
    "plan_snapshots": PLAN,
    "raw_reports": FILE_ARCHIVE,
    "raw_plans": FILE_ARCHIVE,
    "user_profiles": USER_PROFILES,
    "reports": REPORTS,
    "report_files": REPORT_FILES,
    "report_requests": REPORT_REQUESTS,
    "file_polls": FILE_POLLS,
    "catalog_pages": CATALOG_PAGES,
}
