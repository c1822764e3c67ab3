"""Look up reports and their files in the catalog: account, then profile, then report, then file.

Catalog strings are matched exactly. Each level is deduplicated on its join key before the join, so
requests never fan out, however many reports a profile has.
"""

from datetime import date
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendmatch import schemas
from spendmatch.functions.dates import business_date
from spendmatch.functions.file_names import landed_name, local_name, parse_run_date
from spendmatch.functions.run_status import is_available
from spendmatch.operators.listings import explode_page_items, paging_check
from spendmatch.operators.skew import skew_join, with_running_totals
from spendmatch.sources.scratch import materialize

Pick = Literal["first", "last"]


def get_first_profiles(profiles: DataFrame) -> DataFrame:
    """Return the first listed ``profile_id`` for each account."""
    first = F.min(F.struct("list_pos", "profile_id"))
    return profiles.groupBy("account_id").agg(first["profile_id"].alias("profile_id"))


def deduplicate_reports(reports: DataFrame, keep: Pick) -> DataFrame:
    """Keep the first or last listed report for each profile and report name."""
    sort_key = {"first": F.col("list_pos"), "last": -F.col("list_pos")}[keep]
    return (
        reports.filter(F.col("report_name").isNotNull())
        .groupBy("profile_id", "report_name")
        .agg(F.min(F.struct(sort_key, "report_id", "report_type")).alias("picked"))
        .select("profile_id", "report_name", "picked.report_id", "picked.report_type")
    )


def get_latest_files(files: DataFrame) -> DataFrame:
    """Return the latest (first listed) file for each report and ``end_date``, regardless of status."""
    file_columns = ["file_id", "file_name", "status", "file_format"]
    return (
        files.filter(F.col("date_range.end_date").isNotNull())
        .groupBy("report_id", F.col("date_range.end_date").alias("end_date"))
        .agg(F.min(F.struct("list_pos", *file_columns)).alias("newest"))
        .select("report_id", "end_date", *(f"newest.{name}" for name in file_columns))
    )


def resolve_reports(
    requests: DataFrame, profiles: DataFrame, reports: DataFrame, keep: Pick
) -> DataFrame:
    """Join each request to its profile and report. Columns are null from the first failed lookup onward."""
    with_profile = skew_join(
        requests, get_first_profiles(profiles), ["account_id"], "left"
    )
    return skew_join(
        with_profile,
        deduplicate_reports(reports, keep),
        ["profile_id", "report_name"],
        "left",
    )


def resolve_files(
    requests: DataFrame, profiles: DataFrame, reports: DataFrame, files: DataFrame
) -> DataFrame:
    """Resolve each request to the file ending the day before its run date, and derive the download name."""
    requested = resolve_reports(requests, profiles, reports, "last").withColumn(
        "end_date", business_date("run_date")
    )
    outcome = (
        F.when(F.col("profile_id").isNull(), "no_profile")
        .when(F.col("report_id").isNull(), "no_report")
        .when(F.col("file_id").isNull(), "no_file")
        .when(is_available(), "ready")
        .otherwise("not_ready")
    )
    return skew_join(
        requested, get_latest_files(files), ["report_id", "end_date"], "left"
    ).select(
        "request_id",
        "profile_id",
        "report_id",
        "file_id",
        outcome.alias("outcome"),
        F.when(is_available(), local_name(F.col("run_date"))).alias("download_name"),
    )


def get_reports_to_run(resolved_requests: DataFrame) -> DataFrame:
    """Return the reports to run, one row per report and run date, with their request counts."""
    return (
        resolved_requests.filter(F.col("report_id").isNotNull())
        .groupBy(
            "profile_id",
            "report_id",
            "run_date",
            "report_type",
            business_date("run_date").alias("business_date"),
        )
        .agg(F.count("*").alias("requests"))
    )


def compute_run_states(
    resolved_requests: DataFrame, files: DataFrame, runs: DataFrame, landed: DataFrame
) -> DataFrame:
    """Return the file id, landed file name and ``state`` for each requested report and run date.

    ``runs`` has each polled file's ``outcome``, and ``landed`` has a ``file_name`` per download. The state identifies
    the first step that failed, or is ``loaded`` if none did.
    """
    requested = (
        resolved_requests.filter(F.col("report_id").isNotNull())
        .select("report_id", "run_date")
        .distinct()
    )
    latest_files = get_latest_files(files).withColumn(
        "date_range", F.struct("end_date")
    )
    run_date = F.date_add("end_date", 1).alias("run_date")
    latest_files = latest_files.select(
        "report_id", run_date, "file_id", landed_name().alias("landed_name")
    )
    joined = skew_join(requested, latest_files, ["report_id", "run_date"], "left")
    joined = skew_join(joined, runs.select("file_id", "outcome"), ["file_id"], "left")
    landed_files = landed.select(
        F.col("file_name").alias("landed_name"), F.lit(True).alias("has_landed")
    )
    state = (
        F.when(F.col("file_id").isNull(), "no_run")
        .when(F.col("outcome").isNull(), "not_polled")
        .when(F.col("outcome") != "ready", F.col("outcome"))
        .when(F.col("has_landed").isNull(), "not_landed")
        .when(parse_run_date("landed_name").isNull(), "skipped")
        .otherwise("loaded")
    )
    return skew_join(joined, landed_files, ["landed_name"], "left").select(
        *latest_files.columns, state.alias("state")
    )


def build_download_manifest(files: DataFrame) -> DataFrame:
    """Return the available files with their local names and the number of files that collide on each name."""
    available = files.filter(is_available()).select(
        "file_id", "report_id", "date_range.end_date", local_name().alias("local_name")
    )
    name_counts = available.groupBy("local_name").agg(
        F.count("*").alias("same_name_files")
    )
    return skew_join(available, name_counts, ["local_name"]).select(
        *available.columns, "same_name_files"
    )


def landing_check(
    files: DataFrame, landed: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Reconcile the catalog's available files for a range of business dates against the landed files."""
    expected = (
        files.filter(
            is_available() & F.col("date_range.end_date").between(first_day, last_day)
        )
        .groupBy(landed_name().alias("landed_name"))
        .agg(F.count("*").alias("catalog_files"))
    )
    landed_files = landed.select(
        F.col("file_name").alias("landed_name"),
        F.col("file_bytes").alias("content_bytes"),
    )
    state = (
        F.when(F.col("content_bytes").isNull(), "missing")
        .when(F.col("catalog_files").isNull(), "unlisted")
        .otherwise("landed")
    )
    return (
        expected.join(landed_files, "landed_name", "full")
        .select("landed_name", state.alias("state"), "catalog_files", "content_bytes")
        .fillna(0, ["catalog_files"])
    )


def report_changes(pages: DataFrame, reports: DataFrame) -> DataFrame:
    """Detect new, changed and deleted reports in a crawl. Requests match by name, so renaming a report breaks them.

    Only each profile's latest complete listing is compared, because a missing page would look like deleted
    reports. If a report appears more than once, the last saved record is used. ``pages`` must come from ``parse_pages``.
    """
    listing_keys = ["profile_id", "listing_id"]
    report_keys = ["profile_id", "report_id"]
    pages = materialize(pages.filter(F.col("kind") == "reports"), "report-pages")
    latest_listings = (
        skew_join(
            pages, paging_check(pages).filter("complete"), ["listing_id"], "left_semi"
        )
        .groupBy("profile_id")
        .agg(
            F.max(F.struct("fetched_at", "listing_id"))["listing_id"].alias(
                "listing_id"
            )
        )
    )
    latest_listings = materialize(latest_listings, "latest-walks")
    details = F.struct("report_name", "report_type")
    crawled = (
        explode_page_items(
            skew_join(pages, latest_listings, listing_keys, "left_semi"),
            "reports",
            "page_id",
            "position",
        )
        .filter(F.col("report_id").isNotNull())
        .groupBy(*report_keys)
        .agg(F.max_by(details, F.struct("page_id", "position")).alias("new"))
    )
    existing = skew_join(reports, latest_listings, ["profile_id"], "left_semi").select(
        *report_keys, details.alias("old")
    )
    change_type = (
        F.when(F.col("old").isNull(), "new")
        .when(F.col("new").isNull(), "gone")
        .otherwise("changed")
    )
    diff_columns = [
        F.col(f"{side}.report_{field}").alias(f"{side}_{field}")
        for field in ("name", "type")
        for side in ("old", "new")
    ]
    changed = existing.join(crawled, report_keys, "full").filter(
        ~F.col("old").eqNullSafe(F.col("new"))
    )
    return changed.select(*report_keys, change_type.alias("change_type"), *diff_columns)


def extract_crawled_files(parsed_pages: DataFrame) -> DataFrame:
    """Return one row per occurrence of a file in a crawl. ``file_id`` is null for an item without a valid id."""
    return explode_page_items(
        parsed_pages,
        "files",
        "fetched_at",
        "listing_id",
        "page_no",
        "page_id",
        "position",
        "item_json",
    )


def _tracked_values(struct_name: str) -> Column:
    fields = ("report_id", "file_name", "status", "file_format", "date_range.end_date")
    return F.struct(*(f"{struct_name}.{field}" for field in fields))


def upsert_files(
    existing: DataFrame, crawled: DataFrame, min_list_pos: int
) -> DataFrame:
    """Upsert each file's latest crawled record into the file catalog, and label each row with its ``action``.

    Nothing is deleted. An existing file keeps its ``list_pos``, and its ``report_id`` if the page has none. Listings
    are ordered newest first, so a report's new files are inserted before ``min_list_pos``, the lowest position in use.
    Files from later listings come first, and the order within each listing is preserved.
    """
    value_columns = ["report_id", "file_name", "status", "file_format", "date_range"]
    listing_starts = crawled.groupBy("listing_id").agg(
        F.min("fetched_at").alias("walked_at")
    )
    record = F.struct(*value_columns, "walked_at", "listing_id", "page_no", "position")
    latest = (
        skew_join(
            crawled.filter(F.col("file_id").isNotNull()), listing_starts, ["listing_id"]
        )
        .withColumn("date_range", F.struct("start_date", "end_date"))
        .groupBy("file_id")
        .agg(
            F.max_by(record, F.struct("fetched_at", "page_id", "position")).alias("new")
        )
    )
    action = (
        F.when(F.col("old").isNull(), "inserted")
        .when(
            F.col("new").isNotNull()
            & (_tracked_values("old") != _tracked_values("new")),
            "updated",
        )
        .otherwise("unchanged")
    )
    merged = (
        existing.select("file_id", "list_pos", F.struct(*value_columns).alias("old"))
        .join(latest, "file_id", "full")
        .withColumn(
            "new",
            F.col("new").withField(
                "report_id", F.coalesce("new.report_id", "old.report_id")
            ),
        )
        .withColumn("action", action)
    )
    merged = materialize(merged, "matched-files")
    is_insert = F.col("action") == "inserted"
    oldest_first = [
        "walked_at",
        "listing_id",
        F.desc("page_no"),
        F.desc("position"),
        "file_id",
    ]
    inserts = merged.filter(is_insert).select(
        "file_id", "new.*", "action", F.struct("new.report_id").alias("report")
    )
    inserts = with_running_totals(
        inserts, group_by=["report"], order_by=oldest_first, files=F.lit(1)
    )
    latest_values = {
        name: F.when(F.col("new").isNull(), F.col("old")[name]).otherwise(
            F.col("new")[name]
        )
        for name in value_columns
    }
    parts = merged.filter(~is_insert).withColumns(latest_values), inserts.withColumn(
        "list_pos", min_list_pos - F.col("files_so_far")
    )
    return DataFrame.union(
        *(part.select(*schemas.REPORT_FILES.names, "action") for part in parts)
    )
