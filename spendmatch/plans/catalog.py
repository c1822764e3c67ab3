"""Jobs that maintain the report catalog and determine which reports to run, download and load."""

from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendmatch import schemas
from spendmatch.functions.measures import total
from spendmatch.functions.run_status import DEADLINE_SECONDS
from spendmatch.operators import catalog, listings, parsing
from spendmatch.operators.report_runs import run_outcomes, resolve_run_outcomes
from spendmatch.operators.skew import skew_join, spread
from spendmatch.plans import loads
from spendmatch.sources import stores
from spendmatch.sources.scratch import cached, materialize
from spendmatch.sources.stores import read_table
from spendmatch.sources.text_files import open_files
from spendmatch.sources.writers import write_small_table, write_table


def _read_lookups(
    spark: SparkSession, requests: str, profiles: str, reports: str
) -> list[DataFrame]:
    return [
        read_table(spark, requests, schemas.REPORT_REQUESTS),
        read_table(spark, profiles, schemas.USER_PROFILES),
        read_table(spark, reports, schemas.REPORTS),
    ]


def resolve_requests(
    spark: SparkSession,
    requests: str,
    profiles: str,
    reports: str,
    files: str,
    out: str,
) -> DataFrame:
    """Resolve each request to a report file, and write ready downloads and unresolved requests to separate tables."""
    lookups = _read_lookups(spark, requests, profiles, reports)
    resolved = materialize(
        catalog.resolve_files(*lookups, read_table(spark, files, schemas.REPORT_FILES)),
        "resolved",
    )
    is_ready = F.col("outcome") == "ready"
    write_table(resolved.filter(is_ready), out, "ready_downloads")
    write_table(resolved.filter(~is_ready), out, "unresolved_requests")
    return resolved


def plan_report_runs(
    spark: SparkSession, requests: str, profiles: str, reports: str, out: str
) -> DataFrame:
    """Write and return the reports to run. Requests that match no report are written separately."""
    lookups = _read_lookups(spark, requests, profiles, reports)
    requested = materialize(catalog.resolve_reports(*lookups, "first"), "requested")
    unmatched = requested.filter(F.col("report_id").isNull()).select(
        *schemas.REPORT_REQUESTS.names, "profile_id"
    )
    write_table(unmatched, out, "unserved_requests")
    return write_table(catalog.get_reports_to_run(requested), out, "reports_to_run")


def review_report_runs(
    spark: SparkSession, polls: str, out: str, deadline_seconds: int = DEADLINE_SECONDS
) -> DataFrame:
    """Write and return the outcome of every report run. Failed and overdue runs are also written separately."""
    poll_log = read_table(spark, polls, schemas.FILE_POLLS)
    outcomes = write_table(
        run_outcomes(poll_log, deadline_seconds), out, "run_outcomes"
    )
    write_table(
        outcomes.filter(F.col("outcome").isin("failed", "overdue")),
        out,
        "troubled_runs",
    )
    return outcomes


def load_requested_reports(
    spark: SparkSession,
    requests: str,
    profiles: str,
    reports: str,
    files: str,
    polls: str,
    landing: str,
    table: str,
    out: str,
    leading: int = parsing.LEADING_LINES,
    trailing: int = parsing.TRAILING_LINES,
) -> DataFrame:
    """Load the requested reports whose runs finished and whose files landed, and write the state of the rest.

    Returns each report and run date with its ``state`` and file metrics. Each file is appended exactly once, even if
    several reports reference it or the job is rerun.
    """
    requested = catalog.resolve_reports(
        *_read_lookups(spark, requests, profiles, reports), "first"
    )
    runs = resolve_run_outcomes(read_table(spark, polls, schemas.FILE_POLLS))
    landed = open_files(spark, landing)
    states = catalog.compute_run_states(
        requested, read_table(spark, files, schemas.REPORT_FILES), runs, landed.listing
    )
    states = materialize(states, "run-states")
    is_loaded = F.col("state") == "loaded"
    write_table(states.filter(~is_loaded), out, "unloaded_reports")

    is_valid = F.col("reason").isNull()
    metrics = {
        "loaded_rows": F.count_if(is_valid),
        "rejected_lines": F.count_if(~is_valid),
        "impressions": total(F.when(is_valid, F.col("impressions"))),
    }
    file_names = states.filter(is_loaded).select(
        F.col("landed_name").alias("file_name")
    )
    selected = landed.only(
        materialize(
            landed.listing.join(file_names, "file_name", "left_semi"), "requested-files"
        )
    )
    if not selected:
        return states.withColumns(dict.fromkeys(metrics, F.lit(0).cast("long")))
    parsed = materialize(
        parsing.parse_reports(selected.lines(), leading, trailing), "parsed-lines"
    )
    delivery = stores.delivery_table(spark, table)
    new_files = loads.find_unloaded_files(delivery, selected.listing)
    if not new_files.isEmpty():
        new_lines = skew_join(parsed, new_files, ["file_name"], "left_semi")
        loads.append_parsed(
            delivery,
            new_lines,
            "line",
            loads.get_next_file_load_name(delivery),
            source_files=new_files,
        )
    by_file = parsed.groupBy(F.col("file_name").alias("landed_name"))
    by_file = by_file.agg(*(metric.alias(name) for name, metric in metrics.items()))
    joined = skew_join(states, by_file, ["landed_name"], "left")
    metric_columns = (F.when(is_loaded, F.col(name)).alias(name) for name in metrics)
    return joined.select(*states.columns, *metric_columns).fillna(0, list(metrics))


def write_manifest(spark: SparkSession, files: str, out: str) -> DataFrame:
    """Write the manifest of files that are ready to download."""
    manifest = catalog.build_download_manifest(
        read_table(spark, files, schemas.REPORT_FILES)
    )
    return write_table(manifest, out, "download_manifest")


def _read_pages(spark: SparkSession, pages: str, kind: str) -> DataFrame:
    matching_pages = read_table(spark, pages, schemas.CATALOG_PAGES).filter(
        F.col("kind") == kind
    )
    return listings.parse_pages(spread(matching_pages, "page_id"))


def store_listings(
    spark: SparkSession,
    pages: str,
    out: str,
    kind: Literal["profiles", "reports", "files"],
) -> DataFrame:
    """Flatten the saved listings of one kind into a table, and quarantine the pages that cannot be parsed."""
    with cached(_read_pages(spark, pages, kind)) as parsed:
        write_small_table(
            listings.filter_unreadable_pages(parsed), out, f"unreadable_pages_of_{kind}"
        )
        return write_table(
            listings.flatten_listings(parsed, kind), out, f"listed_{kind}"
        )


def import_file_catalog(spark: SparkSession, files: str, table: str) -> None:
    """Create or overwrite the file catalog table from existing Parquet data."""
    stores.file_catalog_table(spark, table).replace(
        read_table(spark, files, schemas.REPORT_FILES)
    )


def merge_file_catalog(
    spark: SparkSession, pages: str, table: str, quarantine: str
) -> DataFrame:
    """Upsert crawled file listings into the file catalog table. Return the catalog with each row's ``action``."""
    target = stores.file_catalog_table(spark, table)
    with cached(_read_pages(spark, pages, "files")) as parsed:
        write_small_table(
            listings.filter_unreadable_pages(parsed),
            quarantine,
            "unreadable_pages_of_files",
        )
        crawled_files = materialize(catalog.extract_crawled_files(parsed), "sightings")
    has_id = F.col("file_id").isNotNull()
    without_id = crawled_files.filter(~has_id).select(
        "page_id", "position", "item_json"
    )
    write_small_table(without_id, quarantine, "items_without_id")

    partitions = target.partitions_of(crawled_files.filter(has_id))
    min_list_pos = target.read().agg(F.min("list_pos")).first()[0] or 0
    merged = materialize(
        catalog.upsert_files(target.read(partitions), crawled_files, min_list_pos),
        "merged-files",
    )
    has_report = F.col("report_id").isNotNull()
    write_small_table(
        merged.filter(~has_report).drop("list_pos", "action"),
        quarantine,
        "files_without_report",
    )
    merged = merged.filter(has_report)
    target.replace(merged, partitions)
    unchanged_rows = target.read(target.folders().keys() - partitions)
    return merged.unionByName(unchanged_rows.withColumn("action", F.lit("unchanged")))
