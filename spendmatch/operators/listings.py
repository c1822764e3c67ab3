"""Parse the reporting service's saved JSON pages into tables of profiles, reports and files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendmatch import schemas
from spendmatch.functions.csv_text import parse_value
from spendmatch.functions.evaluation import with_pushdown_barrier
from spendmatch.operators.skew import skew_join, with_running_totals

_PAGE_SCHEMA = (
    "array<struct<items: array<{item}>, nextPageToken: string, endOfBody: boolean>>"
)
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_ITEM_SCHEMAS = {
    "profiles": "profileId variant, userName variant, accountId variant",
    "reports": "id variant, name variant, type variant",
    "files": "id variant, fileName variant, status variant, format variant, dateRange variant",
}
_PAGE_KEYS = ["listing_id", "page_no"]


def _parse_body(item_type: str) -> Column:
    """Parse the body into a struct, or return null if it is not exactly one JSON object.

    Spark stops reading after the first JSON value. To detect trailing content, the body is parsed as
    the first element of an array whose second element must be our sentinel.
    """
    wrapped_body = F.concat(F.lit("["), "body", F.lit(',{"endOfBody":true}]'))
    parsed = F.from_json(
        wrapped_body, _PAGE_SCHEMA.format(item=item_type), _STRICT_JSON_OPTIONS
    )
    return F.get(
        F.filter(
            F.array(parsed),
            lambda values: (F.size(values) == 2) & F.get(values, 1)["endOfBody"],
        ),
        0,
    )[0]


def parse_pages(pages: DataFrame) -> DataFrame:
    """Add ``next_token`` and ``items``. ``items`` is null unless the body is one JSON object with an items array.

    Items are kept as JSON strings, so one malformed item cannot invalidate its page. They are parsed as variants,
    which distinguish strings from objects. Variants reject duplicate keys, so such pages fall back to string parsing.
    """
    variant_items = F.transform("page.items", lambda item: F.to_json(item))
    return pages.withColumn("page", _parse_body("variant")).select(
        *pages.columns,
        with_pushdown_barrier(
            F.coalesce(variant_items, _parse_body("string")["items"])
        ).alias("items"),
        F.col("page.nextPageToken").alias("next_token"),
    )


def filter_unreadable_pages(parsed_pages: DataFrame) -> DataFrame:
    return parsed_pages.filter(F.col("items").isNull()).select(
        *schemas.CATALOG_PAGES.names
    )


def _variant_to_string(value: Column) -> Column:
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def _variant_to_id(value: Column) -> Column:
    return F.regexp_extract(_variant_to_string(value), r"\A\d+\z", 0).try_cast("long")


def _item_columns(kind: str) -> dict[str, Column]:
    item = F.col("item")
    if kind == "profiles":
        return {
            "profile_id": _variant_to_id(item["profileId"]),
            "user_name": _variant_to_string(item["userName"]),
            "account_id": _variant_to_string(item["accountId"]),
        }
    if kind == "reports":
        return {
            "profile_id": F.col("profile_id"),
            "report_id": _variant_to_id(item["id"]),
            "report_name": _variant_to_string(item["name"]),
            "report_type": _variant_to_string(item["type"]),
        }
    start, end = (
        F.try_variant_get(item["dateRange"], path, "string")
        for path in ("$.startDate", "$.endDate")
    )
    return {
        "report_id": F.col("report_id"),
        "file_id": _variant_to_id(item["id"]),
        "file_name": _variant_to_string(item["fileName"]),
        "status": _variant_to_string(item["status"]),
        "file_format": _variant_to_string(item["format"]),
        "start_date": parse_value(start, schemas.DATE),
        "end_date": parse_value(end, schemas.DATE),
    }


def explode_page_items(
    parsed_pages: DataFrame, kind: str, *extra_columns: Column | str
) -> DataFrame:
    """Explode pages of the given kind into one row per item. An unparseable value nulls only its own column.

    ``extra_columns`` may reference the page's columns, the item's 0-based ``position`` and its JSON, ``item_json``.
    """
    return (
        parsed_pages.filter(F.col("kind") == kind)
        .select("*", F.posexplode("items").alias("position", "item_json"))
        .withColumn("item", F.from_json("item_json", _ITEM_SCHEMAS[kind]))
        .select(
            *extra_columns,
            *(value.alias(name) for name, value in _item_columns(kind).items()),
        )
    )


def flatten_listings(parsed_pages: DataFrame, kind: str) -> DataFrame:
    """Return the items of each listing of the given kind, numbered in listing order by ``list_pos``.

    Pages are deduplicated to the last saved readable copy. Positions come from a running total of the page
    sizes, which avoids sorting the items.
    """
    readable = parsed_pages.filter((F.col("kind") == kind) & F.col("items").isNotNull())
    page_sizes = readable.groupBy(*_PAGE_KEYS).agg(
        F.max("page_id").alias("page_id"),
        F.max_by(F.size("items"), "page_id").alias("item_count"),
    )
    running_totals = with_running_totals(
        page_sizes,
        group_by=["listing_id"],
        order_by=["page_no"],
        items=F.col("item_count"),
    )
    offsets = running_totals.select(
        "page_id", (F.col("items_so_far") - F.col("item_count")).alias("items_before")
    )
    with_offsets = readable.join(offsets, "page_id")
    return explode_page_items(
        with_offsets,
        kind,
        "listing_id",
        (F.col("items_before") + F.col("position") + 1).alias("list_pos"),
    )


def paging_check(pages: DataFrame) -> DataFrame:
    """Check whether each listing is complete: every page from the first to the last was saved and is readable.

    ``pages`` must come from ``parse_pages``.
    """
    is_readable = F.col("items").isNotNull()
    readable_page_id = F.when(is_readable, F.col("page_id"))
    is_last_page = (F.size("items") == 0) | (F.coalesce("next_token", F.lit("")) == "")
    page_stats = pages.groupBy(*_PAGE_KEYS).agg(
        F.count("*").alias("copies"),
        F.count_if(~is_readable).alias("unreadable"),
        F.max_by(F.size("items"), readable_page_id).alias("item_count"),
        F.max_by(is_last_page, readable_page_id).alias("ends_listing"),
    )
    last_pages = (
        page_stats.filter("ends_listing")
        .groupBy("listing_id")
        .agg(F.min("page_no").alias("last_page"))
    )
    valid_page_count = F.count_if(
        F.col("item_count").isNotNull()
        & F.col("page_no").between(1, F.col("last_page"))
    )
    return (
        skew_join(page_stats, last_pages, ["listing_id"], "left")
        .groupBy("listing_id")
        .agg(
            F.sum("copies").alias("saved_pages"),
            F.sum("unreadable").alias("unreadable_pages"),
            F.coalesce(F.sum("item_count"), F.lit(0)).alias("item_count"),
            F.min("last_page").alias("last_page"),
            F.coalesce(valid_page_count >= F.min("last_page"), F.lit(False)).alias(
                "complete"
            ),
        )
    )
