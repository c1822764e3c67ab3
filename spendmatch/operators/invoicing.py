"""Attribute delivery to clients for invoicing, and build the ledger entries for each monthly close."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendmatch import schemas
from spendmatch.functions.dates import month_label, month_start
from spendmatch.functions.measures import nullable_money_sum, money_total, total
from spendmatch.operators.billing import (
    SEARCH_CAMPAIGNS,
    filter_billable,
    filter_planned,
    price_days,
    with_child_count,
)
from spendmatch.operators.rollup import (
    PLACEMENT_DAY_KEYS,
    rollup_delivery,
    hash_name_columns,
)
from spendmatch.operators.skew import skew_join
from spendmatch.operators.snapshots import with_as_of_snapshot
from spendmatch.sources.scratch import materialize

PLACEMENT_MONTH_KEYS = ["placement_id", "month_label"]


def _placement_month_columns() -> list[Column]:
    return [
        F.col("delivery_placement_id").alias("placement_id"),
        F.col("delivery_month").alias("month_label"),
    ]


def build_client_bills(daily: DataFrame, client_plans: DataFrame) -> DataFrame:
    """Price daily aggregates separately against each client's plan. ``client_key`` is null where no plan matches."""
    plans_with_counts = with_child_count(
        client_plans.distinct(), ["client_key", "month_label"]
    )
    return price_days(daily, plans_with_counts, carry=["client_key"])


def classify_client_claims(daily: DataFrame, bills: DataFrame) -> DataFrame:
    """Return one row per placement month and billed client, or a single row if no client is billed for it.

    The state is ``invoiced`` for exactly one client, ``contested`` for several and ``unclaimed`` for none.
    """
    billed = bills.filter(F.col("client_key").isNotNull()).groupBy(
        "client_key", *_placement_month_columns()
    )
    billed = billed.agg(
        F.count("*").alias("bill_rows"),
        nullable_money_sum("delivered_cost").alias("cost"),
    )
    billed = skew_join(
        billed,
        billed.groupBy(*PLACEMENT_MONTH_KEYS).agg(F.count("*").alias("clients")),
        PLACEMENT_MONTH_KEYS,
    )
    delivered = daily.groupBy(*PLACEMENT_MONTH_KEYS).agg(
        total("impressions").alias("impressions")
    )
    state = (
        F.when(F.col("clients") == 1, "invoiced")
        .when(F.col("clients") > 1, "contested")
        .otherwise("unclaimed")
    )
    return (
        skew_join(delivered, billed, PLACEMENT_MONTH_KEYS, "left")
        .select(
            "client_key",
            *PLACEMENT_MONTH_KEYS,
            state.alias("state"),
            "impressions",
            "bill_rows",
            "cost"
        )
        .fillna(0, ["bill_rows"])
    )


def with_claim_state(bills: DataFrame, claims: DataFrame) -> DataFrame:
    """Add each placement month's ``state`` from ``classify_client_claims`` to the output of ``build_client_bills``."""
    is_contested = F.col("state") == "contested"
    contested = materialize(
        claims.filter(is_contested).select(
            "client_key", *PLACEMENT_MONTH_KEYS, "state"
        ),
        "contested",
    )
    joined = skew_join(
        bills.select("*", *_placement_month_columns()),
        contested,
        ["client_key", *PLACEMENT_MONTH_KEYS],
        "left",
    )
    state = F.when(F.col("client_key").isNull(), "unclaimed").otherwise(
        F.coalesce("state", F.lit("invoiced"))
    )
    return joined.select(*bills.columns, state.alias("state"))


def _rollup_delivery_as_of_closes(
    delivery: DataFrame, close_dates: Sequence[date]
) -> DataFrame:
    """Return each daily aggregate's cumulative totals as of every close that adds rows to it.

    The totals are valid from the close ``known_from`` (inclusive) to the close ``known_until`` (exclusive),
    which is null for the latest version.
    """
    closing_day = close_dates[0].day
    billable_from = F.greatest(
        "business_date", F.add_months(month_start("delivery_date"), 1)
    )
    next_close = F.date_add(
        F.last_day(F.date_sub(billable_from, closing_day)), closing_day
    )
    eligible = delivery.filter(
        F.col("delivery_date").isNotNull() & (F.col("business_date") <= close_dates[-1])
    )
    eligible = hash_name_columns(eligible).withColumn(
        "known_from", F.greatest(next_close, F.lit(close_dates[0]))
    )
    running_window = Window.partitionBy(
        *PLACEMENT_DAY_KEYS, "names", "placement_cost_structure"
    ).orderBy("known_from")
    running_totals = {
        name: F.sum(name).over(running_window) for name in schemas.MEASURES
    }
    increments = rollup_delivery(
        eligible, spelled=False, also_by=["names", "known_from"]
    )
    return increments.withColumns(
        running_totals | {"known_until": F.lead("known_from").over(running_window)}
    )


def _get_effective_plans(plan: DataFrame, close_dates: Sequence[date]) -> DataFrame:
    """Return the plan snapshots in effect at the closes, with their child counts.

    Each is valid from ``in_force_from`` (inclusive) to ``in_force_until`` (exclusive).
    """
    closes = plan.sparkSession.range(1).select(
        F.explode(F.lit(list(close_dates))).alias("close_date")
    )
    bounds = F.min("close_date").alias("in_force_from"), F.add_months(
        F.max("close_date"), 1
    ).alias("in_force_until")
    periods = (
        with_as_of_snapshot(closes, "close_date", plan)
        .groupBy("snapshot_date")
        .agg(*bounds)
    )
    effective_plans = plan.join(F.broadcast(periods), "snapshot_date").distinct()
    return with_child_count(effective_plans, ["month_label", "snapshot_date"])


def build_ledger_entries(
    delivery: DataFrame,
    plan: DataFrame,
    posted: DataFrame,
    close_dates: Sequence[date],
    exclude: str = SEARCH_CAMPAIGNS,
) -> DataFrame:
    """Build the ledger entries for the monthly ``close_dates``, given the entries ``posted`` at all earlier closes.

    Each close prices the completed months using delivery and the plan as of its date. A placement month gets an
    entry whenever its balance changes: an invoice at the close right after the month, otherwise an adjustment.
    A day is priced once per interval of closes in which neither its totals nor the plan change. That cost is
    added to the balance at the interval's first close, and reversed at the close after the interval.
    """
    validity_columns = ["known_from", "known_until", "in_force_from", "in_force_until"]
    daily = _rollup_delivery_as_of_closes(
        filter_billable(delivery, exclude), close_dates
    )
    bills = filter_planned(
        price_days(
            daily, _get_effective_plans(plan, close_dates), carry=validity_columns
        )
    )
    start = F.greatest("known_from", "in_force_from")
    end = F.least("known_until", "in_force_until")
    close_date = F.col("close_date")
    cost = F.col("delivered_cost")
    deltas = (
        F.struct(close.alias("close_date"), amount.alias("change"))
        for close, amount in ((start, cost), (end, -cost))
    )
    changes = bills.filter(start < end).select(
        *_placement_month_columns(), F.inline(F.array(*deltas))
    )

    # The first close posts the difference between its full balance and the total already posted.
    opening = posted.select(
        *PLACEMENT_MONTH_KEYS,
        F.lit(close_dates[0]).alias("close_date"),
        F.col("amount").alias("posted")
    )
    balance = F.sum("change").over(
        Window.partitionBy(*PLACEMENT_MONTH_KEYS).orderBy(close_date)
    )
    is_invoice = F.col("month_label") == month_label(F.add_months(close_date, -1))
    return (
        changes.unionByName(opening, allowMissingColumns=True)
        .filter(close_date <= close_dates[-1])
        .groupBy("close_date", *PLACEMENT_MONTH_KEYS)
        .agg(
            money_total("change").alias("change"), money_total("posted").alias("posted")
        )
        .withColumn("balance", balance.cast(schemas.MONEY_SUM))
        .withColumn(
            "amount", (F.col("change") - F.col("posted")).cast(schemas.MONEY_SUM)
        )
        .filter(F.col("amount") != 0)
        .withColumn("entry_type", F.when(is_invoice, "invoice").otherwise("adjustment"))
        .select(*schemas.LEDGER.names)
    )
