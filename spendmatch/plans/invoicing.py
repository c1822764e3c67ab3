"""Jobs that invoice the agency's clients and run the monthly close."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendmatch import schemas
from spendmatch.functions.file_names import safe_partition_value
from spendmatch.operators import invoicing
from spendmatch.operators.billing import SEARCH_CAMPAIGNS, filter_billable
from spendmatch.operators.flattening import INTERACTIVE, flatten_all_clients
from spendmatch.operators.rollup import rollup_delivery
from spendmatch.sources.scratch import materialize
from spendmatch.sources.stores import ledger_table, read_plan, read_table
from spendmatch.sources.writers import choose_compression, export_csv, write_table

_CLOSE_LOAD_PREFIX = "closes-to-"


def invoice_clients(
    spark: SparkSession,
    delivery: str,
    plan_source: str,
    out: str,
    since: date,
    run_date: date,
    media: str = INTERACTIVE,
    exclude: str = SEARCH_CAMPAIGNS,
) -> DataFrame:
    """Export bills as CSV partitioned by client, and return the client claims for each placement month.

    Delivery that matches several clients' plans, or none, is not invoiced and is written separately. Both
    outputs are dated the day before ``run_date``.
    """
    delivery_df = read_table(spark, delivery, schemas.DELIVERY)
    source = read_table(spark, plan_source, schemas.PLAN_SOURCE)
    daily = materialize(
        rollup_delivery(filter_billable(delivery_df, exclude)), "daily-delivery"
    )
    plans = materialize(
        flatten_all_clients(source, run_date, since, media), "client-plans"
    )
    bills = materialize(invoicing.build_client_bills(daily, plans), "client-bills")
    claims = materialize(invoicing.classify_client_claims(daily, bills), "claims")

    bill_rows = invoicing.with_claim_state(bills, claims)
    is_invoiced = F.col("state") == "invoiced"
    date_suffix = f"{run_date - timedelta(days=1):%Y%m%d}"
    write_table(
        bill_rows.filter(~is_invoiced), out, f"held_back_{date_suffix}", ["state"]
    )
    invoices = bill_rows.filter(is_invoiced).select("client_key", *schemas.BILL.names)
    invoices = invoices.withColumn("client", safe_partition_value("client_key"))
    export_csv(
        invoices, out, f"invoices_{date_suffix}", ["client"], choose_compression(bills)
    )
    return claims


def _month_number(day: date) -> int:
    return 12 * day.year + day.month - 1


def close_months(
    spark: SparkSession,
    delivery: str,
    plan: str,
    table: str,
    run_date: date,
    closing_day: int = 3,
    exclude: str = SEARCH_CAMPAIGNS,
) -> DataFrame:
    """Post all monthly closes due by ``run_date`` to the ledger table in a single load, and return the ledger.

    Posted closes are immutable. Late-arriving data is posted as an adjustment in the next close.
    """
    if not 1 <= closing_day <= 28:
        raise ValueError("The closing day must be one that every month has, 1 to 28.")
    delivery_df = read_table(spark, delivery, schemas.DELIVERY)
    snapshots = read_plan(spark, plan)
    ledger = ledger_table(spark, table)
    if posted_loads := ledger.finished_loads():
        first_month = (
            _month_number(
                date.fromisoformat(posted_loads[-1].removeprefix(_CLOSE_LOAD_PREFIX))
            )
            + 1
        )
    else:
        # Delivery cannot be priced before the first snapshot.
        first_month = _month_number(
            snapshots.agg(F.min("snapshot_date")).first()[0] or date.max
        )
    months = range(first_month, _month_number(run_date) + (closing_day <= run_date.day))
    if close_dates := [
        date(month // 12, month % 12 + 1, closing_day) for month in months
    ]:
        entries = invoicing.build_ledger_entries(
            delivery_df, snapshots, ledger.read(), close_dates, exclude
        )
        ledger.append(
            materialize(entries, "ledger-entries"),
            f"{_CLOSE_LOAD_PREFIX}{close_dates[-1]}",
        )
    return ledger.read()
