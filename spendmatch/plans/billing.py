"""Jobs that compute, store and adjust the bill."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendmatch import schemas
from spendmatch.functions.dates import Grain
from spendmatch.operators import billing, parsing, repricing
from spendmatch.operators.flattening import INTERACTIVE
from spendmatch.operators.skew import skew_join
from spendmatch.operators.statements import publisher_statements
from spendmatch.plans import loads
from spendmatch.sources import stores
from spendmatch.sources.folders import Location
from spendmatch.sources.scratch import materialize
from spendmatch.sources.stores import read_plan, read_table
from spendmatch.sources.upsert_table import ChangeId, UpsertTable
from spendmatch.sources.writers import choose_compression, export_csv, write_table


def _read_inputs(
    spark: SparkSession, delivery: str, plan: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, delivery, schemas.DELIVERY), read_plan(spark, plan)


def _export_bill(bill: DataFrame, out: str, run_date: date) -> DataFrame:
    bill = materialize(bill, "bill")
    export_csv(
        bill,
        out,
        f"cost_match_{run_date - timedelta(days=1):%Y%m%d}",
        compression=choose_compression(bill),
    )
    return bill


def export_bill(
    spark: SparkSession,
    delivery: str,
    plan: str,
    out: str,
    run_date: date,
    snapshots: billing.Snapshots = "all",
    child_scope: billing.ChildScope = "table",
    exclude: str = billing.SEARCH_CAMPAIGNS,
) -> DataFrame:
    """Price all delivery against the stored plan and export the bill as CSV, dated the day before ``run_date``."""
    inputs = _read_inputs(spark, delivery, plan)
    bill = billing.cost_match(
        *inputs, snapshots=snapshots, child_scope=child_scope, exclude=exclude
    )
    return _export_bill(bill, out, run_date)


def store_bill(
    spark: SparkSession,
    delivery: str,
    plan: str,
    table: str,
    snapshots: billing.Snapshots = "latest",
    child_scope: billing.ChildScope = "month",
    grain: Grain = "month",
    exclude: str = billing.SEARCH_CAMPAIGNS,
) -> DataFrame:
    """Price all delivery and overwrite the bill table. Defaults to the payable bill, partitioned by month."""
    bill = stores.bill_table(spark, table, grain)
    inputs = _read_inputs(spark, delivery, plan)
    bill.replace(
        billing.cost_match(
            *inputs, snapshots=snapshots, child_scope=child_scope, exclude=exclude
        )
    )
    return bill.read()


def add_to_bill(
    bill: UpsertTable,
    delivery: DataFrame,
    payable_plan: DataFrame,
    exclude: str,
    *changes: ChangeId,
) -> None:
    """Merge new delivery rows into a bill table, rewriting only the affected partitions."""
    billable = billing.filter_billable(delivery, exclude)
    partitions = bill.partitions_of(billable)
    bill.replace(
        repricing.add_delivery(bill.read(partitions), billable, payable_plan),
        partitions,
        *changes,
    )


def update_bill(
    spark: SparkSession,
    delivery_table: str,
    plan: str,
    table: str,
    grain: Grain = "month",
    exclude: str = billing.SEARCH_CAMPAIGNS,
) -> DataFrame:
    """Merge all pending delivery loads into the bill table in a single commit.

    This is the daily incremental job for a large history: it reads only new delivery loads. Start with an
    empty table, and use ``rebill`` when the plan changes.
    """
    delivery = stores.delivery_table(spark, delivery_table)
    bill = stores.bill_table(spark, table, grain)
    payable_plan = billing.build_payable_plan(read_plan(spark, plan))
    if pending := stores.get_pending_loads(delivery, bill):
        add_to_bill(
            bill,
            delivery.read_loads(*pending),
            payable_plan,
            exclude,
            *map(ChangeId, pending),
        )
    return bill.read()


def load_and_bill(
    spark: SparkSession,
    landing: str,
    plan_source: str,
    delivery_table: str,
    plan_table: str,
    out: str,
    client: str,
    since: date,
    run_date: date,
    media: str = INTERACTIVE,
    exclude: str = billing.SEARCH_CAMPAIGNS,
    leading: int = parsing.LEADING_LINES,
    trailing: int = parsing.TRAILING_LINES,
) -> DataFrame:
    """Load all landed reports and a new plan extract, then export the bill priced against that extract only.

    No bill is exported if a load fails, and a retry does not append duplicates.
    """
    delivery = loads.load_reports(
        spark, landing, delivery_table, leading=leading, trailing=trailing
    )
    plan = loads.load_plan(
        spark, plan_source, plan_table, client, since, run_date, media=media
    )
    extract = plan.read_loads(loads.get_extract_load_name(client, run_date))
    return _export_bill(
        billing.cost_match(delivery.read(), extract, exclude=exclude), out, run_date
    )


def rebill(spark: SparkSession, plan: str, table: str, out: str) -> DataFrame:
    """Reprice the bill table against the latest plan snapshot, and write and return the adjustments.

    Only placement months whose plan rows changed are repriced, using the aggregates already in the bill.
    Adjustments are written before the bill is updated, so a rerun reuses or recreates the same ones.
    Their name includes the snapshot date and a sequence number, in case the snapshot is loaded in parts.
    """
    Location(spark, table).require()
    snapshots = read_plan(spark, plan)
    bill = stores.bill_table(spark, table)
    new_plan = materialize(billing.build_payable_plan(snapshots), "payable-plan")
    stale_months = materialize(
        repricing.find_stale_months(bill.read(), new_plan), "outdated-months"
    )
    change_name = f"adjustments_{new_plan.agg(F.max('snapshot_date')).first()[0]}"
    last_version = bill.applied_changes().get(change_name, 0)
    if last_version and stale_months.isEmpty():
        return read_table(
            spark, f"{out}/{change_name}_{last_version}", schemas.ADJUSTMENTS
        )

    stale_days = billing.extract_daily_groups(
        skew_join(bill.read(), stale_months, repricing.BILLED_MONTH_KEYS, "left_semi")
    )
    new_rows = materialize(billing.price_days(stale_days, new_plan), "repriced")
    partitions = bill.partitions_of(new_rows)
    old_rows, unchanged_rows = (
        skew_join(bill.read(partitions), stale_months, repricing.BILLED_MONTH_KEYS, how)
        for how in ("left_semi", "left_anti")
    )
    adjustments = write_table(
        repricing.compute_adjustments(old_rows, new_rows),
        out,
        f"{change_name}_{last_version + 1}",
    )
    bill.replace(
        new_rows.unionByName(unchanged_rows),
        partitions,
        ChangeId(change_name, last_version + 1),
    )
    return adjustments


def export_statements(
    spark: SparkSession,
    delivery: str,
    plan: str,
    out: str,
    exclude: str = billing.SEARCH_CAMPAIGNS,
) -> DataFrame:
    """Export the amount due to each publisher as CSV, partitioned by month."""
    bill = billing.compute_current_bill(
        *_read_inputs(spark, delivery, plan), spelled=False, exclude=exclude
    )
    statements = materialize(publisher_statements(bill), "statements")
    export_csv(
        statements.withColumn("month", F.col("month_label")),
        out,
        "publisher_statements",
        ["month"],
    )
    return statements
