"""Bill summaries for publishers and finance."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendmatch.functions.dates import fiscal_quarter, fiscal_year
from spendmatch.functions.measures import nullable_money_sum, total
from spendmatch.functions.pricing import pricing_rule
from spendmatch.functions.text import normalize_text
from spendmatch.operators.billing import filter_planned
from spendmatch.schemas import CENTS

# Accuracy for percentile_approx: the relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def rule_summary(bill: DataFrame) -> DataFrame:
    """Summarise priced and unpriced delivery by month and pricing rule."""
    return bill.groupBy(
        F.col("delivery_month").alias("month_label"),
        pricing_rule().alias("pricing_rule"),
    ).agg(
        F.count("*").alias("row_count"),
        F.count_if(F.col("plan_month").isNull()).alias("unmatched_rows"),
        F.count_if(F.col("delivered_cost").isNull()).alias("unpriced_rows"),
        total("delivery_impressions").alias("impressions"),
        nullable_money_sum("delivered_cost").alias("delivered_cost"),
    )


def publisher_statements(bill: DataFrame) -> DataFrame:
    """Compute the amount due per publisher, product and month, with the ad server cost for the same rows."""
    is_priced = F.col("delivered_cost").isNotNull()
    return (
        filter_planned(bill)
        .groupBy(
            normalize_text("plan_publisher").alias("publisher"),
            normalize_text("plan_product").alias("product"),
            F.col("delivery_month").alias("month_label"),
        )
        .agg(
            F.count_distinct("delivery_placement_id").alias("placements"),
            F.count_if(~is_priced).alias("unpriced_rows"),
            F.sum("delivered_cost").cast(CENTS).alias("amount_due"),
            F.sum(F.when(is_priced, F.col("delivery_media_cost")))
            .cast(CENTS)
            .alias("server_cost"),
        )
        .withColumn(
            "cost_gap", (F.col("amount_due") - F.col("server_cost")).cast(CENTS)
        )
    )


def fiscal_subtotals(bill: DataFrame) -> DataFrame:
    """Roll up spend by fiscal year, quarter and product. ``depth`` is the number of dimensions a row is grouped by.

    Subtotals are derived from the finest-grain aggregate, so the bill itself is aggregated only once.
    """
    dimensions = {
        "fiscal_year": fiscal_year("delivery_date"),
        "fiscal_quarter": fiscal_quarter("delivery_date"),
        "product": normalize_text("plan_product"),
    }
    base_agg = (
        bill.filter(F.col("delivery_date").isNotNull())
        .groupBy(*(expr.alias(name) for name, expr in dimensions.items()))
        .agg(
            F.count("*").alias("row_count"),
            total("delivery_impressions").alias("impressions"),
            nullable_money_sum("delivered_cost").alias("spend"),
        )
    )
    # Spark emits no grand total for empty input, so add an all-null row and drop the extra groups it creates.
    null_row = bill.sparkSession.range(1, numPartitions=1).select()
    subtotals = (
        base_agg.unionByName(null_row, allowMissingColumns=True)
        .rollup(*dimensions)
        .agg(
            (len(dimensions) - F.bit_count(F.grouping_id())).alias("depth"),
            total("row_count").alias("row_count"),
            total("impressions").alias("impressions"),
            nullable_money_sum("spend").alias("spend"),
        )
    )
    return subtotals.filter((F.col("depth") == 0) | (F.col("row_count") > 0)).select(
        "depth", *base_agg.columns
    )


def top_placements(bill: DataFrame, top: int = 10) -> DataFrame:
    """Return the top placements by spend per publisher and month, with their share of that group's total spend.

    Spark applies the rank limit before the shuffle, so a large publisher shuffles only ``top`` rows per task.
    """
    spend = (
        filter_planned(bill)
        .groupBy(
            normalize_text("plan_publisher").alias("publisher"),
            F.col("delivery_month").alias("month_label"),
            F.col("delivery_placement_id").alias("placement_id"),
        )
        .agg(nullable_money_sum("delivered_cost").alias("spend"))
        .filter(F.col("spend") > 0)
        .withColumn("statement", F.struct("publisher", "month_label"))
    )
    rank_window = Window.partitionBy("statement").orderBy(
        F.desc("spend"), "placement_id"
    )
    ranked = spend.withColumn("cost_rank", F.row_number().over(rank_window)).filter(
        F.col("cost_rank") <= top
    )
    totals = spend.groupBy("statement").agg(
        F.sum("spend").cast("double").alias("total_spend")
    )
    share = (F.col("spend") / F.col("total_spend")).alias("spend_share")
    return ranked.join(totals, "statement").select(
        "publisher", "month_label", "cost_rank", "placement_id", "spend", share
    )


def cpm_quantiles(bill: DataFrame) -> DataFrame:
    """Estimate CPM (cost per thousand impressions) quantiles per publisher using mergeable quantile summaries."""
    cost = F.col("delivered_cost")
    impressions = F.col("delivery_impressions")
    quantiles = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
    cpms = F.percentile_approx(
        cost.cast("double") * 1000 / impressions,
        list(quantiles.values()),
        QUANTILE_ACCURACY,
    )
    return (
        bill.filter((cost > 0) & (impressions > 0))
        .groupBy(normalize_text("plan_publisher").alias("publisher"))
        .agg(
            F.count("*").alias("row_count"),
            *(cpms[index].alias(name) for index, name in enumerate(quantiles))
        )
    )
