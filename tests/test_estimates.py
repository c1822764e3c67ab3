"""Tests comparing sketch estimates with exact values and evaluating models on held-out data."""

from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from spendmatch.models.accruals import write_accruals
from spendmatch.models.click_rate import evaluate_click_model
from spendmatch.models.forecast import forecast_impressions
from spendmatch.models.projection import project_month_end, write_projection
from spendmatch.models.regression import fit_regression, load_regression
from spendmatch.models.segments import segment_placements
from spendmatch.models.timeout_risk import evaluate_timeout_model, compute_roc_auc
from spendmatch.operators.activity import roll_up_activity, build_daily_activity
from spendmatch.operators.billing import compute_current_bill
from spendmatch.operators.buys import BUY_MONTH_KEY, compute_cpm_progress
from spendmatch.operators.statements import cpm_quantiles
from spendmatch.queries import models
from spendmatch.queries.delivery import approx_active_placements
from spendmatch.queries.shared_sql import CURRENT_BILL_SQL, RESOLVED_RUNS_SQL
from spendmatch.queries.standard import read_delivery_and_plan, get_table_paths
from tests.duck import assert_matches_sql, connect
from tests.rows import collect_multiset, make_df, make_rows, write_parquet

FEBRUARY = date(2020, 2, 1)


def test_approx_distinct_counts_are_within_five_percent(spark, odd_data):
    exact_counts = connect(odd_data).sql("""
        SELECT grain, period_start::DATE, count(*), count(DISTINCT placement_id), count(DISTINCT campaign_id)
        FROM (
            SELECT *, unnest(['day', 'month', 'fiscal_year']) AS grain,
                   unnest([delivery_date, date_trunc('month', delivery_date),
                           make_date(year(delivery_date - INTERVAL 6 MONTH), 7, 1)]) AS period_start
            FROM delivery WHERE delivery_date IS NOT NULL AND impressions > 0
        )
        GROUP BY ALL ORDER BY ALL
        """)
    for actual, expected in zip(
        sorted(approx_active_placements(spark, odd_data).collect()),
        exact_counts.fetchall(),
        strict=True,
    ):
        assert actual[:3] == expected[:3]
        assert actual[3:] == pytest.approx(expected[3:], rel=0.05, abs=2)


def test_activity_rollup_counts_placement_once_per_month_and_fiscal_year(spark):
    rows = make_rows(
        "delivery_date placement_id campaign_id impressions",
        ("2019-06-30", None, None, 1),
        ("2019-07-01", 1, 7, 1),
        ("2019-07-01", 1, 7, 1),
        ("2019-07-02", 1, 7, 1),
        ("2019-07-02", -(2**63), 7, 1),
        ("2019-07-03", 3, 8, 0),
        ("2019-07-03", 3, 8, None),
        (None, 4, 9, 1),
    )
    assert collect_multiset(
        roll_up_activity(build_daily_activity(make_df(spark, "delivery", *rows)))
    ) == collect_multiset(
        [
            ("day", "2019-06-30", 1, 0, 0),
            ("day", "2019-07-01", 2, 1, 1),
            ("day", "2019-07-02", 2, 2, 1),
            ("month", "2019-06-01", 1, 0, 0),
            ("month", "2019-07-01", 4, 2, 1),
            ("fiscal_year", "2018-07-01", 1, 0, 0),
            ("fiscal_year", "2019-07-01", 4, 2, 1),
        ]
    )


def test_cpm_quantiles_exclude_zero_and_null_costs_and_keep_null_publishers(spark):
    plan_lines = [(rate, ["Pub", "PUB  "][rate % 2], rate) for rate in range(12)] + [
        (20, None, 3),
        (21, "Other", None),
    ]
    plan_df = make_df(
        spark,
        "plan_snapshots",
        *make_rows("adserver_placement_id publisher placement_rate", *plan_lines),
    )
    delivery_rows = [{"placement_id": line[0]} for line in plan_lines] + [
        {"campaign": "Credit", "impressions": -5}
    ]
    delivery_df = make_df(
        spark,
        "delivery",
        *(row | {"placement_cost_structure": "CPM"} for row in delivery_rows),
    )
    actual = {
        row.publisher: row[1:]
        for row in cpm_quantiles(compute_current_bill(delivery_df, plan_df)).collect()
    }
    assert actual == {
        "pub": pytest.approx((11, 2, 6, 10)),
        None: pytest.approx((1, 3, 3, 3)),
    }


def test_forecast_outperforms_trailing_mean_baseline(spark, medium_data):
    forecast_df = models.forecast_placement_impressions(spark, medium_data)
    daily_sql = "SELECT placement_id, delivery_date, sum(coalesce(impressions, 0))::BIGINT AS served FROM delivery"
    assert_matches_sql(
        forecast_df.drop("predicted"),
        f"""
        SELECT placement_id, delivery_date AS forecast_date, baseline, served AS actual
        FROM (
            SELECT placement_id, avg(served) AS baseline, DATE '2020-02-28' + unnest(range(14))::INT AS delivery_date
            FROM ({daily_sql} WHERE business_date <= '2020-02-27' GROUP BY ALL)
            WHERE delivery_date BETWEEN '2020-02-14' AND '2020-02-27' AND placement_id IS NOT NULL
            GROUP BY placement_id HAVING count(*) >= 7
        ) LEFT JOIN ({daily_sql} GROUP BY ALL) USING (placement_id, delivery_date)
        """,
        medium_data,
    )
    pdf = forecast_df.toPandas()
    assert np.isfinite(pdf.predicted).all() and (pdf.predicted >= 0).all()
    assert (pdf.predicted - pdf.actual).abs().sum() <= 0.95 * (
        pdf.baseline - pdf.actual
    ).abs().sum()


def test_forecast_is_robust_to_outlier_and_ignores_data_after_cutoff(spark):
    cutoff = date(2020, 2, 27)
    days = [cutoff - timedelta(days=offset) for offset in range(28)]
    columns = "delivery_date business_date impressions"
    history_rows = make_rows(
        columns,
        *((day, day, 500 if day.weekday() >= 5 else 1000) for day in days),
        (days[9], days[9], 10**6),
    )
    late_rows = make_rows(
        columns, *((day, "2020-02-28", 10**6) for day in [*days, "2020-02-28"])
    )
    forecast_rows = forecast_impressions(
        make_df(spark, "delivery", *history_rows, *late_rows), cutoff
    ).collect()
    assert len(forecast_rows) == 14
    for row in forecast_rows:
        assert row.predicted == pytest.approx(
            500 if row.forecast_date.weekday() >= 5 else 1000, rel=0.05
        )


def test_forecast_learns_weekly_seasonality_from_older_history(spark):
    cutoff = date(2020, 2, 27)
    days = [cutoff - timedelta(days=offset) for offset in range(140)]
    delivery_rows = [(day, day, 1000) for day in days if day.weekday() < 5]
    delivery_rows += [(day, day, 500) for day in days[70:] if day.weekday() >= 5]
    delivery_df = make_df(
        spark,
        "delivery",
        *make_rows("delivery_date business_date impressions", *delivery_rows),
    )
    saturday = (
        forecast_impressions(delivery_df, cutoff)
        .where("forecast_date = '2020-02-29'")
        .first()
    )
    assert saturday.predicted == pytest.approx(500, rel=0.05)


def test_regression_learns_rare_token_in_large_vocabulary(spark, tmp_path):
    common_df = spark.range(8000).selectExpr(
        "array(string(id % 2000)) AS tokens", "0d AS label", "1d AS weight"
    )
    rare_df = spark.range(2).selectExpr(
        "array('rare') AS tokens", "1d AS label", "1d AS weight"
    )
    fit_regression(common_df.union(rare_df), str(tmp_path))
    assert (
        load_regression(spark, str(tmp_path)).transform(rare_df).first().prediction
        > 0.5
    )


def test_projection_backtest_outperforms_linear_baseline(spark, tmp_path, large_data):
    write_projection(
        spark,
        *get_table_paths(large_data, "delivery", "plan_snapshots"),
        str(tmp_path),
        date(2020, 2, 15),
    )
    metrics = spark.read.parquet(str(tmp_path / "month_end_projection_quality")).first()
    assert (
        metrics.buy_months_checked > 1000
        and metrics.model_error < metrics.baseline_error
    )


def test_month_end_projection_outperforms_linear_baseline(spark, medium_data):
    delivery_df, plan_df = read_delivery_and_plan(spark, medium_data)
    actuals_df = compute_cpm_progress(
        delivery_df, plan_df.where("snapshot_date <= '2020-02-15'")
    ).withColumnRenamed("delivered", "final")
    pdf = (
        models.month_end_projection(spark, medium_data)
        .join(actuals_df, [*BUY_MONTH_KEY, "goal"], "left")
        .toPandas()
    )
    assert (
        len(pdf)
        == actuals_df.where("month_label = 'Feb-2020'").count()
        == pdf.final.count()
    )
    assert (pdf.projected - pdf.final).abs().sum() < (
        pdf.delivered * 29 / 15 - pdf.final
    ).abs().sum()


def test_projection_extrapolates_steady_buys_but_not_inactive_buys(spark):
    days = [date(2020, 2, day) for day in range(1, 16)]
    steady_rows = [
        (placement_id, day, day, 100) for placement_id in (1, 2, None) for day in days
    ]
    edge_case_rows = [
        (3, days[0], days[0], 700),
        (3, days[1], days[1], None),
        (1, days[0], "2020-02-16", 10**6),
    ]
    delivery_df = make_df(
        spark,
        "delivery",
        *make_rows(
            "placement_id delivery_date business_date impressions",
            *steady_rows,
            *edge_case_rows,
        ),
    )
    goals = make_rows(
        "adserver_placement_id planned_impressions",
        (1, 3000),
        (2, 1000),
        (3, 1000),
        (4, 1000),
        (5, None),
    )
    plan_df = make_df(
        spark, "plan_snapshots", *(goal | {"cost_method": "CPM"} for goal in goals)
    )
    assert collect_multiset(
        project_month_end(delivery_df, plan_df, days[-1]),
        "buy_id",
        "delivered",
        "projected",
        "outlook",
    ) == collect_multiset(
        [
            (1, 1500, 2900, "on_track"),
            (2, 1500, 2900, "over"),
            (3, 700, 700, "short"),
            (4, 0, 0, "short"),
        ]
    )


def test_click_model_outperforms_global_rate_baseline(spark, odd_data):
    scored_df = models.click_rate_model(spark, odd_data)
    assert_matches_sql(
        scored_df.drop("predicted_rate"),
        """
        WITH days AS (
            FROM (
                SELECT placement_id, delivery_date, sum(coalesce(impressions, 0))::BIGINT AS impressions,
                       sum(coalesce(clicks, 0))::BIGINT AS clicks
                FROM delivery WHERE placement_id IS NOT NULL GROUP BY ALL
            ) WHERE impressions > 0 AND clicks BETWEEN 0 AND impressions
        )
        SELECT *, (SELECT sum(clicks) / sum(impressions) FROM days WHERE delivery_date < '2020-02-01') AS baseline_rate
        FROM days WHERE delivery_date >= '2020-02-01'
        """,
        odd_data,
    )
    pdf = scored_df.toPandas()
    model_errors = (pdf.clicks - pdf.predicted_rate * pdf.impressions).abs()
    baseline_errors = (pdf.clicks - pdf.baseline_rate * pdf.impressions).abs()
    assert pdf.predicted_rate.between(0, 1).all()
    assert model_errors.sum() <= 0.8 * baseline_errors.sum()


def test_click_model_scores_unseen_placements_by_name_without_label_leakage(
    spark, tmp_path
):
    columns = "placement_id placement delivery_date impressions clicks"
    train_rows = [
        (p, ["Banner", "Takeover"][p % 2], "2020-01-10", 10**5, [100, 1000][p % 2])
        for p in range(40)
    ]
    holdout_rows = [
        (100, "TAKEOVER x", "2020-02-10", 10**5, 0),
        (101, "banner", "2020-02-10", 10**5, 10**5),
        (102, None, "2020-02-10", 1, 0),
    ]
    delivery_path = write_parquet(
        make_df(spark, "delivery", *make_rows(columns, *train_rows, *holdout_rows)),
        tmp_path / "delivery",
    )
    scored_df = evaluate_click_model(spark, delivery_path, str(tmp_path), FEBRUARY)
    rates = dict(scored_df.select("placement_id", "predicted_rate").collect())
    assert (rates[100], rates[101]) == pytest.approx((0.01, 0.001), rel=0.1)
    assert rates[101] < rates[102] < rates[100]


def test_cost_estimates_outperform_average_price_baseline(spark, medium_data):
    estimates_df = models.estimate_unpriced_cost(spark, medium_data)
    assert_matches_sql(
        estimates_df.drop("estimated_cost"),
        f"""
        WITH months AS (
            SELECT delivery_placement_id AS placement_id, date_trunc('month', delivery_date)::DATE AS month_start,
                   sum(delivery_impressions)::BIGINT AS impressions,
                   if(count(delivered_cost) = count(*), sum(delivered_cost), NULL)::DECIMAL(28,6) AS actual_cost
            FROM ({CURRENT_BILL_SQL}) WHERE placement_id IS NOT NULL AND month_start IS NOT NULL
            GROUP BY ALL HAVING impressions > 0
        ), taught AS (FROM months WHERE actual_cost IS NOT NULL AND month_start < '2020-02-01')
        SELECT *, impressions * (SELECT sum(actual_cost) / sum(impressions) FROM taught) AS baseline_cost
        FROM (FROM months EXCEPT FROM taught)
        """,
        medium_data,
    )
    pdf = estimates_df.withColumn(
        "actual", F.col("actual_cost").cast("double")
    ).toPandas()
    assert np.isfinite(pdf.estimated_cost).all() and (pdf.estimated_cost >= 0).all()
    assert (pdf.estimated_cost - pdf.actual).abs().sum() <= 0.9 * (
        pdf.baseline_cost - pdf.actual
    ).abs().sum()


def test_unplanned_placement_cost_is_estimated_from_similar_planned_placements(
    spark, tmp_path
):
    columns = "placement_id placement_cost_structure placement_rate impressions"
    planned_rows = [(p, "CPM", 5, 1000 * (p + 1)) for p in range(30)] + [
        (p, "CPA", None, 500) for p in range(30, 35)
    ]
    unplanned_rows = [
        (100, "cpm ", 5, 10_000),
        (101, None, None, 10),
        (102, "CPM", 5, -1),
        (None, "CPM", 5, 10),
    ]
    delivery_rows = [
        row | {"delivery_date": "2020-01-10"}
        for row in make_rows(columns, *planned_rows, *unplanned_rows)
    ]
    plan_rows = [
        {"adserver_placement_id": p, "month_label": "Jan-2020", "placement_rate": 4}
        for p in range(30)
    ]
    delivery_path = write_parquet(
        make_df(spark, "delivery", *delivery_rows, {"placement_cost_structure": "CPA"}),
        tmp_path / "delivery",
    )
    plan_path = write_parquet(
        make_df(spark, "plan_snapshots", *plan_rows), tmp_path / "plan"
    )
    estimates_df = write_accruals(
        spark, delivery_path, plan_path, str(tmp_path), FEBRUARY
    )
    costs = dict(estimates_df.select("placement_id", "estimated_cost").collect())
    assert costs.keys() == {1, 100, 101}
    assert (
        costs[1] == 0
        and costs[100] == pytest.approx(40, rel=0.05)
        and 0 <= costs[101] < 40
    )


def test_timeout_model_scores_runs_by_report_type_without_label_leakage(
    spark, tmp_path
):
    columns = "file_id report_id polled_at elapsed_seconds status"
    slow_polls = [
        (file_id, 1, "2020-01-10", 4000 + file_id, "PROCESSING")
        for file_id in range(10)
    ]
    fast_polls = [
        (file_id, 2, "2020-01-10", 20 + file_id, "REPORT_AVAILABLE")
        for file_id in range(10, 20)
    ]
    holdout_polls = [
        (100, 3, "2020-02-10", 5, "REPORT_AVAILABLE"),
        (101, 4, "2020-02-10", 9000, "PROCESSING"),
        (102, 999, "2020-02-10", 5, "REPORT_AVAILABLE"),
        (103, 3, "2020-02-10", 5, None),
    ]
    report_types = make_rows(
        "report_id report_type",
        (1, "PATHS"),
        (2, "STANDARD"),
        (3, "PATHS"),
        (3, None),
        (4, "STANDARD"),
    )
    tables = {
        "file_polls": make_rows(
            columns, *slow_polls, *fast_polls, *holdout_polls, *holdout_polls
        ),
        "reports": report_types,
        "report_files": [],
    }
    input_paths = [
        write_parquet(make_df(spark, name, *rows), tmp_path / name)
        for name, rows in tables.items()
    ]
    risks = dict(
        evaluate_timeout_model(spark, *input_paths, str(tmp_path), FEBRUARY)
        .drop("overdue")
        .collect()
    )
    assert risks.keys() == {100, 101, 102}
    assert 0 <= risks[101] < risks[102] < risks[100] <= 1


def test_timeout_model_ranks_overdue_runs_above_ready_runs(spark, odd_data):
    scored_df = models.report_timeout_risk(spark, odd_data)
    holdout_filter = (
        "outcome IN ('ready', 'overdue') AND first_polled_at >= '2020-03-01'"
    )
    expected_sql = f"SELECT file_id, outcome = 'overdue' AS overdue FROM ({RESOLVED_RUNS_SQL}) WHERE {holdout_filter}"
    assert_matches_sql(scored_df.drop("risk"), expected_sql, odd_data)
    pdf = scored_df.toPandas()
    pairwise_diffs = np.subtract.outer(
        pdf.risk[pdf.overdue].to_numpy(), pdf.risk[~pdf.overdue].to_numpy()
    )
    roc_auc = (np.sign(pairwise_diffs).mean() + 1) / 2
    assert pdf.risk.between(0, 1).all() and roc_auc >= 0.8
    assert compute_roc_auc(scored_df).first().rightly_ordered == pytest.approx(roc_auc)


def test_segments_are_compact_and_deterministic(spark, odd_data, configure):
    pdf = models.placement_segments(spark, odd_data).orderBy("placement_id").toPandas()
    rates = pdf[["click_rate", "viewable_rate", "completed_rate"]].to_numpy()
    scaled_rates = (rates - rates.mean(axis=0)) / rates.std(axis=0)
    centroids = np.array(
        [scaled_rates[pdf.segment == segment].mean(axis=0) for segment in range(6)]
    )
    squared_distances = ((scaled_rates[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == pdf.segment).mean() >= 0.98
    assert (
        squared_distances[np.arange(len(pdf)), pdf.segment].sum()
        <= 0.3 * (scaled_rates**2).sum()
    )

    configure({"spark.sql.shuffle.partitions": "3"})
    assert (
        models.placement_segments(spark, odd_data)
        .orderBy("placement_id")
        .toPandas()
        .equals(pdf)
    )


def test_segments_recover_well_separated_clusters(spark, tmp_path):
    columns = "placement_id impressions clicks viewable_impressions"
    clustered_rows = [
        (p, 1000, 100 * (p % 2) + p // 6, 300 * (p % 3) or None) for p in range(30)
    ]
    excluded_rows = [(None, 5000, 1, 1), (99, 999, 1, 1)]
    delivery_path = write_parquet(
        make_df(
            spark, "delivery", *make_rows(columns, *clustered_rows, *excluded_rows)
        ),
        tmp_path / "delivery",
    )
    segments = dict(
        segment_placements(spark, delivery_path, str(tmp_path))
        .select("placement_id", "segment")
        .collect()
    )
    assert segments == {p: segments[p % 6] for p in range(30)}
    assert set(segments.values()) == set(range(6))


@pytest.mark.parametrize("earlier_days", [0, 1])
def test_models_handle_empty_or_minimal_training_data(spark, tmp_path, earlier_days):
    base_row = {
        "placement": None,
        "placement_cost_structure": "CPA",
        "impressions": 900,
    }
    delivery_rows = [base_row] + [
        base_row | {"delivery_date": "2020-01-10"}
    ] * earlier_days
    polls = [
        {"file_id": n, "polled_at": f"2020-0{2 - n}-10", "status": "REPORT_AVAILABLE"}
        for n in range(len(delivery_rows))
    ]
    tables = {
        "delivery": delivery_rows,
        "plan_snapshots": [],
        "file_polls": polls,
        "reports": [],
        "report_files": [],
    }
    delivery_path, plan_path, *catalog_paths = (
        write_parquet(make_df(spark, name, *rows), tmp_path / name)
        for name, rows in tables.items()
    )
    output_dir = str(tmp_path / "out")
    assert (
        evaluate_click_model(spark, delivery_path, output_dir, FEBRUARY)
        .dropna()
        .count()
        == earlier_days
    )
    assert collect_multiset(
        write_accruals(spark, delivery_path, plan_path, output_dir, FEBRUARY),
        "estimated_cost",
    ) == collect_multiset([(0,)] * earlier_days)
    assert collect_multiset(
        segment_placements(spark, delivery_path, output_dir), "segment"
    ) == collect_multiset([(0,)] * earlier_days)
    assert (
        0
        <= evaluate_timeout_model(spark, *catalog_paths, output_dir, FEBRUARY)
        .first()
        .risk
        <= 1
    )
