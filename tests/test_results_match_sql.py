"""Test each job with an exact result against its reference SQL on sample and edge-case data."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from feedpulse.plans import (
    alerts,
    alerts_sql,
    audience,
    audience_sql,
    backtests,
    backtests_sql,
    cube,
    cube_sql,
    delivery,
    delivery_sql,
    experiments,
    experiments_sql,
    forecasts,
    forecasts_sql,
    impact,
    impact_sql,
    ingest,
    ingest_sql,
    posts,
    posts_sql,
    reports,
    reports_sql,
    studies,
    studies_sql,
)
from tests.compare import assert_matches_sql

STATEMENTS = {
    ingest.event_logs_by_date: ingest_sql.DAILY_INVENTORY,
    ingest.export_quarantine: ingest_sql.INVALID_LINES,
    ingest.export_load: ingest_sql.TYPED_FEED_LINES,
    ingest.log_quality_audit: ingest_sql.DAILY_FAULTS,
    audience.user_day_presence: audience_sql.USER_DAY_PRESENCE,
    audience.dau_by_product: audience_sql.DAU_BY_PRODUCT,
    audience.dau_by_source: audience_sql.DAU_BY_SOURCE,
    audience.new_users_daily: audience_sql.NEW_AND_TOTAL_USERS,
    audience.cohort_retention: audience_sql.COHORT_RETENTION,
    audience.weekly_audience_flow: audience_sql.WEEKLY_FLOW,
    audience.first_seen_upsert: audience_sql.FIRST_SEEN,
    audience.user_profile_variants: audience_sql.PROFILE_VARIANTS,
    audience.user_profile_upsert: audience_sql.LATEST_PROFILES,
    posts.post_performance: posts_sql.POST_PERFORMANCE,
    cube.message_activity: cube_sql.MESSAGE_ACTIVITY,
    cube.user_day_activity: cube_sql.USER_DAY_ACTIVITY,
    cube.daily_cube_load_retried: cube_sql.CUBE_OF_YESTERDAY,
    cube.daily_cube_backfill: cube_sql.CUBE,
    cube.daily_cube_append: cube_sql.CUBE_AS_REPORTED,
    cube.daily_cube_late_repair: cube_sql.REPAIRED_CELLS,
    cube.cube_sql_report: cube_sql.WEEKLY_SEGMENTS,
    reports.feed_report: reports_sql.FEED_REPORT,
    reports.app_report: reports_sql.APP_REPORT,
    delivery.delivery_to_report: delivery_sql.RESTATED_KPIS,
    reports.report_chart_series: reports_sql.CHART_SERIES,
    reports.daily_feed_metrics: reports_sql.DAILY_FEED_METRICS,
    reports.kpi_week_over_week: reports_sql.KPI_WEEK_OVER_WEEK,
    reports.segment_week_over_week: reports_sql.SEGMENT_WEEK_OVER_WEEK,
    reports.adhoc_sql_report: reports_sql.USER_CTR_BY_CHANNEL_AND_OS,
    experiments.experiment_units: experiments_sql.EXPERIMENT_UNITS,
    experiments.smoothed_ctr_units: experiments_sql.SMOOTHED_CTR_UNITS,
    experiments.linearized_likes_units: experiments_sql.LINEARIZED_LIKES_UNITS,
    experiments.hash_bucket_ctr: experiments_sql.HASH_BUCKET_CTR,
    experiments.arm_summary: experiments_sql.ARM_SUMMARY,
    experiments.arm_crossover_audit: experiments_sql.ARM_CROSSOVERS,
    experiments.sample_ratio_check: experiments_sql.SAMPLE_RATIO_TEST,
    experiments.ctr_histogram: experiments_sql.CTR_HISTOGRAM,
    experiments.welch_ctr_test: experiments_sql.WELCH_CTR_TEST,
    experiments.smoothed_ctr_test: experiments_sql.SMOOTHED_CTR_TEST,
    experiments.linearized_likes_test: experiments_sql.LINEARIZED_LIKES_TEST,
    experiments.pre_period_adjusted_test: experiments_sql.PRE_PERIOD_ADJUSTED_TEST,
    experiments.delta_method_ctr_test: experiments_sql.DELTA_METHOD_TEST,
    experiments.experiment_guardrails: experiments_sql.GUARDRAIL_TESTS,
    experiments.mann_whitney_ctr_test: experiments_sql.MANN_WHITNEY_CTR_TEST,
    experiments.bucket_mann_whitney_test: experiments_sql.BUCKET_MANN_WHITNEY_TEST,
    experiments.ab_scorecard: experiments_sql.SCORECARD,
    experiments.ab_sensitivity: experiments_sql.SENSITIVITY,
    experiments.ab_by_segment: experiments_sql.WELCH_BY_SEGMENT,
    experiments.ab_day_by_day: experiments_sql.LINEARIZED_TEST_BY_DAY,
    experiments.sequential_ctr_test: experiments_sql.ALWAYS_VALID_CTR_TEST,
    studies.ab_linearized_study: studies_sql.LINEARIZED_STUDY,
    alerts.quarter_hour_metrics: alerts_sql.QUARTER_HOUR_METRICS,
    alerts.alert_poll: alerts_sql.LATEST_VERDICTS,
    alerts.anomaly_iqr_history: alerts_sql.IQR_HISTORY,
    alerts.anomaly_sigma_history: alerts_sql.SIGMA_HISTORY,
    alerts.alert_chart_bands: alerts_sql.CHART_BANDS,
    alerts.alert_root_cause: alerts_sql.SEGMENT_CHANGES,
    alerts.alert_incidents: alerts_sql.INCIDENTS,
    alerts.alert_poll_replay: alerts_sql.REPLAYED_POLLS,
    alerts.outage_alerts: alerts_sql.OUTAGES,
    alerts.segment_alerts: alerts_sql.SEGMENT_ALERTS,
    alerts.alert_rule_sweep: alerts_sql.RULE_SWEEP,
    alerts.closing_wait_study: alerts_sql.WAIT_COMPARISON,
    alerts.post_view_anomalies: alerts_sql.POST_VIEW_ANOMALIES,
    alerts.user_ctr_anomalies: alerts_sql.USER_CTR_ANOMALIES,
    impact.daily_metric_series: impact_sql.DAILY_METRIC_SERIES,
    forecasts.hourly_load_series: forecasts_sql.HOURLY_LOAD_SERIES,
    forecasts.hourly_load_summary: forecasts_sql.HOURLY_LOAD_SUMMARY,
    backtests.backtest_splits: backtests_sql.SPLITS,
    backtests.seasonal_naive_scores: backtests_sql.SEASONAL_NAIVE_SCORES,
}

# Jobs that must return rows even when there are no events, plus the poll, which must return none.
EMPTY_INPUT_JOBS = [
    reports.feed_report,
    reports.app_report,
    reports.report_chart_series,
    experiments.ab_scorecard,
    experiments.ab_sensitivity,
    experiments.ab_day_by_day,
    experiments.sequential_ctr_test,
    experiments.pre_period_adjusted_test,
    experiments.delta_method_ctr_test,
    experiments.experiment_guardrails,
    studies.ab_linearized_study,
    alerts.alert_poll,
    alerts.alert_rule_sweep,
    alerts.closing_wait_study,
    alerts.alert_incidents,
    impact.daily_metric_series,
    forecasts.hourly_load_series,
]

CASES = [
    *((job, tables) for job in STATEMENTS for tables in ("sample", "odd")),
    *((job, "silent") for job in EMPTY_INPUT_JOBS),
]


@pytest.fixture(scope="module")
def comparisons(request, spark, sample_dir, odd_dir, silent_dir):
    """Run the selected cases concurrently, since query planning dominates small jobs."""
    data_dirs = {"sample": sample_dir, "odd": odd_dir, "silent": silent_dir}

    def run_comparison(job, tables):
        assert_matches_sql(
            job(spark, data_dirs[tables]), STATEMENTS[job], data_dirs[tables]
        )

    selected_items = [
        item for item in request.session.items if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        item.name: pool.submit(run_comparison, **item.callspec.params)
        for item in selected_items
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job, tables", CASES)
def test_result_matches_sql(comparisons, request, job, tables):
    comparisons[request.node.name].result()
