"""Every stored-table query equals its SQL form of the same result,
evaluated by DuckDB over the same Parquet tables."""

from __future__ import annotations

import pytest

from tests.conftest import assert_same_result, data_folder, duck_for
from viewlens.plans import event_queries as eq
from viewlens.plans import log_queries as lq
from viewlens.plans import operator_queries as oq

CASES = [
    (lq.product_views_job, lq.PRODUCT_VIEWS_JOB_SQL),
    (lq.user_time_job, lq.USER_TIME_JOB_SQL),
    (lq.user_devices_job, lq.USER_DEVICES_JOB_SQL),
    (lq.all_reports_job, lq.ALL_REPORTS_JOB_SQL),
    (lq.duration_rejects, lq.DURATION_REJECTS_SQL),
    (lq.typed_log_parse, lq.TYPED_LOG_PARSE_SQL),
    (lq.web_hourly_views, lq.WEB_HOURLY_VIEWS_SQL),
    (lq.category_views_sql, lq.CATEGORY_VIEWS_FROM_ZERO_SQL),
    (lq.file_quality_audit, lq.FILE_QUALITY_AUDIT_SQL),
    (lq.drop_reasons_per_report, lq.DROP_REASONS_PER_REPORT_SQL),
    (lq.duplicate_lines, lq.DUPLICATE_LINES_SQL),
    (lq.manifest_reconcile, lq.MANIFEST_RECONCILE_SQL),
    (lq.channel_product_views, lq.CHANNEL_PRODUCT_VIEWS_SQL),
    (lq.file_landing_delay, lq.FILE_LANDING_DELAY_SQL),
    (lq.collector_quality, lq.COLLECTOR_QUALITY_SQL),
    (lq.report_drift, lq.REPORT_DRIFT_SQL),
    (eq.product_views_typed, eq.PRODUCT_VIEWS_TYPED_SQL),
    (eq.user_time_typed, eq.USER_TIME_TYPED_SQL),
    (eq.user_devices_typed, eq.USER_DEVICES_TYPED_SQL),
    (eq.event_dedup, eq.EVENT_DEDUP_SQL),
    (eq.user_activity_summary, eq.USER_ACTIVITY_SUMMARY_SQL),
    (eq.product_activity_summary, eq.PRODUCT_ACTIVITY_SUMMARY_SQL),
    (eq.category_summary, eq.CATEGORY_SUMMARY_SQL),
    (eq.daily_product_views, eq.DAILY_PRODUCT_VIEWS_SQL),
    (eq.hourly_views, eq.HOURLY_VIEWS_SQL),
    (eq.device_category_matrix, eq.DEVICE_CATEGORY_MATRIX_SQL),
    (eq.user_product_views, eq.USER_PRODUCT_VIEWS_SQL),
    (eq.top_products, eq.TOP_PRODUCTS_SQL),
    (eq.top_products_per_category, eq.TOP_PRODUCTS_PER_CATEGORY_SQL),
    (eq.top_users_by_time, eq.TOP_USERS_BY_TIME_SQL),
    (eq.report_display_cap, eq.REPORT_DISPLAY_CAP_SQL),
    (eq.late_arrivals, eq.LATE_ARRIVALS_SQL),
    (eq.new_users_per_day, eq.NEW_USERS_PER_DAY_SQL),
    (eq.weekly_active_users, eq.WEEKLY_ACTIVE_USERS_SQL),
    (eq.user_sessions, eq.USER_SESSIONS_SQL),
    (eq.duration_histogram, eq.DURATION_HISTOGRAM_SQL),
    (eq.duration_median_by_category, eq.DURATION_MEDIAN_BY_CATEGORY_SQL),
    (eq.device_share_per_day, eq.DEVICE_SHARE_PER_DAY_SQL),
    (eq.crawler_users, eq.CRAWLER_USERS_SQL),
    (eq.event_validation, eq.EVENT_VALIDATION_SQL),
    (eq.unknown_products, eq.UNKNOWN_PRODUCTS_SQL),
    (eq.catalog_category_mismatch, eq.CATALOG_CATEGORY_MISMATCH_SQL),
    (eq.catalog_category_views, eq.CATALOG_CATEGORY_VIEWS_SQL),
    (eq.device_class_views, eq.DEVICE_CLASS_VIEWS_SQL),
    (eq.category_views_normalised, eq.CATEGORY_VIEWS_NORMALISED_SQL),
]

SCALES = ["sf0.001", "odd", "sf0.01"]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_query_matches_sql(spark, scale, query, sql):
    folder = data_folder(scale)
    assert_same_result(query(spark, folder), duck_for(folder), sql)


OPERATOR_CASES = [
    (oq.drop_header_prefix, oq.DROP_HEADER_PREFIX_SQL),
    (oq.drop_first_line, oq.DROP_FIRST_LINE_SQL),
    (oq.filter_min_fields, oq.FILTER_MIN_FIELDS_SQL),
    (oq.filter_valid_duration, oq.FILTER_VALID_DURATION_SQL),
    (oq.project_product_views, oq.PROJECT_PRODUCT_VIEWS_SQL),
    (oq.project_user_durations, oq.PROJECT_USER_DURATIONS_SQL),
    (oq.project_user_devices, oq.PROJECT_USER_DEVICES_SQL),
    (oq.split_fields, oq.SPLIT_FIELDS_SQL),
    (oq.trim_fields, oq.TRIM_FIELDS_SQL),
    (oq.strip_quotes_query, oq.STRIP_QUOTES_SQL),
    (oq.sort_by_key, oq.SORT_BY_KEY_SQL),
    (oq.write_result_tsv, oq.WRITE_RESULT_TSV_SQL),
    (eq.heavy_hitter_products, eq.HEAVY_HITTER_PRODUCTS_SQL),
    (lq.warehouse_log_load, lq.TYPED_LOG_WITH_FILE_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", OPERATOR_CASES, ids=[q.__name__ for q, _ in OPERATOR_CASES])
def test_operator_query_matches_sql(spark, scale, query, sql):
    folder = data_folder(scale)
    assert_same_result(query(spark, folder), duck_for(folder), sql)
