"""Training-table and report jobs against their reference SQL."""

from __future__ import annotations

import pytest

from tests.frames import assert_same_rows, duck
from wattcast.plans import reports, reports_sql, training, training_sql

CASES = {
    "build_training_table": (training, training_sql.BUILD_TRAINING_TABLE),
    "align_history": (training, training_sql.ALIGN_HISTORY),
    "regularize_series": (training, training_sql.REGULARIZE_SERIES),
    "fill_missing": (training, training_sql.FILL_MISSING),
    "holdout_split": (training, training_sql.HOLDOUT_SPLIT),
    "data_quality_report": (reports, reports_sql.DATA_QUALITY_REPORT),
    "coverage_gaps": (reports, reports_sql.COVERAGE_GAPS),
    "duplicate_conflicts": (reports, reports_sql.DUPLICATE_CONFLICTS),
    "late_revisions": (reports, reports_sql.LATE_REVISIONS),
    "daily_emissions": (reports, reports_sql.DAILY_EMISSIONS),
    "zone_hourly_rollup": (reports, reports_sql.ZONE_HOURLY_ROLLUP),
    "hourly_green_profile": (reports, reports_sql.HOURLY_GREEN_PROFILE),
    "cleanest_hours_topk": (reports, reports_sql.CLEANEST_HOURS_TOPK),
    "provider_forecast_accuracy": (reports, reports_sql.PROVIDER_FORECAST_ACCURACY),
    "feed_export_reconciliation": (reports, reports_sql.FEED_EXPORT_RECONCILIATION),
    "weather_forecast_skill": (reports, reports_sql.WEATHER_FORECAST_SKILL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_root, folder, name):
    module, sql = CASES[name]
    tables_dir = f"{data_root}/{folder}"
    got = getattr(module, name)(spark, tables_dir)
    assert_same_rows(got, duck(sql, tables_dir))
