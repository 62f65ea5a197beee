"""Each detection report equals its reference SQL run in DuckDB over the same Parquet."""

import pytest

from brasa.plans import reports, serving
from helpers import assert_same_rows, data_dir, duckdb_frame, spark_frame

CASES = [
    (reports.gold_summary_report_job, reports.GOLD_SUMMARY_SQL),
    (reports.sentinel_by_state_job, reports.SENTINEL_BY_STATE_SQL),
    (reports.sentinel_by_location_job, reports.SENTINEL_BY_LOCATION_SQL),
    (reports.missing_value_counts_job, reports.MISSING_VALUE_COUNTS_SQL),
    (reports.column_profile_job, reports.COLUMN_PROFILE_SQL),
    (reports.dedup_detections_job, reports.DEDUP_DETECTIONS_SQL),
    (reports.detection_conflicts_job, reports.DETECTION_CONFLICTS_SQL),
    (reports.month_stamp_mismatch_job, reports.MONTH_STAMP_MISMATCH_SQL),
    (reports.state_code_variants_job, reports.STATE_CODE_VARIANTS_SQL),
    (reports.state_month_pivot_job, reports.STATE_MONTH_PIVOT_SQL),
    (reports.dryness_rain_profile_job, reports.DRYNESS_RAIN_PROFILE_SQL),
    (reports.daily_state_counts_job, reports.DAILY_STATE_COUNTS_SQL),
    (reports.rolling_7day_state_job, reports.ROLLING_7DAY_STATE_SQL),
    (reports.monthly_yoy_job, reports.MONTHLY_YOY_SQL),
    (reports.cumulative_year_counts_job, reports.CUMULATIVE_YEAR_COUNTS_SQL),
    (reports.biome_share_by_year_job, reports.BIOME_SHARE_BY_YEAR_SQL),
    (reports.satellite_summary_job, reports.SATELLITE_SUMMARY_SQL),
    (reports.first_detection_per_municipality_job, reports.FIRST_DETECTION_PER_MUNICIPALITY_SQL),
    (reports.longest_fire_streak_job, reports.LONGEST_FIRE_STREAK_SQL),
    (reports.satellite_gaps_job, reports.SATELLITE_GAPS_SQL),
    (reports.municipality_anomaly_months_job, reports.MUNICIPALITY_ANOMALY_MONTHS_SQL),
    (reports.municipality_trend_job, reports.MUNICIPALITY_TREND_SQL),
    (reports.frp_histogram_job, reports.FRP_HISTOGRAM_SQL),
    (reports.drought_frp_correlation_job, reports.DROUGHT_FRP_CORRELATION_SQL),
    (reports.exact_frp_median_job, reports.EXACT_FRP_MEDIAN_SQL),
    (reports.grid_density_job, reports.GRID_DENSITY_SQL),
    (reports.top_grid_cells_job, reports.TOP_GRID_CELLS_SQL),
    (reports.top_municipalities_job, reports.TOP_MUNICIPALITIES_SQL),
    (reports.state_biome_rollup_job, reports.STATE_BIOME_ROLLUP_SQL),
    (serving.top_hotspots_job, serving.TOP_HOTSPOTS_SQL),
    (serving.request_validation_job, serving.REQUEST_VALIDATION_SQL),
    (serving.request_popularity_job, serving.REQUEST_POPULARITY_SQL),
    (serving.requests_per_hour_job, serving.REQUESTS_PER_HOUR_SQL),
    (serving.precompute_top_cache_job, serving.PRECOMPUTE_TOP_CACHE_SQL),
    (serving.serve_request_log_job, serving.SERVE_REQUEST_LOG_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_reference_sql(spark, job, sql, scale):
    folder = data_dir(scale)
    got = spark_frame(job(spark, folder))
    expected = duckdb_frame(sql, folder)
    assert_same_rows(got, expected)
