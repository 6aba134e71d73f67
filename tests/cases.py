"""Jobs paired with the DuckDB statement that states their result."""

from panelfeed.plans import (
    grid,
    grid_sql,
    grid_stream,
    indicators,
    indicators_sql,
    panel,
    panel_sql,
)

ORACLE_CASES = {
    "indicator_panel": (panel.indicator_panel, panel_sql.INDICATOR_PANEL_SQL),
    "period_snapshot": (panel.period_snapshot, panel_sql.PERIOD_SNAPSHOT_SQL),
    "unpivot_periods": (panel.unpivot_periods_job, panel_sql.UNPIVOT_PERIODS_SQL),
    "clean_dimension": (panel.clean_dimension_job, panel_sql.CLEAN_DIMENSION_SQL),
    "enrich_dimension": (panel.enrich_dimension_job, panel_sql.ENRICH_DIMENSION_SQL),
    "merge_measures": (panel.merge_measures_job, panel_sql.MERGE_MEASURES_SQL),
    "attach_optional": (panel.attach_optional_job, panel_sql.ATTACH_OPTIONAL_SQL),
    "keep_any_not_null": (panel.keep_any_not_null_job, panel_sql.KEEP_ANY_NOT_NULL_SQL),
    "cast_columns": (panel.cast_columns_job, panel_sql.CAST_COLUMNS_SQL),
    "row_counts": (panel.row_counts, panel_sql.ROW_COUNTS_SQL),
    "preview": (panel.panel_preview, panel_sql.PREVIEW_SQL),
    "region_year_summary": (indicators.region_year_summary, panel_sql.REGION_YEAR_SUMMARY_SQL),
    "sex_gap": (indicators.sex_gap, panel_sql.SEX_GAP_SQL),
    "indicator_long_all": (indicators.indicator_long_all, indicators_sql.INDICATOR_LONG_ALL_SQL),
    "panel_coverage": (indicators.panel_coverage, indicators_sql.PANEL_COVERAGE_SQL),
    "junk_cells": (indicators.junk_cells, indicators_sql.JUNK_CELLS_SQL),
    "indicator_yoy_change": (indicators.indicator_yoy_change, indicators_sql.INDICATOR_YOY_CHANGE_SQL),
    "latest_value": (indicators.latest_value, indicators_sql.LATEST_VALUE_SQL),
    "indicator_gap_fill": (indicators.indicator_gap_fill, indicators_sql.INDICATOR_GAP_FILL_SQL),
    "indicator_trend": (indicators.indicator_trend, indicators_sql.INDICATOR_TREND_SQL),
    "doctors_ranking": (indicators.doctors_ranking, indicators_sql.DOCTORS_RANKING_SQL),
    "doctor_density_effect": (indicators.doctor_density_effect, panel_sql.DOCTOR_DENSITY_EFFECT_SQL),
    "orphan_codes": (indicators.orphan_codes, indicators_sql.ORPHAN_CODES_SQL),
    "name_mismatch": (indicators.name_mismatch, indicators_sql.NAME_MISMATCH_SQL),
    "duplicate_keys": (indicators.duplicate_keys, indicators_sql.DUPLICATE_KEYS_SQL),
    "dimension_profile": (indicators.dimension_profile, indicators_sql.DIMENSION_PROFILE_SQL),
    "latest_readings": (grid.latest_readings, grid_sql.LATEST_READINGS_SQL),
    "period_delta": (grid.period_delta_job, grid_sql.PERIOD_DELTA_SQL),
    "hourly_generation": (grid.hourly_generation, grid_sql.HOURLY_GENERATION_SQL),
    "daily_generation": (grid.daily_generation, grid_sql.DAILY_GENERATION_SQL),
    "renewable_share": (grid.renewable_share, grid_sql.RENEWABLE_SHARE_SQL),
    "zone_peak_hour": (grid.zone_peak_hour, grid_sql.ZONE_PEAK_HOUR_SQL),
    "reading_anomalies": (grid.reading_anomalies, grid_sql.READING_ANOMALIES_SQL),
    "reading_faults": (grid.reading_faults, grid_sql.READING_FAULTS_SQL),
    "meter_gaps": (grid.meter_gaps, grid_sql.METER_GAPS_SQL),
    "late_arrivals": (grid.late_arrivals, grid_sql.LATE_ARRIVALS_SQL),
    "series_name_variants": (grid.series_name_variants, grid_sql.SERIES_NAME_VARIANTS_SQL),
    "stream_delta": (grid_stream.stream_delta, grid_sql.STREAM_DELTA_SQL),
    "stream_zone_generation": (grid_stream.stream_zone_generation, grid_sql.STREAM_ZONE_GENERATION_SQL),
    "stream_reading_validation": (grid_stream.stream_reading_validation, grid_sql.STREAM_READING_VALIDATION_SQL),
    "reading_revisions": (grid.reading_revisions, grid_sql.READING_REVISIONS_SQL),
    "generation_profile": (grid.generation_profile, grid_sql.GENERATION_PROFILE_SQL),
}
