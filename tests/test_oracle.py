"""Every query with a SQL statement gives the same rows as that SQL run on DuckDB,
over the sf0.01 tables and over the odd tables (NULLs, repeated rows and keys)."""

from __future__ import annotations

import pytest

from crash_rows import as_bag, duck, rows
from crashlens import jobs
from crashlens.plans import (
    analyses, as_of, batch, breakdowns, cleaned, crashes, patterns, profiles, readings, safety, steps, trends, vehicles,
)
from crashlens.sources import views

CASES = {
    "male_fatality_crashes": (jobs.male_fatality_crashes, analyses.MALE_FATALITY_CRASHES_SQL),
    "two_wheeler_total": (jobs.two_wheeler_total, analyses.TWO_WHEELER_TOTAL_SQL),
    "fatal_no_airbag_makes": (jobs.fatal_no_airbag_makes, analyses.FATAL_NO_AIRBAG_MAKES_SQL),
    "licensed_hit_and_run": (jobs.licensed_hit_and_run, analyses.LICENSED_HIT_AND_RUN_SQL),
    "top_state_non_female": (jobs.top_state_non_female, analyses.TOP_STATE_NON_FEMALE_SQL),
    "casualty_makes_3_to_5": (jobs.casualty_makes_3_to_5, analyses.CASUALTY_MAKES_3_TO_5_SQL),
    "top_ethnicity_by_body_style": (jobs.top_ethnicity_by_body_style, analyses.TOP_ETHNICITY_BY_BODY_STYLE_SQL),
    "alcohol_top_zips": (jobs.alcohol_top_zips, analyses.ALCOHOL_TOP_ZIPS_SQL),
    "severe_damage_no_property": (jobs.severe_damage_no_property, analyses.SEVERE_DAMAGE_NO_PROPERTY_SQL),
    "speeding_top_makes": (jobs.speeding_top_makes, analyses.SPEEDING_TOP_MAKES_SQL),
    "fatal_no_airbag_make_counts": (jobs.fatal_no_airbag_make_counts, breakdowns.FATAL_NO_AIRBAG_MAKE_COUNTS_SQL),
    "speeding_make_counts": (jobs.speeding_make_counts, breakdowns.SPEEDING_MAKE_COUNTS_SQL),
    "alcohol_zip_counts": (jobs.alcohol_zip_counts, breakdowns.ALCOHOL_ZIP_COUNTS_SQL),
    "hit_and_run_licensed_vins": (jobs.hit_and_run_licensed_vins, breakdowns.HIT_AND_RUN_LICENSED_VINS_SQL),
    "severe_no_property_crash_ids": (jobs.severe_no_property_crash_ids, breakdowns.SEVERE_NO_PROPERTY_CRASH_IDS_SQL),
    "male_fatality_crash_ids": (jobs.male_fatality_crash_ids, breakdowns.MALE_FATALITY_CRASH_IDS_SQL),
    "top_vehicle_colors": (jobs.top_vehicle_colors, breakdowns.TOP_VEHICLE_COLORS_SQL),
    "male_deaths_summed_per_crash": (jobs.male_deaths_summed_per_crash, readings.MALE_DEATHS_SUMMED_PER_CRASH_SQL),
    "two_wheeler_unit_count": (jobs.two_wheeler_unit_count, readings.TWO_WHEELER_UNIT_COUNT_SQL),
    "fatal_driver_car_makes": (jobs.fatal_driver_car_makes, readings.FATAL_DRIVER_CAR_MAKES_SQL),
    "crashes_without_females_by_state": (jobs.crashes_without_females_by_state,
                                         readings.CRASHES_WITHOUT_FEMALES_BY_STATE_SQL),
    "alcohol_car_driver_zips": (jobs.alcohol_car_driver_zips, readings.ALCOHOL_CAR_DRIVER_ZIPS_SQL),
    "insured_severe_no_property_crashes": (jobs.insured_severe_no_property_crashes,
                                           readings.INSURED_SEVERE_NO_PROPERTY_CRASHES_SQL),
    "speeding_driver_units_by_make": (jobs.speeding_driver_units_by_make, readings.SPEEDING_DRIVER_UNITS_BY_MAKE_SQL),
    "exact_duplicate_rows": (jobs.exact_duplicate_rows, profiles.EXACT_DUPLICATE_ROWS_SQL),
    "sentinel_null_profile": (jobs.sentinel_null_profile, profiles.SENTINEL_NULL_PROFILE_SQL),
    "unmatched_unit_references": (jobs.unmatched_unit_references, profiles.UNMATCHED_UNIT_REFERENCES_SQL),
    "repeat_crash_vins": (jobs.repeat_crash_vins, vehicles.REPEAT_CRASH_VINS_SQL),
    "vin_linked_crash_groups": (jobs.vin_linked_crash_groups, vehicles.VIN_LINKED_CRASH_GROUPS_SQL),
    "latest_unit_reports": (jobs.latest_unit_reports, vehicles.LATEST_UNIT_REPORTS_SQL),
    "sql_views": (jobs.sql_views, views.PERSONS_PER_MAKE_SQL),
    "scalar_result": (jobs.scalar_result, steps.SCALAR_RESULT_SQL),
    "csv_sink": (jobs.csv_sink, analyses.TOP_ETHNICITY_BY_BODY_STYLE_SQL),
    "crash_report_batch": (jobs.crash_report_batch, batch.CRASH_REPORT_BATCH_SQL),
    "injury_severity_by_restraint": (jobs.injury_severity_by_restraint, safety.INJURY_SEVERITY_BY_RESTRAINT_SQL),
    "fatality_rate_by_age_band": (jobs.fatality_rate_by_age_band, safety.FATALITY_RATE_BY_AGE_BAND_SQL),
    "licence_labels_by_type": (jobs.licence_labels_by_type, safety.LICENCE_LABELS_BY_TYPE_SQL),
    "report_lag_by_table": (jobs.report_lag_by_table, safety.REPORT_LAG_BY_TABLE_SQL),
    "ethnicity_share_by_body_style": (jobs.ethnicity_share_by_body_style, safety.ETHNICITY_SHARE_BY_BODY_STYLE_SQL),
    "contributing_factor_ranking": (jobs.contributing_factor_ranking, safety.CONTRIBUTING_FACTOR_RANKING_SQL),
    "fatality_rate_by_vehicle_age": (jobs.fatality_rate_by_vehicle_age, safety.FATALITY_RATE_BY_VEHICLE_AGE_SQL),
    "unit_count_reconciliation": (jobs.unit_count_reconciliation, safety.UNIT_COUNT_RECONCILIATION_SQL),
    "crash_summary": (jobs.crash_summary, crashes.CRASH_SUMMARY_SQL),
    "crash_severity_by_unit_count": (jobs.crash_severity_by_unit_count, trends.CRASH_SEVERITY_BY_UNIT_COUNT_SQL),
    "monthly_casualty_trend": (jobs.monthly_casualty_trend, trends.MONTHLY_CASUALTY_TREND_SQL),
    "restraint_use_by_seat_position": (jobs.restraint_use_by_seat_position, trends.RESTRAINT_USE_BY_SEAT_POSITION_SQL),
    "label_spelling_variants": (jobs.label_spelling_variants, profiles.LABEL_SPELLING_VARIANTS_SQL),
    "double_reported_crashes": (jobs.double_reported_crashes, vehicles.DOUBLE_REPORTED_CRASHES_SQL),
    "unit_report_history": (jobs.unit_report_history, vehicles.UNIT_REPORT_HISTORY_SQL),
    "clean_person_vehicles": (jobs.clean_person_vehicles, cleaned.CLEAN_PERSON_VEHICLES_SQL),
    "casualty_cube": (jobs.casualty_cube, breakdowns.CASUALTY_CUBE_SQL),
    "rows_with_report_as_of": (jobs.rows_with_report_as_of, as_of.ROWS_WITH_REPORT_AS_OF_SQL),
    "frequent_factor_sets": (jobs.frequent_factor_sets, patterns.FREQUENT_FACTOR_SETS_SQL),
    "project_columns": (jobs.project_columns, steps.PROJECT_COLUMNS_SQL),
    "rename_columns": (jobs.rename_columns, steps.RENAME_COLUMNS_SQL),
    "derive_columns": (jobs.derive_columns, steps.DERIVE_COLUMNS_SQL),
    "filter_equals": (jobs.filter_equals, steps.FILTER_EQUALS_SQL),
    "filter_not_equals": (jobs.filter_not_equals, steps.FILTER_NOT_EQUALS_SQL),
    "filter_threshold": (jobs.filter_threshold, steps.FILTER_THRESHOLD_SQL),
    "filter_in": (jobs.filter_in, steps.FILTER_IN_SQL),
    "filter_not_in": (jobs.filter_not_in, steps.FILTER_NOT_IN_SQL),
    "filter_contains": (jobs.filter_contains, steps.FILTER_CONTAINS_SQL),
    "filter_not_contains": (jobs.filter_not_contains, steps.FILTER_NOT_CONTAINS_SQL),
    "filter_any_contains": (jobs.filter_any_contains, steps.FILTER_ANY_CONTAINS_SQL),
    "filter_compound": (jobs.filter_compound, steps.FILTER_COMPOUND_SQL),
    "drop_nulls": (jobs.drop_nulls, steps.DROP_NULLS_SQL),
    "group_count": (jobs.group_count, steps.GROUP_COUNT_SQL),
    "group_count_multi_key": (jobs.group_count_multi_key, steps.GROUP_COUNT_MULTI_KEY_SQL),
    "group_count_non_null": (jobs.group_count_non_null, steps.GROUP_COUNT_NON_NULL_SQL),
    "group_multi_sum": (jobs.group_multi_sum, steps.GROUP_MULTI_SUM_SQL),
    "distinct_values": (jobs.distinct_values, steps.DISTINCT_VALUES_SQL),
    "count_distinct_with_null": (jobs.count_distinct_with_null, steps.COUNT_DISTINCT_WITH_NULL_SQL),
    "global_sum": (jobs.global_sum, steps.GLOBAL_SUM_SQL),
    "rank_in_group": (jobs.rank_in_group, steps.RANK_IN_GROUP_SQL),
    "top_per_group_with_ties": (jobs.top_per_group_with_ties, steps.TOP_PER_GROUP_WITH_TIES_SQL),
    "sort_by_measure": (jobs.sort_by_measure, steps.SORT_BY_MEASURE_SQL),
    "top_k": (jobs.top_k, steps.TOP_K_SQL),
    "arg_max": (jobs.arg_max, steps.ARG_MAX_SQL),
    "rank_slice": (jobs.rank_slice, steps.RANK_SLICE_SQL),
    "join_composite_key": (jobs.join_composite_key, steps.JOIN_COMPOSITE_KEY_SQL),
    "join_single_key": (jobs.join_single_key, steps.JOIN_SINGLE_KEY_SQL),
    "join_three_way": (jobs.join_three_way, steps.JOIN_THREE_WAY_SQL),
    "join_top_n_membership": (jobs.join_top_n_membership, steps.JOIN_TOP_N_MEMBERSHIP_SQL),
    "upper_case": (jobs.upper_case, steps.UPPER_CASE_SQL),
    "extract_digits": (jobs.extract_digits, steps.EXTRACT_DIGITS_SQL),
    "lenient_int_cast": (jobs.lenient_int_cast, steps.LENIENT_INT_CAST_SQL),
    "add_measures": (jobs.add_measures, steps.ADD_MEASURES_SQL),
}

# Answers whose row order is part of the answer.
ORDERED = {
    "fatal_no_airbag_makes", "top_state_non_female", "casualty_makes_3_to_5", "alcohol_top_zips",
    "speeding_top_makes", "top_vehicle_colors", "fatal_driver_car_makes", "alcohol_car_driver_zips",
    "speeding_driver_units_by_make", "sort_by_measure", "top_k", "arg_max", "rank_slice",
    "contributing_factor_ranking",
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_query_matches_sql(spark, request, name, which):
    tables_dir = request.getfixturevalue(which)
    job, sql = CASES[name]
    got = job(spark, tables_dir).collect()
    expected = duck(tables_dir).execute(sql).fetchall()
    if name in ORDERED:
        assert rows(got) == rows(expected)
    else:
        assert as_bag(got) == as_bag(expected)
