"""One job per named query: ``job(spark, tables_dir) -> DataFrame``.

``tables_dir`` is a folder holding the crash tables as ``<name>.parquet``.  Each job
loads only the tables its question reads and returns the lazy answer; nothing runs
until the caller acts on it, except where a job's purpose is to write a table, write
reports or iterate (its docstring says so).  Each job's docstring is that of the plan
it runs.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from crashlens.plans import (
    analyses,
    approximate,
    as_of,
    batch,
    breakdowns,
    cleaned,
    crashes,
    deliveries,
    lags,
    patterns,
    profiles,
    projection,
    readings,
    release,
    safety,
    steps,
    trends,
    vehicles,
)
from crashlens.schema import CRASH_TABLES
from crashlens.session import scratch_path
from crashlens.sources import load_table, read_csv_report, write_csv_report
from crashlens.sources.views import persons_per_make_sql

Job = Callable[[SparkSession, str], DataFrame]


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return load_table(spark, tables_dir, name)


def _named_like(job: Job, plan: Callable) -> Job:
    job.__name__ = plan.__name__
    job.__qualname__ = plan.__name__
    job.__doc__ = plan.__doc__
    return job


def _job(plan: Callable[..., DataFrame], *tables: str) -> Job:
    """A job that loads ``tables`` from the folder and hands them to ``plan``."""

    def job(spark: SparkSession, tables_dir: str) -> DataFrame:
        return plan(*[_t(spark, tables_dir, name) for name in tables])

    return _named_like(job, plan)


def _profile_job(plan: Callable[[dict[str, DataFrame]], DataFrame]) -> Job:
    """A job that hands all six tables, by name, to ``plan``."""

    def job(spark: SparkSession, tables_dir: str) -> DataFrame:
        return plan({name: _t(spark, tables_dir, name) for name in CRASH_TABLES})

    return _named_like(job, plan)


# ----- the ten road-safety answers -----

male_fatality_crashes = _job(analyses.male_fatality_crashes, "primary_person")
two_wheeler_total = _job(analyses.two_wheeler_total, "units")
fatal_no_airbag_makes = _job(analyses.fatal_no_airbag_makes, "units", "primary_person")
licensed_hit_and_run = _job(analyses.licensed_hit_and_run, "units", "primary_person")
top_state_non_female = _job(analyses.top_state_non_female, "primary_person")
casualty_makes_3_to_5 = _job(analyses.casualty_makes_3_to_5, "units")
top_ethnicity_by_body_style = _job(analyses.top_ethnicity_by_body_style, "units", "primary_person")
alcohol_top_zips = _job(analyses.alcohol_top_zips, "units", "primary_person")
severe_damage_no_property = _job(analyses.severe_damage_no_property, "units", "damages")
speeding_top_makes = _job(analyses.speeding_top_makes, "units", "primary_person", "charges")

# ----- measures and identifiers behind the answers -----

fatal_no_airbag_make_counts = _job(breakdowns.fatal_no_airbag_make_counts, "units", "primary_person")
speeding_make_counts = _job(breakdowns.speeding_make_counts, "units", "primary_person", "charges")
alcohol_zip_counts = _job(breakdowns.alcohol_zip_counts, "units", "primary_person")
hit_and_run_licensed_vins = _job(breakdowns.hit_and_run_licensed_vins, "units", "primary_person")
severe_no_property_crash_ids = _job(breakdowns.severe_no_property_crash_ids, "units", "damages")
male_fatality_crash_ids = _job(breakdowns.male_fatality_crash_ids, "primary_person")
top_vehicle_colors = _job(breakdowns.top_vehicle_colors, "units")
casualty_cube = _job(breakdowns.casualty_cube, "units")

# ----- the questions read as asked -----

male_deaths_summed_per_crash = _job(readings.male_deaths_summed_per_crash, "primary_person")
two_wheeler_unit_count = _job(readings.two_wheeler_unit_count, "units")
fatal_driver_car_makes = _job(readings.fatal_driver_car_makes, "units", "primary_person")
crashes_without_females_by_state = _job(readings.crashes_without_females_by_state, "primary_person")
alcohol_car_driver_zips = _job(readings.alcohol_car_driver_zips, "units", "primary_person")
insured_severe_no_property_crashes = _job(readings.insured_severe_no_property_crashes, "units", "damages")
speeding_driver_units_by_make = _job(readings.speeding_driver_units_by_make, "units", "primary_person", "charges")

# ----- data-quality profiles -----

exact_duplicate_rows = _profile_job(profiles.exact_duplicate_rows)
sentinel_null_profile = _profile_job(profiles.sentinel_null_profile)
unmatched_unit_references = _profile_job(profiles.unmatched_unit_references)
label_spelling_variants = _profile_job(profiles.label_spelling_variants)

# ----- further road-safety tables -----

injury_severity_by_restraint = _job(safety.injury_severity_by_restraint, "primary_person")
fatality_rate_by_age_band = _job(safety.fatality_rate_by_age_band, "primary_person")
licence_labels_by_type = _job(safety.licence_labels_by_type, "primary_person", "endorsements", "restrictions")
report_lag_by_table = _job(safety.report_lag_by_table, "units", "primary_person", "charges")
ethnicity_share_by_body_style = _job(safety.ethnicity_share_by_body_style, "units", "primary_person")
contributing_factor_ranking = _job(safety.contributing_factor_ranking, "units")
fatality_rate_by_vehicle_age = _job(safety.fatality_rate_by_vehicle_age, "units")
unit_count_reconciliation = _job(safety.unit_count_reconciliation, "units", "primary_person")

crash_severity_by_unit_count = _job(trends.crash_severity_by_unit_count, "units")
monthly_casualty_trend = _job(trends.monthly_casualty_trend, "units")
late_death_projection = _job(projection.late_death_projection, "units")
restraint_use_by_seat_position = _job(trends.restraint_use_by_seat_position, "primary_person")
adjusted_injury_odds = _job(trends.adjusted_injury_odds, "primary_person")

rows_with_report_as_of = _job(as_of.rows_with_report_as_of, "units", "primary_person", "charges")
frequent_factor_sets = _job(patterns.frequent_factor_sets, "units", "primary_person")


def report_lag_quantiles(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Write a summary of each day's charge delays to ``target`` (default: a new folder under the
    checkpoint folder) and return the quantiles per month that follow from them."""
    target = target or scratch_path(spark, "charge-lag-summaries")
    return lags.report_lag_quantiles(_t(spark, tables_dir, "charges"), _t(spark, tables_dir, "units"), target)


crash_summary = _job(crashes.crash_summary, "units", "primary_person", "charges", "damages")

# ----- vehicles -----

repeat_crash_vins = _job(vehicles.repeat_crash_vins, "units")
vin_linked_crash_groups = _job(vehicles.vin_linked_crash_groups, "units")
double_reported_crashes = _job(vehicles.double_reported_crashes, "units")


def latest_unit_reports(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Merge amended unit reports (each unit's latest received rows, exact copies once),
    write the merged units table to ``target`` (default: a new folder under the
    session's checkpoint folder) and return it read back."""
    target = target or scratch_path(spark, "latest_unit_reports")
    return vehicles.write_latest_unit_reports(_t(spark, tables_dir, "units"), target)


def merged_reports_by_partition(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Fold each month of unit reports into the merged table in ``store`` (default: a new folder
    under the checkpoint folder), rewriting only the crash-number ranges it touches; returns what
    each delivery brought."""
    return deliveries.merged_reports_by_partition(_t(spark, tables_dir, "units"), store or scratch_path(spark, "unit-reports"))


def unit_report_history(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Write every version of each unit report with the time it was valid to ``target``
    (default: a new folder under the checkpoint folder) and return the table read back."""
    target = target or scratch_path(spark, "unit_report_history")
    return vehicles.write_unit_report_history(_t(spark, tables_dir, "units"), target)


def clean_person_vehicles(spark: SparkSession, tables_dir: str, target: str | None = None,
                          set_aside: str | None = None) -> DataFrame:
    """Write the cleaned table of people with their vehicles to ``target``, and people whose
    unit has no report to ``set_aside`` (default: new folders under the checkpoint folder);
    returns the cleaned table read back."""
    return cleaned.write_clean_person_vehicles(
        _t(spark, tables_dir, "primary_person"), _t(spark, tables_dir, "units"),
        target or scratch_path(spark, "clean_person_vehicles"), set_aside or scratch_path(spark, "people_without_unit"))


def deidentified_person_release(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Write the person table made fit for publication to ``target`` (default: a new folder
    under the checkpoint folder) and return it read back."""
    return release.write_person_release(
        _t(spark, tables_dir, "primary_person"), target or scratch_path(spark, "person_release"))


# ----- approximate answers -----

approx_distinct_hit_and_run_vins = _job(approximate.approx_distinct_hit_and_run_vins, "units", "primary_person")
approx_top_alcohol_zips = _job(approximate.approx_top_alcohol_zips, "units", "primary_person")


# ----- SQL, CSV and the batch -----

def sql_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register units and primary_person as SQL views and count unit-person pairs per
    make in SQL."""
    return persons_per_make_sql(spark, _t(spark, tables_dir, "units"), _t(spark, tables_dir, "primary_person"))


def csv_sink(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Write the top-ethnicity answer as one headered CSV file to ``target`` (default: a
    new folder under the checkpoint folder), replacing its content, and return it read
    back as text."""
    target = target or scratch_path(spark, "csv_sink")
    answer = analyses.top_ethnicity_by_body_style(_t(spark, tables_dir, "units"), _t(spark, tables_dir, "primary_person"))
    write_csv_report(answer, target)
    return read_csv_report(spark, target, answer.columns)


def crash_report_batch(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Answer the ten questions, write each as its own CSV report under ``output_dir``
    (default: a new folder under the checkpoint folder) and return every report read
    back as (analysis, value, detail)."""
    output_dir = output_dir or scratch_path(spark, "crash_report_batch")
    return batch.report_batch_from_folder(spark, tables_dir, output_dir)


# ----- single steps -----

project_columns = _job(steps.project_columns, "units")
rename_columns = _job(steps.rename_columns, "primary_person")
derive_columns = _job(steps.derive_columns, "units")
filter_equals = _job(steps.filter_equals, "primary_person")
filter_not_equals = _job(steps.filter_not_equals, "primary_person")
filter_threshold = _job(steps.filter_threshold, "units")
filter_in = _job(steps.filter_in, "primary_person")
filter_not_in = _job(steps.filter_not_in, "units")
filter_contains = _job(steps.filter_contains, "charges")
filter_not_contains = _job(steps.filter_not_contains, "units")
filter_any_contains = _job(steps.filter_any_contains, "units")
filter_compound = _job(steps.filter_compound, "units")
drop_nulls = _job(steps.drop_nulls, "primary_person")
group_count = _job(steps.group_count, "units")
group_count_multi_key = _job(steps.group_count_multi_key, "primary_person")
group_count_non_null = _job(steps.group_count_non_null, "primary_person")
group_multi_sum = _job(steps.group_multi_sum, "units")
distinct_values = _job(steps.distinct_values, "units")
count_distinct_with_null = _job(steps.count_distinct_with_null, "units")
global_sum = _job(steps.global_sum, "units")
scalar_result = _job(steps.scalar_result, "units")
rank_in_group = _job(steps.rank_in_group, "units", "primary_person")
top_per_group_with_ties = _job(steps.top_per_group_with_ties, "primary_person")
sort_by_measure = _job(steps.sort_by_measure, "units")
top_k = _job(steps.top_k, "units")
arg_max = _job(steps.arg_max, "units")
rank_slice = _job(steps.rank_slice, "units")
join_composite_key = _job(steps.join_composite_key, "units", "primary_person")
join_single_key = _job(steps.join_single_key, "units", "damages")
join_three_way = _job(steps.join_three_way, "units", "primary_person", "charges")
join_top_n_membership = _job(steps.join_top_n_membership, "units")
upper_case = _job(steps.upper_case, "units")
extract_digits = _job(steps.extract_digits, "units")
lenient_int_cast = _job(steps.lenient_int_cast, "units")
add_measures = _job(steps.add_measures, "units")
