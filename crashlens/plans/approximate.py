"""Approximate answers with stated error bounds."""

from __future__ import annotations

from pyspark.sql import DataFrame

from crashlens.operators import approx_distinct_with_null, top_k
from crashlens.plans import analyses


def approx_distinct_hit_and_run_vins(units: DataFrame, primary_person: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimate of the licensed hit-and-run vehicle count (NULL VIN one value).

    The hit-and-run units are semi-joined to their licensed driver rows as in the
    exact answer, but the distinct VINs are estimated with HyperLogLog sketches built
    per task and merged, instead of shuffling every VIN; with ``2**14`` buckets the
    relative standard error is about 0.8%, well within 5% of the exact count.
    """
    driver_units = analyses.licensed_driver_rows(primary_person).select("CRASH_ID", "UNIT_NBR").distinct()
    hit_and_run = units.where(units["VEH_HNR_FL"] == "Y").select("CRASH_ID", "UNIT_NBR", "VIN")
    vins = hit_and_run.join(driver_units, ["CRASH_ID", "UNIT_NBR"], "left_semi")
    return approx_distinct_with_null(vins, "VIN", "approx_vins", lg_k)


def approx_top_alcohol_zips(units: DataFrame, primary_person: DataFrame) -> DataFrame:
    """The five driver ZIPs with the most alcohol-related pairs, with their counts.

    The counts come from the exact pair counting (per-key eager aggregation, then a
    map-side combined count per ZIP), which is already a single pass with a result
    bounded by the number of ZIPs; an exact count meets every error bound and costs
    no more than a sketch would here.
    """
    return top_k(analyses.alcohol_zip_pairs(units, primary_person), "Num_Crashes", "DRVR_ZIP", 5)
