"""The published person table and the projected death counts, by hand and against SQL."""

from __future__ import annotations

import datetime
from collections import Counter

import pytest

from crash_rows import as_bag, duck
from crashlens import jobs
from crashlens.plans import projection, release

PEOPLE = ("CRASH_ID long, PRSN_AGE int, PRSN_GNDR_ID string, PRSN_ETHNICITY_ID string, DRVR_ZIP string, PRSN_TYPE_ID string, "
          "PRSN_REST_ID string, PRSN_AIRBAG_ID string, PRSN_INJRY_SEV_ID string")
UNITS = "CRASH_ID long, UNIT_NBR int, DEATH_CNT int, RPT_TS timestamp"


def day(text: str) -> datetime.datetime:
    return datetime.datetime.fromisoformat(text).replace(tzinfo=datetime.timezone.utc)


def traits_of(spark, groups) -> Counter:
    """Publish made-up people, ``(number, age, gender, zip)`` per group, and count them by traits."""
    people = [(i, age, gender, "WHITE", zip_code, "DRIVER", None, None, None)
              for i, (age, gender, zip_code) in enumerate((a, g, z) for n, a, g, z in groups for _ in range(n))]
    table = spark.createDataFrame(people + people[:1], PEOPLE)  # one row was sent twice
    return Counter(tuple(r)[:4] for r in release.deidentified_person_release(table).collect())


def test_rare_people_lose_their_zip_and_then_all_traits(spark):
    found = traits_of(spark, [(10, 34, "MALE", "75001"), (6, 30, "MALE", "76000"), (4, 39, "MALE", "77000-1234"),
                              (9, 34, "FEMALE", "75001"), (1, None, "MALE", None)])
    assert found == {(30, "MALE", "WHITE", "750"): 10, (30, "MALE", "WHITE", None): 10, (None, None, None, None): 10}


def test_too_few_people_without_traits_are_left_out(spark):
    assert traits_of(spark, [(10, 34, "MALE", "75001"), (9, 34, "FEMALE", "75001")]) == {(30, "MALE", "WHITE", "750"): 10}
    assert traits_of(spark, [(9, 0, "MALE", "")]) == {}


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_release_matches_sql_and_hides_everyone_among_ten(spark, request, which):
    tables = request.getfixturevalue(which)
    got = jobs.deidentified_person_release(spark, tables).collect()
    assert as_bag(got) == as_bag(duck(tables).execute(release.DEIDENTIFIED_PERSON_RELEASE_SQL).fetchall())
    assert min(Counter(tuple(r)[:4] for r in got).values(), default=10) >= 10


def test_growth_of_older_months_projects_later_ones(spark):
    units = spark.createDataFrame([
        (1, 1, 2, day("2023-01-05")), (1, 1, 3, day("2023-02-05")), (1, 1, 3, day("2023-02-05")),
        (1, 1, None, day("2023-02-05")),
        (1, 2, 1, day("2023-03-31T23:59")),  # a unit reported two months late
        (2, 1, 4, day("2023-02-10")), (2, 1, 2, day("2023-03-10")),  # corrected downwards
        (3, 1, 6, day("2023-03-01")),
    ], UNITS)
    found = as_bag(projection.late_death_projection(units).collect())
    first, second = (3 + 2) / (2 + 4), 4 / 3  # growth from age 0 to 1, and from 1 to 2
    expected = [("2023-01-01", 0, 2, 2 * first * second), ("2023-01-01", 1, 3, 3 * second), ("2023-01-01", 2, 4, 4),
                ("2023-02-01", 0, 4, 4 * first * second), ("2023-02-01", 1, 2, 2 * second),
                ("2023-03-01", 0, 6, 6 * first * second)]
    assert [r[:3] for r in found] == [r[:3] for r in expected]
    assert [r[3] for r in found] == pytest.approx([r[3] for r in expected])
    assert projection.late_death_projection(units.limit(0)).collect() == []


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_projection_matches_sql(spark, request, which):
    tables = request.getfixturevalue(which)
    got = as_bag(jobs.late_death_projection(spark, tables).collect())
    expected = as_bag(duck(tables).execute(projection.LATE_DEATH_PROJECTION_SQL).fetchall())
    assert [r[:3] for r in got] == [r[:3] for r in expected]
    assert [r[3] for r in got] == pytest.approx([r[3] for r in expected])
