"""Test that every job with an exact result returns the same rows as its reference SQL query in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from storemetrics.jobs import JOBS
from tests.support import SQL, assert_matches_sql

# Havana's DST transition skips the hour after midnight on one of the dates in odd_shop.
TIME_ZONES = {"sample_shop": "UTC", "odd_shop": "America/Havana", "empty_shop": "UTC"}


@pytest.fixture(scope="module", params=TIME_ZONES)
def comparisons(spark, request):
    """Run all comparisons for one dataset concurrently, since a single job leaves most cores idle."""
    data_dir = request.getfixturevalue(request.param)
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", TIME_ZONES[request.param])

    def compare_with_sql(name):
        assert_matches_sql(JOBS[name](session, data_dir), SQL[name], data_dir)

    with ThreadPoolExecutor(max_workers=6) as pool:
        return {name: pool.submit(compare_with_sql, name) for name in SQL}


@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(comparisons, name):
    comparisons[name].result()
