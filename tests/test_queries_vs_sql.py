"""Every job that has a SQL statement of its result agrees with it, on clean and on odd data
(NULL keys, repeated rows and keys, blanks, NaN weights, malformed numbers and dates)."""

from __future__ import annotations

import pytest

from mdrecon.plans import causes, custom_suite, customers, cutover, extracts, full_diff, history
from mdrecon.plans import profiling, reconciliation, report, suggestions, suite, weights
from mdrecon.streaming import jobs as streaming
from mdrecon.streaming import watch
from sqlcheck import assert_matches_sql

MODULES = [suite, reconciliation, profiling, extracts, customers, weights, report, cutover,
           custom_suite, suggestions, streaming, causes, full_diff, history, watch]


def _jobs_with_sql():
    found = []
    for module in MODULES:
        for attr in dir(module):
            if not attr.endswith("_SQL"):
                continue
            job = getattr(module, attr[:-4].lower(), None)
            if callable(job) and job.__module__ == module.__name__:  # not an imported operator
                found.append(pytest.param(job, getattr(module, attr), id=job.__name__))
    return found


JOBS = _jobs_with_sql()


def test_every_job_family_is_covered():
    assert len(JOBS) >= 70


@pytest.mark.parametrize("job, sql", JOBS)
def test_job_matches_sql_on_small_data(spark, sf_small, job, sql):
    assert_matches_sql(job(spark, sf_small), sf_small, sql)


@pytest.mark.parametrize("job, sql", JOBS)
def test_job_matches_sql_on_odd_data(spark, odd_dir, job, sql):
    assert_matches_sql(job(spark, odd_dir), odd_dir, sql)


def test_published_view_is_queryable(spark, sf_small):
    suite.publish_scorecard_view(spark, sf_small)
    viewed = spark.sql("SELECT * FROM DQ_SCORECARD")
    assert_matches_sql(viewed, sf_small, suite.SCORECARD_SQL)
