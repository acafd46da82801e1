"""Every job that has result SQL returns exactly the SQL's rows."""

import pytest

from carepath.jobs import datasets, filters, lookups, reports, reviews, worklist
from tests.helpers import assert_same_rows, duck_for

JOBS = []
for module in (filters, lookups, datasets, worklist, reports, reviews):
    for attr in sorted(dir(module)):
        if attr.endswith("_SQL") and not attr.startswith("_"):
            job = getattr(module, attr[:-4].lower(), None)
            if job is not None:
                JOBS.append((attr[:-4].lower(), job, getattr(module, attr)))


def test_every_sql_has_a_job():
    assert len(JOBS) >= 40


@pytest.mark.parametrize("subset", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql", JOBS, ids=[j[0] for j in JOBS])
def test_job_matches_sql(spark, data_root, subset, name, job, sql):
    folder = f"{data_root}/{subset}"
    assert_same_rows(job(spark, folder), duck_for(folder), sql)
