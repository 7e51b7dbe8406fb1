"""Each job with reference SQL returns the same rows as that SQL (DuckDB over the same tables)."""

import os

import pytest

from tests.compare import diff
from weatherlens.plans import analysis, reference_sql, reference_sql_names, reports

SCALES = ["sf0.001", "sf0.01", "odd"]


def job(name):
    return getattr(reports, name, None) or getattr(analysis, name)


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", reference_sql_names())
def test_job_matches_reference_sql(spark, data_root, name, scale):
    folder = os.path.join(data_root, scale)
    report = diff(job(name)(spark, folder), reference_sql(name), folder)
    assert report == "", f"{name} at {scale}:\n{report}"
