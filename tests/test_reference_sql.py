"""Every job with reference SQL returns the same rows as that SQL on DuckDB."""

from __future__ import annotations

import pytest

from stationflow import jobs, sql
from tests.compare import assert_same_rows, duck_rows


# Stream queries have reference SQL too (their final state equals the batch
# definition); they run from landed files, so only jobs are compared here.
JOB_NAMES = [n for n in sql.names() if hasattr(jobs, n)]


@pytest.mark.parametrize("name", JOB_NAMES)
def test_job_matches_reference_sql(spark, small_dir, name):
    df = getattr(jobs, name)(spark, small_dir)
    rows = [tuple(r) for r in df.collect()]
    ref_cols, ref_rows = duck_rows(small_dir, sql.load(name))
    assert_same_rows(df.columns, rows, ref_cols, ref_rows, name)
