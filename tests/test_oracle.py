"""Each job with reference SQL returns the same rows as that SQL in DuckDB."""

import pytest

from festival_data import duck, norm_rows
from marquee import jobs
from marquee.oracle import ORACLE_SQL


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, name, folder, sf001, odd_dir):
    data_dir = sf001 if folder == "sf0.01" else odd_dir
    got_df = getattr(jobs, name)(spark, data_dir)
    expected = duck(data_dir).execute(ORACLE_SQL[name])
    exp_cols = [d[0] for d in expected.description]
    assert got_df.columns == exp_cols
    got = norm_rows([tuple(r) for r in got_df.collect()])
    exp = norm_rows(expected.fetchall())
    assert len(got) == len(exp)
    assert got == exp
