"""Every job with a stated result equals its DuckDB statement on the stored tables.

Run on the 0.01 scale and on the small copy with NULLs, repeated rows and
repeated keys.
"""

import pytest

from tests.cases import ORACLE_CASES
from tests.compare import assert_same_rows
from tests.conftest import data_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLE_CASES))
def test_job_matches_oracle(spark, name, scale):
    job, sql = ORACLE_CASES[name]
    base = data_dir(scale)
    assert_same_rows(job(spark, base), sql, base)
