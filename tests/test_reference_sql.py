"""Every query with reference SQL returns exactly what DuckDB computes from that SQL."""

import os

import pytest

from ledgerstar import jobs
from ledgerstar.plans.sql import available

from .compare import diff

# Jobs that need prepared inputs (streams, merges) are checked with those inputs elsewhere.
NAMES = [n for n in available() if hasattr(jobs, n)]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_reference(spark, data_dir, folder, name):
    source = os.path.join(data_dir, folder)
    problem = diff(getattr(jobs, name)(spark, source), source, name)
    assert problem is None, problem
