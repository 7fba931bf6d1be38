"""Every query with reference SQL returns exactly what DuckDB computes from the same tables."""

import os

import pytest

from compare import assert_same, duck
from conftest import data_root
from rxsupply import jobs
from rxsupply.plans.reference_sql import available, reference_sql


def _datasets():
    root = data_root()
    names = ["sf0.001", "odd"]
    return [os.path.join(root, n) for n in names if os.path.isdir(os.path.join(root, n))]


@pytest.fixture(scope="module", params=_datasets(), ids=os.path.basename)
def dataset(request):
    return request.param, duck(request.param)


@pytest.mark.parametrize("name", available())
def test_query_matches_reference_sql(spark, dataset, name):
    source_dir, con = dataset
    assert_same(getattr(jobs, name)(spark, source_dir), reference_sql(name), con)
