"""Every SQL-checked query also agrees with its expected-result SQL on the small tables with nulls and repeats."""

from __future__ import annotations

import os

import pytest

from tests import (test_arrays, test_code_oracles, test_evaluation, test_feature_oracles, test_housing,
                   test_trip_oracles, test_verse)
from tests.oracle import assert_same, duck

CASES = (test_trip_oracles.CASES + test_feature_oracles.CASES + test_code_oracles.CASES
         + test_housing.CASES + test_verse.CASES + test_arrays.CASES + test_evaluation.CASES)


@pytest.fixture(scope="module")
def odd():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


@pytest.fixture(scope="module")
def odd_duck(odd):
    return duck(odd)


@pytest.mark.parametrize("query,expected_sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_tables_match(spark, odd, odd_duck, query, expected_sql):
    assert_same(query(spark, odd), odd_duck, expected_sql)
