"""Every query with reference SQL returns the same rows as that SQL."""

from __future__ import annotations

import pytest

from ledgerlink.plans.reference_sql import reference_sql, reference_sql_names
from ledgerlink.plans.registry import QUERIES
from oracle import assert_same

NAMES = [n for n in reference_sql_names() if n in QUERIES]


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, sf001, name):
    assert_same(QUERIES[name](spark, sf001), reference_sql(name), sf001)


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql_on_odd_rows(spark, odd, name):
    assert_same(QUERIES[name](spark, odd), reference_sql(name), odd)
