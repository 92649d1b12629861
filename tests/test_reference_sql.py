"""Every table and report agrees with its reference SQL, on the regular tables
and on the copy with nulls, repeated rows and repeated keys."""

import pytest

from lakecart.operators.reference_sql import REFERENCE_SQL
from lakecart.plans import tables
from tests.compare import compare, duck_connection

BATCH_FUNCTIONS = {"stream_hourly_metrics": tables.stream_hourly_metrics_batch, "abandoned_carts": tables.abandoned_carts_batch}


def _query(name):
    return BATCH_FUNCTIONS.get(name) or getattr(tables, name)


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_matches_reference_sf001(spark, sf001, name):
    assert compare(_query(name)(spark, sf001), duck_connection(sf001), REFERENCE_SQL[name]) == []


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_matches_reference_odd(spark, odd, name):
    assert compare(_query(name)(spark, odd), duck_connection(odd), REFERENCE_SQL[name]) == []
