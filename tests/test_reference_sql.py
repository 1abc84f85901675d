"""Every job that has reference SQL returns the same rows as DuckDB on the same tables."""

import datetime as dt

import pytest

from surfrank.plans.reference_sql import reference_sql
from tests.compare import duck, same_rows
from tests.conftest import data_root
from surfrank.plans.catalog import JOBS

SQL = reference_sql()


def _py(v):
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, name, scale):
    base = f"{data_root()}/{scale}"
    df = JOBS[name](spark, base)
    cols = df.columns
    got = [tuple(_py(v) for v in r) for r in df.collect()]
    dcols, want = duck(base, SQL[name])
    assert dcols == cols, f"columns differ: {dcols} vs {cols}"
    ok, why = same_rows(cols, got, [tuple(_py(v) for v in r) for r in want])
    assert ok, why
