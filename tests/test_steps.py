"""The load's standalone steps against their reference SQL, on the sf0.001 and odd tables."""

from __future__ import annotations

import pytest

from oracle import assert_same_rows, duck
from starsmith.plans import steps

def _own_step(name):
    fn = getattr(steps, name, None)
    return callable(fn) and getattr(fn, "__module__", "") == steps.__name__


WITH_SQL = sorted(name[:-4].lower() for name in dir(steps)
                  if name.endswith("_SQL") and _own_step(name[:-4].lower()))
FUNCTIONS = {"merge_upsert": "merge_upsert_single"}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def root(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.mark.parametrize("name", WITH_SQL)
def test_step_matches_reference_sql(spark, root, name):
    df = getattr(steps, FUNCTIONS.get(name, name))(spark, root)
    assert_same_rows(df, duck(root), getattr(steps, name.upper() + "_SQL"))


def test_rows_are_sorted(spark, root):
    """Rows that tie in year and units may come in any order."""
    found = [(r["Year"], r["Total_Units"]) for r in steps.sort_mixed(spark, root).collect()]
    assert found == [(r[0], r[2]) for r in duck(root).execute(steps.SORT_MIXED_SQL).fetchall()]


@pytest.mark.parametrize("name", ["join_star", "fact_sales", "audit_repeated_key", "join_inner_using", "audit_duplicate_rows"])
def test_dimensions_take_the_landed_rows(spark, data_dir, monkeypatch, name):
    """Silver's dedupe shuffles whole rows, so the four dimensions must not repeat it."""
    plans = []
    upsert = steps.upsert_dimension
    monkeypatch.setattr(steps, "upsert_dimension", lambda current, incoming, spec: (
        plans.append(incoming._jdf.queryExecution().toString()), upsert(current, incoming, spec))[1])
    getattr(steps, name)(spark, f"{data_dir}/odd")
    assert len(plans) == 4
    assert not any("Window" in plan for plan in plans)
