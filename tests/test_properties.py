"""Property tests: operators against plain-Python versions on random small inputs.

Inputs are generated (NULLs, repeated keys and ties included), so the rows are
made up for the test.
"""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starsmith.operators.dedupe import first_per_group
from starsmith.operators.keys import consecutive_keys
from starsmith.operators.merge import merge_upsert

SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

keys = st.sampled_from(["a", "b", "c", None])
small = st.one_of(st.none(), st.integers(-3, 3))
row = st.tuples(keys, keys, small, small)


def py_sort_key(v):
    # Greater first, NULL lowest.
    return (v is not None, v if v is not None else 0)


@SETTINGS
@given(st.lists(row, min_size=1, max_size=30), st.integers(1, 6))
def test_first_per_group_picks_greatest_with_null_lowest(spark, rows, parts):
    df = spark.createDataFrame(rows, "g1 string, g2 string, x int, y int").repartition(parts)
    got = sorted(map(tuple, first_per_group(
        df, ["g1", "g2"], [F.col("x").desc_nulls_last(), F.col("y").desc_nulls_last()]).collect()),
        key=str)
    want = {}
    for r in rows:
        k = (r[0], r[1])
        if k not in want or (py_sort_key(r[2]), py_sort_key(r[3])) > (
                py_sort_key(want[k][2]), py_sort_key(want[k][3])):
            want[k] = r
    assert got == sorted(want.values(), key=str)


@SETTINGS
@given(st.lists(st.tuples(keys, small), max_size=15, unique_by=lambda t: t[0]),
       st.lists(st.tuples(keys, small), max_size=15, unique_by=lambda t: t[0]))
def test_merge_upsert_is_dict_update(spark, target, source):
    schema = "k string, v int"
    got = merge_upsert(spark.createDataFrame(target, schema),
                       spark.createDataFrame(source, schema), ["k"])
    want = dict(target)
    want.update(dict(source))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want.items(), key=str)
    # Applying the same source again changes nothing.
    again = merge_upsert(got, spark.createDataFrame(source, schema), ["k"])
    assert sorted(map(tuple, again.collect()), key=str) == sorted(want.items(), key=str)


@SETTINGS
@given(st.lists(st.text(alphabet="abcXYZé-", min_size=1, max_size=4), min_size=1, max_size=40,
                unique=True),
       st.integers(0, 100), st.integers(1, 7))
def test_consecutive_keys_do_not_depend_on_partitioning(spark, ids, start, parts):
    df = spark.createDataFrame([(i % 3, x) for i, x in enumerate(ids)], "fb int, id string")
    want = {x: start + n + 1 for n, (_, x) in enumerate(sorted(
        ((i % 3, x) for i, x in enumerate(ids)), key=lambda t: (t[0], t[1].encode("utf-8"))))}
    keyed = consecutive_keys(df.repartition(parts), ["fb", "id"], "k", start)
    assert {r.id: r.k for r in keyed.collect()} == want
