"""Dealer identity clusters against a plain union-find over the same pairs."""

from __future__ import annotations

import duckdb

from starsmith.functions.text import normalise_name_value
from starsmith.plans.quality import dealer_identity_clusters


def union_find_clusters(pairs):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_name = {}
    for dealer, name in pairs:
        parent.setdefault(dealer, dealer)
        key = normalise_name_value(name)
        if key:
            by_name.setdefault(key, []).append(dealer)
    for dealers in by_name.values():
        for d in dealers[1:]:
            a, b = find(dealers[0]), find(d)
            if a != b:
                parent[max(a, b)] = min(a, b)
    members = {}
    for d in parent:
        members.setdefault(find(d), []).append(d)
    return {d: (min(ms), len(ms)) for ms in members.values() for d in ms}


def test_name_normalisation():
    # Made-up names: a decomposed accent, odd spacing and case.
    assert normalise_name_value("  Café   Motors ") == "café motors"
    assert normalise_name_value("CAFÉ\tMOTORS") == "café motors"
    assert normalise_name_value("   ") is None
    assert normalise_name_value(None) is None


def test_clusters_chain_through_names(spark, tmp_path):
    # Made-up dealers: A-B share a name, B-C share another, D stands alone.
    rows = [("DLR3", "North Cars"), ("DLR1", "north  cars"), ("DLR1", "Ridge"),
            ("DLR2", "RIDGE "), ("DLR4", "Solo"), ("DLR5", None), ("DLR5", "")]
    from starsmith.schemas import BRONZE_COLUMNS, BRONZE_SCHEMA
    import datetime as dt
    full = [tuple({"Dealer_ID": d, "DealerName": n, "batch_id": 1, "source_file": "f",
                   "updated_at": dt.datetime(2021, 1, 1)}.get(c) for c in BRONZE_COLUMNS)
            for d, n in rows]
    spark.createDataFrame(full, BRONZE_SCHEMA).write.parquet(str(tmp_path / "carsales_bronze.parquet"))
    got = {r.Dealer_ID: (r.cluster_id, r.cluster_size)
           for r in dealer_identity_clusters(spark, str(tmp_path)).collect()}
    assert got == {"DLR1": ("DLR1", 3), "DLR2": ("DLR1", 3), "DLR3": ("DLR1", 3),
                   "DLR4": ("DLR4", 1), "DLR5": ("DLR5", 1)}


def test_clusters_match_union_find(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    pairs = duckdb.sql(f"SELECT DISTINCT Dealer_ID, DealerName FROM "
                       f"'{root}/carsales_bronze.parquet' WHERE Dealer_ID IS NOT NULL").fetchall()
    got = {r.Dealer_ID: (r.cluster_id, r.cluster_size)
           for r in dealer_identity_clusters(spark, root).collect()}
    want = union_find_clusters(pairs)
    assert got == want
    assert any(size > 1 for _, size in want.values())
