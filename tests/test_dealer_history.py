"""Dealer names over time and the sales under them."""

from __future__ import annotations

import pytest

from oracle import assert_same_rows, duck, spark_rows
from starsmith.plans import dealer_history
from starsmith.plans.load import batch_ids_of
from starsmith.plans.silver import silver_rows
from starsmith.session import scratch_path
from starsmith.sources.tables import read_bronze


@pytest.mark.parametrize("size", ["odd", "sf0.001"])
def test_job_matches_reference_sql(spark, data_dir, size):
    root = f"{data_dir}/{size}"
    assert_same_rows(dealer_history.fact_with_dealer_history(spark, root), duck(root), dealer_history.FACT_WITH_DEALER_HISTORY_SQL)


def test_one_batch_at_a_time_gives_the_same_tables(spark, odd):
    silver = silver_rows(read_bronze(spark, odd).where("batch_id <= 4")).cache()
    each, once = (dealer_history.DealerHistory(spark, scratch_path(spark, "dealer-history-test")) for _ in range(2))
    once.load(silver)
    for batch in batch_ids_of(silver):
        each.load(silver.where(f"batch_id = {batch}"))
    each.load(silver.where(f"batch_id = {batch}"))  # a batch loaded again changes nothing
    for table in ("versions", "sales"):
        found = [sorted(spark_rows(getattr(h, table)().select(*sorted(getattr(h, table)().columns))), key=str) for h in (each, once)]
        assert found[0] == found[1]
