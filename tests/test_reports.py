"""Report, audit and watermark jobs against their reference SQL, on the sf0.01 tables."""

from __future__ import annotations

import pytest

from oracle import assert_same_rows, duck
from starsmith.plans import approx, ingest, quality, reports, silver, watermark

JOBS = [
    (silver, "current_sale_rows"),
    (reports, "units_by_year_branch"),
    (reports, "units_report_per_batch"),
    (reports, "revenue_by_branch_month"),
    (reports, "revenue_by_model_category_year"),
    (reports, "monthly_units_by_category"),
    (reports, "branch_sales_share"),
    (reports, "branch_year_over_year"),
    (reports, "cumulative_revenue_by_branch"),
    (reports, "dealer_branch_reach"),
    (reports, "rev_per_unit_by_category"),
    (reports, "top_models_per_branch"),
    (reports, "dealer_revenue_top10_per_year"),
    (reports, "fact_star_report"),
    (quality, "member_name_pairs"),
    (quality, "new_members_per_batch"),
    (quality, "returning_members_per_batch"),
    (quality, "member_attribute_conflicts"),
    (quality, "dealer_name_changes"),
    (quality, "exact_duplicate_rows"),
    (quality, "null_key_quarantine"),
    (quality, "validate_bronze_batch"),
    (quality, "date_id_conflicts"),
    (quality, "model_id_shapes"),
    (quality, "fact_branch_key_profile"),
    (quality, "fact_duplicate_grain_audit"),
    (quality, "orphan_fact_rows"),
    (quality, "legacy_dim_branch_audit"),
    (ingest, "api_refetched_pages"),
    (watermark, "watermark_extract"),
    (watermark, "watermark_lookback_extract"),
    (watermark, "resume_from_run_log"),
    (watermark, "late_rows_report"),
    (approx, "rev_per_unit_outliers"),
    (approx, "approx_top_dealers"),
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.fixture(scope="module")
def con(root):
    return duck(root)


@pytest.mark.parametrize("module,name", JOBS, ids=[n for _, n in JOBS])
def test_job_matches_reference_sql(spark, root, con, module, name):
    df = getattr(module, name)(spark, root)
    assert_same_rows(df, con, getattr(module, name.upper() + "_SQL"))


def test_units_report_is_sorted(spark, sf001, con):
    got = [tuple(r) for r in reports.units_by_year_branch(spark, sf001).collect()]
    years = [y for y, _, _ in got]
    assert years == sorted(years, key=lambda y: (y is not None, y or 0))
    for (y1, _, t1), (y2, _, t2) in zip(got, got[1:]):
        if y1 == y2:
            assert (t1 is None and t2 is None) or t2 is None or (t1 is not None and t1 >= t2)
