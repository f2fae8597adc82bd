"""Column expressions shared by the load and the reports.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from starsmith.schemas import BRONZE_COLUMNS


def model_category(model_id: str | Column = "Model_ID") -> Column:
    """Model id up to its first hyphen.

    The whole id when it has no hyphen, the empty string when it starts with
    one, NULL for NULL.
    """
    c = F.col(model_id) if isinstance(model_id, str) else model_id
    return F.substring_index(c, "-", 1)


def rev_per_unit(revenue: str = "Revenue", units: str = "Units_Sold") -> Column:
    """Revenue divided by units as a double; NULL for a NULL operand or zero units."""
    return F.try_divide(F.col(revenue).cast("double"), F.col(units).cast("double"))


def enrich_sales(df):
    """Add ``model_category`` and ``RevPerUnit`` (silver's two derived columns)."""
    return df.withColumns({
        "model_category": model_category("Model_ID"),
        "RevPerUnit": rev_per_unit(),
    })


# Preferred order when several rows describe the same thing: the latest batch,
# then the latest change time, then the larger measures, then the remaining
# columns in table order; greater values first and NULL lowest.
LATEST_LEADING = ["batch_id", "updated_at", "Revenue", "Units_Sold"]


def latest_order_columns(group: Sequence[str], within_batch: bool = False,
                         columns: Sequence[str] = BRONZE_COLUMNS) -> list[str]:
    """Column names in the order used to pick a group's latest row.

    ``group`` columns are equal inside a group and are left out.  With
    ``within_batch`` the batch is already fixed and does not lead.
    """
    leading = [c for c in LATEST_LEADING if not (within_batch and c == "batch_id")]
    rest = [c for c in columns if c not in leading and c not in group]
    return [c for c in leading if c not in group] + rest


def latest_first(group: Sequence[str], within_batch: bool = False,
                 columns: Sequence[str] = BRONZE_COLUMNS) -> list[Column]:
    """Sort expressions that put a group's latest row first."""
    return [F.col(c).desc_nulls_last() for c in latest_order_columns(group, within_batch, columns)]


def null_names(cols: Iterable[str]) -> Column:
    """Comma-joined names of the given columns that are NULL, in the given order."""
    cols = list(cols)
    parts = [F.when(F.col(c).isNull(), F.lit(c)) for c in cols]
    return F.concat_ws(",", *parts)


def any_null(cols: Iterable[str]) -> Column:
    cond = None
    for c in cols:
        term = F.col(c).isNull()
        cond = term if cond is None else (cond | term)
    return cond


def null_safe_equal(left, right, cols: Iterable[str]) -> Column:
    """Join condition matching ``cols`` of two DataFrames, NULL equal to NULL."""
    cond = None
    for c in cols:
        term = left[c].eqNullSafe(right[c])
        cond = term if cond is None else (cond & term)
    return cond
