"""Text normalisation that Spark's built-in functions do not cover.

Unicode NFC normalisation has no built-in Spark expression, so it runs as a
vectorised pandas UDF (Arrow batches, no per-row serialisation).  Callers
apply it to distinct values only, so it touches each name once.  The module
is shipped to the Python workers by value, so executors need only the
standard library and pandas, not this package.
"""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType


def normalise_name_value(value: str | None) -> str | None:
    """NFC form, surrounding white space removed, inner runs made one space, lower case.

    NULL or a name that is empty after trimming gives None.
    """
    if value is None:
        return None
    text = " ".join(unicodedata.normalize("NFC", value).split()).lower()
    return text or None


@pandas_udf(StringType())
def _normalise(names: pd.Series) -> pd.Series:
    return names.map(normalise_name_value, na_action="ignore")


def normalise_name(col: Column | str) -> Column:
    """Column form of :func:`normalise_name_value`."""
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    return _normalise(col)
